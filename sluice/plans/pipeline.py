"""The load job: source -> conform -> raw copy and lineage -> stage -> publish -> report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.compare import multiset_diff
from ..operators.conform import ColumnPlan, cast, mapper_plan, rename
from ..operators.lineage import DEFAULT_PREFIX, RunInfo, add_lineage, add_raw, lineage_names
from ..sinks.history import commit_load
from ..sinks.tables import SNAPSHOT_POSTFIX, Staged, append_rows, replace_snapshot, stage, staged_files, staged_version
from ..workspace import qualified


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("sink", T.StringType()),
        T.StructField("start", T.TimestampNTZType()),
        T.StructField("stop", T.TimestampNTZType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("rows", T.LongType()),
        T.StructField("files", T.LongType()),
    ]
)


# The view that names a run's staged rows while they are being published
PUBLISHING_POSTFIX = "__publishing"


@dataclass(frozen=True)
class RunReport:
    source: str
    sink: str
    start: dt.datetime
    stop: dt.datetime
    columns: list[str]
    rows: int
    files: int

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.source, self.sink, self.start, self.stop, list(self.columns), self.rows, self.files)],
            REPORT_SCHEMA,
        )


@dataclass
class LoadResult:
    report: RunReport
    staged: Staged | None = None
    history: str | None = None
    snapshot: str | None = None
    manifest: DataFrame | None = field(default=None, repr=False)


def record_report(spark: SparkSession, report: RunReport, run: RunInfo | None, database: str, target: str) -> None:
    """Add a run's report to ``<target>__reports``."""
    run_id = run.run_id if run is not None else "run"
    append_rows(spark, report.frame(spark).withColumn("run_id", F.lit(run_id)), qualified(database, f"{target}__reports"))


def prepare(
    source: DataFrame,
    run: RunInfo | None = None,
    plan: list[ColumnPlan] | None = None,
    raw: bool = False,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """The rows as they will be stored: renamed, raw copy taken from the
    uncast values, cast, then lineage. All one projection for Catalyst."""
    df = rename(source, plan) if plan else source
    if raw:
        df = add_raw(df, prefix)
    if plan:
        df = cast(df, plan)
    return add_lineage(df, run, prefix)


@dataclass
class StagedLoad:
    """A load whose rows are written but not yet published."""

    spark: SparkSession
    database: str
    target: str
    source_name: str
    run: RunInfo | None
    staged: Staged
    columns: list[str]
    start: dt.datetime

    def append(self) -> str:
        """The first half of publishing: name the staged rows in ``<target>__publishing``, so that
        :func:`finish_publish` can complete a run that stops from here on, and commit them to history."""
        underway, history = (qualified(self.database, self.target + x) for x in (PUBLISHING_POSTFIX, ""))
        self.spark.sql(f"CREATE OR REPLACE VIEW {underway} AS SELECT * FROM {self.staged.table}")
        commit_load(self.spark, self.staged.table, history)
        return history

    def publish(self, history: bool = True, snapshot: bool = True, postfix: str = SNAPSHOT_POSTFIX) -> LoadResult:
        """Commit the staged rows to history and make them the snapshot, then
        record the run: its staged-file manifest goes to
        ``<target>__manifests`` and its report to ``<target>__reports``.

        History comes first: if the run stops between the two, the
        snapshot still shows the previous load.
        """
        if not (history or snapshot):
            raise ValueError("publish to history, snapshot or both")
        if history and snapshot and not postfix:
            raise ValueError("history and snapshot need different names")
        history_name = qualified(self.database, self.target) if history else None
        if history and snapshot:
            self.append()
        elif history_name:
            commit_load(self.spark, self.staged.table, history_name)
        view = replace_snapshot(self.spark, self.staged, self.database, self.target, postfix) if snapshot else None
        if history and snapshot:
            self.spark.sql(f"DROP VIEW {qualified(self.database, self.target + PUBLISHING_POSTFIX)}")
        run_id = self.run.run_id if self.run is not None else "run"
        manifests = qualified(self.database, f"{self.target}__manifests")
        append_rows(
            self.spark, staged_files(self.spark, self.staged.table).withColumn("run_id", F.lit(run_id)), manifests
        )
        manifest = self.spark.table(manifests).where(F.col("run_id") == run_id).drop("run_id")
        files = manifest.count()
        sink = "+".join(s for s, on in (("history", history), ("snapshot", snapshot)) if on)
        report = RunReport(self.source_name, sink, self.start, _now(), self.columns, self.staged.rows, files)
        record_report(self.spark, report, self.run, self.database, self.target)
        return LoadResult(report, self.staged, history_name, view, manifest)


def finish_publish(spark: SparkSession, database: str, target: str, postfix: str = SNAPSHOT_POSTFIX) -> str | None:
    """Complete a publish that stopped midway and return the snapshot; None when there is none.

    Call it before a run takes new marks from history: rows that already reached
    history count as loaded, so a rerun would not select them again and they
    would never be in a snapshot. A load that history already has is not added again."""
    underway = qualified(database, target + PUBLISHING_POSTFIX)
    if not spark.catalog.tableExists(underway):
        return None
    staged = Staged(staged_version(spark, underway), spark.table(underway).count())
    commit_load(spark, staged.table, qualified(database, target))
    view = replace_snapshot(spark, staged, database, target, postfix)
    spark.sql(f"DROP VIEW {underway}")
    return view


def stage_load(
    spark: SparkSession,
    source: DataFrame,
    database: str,
    target: str,
    run: RunInfo | None = None,
    plan: list[ColumnPlan] | None = None,
    raw: bool = False,
    source_name: str = "source",
    prefix: str = DEFAULT_PREFIX,
) -> StagedLoad:
    """Write the prepared rows once; nothing is published yet."""
    start = run.load_time if run is not None else _now()
    rows = prepare(source, run, plan, raw, prefix)
    run_id = run.run_id if run is not None else "run"
    staged = stage(rows, database, target, run_id)
    return StagedLoad(spark, database, target, source_name, run, staged, rows.columns, start)


def run_ingest(
    spark: SparkSession,
    source: DataFrame,
    database: str,
    target: str,
    run: RunInfo | None = None,
    plan: list[ColumnPlan] | None = None,
    raw: bool = False,
    history: bool = True,
    snapshot: bool = True,
    source_name: str = "source",
    prefix: str = DEFAULT_PREFIX,
    mapper: Callable[[T.StructField], T.StructField] | None = None,
    sink: Callable[[DataFrame], DataFrame] | None = None,
    postfix: str = SNAPSHOT_POSTFIX,
) -> LoadResult:
    """Run one load end to end and return its report.

    ``source`` must already be bounded by pinned marks (see
    :mod:`sluice.operators.marks`); it is read exactly once. Columns are
    conformed by ``plan`` or by a user's ``mapper``, which returns the wanted
    field for each source field. Rows go to history and snapshot tables, or
    to ``sink`` alone: a function that writes them and returns the manifest of
    its files (see :func:`sluice.sinks.csv.csv_folder`).
    """
    if mapper is not None:
        if plan:
            raise ValueError("give a plan or a mapper, not both")
        plan = mapper_plan(source.schema, mapper)
    if sink is None:
        staged = stage_load(spark, source, database, target, run, plan, raw, source_name, prefix)
        return staged.publish(history=history, snapshot=snapshot, postfix=postfix)
    start = run.load_time if run is not None else _now()
    rows = prepare(source, run, plan, raw, prefix)
    manifest = sink(rows)
    sent = manifest.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("files")).first()
    report = RunReport(source_name, "files", start, _now(), rows.columns, sent["rows"], sent["files"])
    record_report(spark, report, run, database, target)
    return LoadResult(report, manifest=manifest)



def latest_history_run(history: DataFrame, prefix: str = DEFAULT_PREFIX) -> str | None:
    """The run id with the greatest load time in a history table. One row per
    run reaches the driver's answer, found by a partial aggregate."""
    row = (
        history.groupBy(F.col(f"{prefix}run_id").alias("run_id"))
        .agg(F.max(f"{prefix}load_time").alias("load_time"))
        .orderBy(F.col("load_time").desc_nulls_last(), F.col("run_id").desc())
        .first()
    )
    return None if row is None else row["run_id"]


def snapshot_history_diff(
    spark: SparkSession, database: str, target: str, run_id: str | None = None, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Rows on which the published snapshot of ``target`` and one run's rows
    in its history disagree: (side, *data columns, copies).

    After a clean publish the two hold the same rows and the result is
    empty. A run that appended to history but stopped before the snapshot
    switch leaves the previous load published: its rows show as
    ``snapshot_only`` and the stranded run's as ``history_only``. The run is
    ``run_id``, by default the latest in history by load time. Lineage
    columns are not compared, so a rerun that loads the same rows again
    matches."""
    history = spark.table(qualified(database, target))
    snapshot = spark.table(qualified(database, target + SNAPSHOT_POSTFIX))
    run_id = run_id if run_id is not None else latest_history_run(history, prefix)
    lineage = {c.lower() for c in lineage_names(prefix)}
    data_cols = [c for c in snapshot.columns if c.lower() not in lineage]
    appended = history.where(F.col(f"{prefix}run_id") == F.lit(run_id))
    return multiset_diff(snapshot, appended, data_cols, "snapshot_only", "history_only")
