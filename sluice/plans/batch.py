"""Nightly batches: the loads of all sources one after another, each logged.

The log has the shape of ``load_runs``, so the marks of a night come from the runs before
the batch and the log of earlier nights alike. A load that fails is logged as an
error and does not keep the others from running. A batch that stopped is run again
with the same night: loads that are logged as done are left out, and one that
had published but was not logged yet is logged, not loaded again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.conform import describe_sqlserver, sqlserver_plan
from ..operators.lineage import DEFAULT_PREFIX, RunInfo
from ..operators.marks import keyed_increment, slice_marks
from ..sinks.tables import append_rows
from ..sources.tables import materialize
from ..workspace import qualified
from . import ledger, planning, property_api, work_orders
from .pipeline import StagedLoad, finish_publish, stage_load
from .runs import DEFAULT_LOAD_TIME, job_run

LOG = "load_log"
LOG_COLUMNS = (
    "night int, run_id string, job_name string, source_env string, slice_key string, status string, load_time timestamp_ntz, "
    "mark_value timestamp_ntz, rows_loaded bigint, tool_version string, message string"
)


@dataclass(frozen=True)
class NightlyLoad:
    """One load of a batch. ``stage`` writes its rows for a run; of a load by marks, ``marks`` gives the
    marks (slice_key, mark_value) in the runs so far, and ``slice`` and ``cursor`` the columns they are about."""

    name: str
    target: str
    stage: Callable[[RunInfo, DataFrame | None], StagedLoad]
    marks: Callable[[DataFrame], DataFrame] | None = None
    slice: str | None = None
    cursor: str | None = None
    history: bool = True


def _published_rows(spark: SparkSession, database: str, load: NightlyLoad, run: RunInfo) -> DataFrame | None:
    """The rows of a run that had published before it stopped."""
    finish_publish(spark, database, load.target)
    history = qualified(database, load.target)
    if not load.history or not spark.catalog.tableExists(history):
        return None
    rows = spark.table(history).where(F.col(f"{DEFAULT_PREFIX}run_id") == run.run_id)
    return None if rows.isEmpty() else rows


def _loaded(spark: SparkSession, database: str, load: NightlyLoad, run: RunInfo, runs: DataFrame) -> DataFrame:
    """Runs one load and returns slice_key, rows_loaded and mark_value of its log entries."""
    marks = materialize(load.marks(runs), f"{load.target}_marks") if load.marks else None  # before anything is written
    rows = _published_rows(spark, database, load, run)
    if rows is None:
        staged = load.stage(run, marks)
        staged.publish(history=load.history)
        rows = staged.staged.frame(spark)
    if marks is None:
        return rows.agg(F.count("*").alias("rows_loaded")).select(F.lit(None).cast("string").alias("slice_key"), "rows_loaded", F.lit(None).cast("timestamp_ntz").alias("mark_value"))
    new = rows.groupBy(F.col(load.slice).alias("slice_key")).agg(F.count("*").alias("n"), F.max(load.cursor).alias("top"))
    per_slice = marks.join(new, "slice_key", "left")
    return per_slice.select("slice_key", F.coalesce("n", F.lit(0)).alias("rows_loaded"), F.coalesce("top", "mark_value").alias("mark_value"))


def run_batch(spark: SparkSession, database: str, loads: list[NightlyLoad], earlier_runs: DataFrame, night: int, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Run ``loads`` as one night's batch and return the log of all nights in ``database``."""
    log = qualified(database, LOG)
    append_rows(spark, spark.createDataFrame([], LOG_COLUMNS), log)
    for load in loads:
        own = spark.table(log).where((F.col("night") == night) & (F.col("job_name") == load.name))
        if not own.where("status = 'done'").isEmpty():
            continue
        run = job_run(load.name, f"{load.name}-night-{night:04d}", load_time)
        runs = earlier_runs.unionByName(spark.table(log).drop("night", "message"))
        try:
            entries = materialize(_loaded(spark, database, load, run, runs), "log_entries").withColumns({"status": F.lit("done"), "message": F.lit(None)})
        except Exception as failure:  # whatever a load meets, the others still run
            entries = spark.createDataFrame([(None, None, None, "error", str(failure)[:1000])], "slice_key string, rows_loaded bigint, mark_value timestamp_ntz, status string, message string")
        about = {"night": night, "run_id": run.run_id, "job_name": load.name, "source_env": run.source_env, "tool_version": run.version}
        entries = entries.withColumns({k: F.lit(v) for k, v in about.items()} | {"load_time": F.lit(load_time.isoformat(sep=" ")).cast("timestamp_ntz")})
        append_rows(spark, entries, log)
    return spark.table(log)


def source_loads(spark: SparkSession, source_dir: str, database: str) -> list[NightlyLoad]:
    """The loads of all four sources over the tables in ``source_dir``."""

    def postings(run: RunInfo, marks: DataFrame) -> StagedLoad:
        rows = keyed_increment(ledger.postings(spark, source_dir), marks, ledger.SLICE, ledger.CURSOR)
        return stage_load(spark, rows, database, ledger.TARGET, run, source_name="postings")

    def orders(run: RunInfo, marks: DataFrame) -> StagedLoad:
        if marks.isEmpty():
            raise ValueError("no high-water marks for work_orders: refusing to load")
        rows = keyed_increment(work_orders.work_orders(spark, source_dir), marks, work_orders.SLICE, work_orders.CURSOR)
        plan = sqlserver_plan(describe_sqlserver(rows.schema))
        return stage_load(spark, rows, database, work_orders.TARGET, run, plan, source_name="work_orders")

    def exports(run: RunInfo, _: None) -> StagedLoad:
        return planning.stage_exports(spark, source_dir, database, run)

    def responses(run: RunInfo, _: None) -> StagedLoad:
        return property_api.stage_responses(spark, source_dir, database, run)

    return [
        NightlyLoad(ledger.JOB, ledger.TARGET, postings, lambda runs: slice_marks(runs, ledger.JOB), ledger.SLICE, ledger.CURSOR),
        NightlyLoad(work_orders.JOB, work_orders.TARGET, orders, lambda runs: slice_marks(runs, work_orders.JOB), work_orders.SLICE, work_orders.CURSOR),
        NightlyLoad("planning_export", planning.TARGET, exports, history=False),
        NightlyLoad("property_api", property_api.TARGET, responses),
    ]

