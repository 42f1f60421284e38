"""General-ledger postings: load jobs and the checks around them.

``postings`` arrives as a finance database returns it: a posting may come in
several versions (same posting_id, later updated_at/inserted_at) and some
rows are delivered twice. ``updated_at`` is the load cursor; ``load_runs``
is the log of earlier runs, whose marks drive incremental loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.conform import Description, oracle_plan
from ..operators.joins import broadcast_if_small
from ..operators.lineage import DEFAULT_PREFIX
from ..operators.lineage import RunInfo
from ..operators.marks import (
    completed_runs,
    incremental_scan as _incremental_scan,
    keyed_increment,
    marks_from_table,
    query_mark,
    slice_marks,
    typed_literal,
)
from ..operators.ranges import lookup_steps
from ..sinks.history import take_back_run
from ..sinks.tables import append_rows
from ..sources.tables import pin, read_table
from ..workspace import new_database, qualified
from .pipeline import LoadResult, StagedLoad, finish_publish, run_ingest, stage_load
from .runs import job_run

TARGET = "gl_postings"
JOB = "gl_postings"
CURSOR = "updated_at"
SLICE = "entity_code"


def postings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "postings")


# --- loads -------------------------------------------------------------------


def incremental_rows(spark: SparkSession, source_dir: str, database: str, run_id: str) -> DataFrame:
    """Postings above their company's mark; marks are pinned first."""
    marks = pin(
        slice_marks(read_table(spark, source_dir, "load_runs"), JOB),
        qualified(database, f"{TARGET}__marks_{run_id.replace('-', '_')}"),
    )
    return keyed_increment(postings(spark, source_dir), marks, SLICE, CURSOR)


def history_marks(spark: SparkSession, history: str, database: str, run_id: str) -> DataFrame:
    """Per-company marks read from the history table a load appends to,
    pinned before the run writes: (entity_code, mark_value)."""
    marks = marks_from_table(spark.table(history), CURSOR, (SLICE,))
    return pin(marks, qualified(database, f"{TARGET}__marks_{run_id.replace('-', '_')}"))


def stage_history_increment(spark: SparkSession, source_dir: str, database: str, run: RunInfo) -> StagedLoad:
    """Stage the postings above the marks held by history; nothing is
    published until :meth:`StagedLoad.publish`. A run that stops here leaves
    history and the snapshot as they were, and a rerun starts over: its
    marks come from the same unchanged history. One that stopped while
    publishing is completed first."""
    finish_publish(spark, database, TARGET)
    marks = history_marks(spark, qualified(database, TARGET), database, run.run_id)
    rows = keyed_increment(postings(spark, source_dir), marks, SLICE, CURSOR, slice_col=SLICE)
    return stage_load(spark, rows, database, TARGET, run, source_name="postings")


def gl_postings_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load postings changed since each company's last completed run.

    Marks: per slice (company), the greatest mark of completed production
    runs of the job. They are written before anything else, the selected rows
    are staged once, appended to history and published as the snapshot.
    Returns the snapshot."""
    db = new_database(spark, TARGET)
    run = job_run(JOB)
    rows = incremental_rows(spark, source_dir, db, run.run_id)
    result = run_ingest(spark, rows, db, TARGET, run, source_name="postings")
    return spark.table(result.snapshot)


# Looks back far enough to meet rows that became visible late
LOOKBACK_MARK = "SELECT max(updated_at) - INTERVAL 45 DAYS FROM {target}"


def lookback_load(spark: SparkSession, rows: DataFrame, database: str, run: RunInfo, mark_query: str = LOOKBACK_MARK) -> LoadResult:
    """Load the postings above a mark that looks back, so that late rows come
    too, without those history already holds.

    Copies of a row share posting_id, inserted_at and the cursor, so only the
    part of history above the mark is read to tell what is new."""
    finish_publish(spark, database, TARGET)
    history = qualified(database, TARGET)
    mark = query_mark(spark, history, mark_query)
    new = _incremental_scan(rows, CURSOR, mark)
    if spark.catalog.tableExists(history):
        known = _incremental_scan(spark.table(history), CURSOR, mark).select("posting_id", "inserted_at")
        new = new.join(known, ["posting_id", "inserted_at"], "left_anti").select(*rows.columns)
    return run_ingest(spark, new, database, TARGET, run, source_name="postings")


ARRIVED = "inserted_at"


def stage_arrivals(spark: SparkSession, rows: DataFrame, database: str, run: RunInfo) -> StagedLoad | None:
    """Stage the postings that became visible since the last load. To repeat a run that was
    stopped, call this with the same run: it starts over, or, if the run had begun to publish, finishes that and returns None."""
    snapshot = finish_publish(spark, database, TARGET)
    if snapshot is not None and not spark.table(snapshot).where(F.col(f"{DEFAULT_PREFIX}run_id") == run.run_id).isEmpty():
        return None
    mark = query_mark(spark, qualified(database, TARGET), f"SELECT max({ARRIVED}) FROM {{target}}")
    return stage_load(spark, _incremental_scan(rows, ARRIVED, mark), database, TARGET, run, source_name="postings")


def reload_run(spark: SparkSession, rows: DataFrame, database: str, faulty: str, run: RunInfo) -> list[str]:
    """Load again, as ``run``, what the run ``faulty`` had covered, and take the faulty rows out of history; returns
    the loads taken out. Covered are the postings that became visible after those of earlier runs, up to the faulty run's last.

    The new rows are committed first, so a stop loses nothing, and a repeat of the
    call with the same run goes on where it stopped."""
    history, run_id, load_time = qualified(database, TARGET), f"{DEFAULT_PREFIX}run_id", F.col(f"{DEFAULT_PREFIX}load_time")
    held = spark.table(history)
    if held.where(F.col(run_id) == run.run_id).isEmpty():
        own = held.where(F.col(run_id) == faulty).agg(F.max(ARRIVED).alias("last"), F.min(load_time).alias("started")).first()
        if own["last"] is None:
            return []
        kind = held.schema[ARRIVED].dataType
        before = held.where(load_time < typed_literal(own["started"], T.TimestampNTZType())).agg(F.max(ARRIVED)).first()[0]
        gap = _incremental_scan(rows, ARRIVED, before).where(F.col(ARRIVED) <= typed_literal(own["last"], kind))
        run_ingest(spark, gap, database, TARGET, run, snapshot=False, source_name="postings")
    return take_back_run(spark, history, run_id, faulty)


def conformed_load(spark: SparkSession, source: DataFrame, declared: list[Description], job_name: str) -> DataFrame:
    """Full load of a ledger under its database's own column names: names are
    folded, types follow those the database declares, and each row keeps a raw
    copy. The snapshot carries the table's plain name."""
    db = new_database(spark, TARGET)
    result = run_ingest(
        spark, source, db, TARGET, job_run(job_name), oracle_plan(declared), raw=True, history=False, source_name="postings", postfix=""
    )
    return spark.table(result.snapshot)


def full_load(spark: SparkSession, source_dir: str, job_name: str, raw: bool = False) -> LoadResult:
    """Every posting into a fresh snapshot; history is not written."""
    db = new_database(spark, TARGET)
    return run_ingest(
        spark, postings(spark, source_dir), db, TARGET, job_run(job_name), raw=raw, history=False, source_name="postings"
    )


def gl_postings_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the postings snapshot with every posting; history untouched."""
    return spark.table(full_load(spark, source_dir, "gl_postings_full").snapshot)


def gl_postings_raw_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load that also keeps a raw JSON copy of each source row."""
    return spark.table(full_load(spark, source_dir, "gl_postings_raw", raw=True).snapshot)


def ingest_run_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report of one full postings load, as one row."""
    result = full_load(spark, source_dir, "gl_postings_full")
    report = result.report
    return type(report)(report.source, "snapshot", report.start, report.stop, report.columns, report.rows, report.files).frame(spark)


def apply_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast ``df`` into a user-supplied schema, matching columns by name
    without regard to case; decimals round half away from zero."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"source has no column for {missing}")
    return df.select(*[F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def gl_postings_custom_schema_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load into a table whose schema the user gives (amount with two
    fraction digits instead of five)."""
    src = postings(spark, source_dir)
    user_schema = T.StructType(
        [T.StructField(f.name, T.DecimalType(38, 2) if f.name == "amount" else f.dataType) for f in src.schema.fields]
    )
    db = new_database(spark, TARGET)
    result = run_ingest(
        spark, apply_schema(src, user_schema), db, TARGET, job_run("gl_postings_custom"), history=False, source_name="postings"
    )
    return spark.table(result.snapshot)


def replace_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish two loads in turn; the snapshot shows only the second.

    Load 1 takes company '1100', load 2 the postings dated December 2024."""
    db = new_database(spark, TARGET)
    src = postings(spark, source_dir)
    run_ingest(spark, src.where(F.col("entity_code") == "1100"), db, TARGET,
               job_run("snapshot_check", "run-a", dt.datetime(2025, 3, 1)), history=False, source_name="postings")
    december = (F.col("posting_date") >= typed_literal(dt.datetime(2024, 12, 1), T.TimestampNTZType())) & (
        F.col("posting_date") < typed_literal(dt.datetime(2025, 1, 1), T.TimestampNTZType())
    )
    result = run_ingest(spark, src.where(december), db, TARGET,
                        job_run("snapshot_check", "run-b", dt.datetime(2025, 3, 2)), history=False, source_name="postings")
    return spark.table(result.snapshot)


def load_twice(spark: SparkSession, source_dir: str, job_name: str) -> str:
    """Append every posting to a new history table as run 'run-a', then again
    as 'run-b'; returns the history table."""
    db = new_database(spark, TARGET)
    src = postings(spark, source_dir)
    for run_id, day in (("run-a", 1), ("run-b", 2)):
        run_ingest(spark, src, db, TARGET, job_run(job_name, run_id, dt.datetime(2025, 3, day)), snapshot=False, source_name="postings")
    return qualified(db, TARGET)


def history_by_run(history: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """What each run appended to a history table, from its lineage columns."""
    return history.groupBy(F.col(f"{prefix}run_id").alias("run_id")).agg(
        F.max(f"{prefix}load_time").alias("load_time"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("posting_id").alias("postings"),
    )


def history_rows_by_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise by run a history table loaded twice with all postings."""
    return history_by_run(spark.table(load_twice(spark, source_dir, "history_check")))


def gl_postings_catch_up_runs(spark: SparkSession, source_dir: str, window_days: int = 30) -> DataFrame:
    """Catch an empty history up with the source by windowed incremental runs.

    Run k appends the rows with m(k-1) < updated_at <= m(k-1) + window and
    then takes its mark from history: the greatest updated_at there, or
    m(k-1) + window when it loaded nothing. Runs stop once the mark reaches
    the source's greatest updated_at.

    The rows above the first mark are read from the source once and written
    range-partitioned and sorted by the cursor, so the Parquet statistics let
    each run's pushed-down window filter skip all but the row groups of its
    window instead of scanning the whole source again. Every older history
    row lies at or below the previous mark, so the greatest updated_at in
    history is the greatest one the run appended: it is observed while the
    rows are written, and history is not read back."""
    db = new_database(spark, TARGET)
    history = qualified(db, TARGET)
    src = postings(spark, source_dir)
    ts = src.schema[CURSOR].dataType
    mark = dt.datetime(2023, 1, 1)
    window = dt.timedelta(days=window_days)
    pending = qualified(db, f"{TARGET}__catch_up_source")
    (
        src.where(F.col(CURSOR) > typed_literal(mark, ts))
        .repartitionByRange(CURSOR)
        .sortWithinPartitions(CURSOR)
        .write.format("parquet")
        .saveAsTable(pending)
    )
    staged = spark.table(pending)
    top = staged.agg(F.max(CURSOR)).first()[0]
    k = 0
    while top is not None:
        k += 1
        upper = mark + window
        rows = staged.where((F.col(CURSOR) > typed_literal(mark, ts)) & (F.col(CURSOR) <= typed_literal(upper, ts)))
        appended = Observation(f"catch_up_{k}")
        append_rows(spark, rows.withColumn("run_no", F.lit(k)).observe(appended, F.max(CURSOR).alias("top")), history)
        new_top = appended.get["top"]
        mark = new_top if new_top is not None else upper
        if mark >= top:
            break
    if not spark.catalog.tableExists(history):
        append_rows(spark, src.limit(0).withColumn("run_no", F.lit(0)), history)
    return spark.table(history)


# --- previews and checks -------------------------------------------------------


def incremental_scan(spark: SparkSession, source_dir: str, mark: dt.datetime | None = dt.datetime(2024, 10, 1)) -> DataFrame:
    """Postings whose cursor is strictly above one mark (filter pushed to the scan)."""
    return _incremental_scan(postings(spark, source_dir), CURSOR, mark)


def incremental_load_counts_by_entity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per marked company: its mark and what the next incremental load takes."""
    marks = slice_marks(read_table(spark, source_dir, "load_runs"), JOB).withColumnRenamed("slice_key", SLICE)
    marks_b = broadcast_if_small(marks)
    p = postings(spark, source_dir)
    picked = (
        p.join(marks_b, (p[SLICE] == marks_b[SLICE]) & (p[CURSOR] > marks_b["mark_value"]), "left_semi")
        .groupBy(SLICE)
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount_sum"))
    )
    return (
        marks.join(picked, SLICE, "left")
        .select(
            F.col(SLICE).alias("entity_code"),
            "mark_value",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.col("amount_sum").cast("decimal(38,5)").alias("amount_sum"),
        )
    )


def unmarked_slices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies in postings without a mark: a grouped load never takes them."""
    runs = completed_runs(read_table(spark, source_dir, "load_runs"), JOB).where(
        F.col("mark_value").isNotNull() & F.col("slice_key").isNotNull()
    )
    marked = broadcast_if_small(runs.select(F.col("slice_key").alias(SLICE)).distinct())
    return (
        postings(spark, source_dir)
        .groupBy(SLICE)
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(marked, SLICE, "left_anti")
    )


def source_target_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load, then row counts and amount sums per company on both sides."""
    target = spark.table(full_load(spark, source_dir, "gl_postings_full").snapshot)

    def totals(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(SLICE).agg(
            F.count(F.lit(1)).alias(f"{side}_rows"), F.sum("amount").cast("decimal(38,5)").alias(f"{side}_amount")
        )

    s, t = totals(postings(spark, source_dir), "source"), totals(target, "target")
    j = s.join(t, s[SLICE].eqNullSafe(t[SLICE]), "full")
    src_rows = F.coalesce("source_rows", F.lit(0)).cast("bigint")
    tgt_rows = F.coalesce("target_rows", F.lit(0)).cast("bigint")
    return j.select(
        F.coalesce(s[SLICE], t[SLICE]).alias("entity_code"),
        src_rows.alias("source_rows"),
        tgt_rows.alias("target_rows"),
        "source_amount",
        "target_amount",
        ((src_rows == tgt_rows) & F.col("source_amount").eqNullSafe(F.col("target_amount"))).alias("matched"),
    )


# log2 of a distinct-count sketch's buckets; the error is about 0.5 %
SKETCH_SIZE = 15


def column_profile(df: DataFrame) -> DataFrame:
    """Rows, exact nulls and approximate distinct values of every column.

    One global aggregate keeps a sketch per column, so each task sends one row
    whatever its input, and an empty table still gives a row per column. The sketches take 64-bit
    hashes: exact-value semantics ('A' and 'a' differ)."""
    measures = []
    for i, c in enumerate(df.columns):
        value = F.col(f"`{c}`")
        sketch = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_SIZE)
        measures += [F.count_if(value.isNull()).alias(f"n{i}"), F.hll_sketch_estimate(sketch).alias(f"d{i}")]
    totals = df.agg(F.count(F.lit(1)).alias("rows"), *measures)
    per_column = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col("rows"), F.col(f"n{i}").alias("nulls"), F.coalesce(f"d{i}", F.lit(0)).cast("double").alias("distinct_approx"))
            for i, c in enumerate(df.columns)
        ]
    )
    return totals.select(F.inline(per_column))


def load_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each postings column after a full load of it."""
    return column_profile(spark.table(full_load(spark, source_dir, "gl_postings_full").snapshot).select(*postings(spark, source_dir).columns))


def redelivered_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows delivered more than once, identical in every column.

    Rows are grouped by key and a 64-bit hash of the whole row, so the
    shuffle carries four small columns instead of the free text."""
    p = postings(spark, source_dir)
    row_hash = F.xxhash64(*[F.col(c) for c in p.columns])
    return (
        p.groupBy("posting_id", "inserted_at", "entity_code", row_hash.alias("__row"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("posting_id", "inserted_at", "entity_code", "copies")
    )


def latest_posting_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current state of each posting: its row with the latest inserted_at,
    and how many versions (distinct inserted_at) it has had.

    The latest row is the first of a window, so each task drops older versions
    before the one shuffle that carries whole rows. Versions are counted on two narrow columns."""
    p = postings(spark, source_dir)
    newest = Window.partitionBy("posting_id").orderBy(F.desc("inserted_at"))
    latest = p.withColumn("__n", F.row_number().over(newest)).where("__n = 1").drop("__n")
    versions = p.select("posting_id", "inserted_at").distinct().groupBy("posting_id").agg(F.count("*").alias("versions"))
    return latest.join(versions, "posting_id").select(*p.columns, "versions")


def posting_version_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each posting with the time it was valid and what changed.

    A version is valid from its inserted_at up to ``valid_to``, the next one's
    (null for the latest). ``changed`` names the columns that differ from the version
    before. Repeated deliveries collapse before rows are ordered, so copies of one posting never meet in one task."""
    p = postings(spark, source_dir)
    by_age = Window.partitionBy("posting_id").orderBy("inserted_at")
    compared = [c for c in p.columns if c not in ("posting_id", "inserted_at")]
    versions = p.dropDuplicates(["posting_id", "inserted_at"]).select(
        "*",
        F.row_number().over(by_age).alias("version"),
        F.lead("inserted_at").over(by_age).alias("valid_to"),
        F.lag(F.struct(*compared)).over(by_age).alias("__before"),
    )
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"__before.{c}")), F.lit(c)) for c in compared]))
    changed = F.when(F.col("version") > 1, differing).otherwise(F.array().cast("array<string>"))
    return versions.select(*p.columns, "version", "valid_to", changed.alias("changed"))


def ledger_restated_months(spark: SparkSession, source_dir: str, closing: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Company months before ``closing`` whose totals have changed since then.

    Each posting counts once as it stood at closing and once as it stands now,
    in the company and month of that version. Both versions come from one
    aggregate, so the narrow columns are shuffled once and pre-reduced in each task."""
    p = postings(spark, source_dir)
    closed_at = typed_literal(closing, T.TimestampNTZType())
    version = F.struct("inserted_at", SLICE, F.trunc(F.to_date("posting_date"), "month").alias("month"), "amount")
    states = p.groupBy("posting_id").agg(
        F.max(F.when(F.col("inserted_at") < closed_at, version)).alias("closed"), F.max(version).alias("current")
    )
    figures = states.select(
        F.explode(F.array(F.struct(F.lit(True).alias("was"), F.col("closed").alias("v")), F.struct(F.lit(False).alias("was"), F.col("current").alias("v")))).alias("s")
    ).select("s.was", "s.v.*")
    was, now = F.col("was"), ~F.col("was")
    months = (
        figures.where(F.col("month") < F.to_date(closed_at))
        .groupBy(SLICE, "month")
        .agg(
            F.count_if(was).alias("closed_postings"),
            F.count_if(now).alias("current_postings"),
            F.sum(F.when(was, F.col("amount"))).cast("decimal(38,5)").alias("closed_amount"),
            F.sum(F.when(now, F.col("amount"))).cast("decimal(38,5)").alias("current_amount"),
        )
    )
    return months.where(
        (F.col("closed_postings") != F.col("current_postings")) | ~F.col("closed_amount").eqNullSafe(F.col("current_amount"))
    )


def null_cursor_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings whose cursor is null: no mark-based load ever selects them."""
    # Rows equal in (posting_id, inserted_at) are copies, so the company is
    # one value per group and can be part of the key (keeps a hash aggregate).
    return (
        postings(spark, source_dir)
        .where(F.col(CURSOR).isNull())
        .groupBy("posting_id", "inserted_at", SLICE)
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def late_rows_missed_by_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings that became visible after a run whose mark had already passed
    them, and that no later run could pick up.

    For a row of company s with cursor u that became visible at x: missed
    when the greatest mark of s's runs started before x is >= u (that is the
    passed mark) and every run of s started at or after x has a mark >= u.
    Both are step functions of x per company; they are built from the run
    log (small) and looked up per row by a bucketed range join, so no row is
    paired with all runs of its company."""
    runs = (
        completed_runs(read_table(spark, source_dir, "load_runs"), JOB)
        .where(F.col("slice_key").isNotNull() & F.col("mark_value").isNotNull())
        .groupBy("slice_key", "load_time")
        .agg(F.max("mark_value").alias("tmax"), F.min("mark_value").alias("tmin"))
    )
    by_time = Window.partitionBy("slice_key").orderBy("load_time")
    steps = runs.select(
        "slice_key",
        F.col("load_time").alias("lo"),
        F.lead("load_time").over(by_time).alias("hi"),
        F.max("tmax").over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias("passed_mark"),
        F.min("tmin").over(by_time.rowsBetween(1, Window.unboundedFollowing)).alias("later_min"),
    )
    p = postings(spark, source_dir).where(F.col(CURSOR).isNotNull()).select("posting_id", "inserted_at", SLICE, CURSOR)
    inner = lookup_steps(p, steps.where(F.col("hi").isNotNull()), SLICE, "inserted_at", "slice_key", "lo", "hi")
    last = broadcast_if_small(steps.where(F.col("hi").isNull()).drop("hi"))
    tail = p.join(last, (p[SLICE] == last["slice_key"]) & (p["inserted_at"] > last["lo"]), "inner").drop("slice_key", "lo")
    hits = inner.unionByName(tail)
    missed = hits.where(
        (F.col("passed_mark") >= F.col(CURSOR)) & (F.col("later_min").isNull() | (F.col("later_min") >= F.col(CURSOR)))
    )
    return missed.groupBy("posting_id", "inserted_at", SLICE).agg(
        F.max(CURSOR).alias("updated_at"), F.max("passed_mark").alias("passed_mark")
    ).select("posting_id", "inserted_at", "entity_code", "updated_at", "passed_mark")


def add_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every posting with the five lineage constants of one given run."""
    from ..operators.lineage import RunInfo, add_lineage as _add_lineage

    run = RunInfo("test", "r-42", "lineage_check", "0.1.0", dt.datetime(2025, 3, 1, 12, 34, 56, 789012))
    return _add_lineage(postings(spark, source_dir), run)


# --- what the jobs return, stated as SQL over the same tables -----------------

POSTINGS_COLUMNS_SQL = (
    "posting_id, entity_code, account, cost_center, posting_date, amount, currency, voucher_text, "
    "created_at, updated_at, inserted_at"
)

GL_POSTINGS_SLICE_MARKS_SQL = """
SELECT slice_key, max(mark_value) AS mark_value
FROM load_runs
WHERE job_name = 'gl_postings' AND lower(trim(status, ' \t\r\n')) = 'done'
  AND lower(trim(source_env, ' \t\r\n')) = 'prod' AND slice_key IS NOT NULL AND mark_value IS NOT NULL
GROUP BY slice_key
"""


def lineage_sql(run_id: str, job_name: str, load_time: str, source_env: str = "prod", version: str = "0.1.0") -> str:
    return (
        f"'{source_env}' AS _ingest__source_env, '{run_id}' AS _ingest__run_id, '{job_name}' AS _ingest__job_name, "
        f"'{version}' AS _ingest__version, TIMESTAMP '{load_time}' AS _ingest__load_time"
    )


GL_POSTINGS_INCREMENTAL_LOAD_SQL = f"""
SELECT {POSTINGS_COLUMNS_SQL}, {lineage_sql('run-0001', 'gl_postings', '2025-03-01 00:00:00')}
FROM postings p JOIN ({GL_POSTINGS_SLICE_MARKS_SQL}) m
  ON p.entity_code = m.slice_key AND p.updated_at > m.mark_value
"""

GL_POSTINGS_FULL_LOAD_SQL = f"""
SELECT {POSTINGS_COLUMNS_SQL}, {lineage_sql('run-0001', 'gl_postings_full', '2025-03-01 00:00:00')}
FROM postings
"""

GL_POSTINGS_CUSTOM_SCHEMA_LOAD_SQL = f"""
SELECT posting_id, entity_code, account, cost_center, posting_date, CAST(amount AS DECIMAL(38,2)) AS amount,
       currency, voucher_text, created_at, updated_at, inserted_at,
       {lineage_sql('run-0001', 'gl_postings_custom', '2025-03-01 00:00:00')}
FROM postings
"""

ADD_LINEAGE_SQL = f"""
SELECT {POSTINGS_COLUMNS_SQL}, {lineage_sql('r-42', 'lineage_check', '2025-03-01 12:34:56.789012', 'test')}
FROM postings
"""

INCREMENTAL_SCAN_SQL = f"""
SELECT {POSTINGS_COLUMNS_SQL} FROM postings WHERE updated_at > TIMESTAMP '2024-10-01 00:00:00'
"""

INCREMENTAL_LOAD_COUNTS_BY_ENTITY_SQL = f"""
SELECT m.slice_key AS entity_code, m.mark_value, count(p.posting_id) AS rows,
       CAST(sum(p.amount) AS DECIMAL(38,5)) AS amount_sum
FROM ({GL_POSTINGS_SLICE_MARKS_SQL}) m
LEFT JOIN postings p ON p.entity_code = m.slice_key AND p.updated_at > m.mark_value
GROUP BY m.slice_key, m.mark_value
"""

UNMARKED_SLICES_SQL = """
SELECT entity_code, count(*) AS rows FROM postings
WHERE entity_code NOT IN (
  SELECT slice_key FROM load_runs
  WHERE job_name = 'gl_postings' AND lower(trim(status, ' \t\r\n')) = 'done'
    AND lower(trim(source_env, ' \t\r\n')) = 'prod' AND slice_key IS NOT NULL AND mark_value IS NOT NULL)
GROUP BY entity_code
"""

SOURCE_TARGET_RECONCILIATION_SQL = """
SELECT entity_code, count(*) AS source_rows, count(*) AS target_rows,
       CAST(sum(amount) AS DECIMAL(38,5)) AS source_amount, CAST(sum(amount) AS DECIMAL(38,5)) AS target_amount,
       true AS matched
FROM postings GROUP BY entity_code
"""

NULL_CURSOR_ROWS_SQL = """
SELECT posting_id, inserted_at, max(entity_code) AS entity_code, count(*) AS copies
FROM postings WHERE updated_at IS NULL GROUP BY posting_id, inserted_at
"""

REDELIVERED_ROWS_SQL = f"""
SELECT posting_id, inserted_at, entity_code, count(*) AS copies
FROM postings GROUP BY {POSTINGS_COLUMNS_SQL} HAVING count(*) > 1
"""

LATEST_POSTING_VERSION_SQL = f"""
SELECT {POSTINGS_COLUMNS_SQL}, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY inserted_at DESC) AS rn,
         count(DISTINCT inserted_at) OVER (PARTITION BY posting_id) AS versions
  FROM postings
) WHERE rn = 1
"""

HISTORY_ROWS_BY_RUN_SQL = """
SELECT 'run-a' AS run_id, TIMESTAMP '2025-03-01 00:00:00' AS load_time, count(*) AS rows,
       count(DISTINCT posting_id) AS postings FROM postings
UNION ALL
SELECT 'run-b', TIMESTAMP '2025-03-02 00:00:00', count(*), count(DISTINCT posting_id) FROM postings
"""

REPLACE_SNAPSHOT_SQL = f"""
SELECT {POSTINGS_COLUMNS_SQL}, {lineage_sql('run-b', 'snapshot_check', '2025-03-02 00:00:00')}
FROM postings
WHERE posting_date >= TIMESTAMP '2024-12-01 00:00:00' AND posting_date < TIMESTAMP '2025-01-01 00:00:00'
"""

LATE_ROWS_MISSED_BY_MARK_SQL = """
WITH runs AS (
  SELECT slice_key, load_time, mark_value FROM load_runs
  WHERE job_name = 'gl_postings' AND lower(trim(status, ' \t\r\n')) = 'done'
    AND lower(trim(source_env, ' \t\r\n')) = 'prod' AND slice_key IS NOT NULL AND mark_value IS NOT NULL),
p AS (SELECT DISTINCT posting_id, inserted_at, entity_code, updated_at FROM postings WHERE updated_at IS NOT NULL)
SELECT p.posting_id, p.inserted_at, p.entity_code, p.updated_at,
       (SELECT max(r.mark_value) FROM runs r WHERE r.slice_key = p.entity_code AND r.load_time < p.inserted_at
          AND r.mark_value >= p.updated_at) AS passed_mark
FROM p
WHERE EXISTS (SELECT 1 FROM runs r WHERE r.slice_key = p.entity_code AND r.load_time < p.inserted_at
                AND r.mark_value >= p.updated_at)
  AND NOT EXISTS (SELECT 1 FROM runs r WHERE r.slice_key = p.entity_code AND r.load_time >= p.inserted_at
                AND r.mark_value < p.updated_at)
"""

GL_POSTINGS_CATCH_UP_RUNS_SQL = f"""
WITH RECURSIVE runs(k, lo, hi, top) AS (
  SELECT 1, TIMESTAMP '2023-01-01 00:00:00', TIMESTAMP '2023-01-01 00:00:00' + INTERVAL 30 DAY,
         (SELECT max(updated_at) FROM postings)
  UNION ALL
  SELECT k + 1, m, m + INTERVAL 30 DAY, top FROM (
    SELECT k, top, coalesce((SELECT max(updated_at) FROM postings WHERE updated_at > lo AND updated_at <= hi), hi) AS m
    FROM runs
  ) WHERE m < top
)
SELECT {POSTINGS_COLUMNS_SQL}, CAST(r.k AS INTEGER) AS run_no
FROM postings p JOIN runs r ON p.updated_at > r.lo AND p.updated_at <= r.hi
"""

POSTING_VERSION_TIMELINE_SQL = f"""
WITH versions AS (
  SELECT {POSTINGS_COLUMNS_SQL}, row_number() OVER w AS n, lead(inserted_at) OVER w AS valid_to, lag(v) OVER w AS o
  FROM (SELECT DISTINCT v.*, v FROM (SELECT postings AS v FROM postings))
  WINDOW w AS (PARTITION BY posting_id ORDER BY inserted_at)
)
SELECT {POSTINGS_COLUMNS_SQL}, CAST(n AS INTEGER) AS version, valid_to,
       [c FOR c IN [{", ".join(
           f"CASE WHEN n > 1 AND {c} IS DISTINCT FROM o.{c} THEN '{c}' END"
           for c in POSTINGS_COLUMNS_SQL.split(", ") if c not in ("posting_id", "inserted_at"))}] IF c IS NOT NULL] AS changed
FROM versions
"""

LEDGER_RESTATED_MONTHS_SQL = """
WITH closed AS (
  SELECT DISTINCT ON (posting_id) entity_code, CAST(date_trunc('month', posting_date) AS DATE) AS month, amount
  FROM postings WHERE inserted_at < TIMESTAMP '2024-07-01 00:00:00' ORDER BY posting_id, inserted_at DESC),
latest AS (
  SELECT DISTINCT ON (posting_id) entity_code, CAST(date_trunc('month', posting_date) AS DATE) AS month, amount
  FROM postings ORDER BY posting_id, inserted_at DESC),
c AS (SELECT entity_code, month, count(*) AS n, sum(amount) AS total FROM closed GROUP BY ALL),
l AS (SELECT entity_code, month, count(*) AS n, sum(amount) AS total FROM latest GROUP BY ALL)
SELECT entity_code, month, coalesce(c.n, 0) AS closed_postings, coalesce(l.n, 0) AS current_postings,
       CAST(c.total AS DECIMAL(38,5)) AS closed_amount, CAST(l.total AS DECIMAL(38,5)) AS current_amount
FROM c FULL JOIN l USING (entity_code, month)
WHERE month < DATE '2024-07-01' AND (coalesce(c.n, 0) <> coalesce(l.n, 0) OR c.total IS DISTINCT FROM l.total)
"""
