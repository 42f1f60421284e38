"""Reports over ``load_runs``, the log of load runs (one row per run).

Status and environment were typed by hand over the years ('DONE', 'prod '),
so they are compared after trimming and lower-casing; job names and slice
keys are compared exactly. A null slice_key means the run loaded the whole
source and forms its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import canonical
from ..operators import marks as _marks
from ..sources.tables import read_table


def load_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "load_runs")


def seconds_between(start: str, end: str) -> Column:
    """Seconds from one clock column to another. The interval of two clock values
    is taken, as a difference of timestamps would pass through the session's zone."""
    return F.expr(f"CAST(CAST({end} - {start} AS INTERVAL SECOND) AS DECIMAL(20, 6))").cast("double")


def high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current mark of every job and slice from completed production runs."""
    return _marks.high_water_marks(load_runs(spark, source_dir))


def daily_load_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed production runs and rows loaded per job and calendar day."""
    return (
        _marks.completed_runs(load_runs(spark, source_dir))
        .groupBy("job_name", F.to_date("load_time").alias("load_date"))
        .agg(F.count(F.lit(1)).alias("runs"), F.sum("rows_loaded").alias("rows_loaded"))
    )


def last_successful_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest completed production run per job and slice (ties: greatest run_id)."""
    latest = (
        _marks.completed_runs(load_runs(spark, source_dir))
        .groupBy("job_name", "slice_key")
        .agg(F.max(F.struct("load_time", "run_id", "mark_value", "rows_loaded")).alias("r"))
    )
    return latest.select("job_name", "slice_key", "r.run_id", "r.load_time", "r.mark_value", "r.rows_loaded")


def unrecovered_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed production runs with no later completed run of the same job and
    slice: the slices to restart. Completed runs are reduced to their latest
    load time per (job, slice) before the join, so the join is one row per
    group on the small side."""
    runs = load_runs(spark, source_dir).where(canonical("source_env") == "prod")
    failed = runs.where(canonical("status") == "error")
    last_done = (
        runs.where(canonical("status") == "done")
        .groupBy("job_name", "slice_key")
        .agg(F.max("load_time").alias("last_done"))
    )
    j = failed.join(
        last_done,
        (failed["job_name"] == last_done["job_name"]) & failed["slice_key"].eqNullSafe(last_done["slice_key"]),
        "left",
    )
    return j.where(F.col("last_done").isNull() | (F.col("last_done") <= failed["load_time"])).select(
        failed["run_id"], failed["job_name"], failed["slice_key"], failed["load_time"]
    )


def mark_lag_by_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each slice's mark trails its latest completed production load."""
    g = (
        _marks.completed_runs(load_runs(spark, source_dir))
        .where(F.col("mark_value").isNotNull())
        .groupBy("job_name", "slice_key")
        .agg(F.max("load_time").alias("last_load_time"), F.max("mark_value").alias("last_mark"))
    )
    return g.withColumn("lag_seconds", seconds_between("last_mark", "last_load_time"))


def repeated_mark_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed production runs that repeated a job, slice and mark, so
    appended the same rows to history again."""
    return (
        _marks.completed_runs(load_runs(spark, source_dir))
        .where(F.col("mark_value").isNotNull())
        .groupBy("job_name", "slice_key", "mark_value")
        .agg(F.count(F.lit(1)).alias("runs"), F.array_sort(F.collect_list("run_id")).alias("run_ids"))
        .where(F.col("runs") >= 2)
    )


# --- what the reports return, stated as SQL over the same tables --------------

COMPLETED_PROD_RUNS_SQL = """
    lower(trim(status, ' \t\r\n')) = 'done' AND lower(trim(source_env, ' \t\r\n')) = 'prod'
"""

HIGH_WATER_MARKS_SQL = f"""
SELECT job_name, slice_key, max(mark_value) AS mark_value
FROM load_runs
WHERE {COMPLETED_PROD_RUNS_SQL} AND mark_value IS NOT NULL
GROUP BY job_name, slice_key
"""

DAILY_LOAD_VOLUME_SQL = f"""
SELECT job_name, CAST(load_time AS DATE) AS load_date, count(*) AS runs,
       CAST(sum(rows_loaded) AS BIGINT) AS rows_loaded
FROM load_runs
WHERE {COMPLETED_PROD_RUNS_SQL}
GROUP BY job_name, CAST(load_time AS DATE)
"""

LAST_SUCCESSFUL_RUN_SQL = f"""
SELECT job_name, slice_key, run_id, load_time, mark_value, rows_loaded
FROM (
  SELECT *, row_number() OVER (PARTITION BY job_name, slice_key ORDER BY load_time DESC, run_id DESC) AS rn
  FROM load_runs WHERE {COMPLETED_PROD_RUNS_SQL}
) WHERE rn = 1
"""

UNRECOVERED_FAILURES_SQL = """
SELECT f.run_id, f.job_name, f.slice_key, f.load_time
FROM load_runs f
WHERE lower(trim(f.source_env, ' \t\r\n')) = 'prod' AND lower(trim(f.status, ' \t\r\n')) = 'error'
  AND NOT EXISTS (
    SELECT 1 FROM load_runs d
    WHERE lower(trim(d.source_env, ' \t\r\n')) = 'prod' AND lower(trim(d.status, ' \t\r\n')) = 'done'
      AND d.job_name = f.job_name AND d.slice_key IS NOT DISTINCT FROM f.slice_key
      AND d.load_time > f.load_time)
"""

MARK_LAG_BY_SLICE_SQL = f"""
SELECT job_name, slice_key, max(load_time) AS last_load_time, max(mark_value) AS last_mark,
       CAST(epoch_us(max(load_time)) - epoch_us(max(mark_value)) AS DOUBLE) / 1000000.0 AS lag_seconds
FROM load_runs
WHERE {COMPLETED_PROD_RUNS_SQL} AND mark_value IS NOT NULL
GROUP BY job_name, slice_key
"""

REPEATED_MARK_RUNS_SQL = f"""
SELECT job_name, slice_key, mark_value, count(*) AS runs, list(run_id ORDER BY run_id) AS run_ids
FROM load_runs
WHERE {COMPLETED_PROD_RUNS_SQL} AND mark_value IS NOT NULL
GROUP BY job_name, slice_key, mark_value
HAVING count(*) >= 2
"""


def load_volume_drift(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    """Completed production runs whose rows loaded fell or rose by more than
    ``threshold`` (as a fraction) against the previous completed run of the
    same job and slice: a sign of a broken extract or a changed source."""
    runs = _marks.completed_runs(load_runs(spark, source_dir)).where(F.col("rows_loaded").isNotNull())
    w = Window.partitionBy("job_name", "slice_key").orderBy("load_time", "run_id")
    prev = runs.select(
        "job_name", "slice_key", "run_id", "load_time", "rows_loaded",
        F.lag("rows_loaded").over(w).alias("previous_rows"),
    )
    change = (F.col("rows_loaded") - F.col("previous_rows")).cast("double") / F.col("previous_rows").cast("double")
    return prev.where((F.col("previous_rows") > 0) & (F.abs(change) > F.lit(threshold))).withColumn("change", change)


LOAD_VOLUME_DRIFT_SQL = f"""
SELECT job_name, slice_key, run_id, load_time, rows_loaded, previous_rows,
       CAST(rows_loaded - previous_rows AS DOUBLE) / CAST(previous_rows AS DOUBLE) AS change
FROM (
  SELECT job_name, slice_key, run_id, load_time, rows_loaded,
         lag(rows_loaded) OVER (PARTITION BY job_name, slice_key ORDER BY load_time, run_id) AS previous_rows
  FROM load_runs WHERE {COMPLETED_PROD_RUNS_SQL} AND rows_loaded IS NOT NULL
) t
WHERE previous_rows > 0
  AND abs(CAST(rows_loaded - previous_rows AS DOUBLE) / CAST(previous_rows AS DOUBLE)) > 0.5
"""


def runs_with_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed production runs with totals of their staged files: end_time,
    files, rows and size_bytes. Files are summed per run before the join."""
    per_run = (
        read_table(spark, source_dir, "load_files")
        .groupBy("run_id")
        .agg(
            F.max("stopped_at").alias("end_time"),
            F.count(F.lit(1)).alias("files"),
            F.sum("rows").alias("rows"),
            F.sum("size_bytes").alias("size_bytes"),
        )
    )
    return _marks.completed_runs(load_runs(spark, source_dir)).join(per_run, "run_id", "left")


def load_run_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each completed production run took and what it staged.

    A run ends when its last file is complete. ``complete`` tells whether the
    files hold the rows the run logged, null where either count is missing."""
    return runs_with_files(spark, source_dir).select(
        "run_id",
        "job_name",
        "slice_key",
        "load_time",
        "end_time",
        seconds_between("load_time", "end_time").alias("duration_seconds"),
        F.coalesce("files", F.lit(0)).alias("files"),
        "rows",
        "size_bytes",
        (F.col("rows") == F.col("rows_loaded")).alias("complete"),
    )


def overlapping_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of completed production runs of one job that ran at the same time
    over the same slice, or of which one loaded the whole source.

    A run is looked up by the day it started, among the days each earlier run
    lasted, and by a key two runs share exactly once when their data overlap,
    so runs are never paired with all others of their job."""
    runs = runs_with_files(spark, source_dir).where(F.col("end_time").isNotNull())
    whole = F.col("slice_key").isNull()
    own = F.concat(F.lit("slice "), F.col("slice_key"))

    def side(name: str, keys: Column, days: Column) -> DataFrame:
        return runs.select(
            F.col("run_id").alias(f"{name}_run_id"),
            "job_name",
            F.col("slice_key").alias(f"{name}_slice"),
            F.col("load_time").alias(f"{name}_start"),
            F.col("end_time").alias(f"{name}_end"),
            F.explode(keys).alias("data"),
            days.alias("day"),
        )

    lasted = F.sequence(F.to_date("load_time"), F.greatest(F.to_date("load_time"), F.to_date("end_time")))
    first = side("first", F.when(whole, F.array(F.lit("whole"))).otherwise(F.array(own, F.lit("part"))), lasted)
    first = first.withColumn("day", F.explode("day"))
    second = side(
        "second",
        F.when(whole, F.array(F.lit("whole"), F.lit("part"))).otherwise(F.array(own, F.lit("whole"))),
        F.to_date("load_time"),
    )
    earlier = F.struct("first_start", "first_run_id") < F.struct(
        F.col("second_start").alias("first_start"), F.col("second_run_id").alias("first_run_id")
    )
    return (
        first.join(second, ["job_name", "data", "day"])
        .where(earlier & (F.col("second_start") < F.col("first_end")))
        .select(
            "first_run_id",
            "second_run_id",
            "job_name",
            "first_slice",
            "second_slice",
            F.col("second_start").alias("overlap_start"),
            F.least("first_end", "second_end").alias("overlap_end"),
        )
    )


RUNS_WITH_FILES_SQL = f"""
SELECT r.*, f.end_time, f.files, f.rows, f.size_bytes
FROM (SELECT * FROM load_runs WHERE {COMPLETED_PROD_RUNS_SQL}) r
LEFT JOIN (
  SELECT run_id, max(stopped_at) AS end_time, count(*) AS files, CAST(sum(rows) AS BIGINT) AS rows,
         CAST(sum(size_bytes) AS BIGINT) AS size_bytes
  FROM load_files GROUP BY run_id) f ON f.run_id = r.run_id
"""

LOAD_RUN_DURATIONS_SQL = f"""
SELECT run_id, job_name, slice_key, load_time, end_time,
       CAST(epoch_us(end_time) - epoch_us(load_time) AS DOUBLE) / 1000000.0 AS duration_seconds,
       coalesce(files, 0) AS files, rows, size_bytes, rows = rows_loaded AS complete
FROM ({RUNS_WITH_FILES_SQL})
"""

OVERLAPPING_RUNS_SQL = f"""
WITH runs AS (SELECT * FROM ({RUNS_WITH_FILES_SQL}) WHERE end_time IS NOT NULL)
SELECT a.run_id AS first_run_id, b.run_id AS second_run_id, a.job_name, a.slice_key AS first_slice,
       b.slice_key AS second_slice, b.load_time AS overlap_start, least(a.end_time, b.end_time) AS overlap_end
FROM runs a JOIN runs b ON a.job_name = b.job_name
  AND (a.slice_key = b.slice_key OR a.slice_key IS NULL OR b.slice_key IS NULL)
  AND (a.load_time < b.load_time OR (a.load_time = b.load_time AND a.run_id < b.run_id))
  AND b.load_time < a.end_time
"""
