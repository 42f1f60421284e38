"""High-water marks and the incremental extracts they drive.

A mark is the greatest cursor value a slice of the source has been loaded
up to. Marks come either from the log of completed runs or from the target
table itself, and must be pinned (written) before the run writes anything:
a lazily evaluated mark over the table being appended to would be computed
again after the append and select nothing.
"""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import canonical
from .joins import broadcast_if_small

def completed_runs(load_runs: DataFrame, job_name: str | None = None) -> DataFrame:
    """Runs with status 'done' in environment 'prod', compared after trimming
    and lower-casing; optionally of one job (compared exactly)."""
    cond = (canonical("status") == "done") & (canonical("source_env") == "prod")
    if job_name is not None:
        cond = cond & (F.col("job_name") == F.lit(job_name))
    return load_runs.where(cond)


def high_water_marks(load_runs: DataFrame) -> DataFrame:
    """One mark per (job_name, slice_key): the greatest non-null mark_value of
    completed production runs. A null slice_key (the whole source) is its own
    group; groups without any mark give no row."""
    return (
        completed_runs(load_runs)
        .where(F.col("mark_value").isNotNull())
        .groupBy("job_name", "slice_key")
        .agg(F.max("mark_value").alias("mark_value"))
    )


def slice_marks(load_runs: DataFrame, job_name: str) -> DataFrame:
    """Per-slice marks of one job: (slice_key, mark_value), slices only."""
    return (
        completed_runs(load_runs, job_name)
        .where(F.col("slice_key").isNotNull() & F.col("mark_value").isNotNull())
        .groupBy("slice_key")
        .agg(F.max("mark_value").alias("mark_value"))
    )


def marks_from_table(target: DataFrame, cursor: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Marks read from the table a load appends to.

    Grouped by ``keys``: one row per group with a non-null cursor, so an empty
    table gives no marks (nothing loads). Without keys: one row over the whole
    table, null when it is empty (a full load).
    """
    if keys:
        return (
            target.where(F.col(cursor).isNotNull())
            .groupBy(*keys)
            .agg(F.max(cursor).alias("mark_value"))
        )
    return target.agg(F.max(cursor).alias("mark_value"))


def query_mark(spark: SparkSession, table: str, query: str) -> Any:
    """The mark a user's query takes from the table a load appends to, where
    ``{target}`` stands for the table. It is null for an empty table and for one
    that does not exist yet, so a first run loads everything. The value is
    fetched at once: writes that follow cannot move it."""
    if not spark.catalog.tableExists(table):
        return None
    row = spark.sql(query.replace("{target}", table)).first()
    return None if row is None else row[0]


def typed_literal(value: Any, data_type: T.DataType) -> Column:
    """A literal of the column's own type, so comparisons fold to constants
    that reach the scan (a naive datetime must not pick up a time zone)."""
    if value is None:
        return F.lit(None).cast(data_type)
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast(data_type)
    return F.lit(value).cast(data_type)


def incremental_scan(df: DataFrame, cursor: str, mark: Any, inclusive: bool = False) -> DataFrame:
    """Rows whose cursor is above ``mark`` (strictly, unless ``inclusive``).

    A null mark means no lower bound: every row, null cursors included.
    """
    if mark is None:
        return df
    bound = typed_literal(mark, df.schema[cursor].dataType)
    c = F.col(cursor)
    return df.where(c >= bound if inclusive else c > bound)


def keyed_increment(
    df: DataFrame, marks: DataFrame, key: str, cursor: str, slice_col: str = "slice_key"
) -> DataFrame:
    """Rows of ``df`` above the mark of their own slice; slices without a mark
    load nothing. ``marks`` holds (slice_col, mark_value) with one row per
    slice; it is broadcast when counted small, else shuffled on the key."""
    m = broadcast_if_small(marks.select(F.col(slice_col).alias("__slice"), F.col("mark_value").alias("__mark")))
    joined = df.join(m, (df[key] == m["__slice"]) & (df[cursor] > m["__mark"]), "left_semi")
    return joined


def fanout_scan(
    df: DataFrame, marks: DataFrame, key: str, cursor: str, on_empty: str = "empty"
) -> DataFrame:
    """Extract once per matching mark, as a loop over marks would.

    ``marks`` holds (slice_key, mark_value). A row matches a mark when the
    mark's slice_key is null (the whole source) or equals the row's ``key``,
    and its cursor is strictly above mark_value. Each (row, mark) match gives a
    row with the mark's slice_key and mark_value appended; a row matching none
    is absent. ``on_empty='error'`` raises when there are no marks.
    """
    if on_empty == "error" and marks.limit(1).count() == 0:
        raise ValueError("no high-water marks: nothing defines what to extract")
    # a slice's marks are one list, so a row is looked up once and copied only for marks below its cursor
    listed = F.collect_list(F.struct("slice_key", "mark_value")).alias("__marks")
    own = broadcast_if_small(marks.where(F.col("slice_key").isNotNull()).groupBy(F.col("slice_key").cast("string").alias("__slice")).agg(listed))
    whole = marks.where(F.col("slice_key").isNull()).agg(listed).scalar()
    rows = df.join(own, df[key].cast("string") == own["__slice"], "left").withColumn("__marks", F.concat(F.coalesce("__marks", F.array()), whole))
    passed = F.filter("__marks", lambda m: m["mark_value"] < F.col(f"`{cursor}`"))
    return rows.select(*[df[f"`{c}`"] for c in df.columns], F.inline(passed))
