"""History tables made of committed loads.

A load's rows are written once, to a folder that no reader looks into. One catalog
statement then adds that folder to the history as a partition: this is the commit.
A load that stops before it, half-written files included, leaves the history as it
was, one that stops after it has all its rows there, and committing again
changes nothing. Readers use a view without the partition column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import new_folder, quote_ident
from .tables import column_list, match_columns

LOAD = "__load"  # the partition column: which written load rows belong to


def loads_of(history: str) -> str:
    """The partitioned table behind the view ``history``."""
    return f"{history.removesuffix('`')}__loads`"


def _folder(spark: SparkSession, table: str) -> str:
    return next(r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect() if r["col_name"] == "Location")


def _aligned(rows: DataFrame, history: DataFrame) -> DataFrame | None:
    """``rows`` with the columns of the history, matched by name without regard to case;
    None if their files can be read as they are."""
    source = match_columns(rows.columns, history.columns)
    if all(rows.schema[s].dataType == f.dataType for s, f in zip(source, history.schema.fields)):
        return None
    return rows.select(*[F.col(quote_ident(s)).cast(f.dataType).alias(f.name) for s, f in zip(source, history.schema.fields)])


def commit_load(spark: SparkSession, written: str, history: str) -> None:
    """Add the rows of the table ``written`` to ``history``, which is created if it is absent.

    The files become part of the history where they lie, so the table must stay; only a load whose
    column types differ is written again first. Rows are never deduplicated: two loads of the same rows are both kept."""
    stored, rows, load = loads_of(history), spark.table(written), written.split("`")[-2]
    if spark.catalog.tableExists(history) and not spark.catalog.tableExists(stored):
        raise ValueError(f"{history} exists and is not made of committed loads")
    if not spark.catalog.tableExists(stored):
        folder = new_folder(spark, "history")
        spark.sql(f"CREATE TABLE {stored} ({column_list(rows.schema)}, {LOAD} STRING) USING parquet PARTITIONED BY ({LOAD}) LOCATION '{folder}'")
    names = [quote_ident(c) for c in spark.table(stored).columns if c != LOAD]
    spark.sql(f"CREATE VIEW IF NOT EXISTS {history} AS SELECT {', '.join(names)} FROM {stored}")
    if load in committed_loads(spark, history):
        return
    folder, aligned = _folder(spark, written), _aligned(rows, spark.table(history))
    if aligned is not None:
        folder = new_folder(spark, load)
        aligned.write.parquet(folder)
    spark.sql(f"ALTER TABLE {stored} ADD IF NOT EXISTS PARTITION ({LOAD} = '{load}') LOCATION '{folder}'")


def committed_loads(spark: SparkSession, history: str) -> set[str]:
    """Names of the written tables whose rows are in ``history``."""
    if not spark.catalog.tableExists(loads_of(history)):
        return set()
    return {r[0].removeprefix(f"{LOAD}=") for r in spark.sql(f"SHOW PARTITIONS {loads_of(history)}").collect()}


def take_back_run(spark: SparkSession, history: str, run_column: str, run_id: str) -> list[str]:
    """Take every load of one run out of ``history`` and return their names. Their files stay, other
    runs' rows are not touched, and readers see each load whole or not at all."""
    stored = loads_of(history)
    own = spark.table(stored).where(F.col(quote_ident(run_column)) == run_id).select(LOAD).distinct()
    loads = [r[0] for r in own.collect()]  # a name per load of the run
    for load in loads:
        spark.sql(f"ALTER TABLE {stored} DROP IF EXISTS PARTITION ({LOAD} = '{load}')")
    return loads
