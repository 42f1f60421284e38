"""Staging, history and snapshot tables.

A run writes its rows once, to a staging table. History (append-only, every
run's rows, see :mod:`sluice.sinks.history`) and the snapshot (the latest run's rows only) both read
that written table, never the source again, so both have exactly
the same rows even when the source changes or marks would move.

The snapshot is a view over one staged version. Publishing repoints the
view in one statement, so readers see the old load or the new one, never a
mix, and the previous version stays for readers still running. A run that
fails before publishing leaves the view untouched.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..workspace import qualified, quote_ident

SNAPSHOT_POSTFIX = "__snapshot"


@dataclass(frozen=True)
class Staged:
    """A run's rows, written once."""

    table: str  # qualified name
    rows: int

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.table)


def _version_prefix(snapshot: str) -> str:
    return f"{snapshot}__v_"


def stage(df: DataFrame, database: str, target: str, run_id: str) -> Staged:
    """Write ``df`` once as a new version of ``target``'s snapshot, counting
    its rows while writing."""
    token = re.sub(r"[^a-z0-9_]", "_", run_id.lower())
    name = f"{_version_prefix(target + SNAPSHOT_POSTFIX)}{token}_{uuid.uuid4().hex[:8]}"
    obs = Observation(f"stage_{uuid.uuid4().hex[:8]}")
    full = qualified(database, name)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("parquet").saveAsTable(full)
    return Staged(full, int(obs.get["rows"]))


def match_columns(source_cols: list[str], target_cols: list[str]) -> list[str]:
    """For each target column, the source column of the same name, ignoring case."""
    by_lower: dict[str, str] = {}
    for c in source_cols:
        if c.lower() in by_lower:
            raise ValueError(f"columns {by_lower[c.lower()]!r} and {c!r} differ only in case")
        by_lower[c.lower()] = c
    missing = [c for c in target_cols if c.lower() not in by_lower]
    extra = set(by_lower) - {c.lower() for c in target_cols}
    if missing or extra:
        raise ValueError(f"columns do not match the table: missing {missing}, unexpected {sorted(extra)}")
    return [by_lower[c.lower()] for c in target_cols]


def column_list(schema: T.StructType) -> str:
    """Columns as ``CREATE TABLE`` takes them."""
    return ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def append_rows(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table`` by column name; create the table if absent, before any data is written.

    Columns are matched by name without regard to case or order, so a source
    that reorders its columns still lands each value in its own column. Rows
    are never deduplicated: loading the same rows twice keeps both copies.
    """
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({column_list(df.schema)}) USING parquet")
    target = spark.table(table)
    src = match_columns(df.columns, target.columns)
    aligned = df.select(*[F.col(quote_ident(s)).cast(f.dataType).alias(f.name) for s, f in zip(src, target.schema.fields)])
    aligned.write.mode("append").format("parquet").saveAsTable(table)


def replace_snapshot(spark: SparkSession, staged: Staged, database: str, target: str, postfix: str = SNAPSHOT_POSTFIX) -> str:
    """Make ``staged`` the snapshot of ``target`` and return the view name,
    which is the target's with ``postfix`` (it may be empty).

    The view switch is the only change readers see; the version it replaces
    stays readable for queries still running on it. Versions are removed
    only on request, with :func:`prune_versions`.
    """
    view = qualified(database, target + postfix)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {staged.table}")
    return view


def snapshot_version(spark: SparkSession, database: str, target: str) -> str | None:
    """The staged table the snapshot view of ``target`` reads, if any."""
    return staged_version(spark, qualified(database, target + SNAPSHOT_POSTFIX))


def staged_version(spark: SparkSession, view: str) -> str | None:
    """The staged table a view over one reads."""
    if not spark.catalog.tableExists(view):
        return None
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {view}").collect():
        if r[0] == "View Text":
            m = re.search(r"FROM\s+(`[^`]+`\.`[^`]+`)", r[1])
            return m.group(1) if m else None
    return None


def prune_versions(spark: SparkSession, database: str, target: str, keep: set[str]) -> list[str]:
    """Drop staged versions of ``target`` that nothing reads: no view of the database, whatever its
    postfix, not the history, and not ``keep``; returns what was dropped. Jobs never call this on their own:
    retention is the table owner's decision."""
    from .history import committed_loads

    prefix = _version_prefix(target + SNAPSHOT_POSTFIX).lower()
    tables = spark.catalog.listTables(database)
    used = {staged_version(spark, qualified(database, t.name)) for t in tables if t.tableType == "VIEW" and not t.isTemporary} | keep
    used |= {qualified(database, load) for load in committed_loads(spark, qualified(database, target))}
    dropped = []
    for t in tables:
        name = qualified(database, t.name)
        if t.name.lower().startswith(prefix) and name not in used:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            dropped.append(name)
    return dropped


def file_manifest(listing: DataFrame, data: DataFrame) -> DataFrame:
    """One row per listed file: number (from 0, in path order), path, rows
    and bytes on disk. ``listing`` holds (path, size_bytes) of every file,
    ``data`` the rows read from them; files without rows still get an entry.
    Only per-file totals reach the numbering window."""
    named = listing.withColumn("name", F.element_at(F.split("path", "/"), -1))
    counts = data.select(F.col("_metadata.file_name").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
    per_file = named.join(counts, "name", "left").select("path", "size_bytes", F.coalesce("rows", F.lit(0)).alias("rows"))
    return number_files(per_file)


def list_files(spark: SparkSession, paths: list[str] | str, glob: str | None = None) -> DataFrame:
    """(path, size_bytes) of files; file contents are not read."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    return reader.load(paths).select("path", F.col("length").alias("size_bytes"))


def staged_files(spark: SparkSession, table: str) -> DataFrame:
    """The file manifest of a written table. Executors report the files they
    read; only a table without rows, which has one file at most, is listed."""
    df = spark.table(table)
    if df.isEmpty():
        files = df.inputFiles()
        if not files:
            return number_files(spark.createDataFrame([], "path string, size_bytes bigint, rows bigint"))
        return file_manifest(list_files(spark, files), df)
    file = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size_bytes")]
    return number_files(df.select(*file).groupBy("path", "size_bytes").agg(F.count(F.lit(1)).alias("rows")))


def number_files(per_file: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    w = Window.orderBy("path")
    return per_file.select(
        (F.row_number().over(w) - 1).cast("int").alias("number"),
        "path",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("size_bytes").cast("bigint").alias("size_bytes"),
    )
