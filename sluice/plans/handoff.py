"""CSV hand-offs of source tables: exports, size-bounded staging files,
their manifest, and loading them back into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..sinks import csv
from ..sources.tables import read_table
from ..workspace import new_database, new_folder, qualified

STAGE_LIMIT = 4 * 1024**2


def export_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Write a source table as headed CSV files and return them read back as text."""
    folder = new_folder(spark, f"{table}_csv")
    csv.write_csv(read_table(spark, source_dir, table), folder)
    return csv.read_csv_text(spark, folder)


def postings_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """All postings as headed UTF-8 CSV files, read back as text."""
    return export_table(spark, source_dir, "postings")


def write_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """All work orders as headed UTF-8 CSV files, read back as text."""
    return export_table(spark, source_dir, "work_orders")


def _stage_postings(spark: SparkSession, source_dir: str, limit: int) -> str:
    folder = new_folder(spark, "postings_stage")
    csv.stage_files(read_table(spark, source_dir, "postings"), folder, limit)
    return folder


def stage_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage postings as gzip CSV files of at most 4 MiB uncompressed (soft)
    and return the staged rows read back, with the number of their file."""
    folder = _stage_postings(spark, source_dir, STAGE_LIMIT)
    manifest = csv.csv_manifest(spark, folder).select(
        F.element_at(F.split("path", "/"), -1).alias("__name"), F.col("number").alias("file_no")
    )
    rows = csv.read_csv_text(spark, folder).withColumn("__name", F.col("_metadata.file_name"))
    return rows.join(broadcast_if_small(manifest), "__name").drop("__name")


def load_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest of the files staged from all postings: number, rows, bytes."""
    folder = _stage_postings(spark, source_dir, STAGE_LIMIT)
    return csv.csv_manifest(spark, folder).select("number", "rows", "size_bytes")


def staged_csv_handoff(spark: SparkSession, source_dir: str, limit: int = 8 * 1024**2) -> DataFrame:
    """Stage postings as size-bounded gzip CSV, then load the files by header
    name into a typed table with the postings schema; returns that table."""
    src = read_table(spark, source_dir, "postings")
    folder = new_folder(spark, "postings_handoff")
    obs = Observation("handoff_staged")
    csv.stage_files(src.observe(obs, F.count(F.lit(1)).alias("rows")), folder, limit)
    db = new_database(spark, "postings_handoff")
    manifest = csv.csv_manifest(spark, folder)
    manifest.write.format("parquet").saveAsTable(qualified(db, "postings__manifest"))
    table = qualified(db, "postings")
    obs_loaded = Observation("handoff_loaded")
    loaded = csv.load_by_name(spark, folder, src.schema).observe(obs_loaded, F.count(F.lit(1)).alias("rows"))
    loaded.write.format("parquet").saveAsTable(table)
    staged_rows = spark.table(qualified(db, "postings__manifest")).agg(F.sum("rows")).first()[0] or 0
    if not obs.get["rows"] == staged_rows == obs_loaded.get["rows"]:
        raise RuntimeError(
            f"hand-off lost rows: {obs.get['rows']} staged, {staged_rows} in files, {obs_loaded.get['rows']} loaded"
        )
    return spark.table(table)


# --- what the hand-offs return, stated as SQL over the same tables ------------

STAGED_CSV_HANDOFF_SQL = "SELECT * FROM postings"

POSTINGS_CSV_EXPORT_SQL = """
SELECT CAST(posting_id AS VARCHAR) AS posting_id, entity_code, account, cost_center,
       CAST(posting_date AS VARCHAR) AS posting_date, CAST(amount AS VARCHAR) AS amount, currency, voucher_text,
       CAST(created_at AS VARCHAR) AS created_at, CAST(updated_at AS VARCHAR) AS updated_at,
       CAST(inserted_at AS VARCHAR) AS inserted_at
FROM postings
"""

WRITE_CSV_SQL = """
SELECT CAST(order_id AS VARCHAR) AS order_id, site_code, title, notes, CAST(is_urgent AS VARCHAR) AS is_urgent,
       CAST(is_closed AS VARCHAR) AS is_closed, CAST(quantity AS VARCHAR) AS quantity, CAST(cost AS VARCHAR) AS cost,
       CAST(opened_at AS VARCHAR) AS opened_at, CAST(modified_at AS VARCHAR) AS modified_at
FROM work_orders
"""
