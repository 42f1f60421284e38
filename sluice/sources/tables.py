"""Source tables stored as Parquet under one folder, one table per file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def pin(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` to ``table`` and return the written rows.

    Used for values a run must fix before it writes anything (marks): the
    returned DataFrame reads the files, so later writes cannot change it,
    and its lineage is cut for executor loss."""
    df.write.format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and return the
    written rows: computed once, lineage cut, safe from executor loss."""
    from ..workspace import new_folder

    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
