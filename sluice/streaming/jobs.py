"""Streaming loads of the source tables, each a function of (spark, source_dir).

Each call starts from a fresh history table and checkpoint, reads the
source table as a stream and returns history once all available rows are
consumed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.conform import cast, describe_sqlserver, sqlserver_plan
from ..operators.marks import typed_literal
from ..plans.property_api import quarantine, records
from ..sources.tables import table_path
from ..workspace import new_database, new_folder, qualified
from .loads import StreamLoad, Transform, run_stream_load

# Files each micro-batch takes from a source folder; bounds batch size.
FILES_PER_BATCH = 8


def read_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A source table as a stream of its files; the schema comes from the
    files once, up front. A table stored as a single file is streamed from
    its folder with a file-name filter (a stream source reads folders)."""
    path = table_path(source_dir, table)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1]):
        return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(source_dir)
    return reader.parquet(path)


def _load(spark: SparkSession, name: str, job_name: str, with_quarantine: bool = False) -> StreamLoad:
    db = new_database(spark, name)
    return StreamLoad(
        history=qualified(db, name),
        checkpoint=new_folder(spark, f"{name}_checkpoint"),
        job_name=job_name,
        quarantine=qualified(db, f"{name}__quarantine") if with_quarantine else None,
    )


def gl_postings_stream_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append postings, read as a stream, to history in checkpointed micro-batches."""
    load = _load(spark, "gl_postings", "gl_postings_stream")
    run_stream_load(read_stream(spark, source_dir, "postings"), load)
    return spark.table(load.history)


def conformed_orders(schema: T.StructType) -> Transform:
    """Gives batches of orders the types of the server-database rules and keeps their names."""
    plan = sqlserver_plan(describe_sqlserver(schema))
    return lambda batch: cast(batch, plan, renamed=False)


def work_orders_stream_load(spark: SparkSession, source_dir: str, start_mark: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Stream orders modified after ``start_mark`` into history, conformed by
    the server-database type rules."""
    stream = read_stream(spark, source_dir, "work_orders")
    conform = conformed_orders(stream.schema)
    bound = typed_literal(start_mark, T.TimestampNTZType())
    load = _load(spark, "work_orders", "work_orders_stream")
    run_stream_load(stream, load, lambda batch: conform(batch.where(F.col("modified_at") > bound)))
    return spark.table(load.history)


def property_api_stream_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split streamed API envelopes into raw records appended to history;
    failed responses go to a quarantine table."""
    load = _load(spark, "property_api", "property_api_stream", with_quarantine=True)
    run_stream_load(read_stream(spark, source_dir, "api_responses"), load, records, quarantine)
    return spark.table(load.history)
