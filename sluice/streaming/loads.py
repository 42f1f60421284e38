"""Streaming loads: each micro-batch is appended to a history table with
its own lineage (run id = micro-batch id, load time = when the batch
started), and progress is kept in a checkpoint.

Exactly-once appends: Structured Streaming replays a micro-batch after a
restart when its commit did not reach the checkpoint. Every batch has its own
partition, which a replay overwrites, so a stop at any point, half-way through a
write included, neither loses nor repeats rows. Readers see the history through a
view without the partition column.

``trigger(availableNow=True)`` consumes everything available and stops,
which suits scheduled catch-up runs; a long-running job uses a processing
time trigger with the same function.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame

from ..operators.lineage import DEFAULT_PREFIX, RunInfo, add_lineage
from ..sinks.tables import match_columns
from ..workspace import quote_ident

# partition column of a streamed history
BATCH = "__batch"

Transform = Callable[[DataFrame], DataFrame]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class StreamLoad:
    """Where a streaming load writes and how it stamps its rows."""

    history: str
    checkpoint: str
    job_name: str
    source_env: str = "prod"
    version: str = "0.1.0"
    quarantine: str | None = None
    prefix: str = DEFAULT_PREFIX

    def run_id(self, batch_id: int) -> str:
        return f"{self.job_name}-batch-{batch_id:09d}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Make ``df`` the rows of one batch in ``table``, a view over the partitioned
    table ``<table>__batches``. Both are created before any data is written."""
    spark = df.sparkSession
    stored = f"{table.removesuffix('`')}__batches`"
    columns = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {stored} ({columns}, {BATCH} BIGINT) USING parquet PARTITIONED BY ({BATCH})")
    names = [c for c in spark.table(stored).columns if c != BATCH]
    spark.sql(f"CREATE VIEW IF NOT EXISTS {table} AS SELECT {', '.join(map(quote_ident, names))} FROM {stored}")
    rows = df.select(*[quote_ident(c) for c in match_columns(df.columns, names)])
    spark.sql(f"INSERT OVERWRITE TABLE {stored} PARTITION ({BATCH} = {int(batch_id)}) SELECT * FROM {{rows}}", rows=rows)


def batch_writer(
    load: StreamLoad,
    transform: Transform | None = None,
    reject: Transform | None = None,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of a load.

    ``transform`` turns a batch into history rows (before lineage);
    ``reject`` selects rows for the quarantine table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        run = RunInfo(load.source_env, load.run_id(batch_id), load.job_name, load.version, _now())
        if reject is not None and load.quarantine is not None:
            write_batch(add_lineage(reject(batch), run, load.prefix), load.quarantine, batch_id)
        rows = transform(batch) if transform is not None else batch
        write_batch(add_lineage(rows, run, load.prefix), load.history, batch_id)

    return write


def run_stream_load(
    stream: DataFrame,
    load: StreamLoad,
    transform: Transform | None = None,
    reject: Transform | None = None,
    available_now: bool = True,
):
    """Start the load; with ``available_now`` wait until all available input
    is consumed. Returns the streaming query."""
    writer = stream.writeStream.foreachBatch(batch_writer(load, transform, reject)).option(
        "checkpointLocation", load.checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        # Batches write through the stream's own session; make this
        # session list the tables' new files.
        catalog = stream.sparkSession.catalog
        for table in (load.history, load.quarantine):
            if table is not None and catalog.tableExists(table):
                catalog.refreshTable(table)
    return query
