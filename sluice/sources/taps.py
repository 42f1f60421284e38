"""Sources that only their user can read.

A :class:`Tap` says which columns a source has, into which parts it falls and how one part is
read. Spark reads each part in a task of its own, and the result is a DataFrame like that
of any other source, ready for :func:`sluice.plans.pipeline.run_ingest`."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..operators.marks import incremental_scan


class Tap:
    """Subclass this for a source of your own. It is sent to the tasks, so keep connections and
    open files out of its attributes."""

    def schema(self) -> T.StructType:
        """Names and types of the columns."""
        raise NotImplementedError

    def parts(self, mark: Any) -> Sequence[Any]:
        """What can be read apart, such as file names; parts without rows above ``mark`` may be left out."""
        return [None]

    def rows(self, part: Any, mark: Any) -> Iterator[tuple | pa.RecordBatch]:
        """The rows of one part whose cursor is above ``mark``, one by one or in Arrow batches; all rows if
        the mark is None. A task that is lost is repeated, so a part must read the same twice."""
        raise NotImplementedError


class _Part(InputPartition):
    def __init__(self, value: Any) -> None:
        self.value = value


def read_tap(spark: SparkSession, tap: Tap, cursor: str | None = None, mark: Any = None) -> DataFrame:
    """The rows of ``tap`` with ``cursor`` above ``mark``. The tap gets the mark and leaves older rows out where they lie;
    any that it still delivers go here."""

    class Reader(DataSourceReader):
        def partitions(self) -> list[InputPartition]:
            return [_Part(p) for p in tap.parts(mark)]

        def read(self, partition: _Part) -> Iterator[tuple | pa.RecordBatch]:
            return iter(tap.rows(partition.value, mark))

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> T.StructType:
            return tap.schema()

        def reader(self, schema: T.StructType) -> DataSourceReader:
            return Reader()

    source_name = f"tap_{type(tap).__name__.lower()}_{uuid.uuid4().hex[:8]}"
    if not tap.parts(mark):  # Spark would ask for one part at least
        return spark.createDataFrame([], tap.schema())
    spark.dataSource.register(Source)
    rows = spark.read.format(source_name).load()
    return rows if cursor is None else incremental_scan(rows, cursor, mark)
