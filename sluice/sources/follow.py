"""A growing database table read as a stream.

The stream's progress is a mark: the greatest value of one column taken so far. Spark keeps it in the
checkpoint, so a restarted stream asks the database only for rows past it, and a batch that was
cut off is read again between the same two marks."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from .jdbc import FETCH_SIZE

# how a mark is read back from the text that the checkpoint holds
FROM_TEXT: dict[type[T.DataType], Callable[[str], Any]] = {
    T.TimestampNTZType: dt.datetime.fromisoformat,
    T.TimestampType: dt.datetime.fromisoformat,
    T.DateType: dt.date.fromisoformat,
    T.DecimalType: Decimal,
    T.LongType: int,
    T.IntegerType: int,
    T.StringType: str,
}


@dataclass(frozen=True)
class Followed:
    """A query to follow. ``connect`` opens a Python database connection (DB-API 2.0) and is sent to the tasks,
    ``schema`` lists the query's columns in order, ``mark`` is the column that only grows.

    Rows without a mark are never read, nor are rows that appear later at or below a mark already taken. Where
    transactions may commit late, let the query itself leave out the newest minutes. ``placeholder`` is how
    the driver writes its n-th parameter, such as ``%s`` or ``:{}``."""

    connect: Callable[[], Any]
    query: str
    mark: str
    schema: T.StructType
    placeholder: str = "?"
    rows_per_part: int = 500_000

    def select(self, what: str, above: Any, upto: Any) -> tuple[str, list[Any]]:
        """The statement for rows with a mark in (above, upto], and its parameters."""
        bounds = [(">", above)] * (above is not None) + [("<=", upto)]
        where = " AND ".join(f"{self.mark} {sign} {self.placeholder.format(i)}" for i, (sign, _) in enumerate(bounds, 1))
        return f"SELECT {what} FROM ({self.query}) q WHERE {where}", [value for _, value in bounds]

    def fetch(self, sql: str, values: list[Any] | None = None) -> Iterator[tuple]:
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(sql, values or [])
            while rows := cursor.fetchmany(FETCH_SIZE):
                yield from map(tuple, rows)

    def parts(self, above: Any, upto: Any) -> list[tuple[Any, Any]]:
        """Ranges of marks with about ``rows_per_part`` rows each; rows that share a mark stay together."""
        sql, values = self.select("COUNT(*)", above, upto)
        count = -(-next(self.fetch(sql, values))[0] // self.rows_per_part)
        if count < 2:
            return [(above, upto)]
        sql, values = self.select(f"{self.mark} AS mark, NTILE({count}) OVER (ORDER BY {self.mark}) AS part", above, upto)
        tops = sorted({top for (top,) in self.fetch(f"SELECT MAX(mark) FROM ({sql}) r GROUP BY part", values)})
        cuts = [above, *tops[:-1], upto]
        return list(zip(cuts, cuts[1:]))


class _Range(InputPartition):
    def __init__(self, above: Any, upto: Any) -> None:
        self.above, self.upto = above, upto


def follow_query(spark: SparkSession, source: Followed) -> DataFrame:
    """The rows of ``source`` as a stream, each batch read in parallel parts."""
    kind = type(source.schema[source.mark.strip('"')].dataType)
    if kind not in FROM_TEXT:
        raise ValueError(f"{source.mark} cannot be a mark: its type is {kind.__name__}")

    def value(offset: dict[str, str | None]) -> Any:
        return None if offset["mark"] is None else FROM_TEXT[kind](offset["mark"])

    class Reader(DataSourceStreamReader):
        def initialOffset(self) -> dict[str, str | None]:
            return {"mark": None}

        def latestOffset(self) -> dict[str, str | None]:
            (top,) = next(source.fetch(f"SELECT MAX({source.mark}) FROM ({source.query}) q"))
            return {"mark": None if top is None else str(top)}

        def partitions(self, start: dict, end: dict) -> list[InputPartition]:
            return [] if end["mark"] is None else [_Range(*part) for part in source.parts(value(start), value(end))]

        def read(self, partition: _Range) -> Iterator[tuple]:
            return source.fetch(*source.select("*", partition.above, partition.upto))

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> T.StructType:
            return source.schema

        def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
            return Reader()

    source_name = f"followed_{uuid.uuid4().hex[:8]}"
    spark.dataSource.register(Source)
    return spark.readStream.format(source_name).load()
