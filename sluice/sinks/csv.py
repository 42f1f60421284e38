"""CSV hand-offs: headed UTF-8 files that read back to the same values.

Dialect: comma, double-quote quoting with inner quotes doubled, LF between
records, white space kept, a header line in every file. Values are written
as their SQL text form (``CAST(x AS STRING)``), so decimals keep their scale
and timestamps read back exactly. A null is an empty unquoted field and an
empty string is ``""``; the reader keeps them apart by giving Spark a null
marker drawn anew for each read, so unquoted empty fields come
back as null and quoted ones as ``''``.

Limit: in a one-column file a null is a blank line, which CSV readers skip;
hand off one-column tables in another format.

:func:`write_excel_csv` writes the other common form, that of Python's
``csv`` module by default: CRLF after every record, a field quoted only when
it holds a comma, a quote, CR or LF, and null written like ''.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import broadcast_if_small
from ..sources.tables import materialize
from .tables import file_manifest, list_files

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def as_text(df: DataFrame) -> DataFrame:
    """Every column as its SQL text form."""
    return df.select(*[F.col(f"`{c}`").cast(T.StringType()).alias(c) for c in df.columns])


def write_csv(df: DataFrame, path: str, compression: str | None = None, max_records_per_file: int | None = None) -> None:
    """Write ``df`` as headed CSV files into the new folder ``path``."""
    w = as_text(df).write.options(**WRITE_OPTIONS)
    if compression:
        w = w.option("compression", compression)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    w.csv(path)


# Characters that make Python's default CSV dialect quote a field.
EXCEL_QUOTE_TRIGGERS = '[,"\r\n]'
# monotonically_increasing_id() keeps a row's position in its partition in
# the low 33 bits.
_ROW_IN_PARTITION = 1 << 33


def excel_field(col: F.Column) -> F.Column:
    """A text value as Python's default CSV dialect writes it: quoted, inner
    quotes doubled, only when it holds a comma, a quote, CR or LF; null as ''."""
    quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(col.rlike(EXCEL_QUOTE_TRIGGERS), quoted).otherwise(F.coalesce(col, F.lit("")))


def excel_record(text: DataFrame) -> F.Column:
    """One record without its line end. A record of a single empty field is
    written ``""`` so that it is not a blank line."""
    fields = [excel_field(F.col(f"`{c}`")) for c in text.columns]
    if len(fields) == 1:
        return F.when(fields[0] == F.lit(""), F.lit('""')).otherwise(fields[0])
    return F.concat_ws(",", *fields)


def excel_header(columns: list[str]) -> str:
    import csv as pycsv
    import io

    buf = io.StringIO()
    pycsv.writer(buf).writerow(columns)
    return buf.getvalue()


def write_excel_csv(df: DataFrame, path: str, compression: str | None = None, max_records_per_file: int | None = None) -> None:
    """Write ``df`` as headed CSV in Python's default dialect, byte for byte
    what ``csv.writer`` makes of the same text values, into the new folder
    ``path``. Values take their SQL text form, as in :func:`write_csv`.

    Each write task puts the header in front of the record that opens a
    file: its first record and, when files roll every
    ``max_records_per_file`` records, every record at a multiple of that
    count. So every file starts with the header, and the rows are never
    shuffled or numbered across partitions. An empty input gives one
    header-only file."""
    _write_excel(as_text(df), path, compression, int(max_records_per_file or 0), df.isEmpty())


def _write_excel(text: DataFrame, path: str, compression: str | None, per_file: int, empty: bool) -> None:
    header = excel_header(text.columns)
    if empty:
        lines = text.sparkSession.createDataFrame([(header[:-2],)], "value string").coalesce(1)
    else:
        position = F.monotonically_increasing_id() % F.lit(_ROW_IN_PARTITION)
        opens_file = (position % F.lit(per_file)) == 0 if per_file > 0 else position == 0
        record = excel_record(text)
        lines = text.select(F.when(opens_file, F.concat(F.lit(header), record)).otherwise(record).alias("value"))
    w = lines.write.option("lineSep", "\r\n").option("maxRecordsPerFile", per_file)
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def read_csv_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read headed CSV files written by :func:`write_csv`; all columns text."""
    return spark.read.options(**READ_OPTIONS, nullValue=uuid.uuid4().hex, enforceSchema="false").csv(path)


def _field_bytes(col) -> F.Column:
    """Upper bound of a field's encoded size: text, doubled quotes, two
    enclosing quotes and a separator."""
    quotes = F.length(col) - F.length(F.replace(col, F.lit('"'), F.lit("")))
    return F.coalesce(F.octet_length(col) + quotes, F.lit(0)) + F.lit(3)


def record_width(text: DataFrame) -> F.Column:
    """Upper bound of a record's encoded size in bytes."""
    return sum((_field_bytes(F.col(f"`{c}`")) for c in text.columns), F.lit(0))


def _with_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the task and the bytes of its records up to and with each one."""
    task, held = TaskContext.get().partitionId(), 0
    for batch in batches:
        ends = held + np.cumsum(batch["width"].to_numpy())
        held = int(ends[-1]) if len(ends) else held
        tasks = pa.array(np.full(len(ends), task, np.int32))
        yield pa.RecordBatch.from_arrays([*batch.columns, tasks, pa.array(ends, pa.int64())], ["record", "width", "task", "end"])


def cut_by_bytes(text: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """``text`` (all columns text) with one partition per file, and the number of files.

    Records stand in one line, in their order, and a file takes all that start within its
    ``max_bytes`` of that line. So only a file's last record can pass the limit, and every
    file but the last is full, however the input was partitioned. Only a record wider than a
    whole file leaves those after it empty or short, as far as it reaches. The records are stored
    once with running sums, one total per task is added up, and records move once."""
    record = F.struct(*[F.col(f"`{c}`") for c in text.columns]).alias("record")
    sized = text.select(record, record_width(text).cast("long").alias("width"))
    stored = materialize(sized.mapInArrow(_with_ends, f"record {text.schema.simpleString()}, width long, task int, end long"), "csv_records")
    totals = stored.groupBy("task").agg(F.max("end").alias("bytes"))
    # one row per task that wrote records, so a single window holds them
    before = F.sum("bytes").over(Window.orderBy("task")) - F.col("bytes")
    offsets = materialize(totals.select("task", before.alias("before"), "bytes"), "csv_offsets")
    total = offsets.agg(F.sum(F.col("bytes"))).first()[0] or 0
    start = F.col("before") + F.col("end") - F.col("width")
    files = -(-total // max_bytes)
    placed = stored.join(broadcast_if_small(offsets.drop("bytes")), "task").select("record", start.alias("start"))
    cut = placed.repartitionById(max(files, 1), F.floor(F.col("start") / F.lit(max_bytes)).cast("int")).sortWithinPartitions("start")
    return cut.select("record.*"), files


def stage_files(df: DataFrame, path: str, max_bytes: int = 4 * 1024**3, dialect: str = "round_trip") -> None:
    """Write gzip-compressed CSV staging files of bounded uncompressed size.

    No file passes ``max_bytes`` except by its last record, and all files but the
    last are full, see :func:`cut_by_bytes`. Each file is written by one task.

    ``dialect`` is ``'round_trip'`` (:func:`write_csv`) or ``'excel'``
    (:func:`write_excel_csv`); every file is headed. An empty input gives one header-only file."""
    if dialect not in ("round_trip", "excel"):
        raise ValueError(f"unknown CSV dialect {dialect!r}")
    header = sum(len(c.encode("utf-8")) + 3 for c in df.columns)
    text, files = cut_by_bytes(as_text(df), max(1, max_bytes - header))
    if dialect == "excel":
        _write_excel(text, path, "gzip", 0, files == 0)
    else:
        write_csv(text, path, "gzip")


def csv_manifest(spark: SparkSession, path: str) -> DataFrame:
    """One entry per CSV file in ``path``: number, rows (header excluded),
    bytes on disk. An empty load has one header-only file, so one entry."""
    listing = list_files(spark, path, glob="part-*")
    return file_manifest(listing, read_csv_text(spark, path))


def csv_folder(path: str) -> Callable[[DataFrame], DataFrame]:
    """A sink for load jobs that writes headed CSV files into the new folder
    ``path`` and returns their manifest."""

    def write(rows: DataFrame) -> DataFrame:
        write_csv(rows, path)
        return csv_manifest(rows.sparkSession, path)

    return write


def files_by_header(spark: SparkSession, path: str | list[str]) -> list[list[str] | str]:
    """The files of ``path`` in groups with the same header line; ``path`` itself
    when all agree. Only header lines, and file names where they differ, reach the driver."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"))
    firsts = lines.where("at = 0").withColumn("n", F.monotonically_increasing_id()).groupBy("file").agg(F.min_by("value", "n").alias("header"))
    headers = materialize(firsts, "csv_headers")
    if headers.select("header").distinct().limit(2).count() < 2:
        return [path]
    return [[unquote(f) for f in r["files"]] for r in headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()]


def load_by_name(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read CSV files into ``schema`` by header name, ignoring case and order.
    Each file is read by its own header, which is one line.

    Columns a file lacks are null, columns the schema lacks are ignored,
    and values are cast from their text form."""
    out = None
    for files in files_by_header(spark, path):
        text = read_csv_text(spark, files)
        by_lower: dict[str, str] = {}
        for c in text.columns:
            by_lower.setdefault(c.lower(), c)
        cols = []
        for f in schema.fields:
            src = by_lower.get(f.name.lower())
            value = F.col(f"`{src}`") if src is not None else F.lit(None)
            cols.append(value.cast(f.dataType).alias(f.name))
        out = text.select(*cols) if out is None else out.union(text.select(*cols))
    return out
