"""CSV files that arrive as ordered byte chunks (planning-model exports).

Input: ``(export_id, seq, content binary)``; joining an export's chunks in
``seq`` order gives one UTF-8 CSV file whose first record is the header.
Chunks are cut at arbitrary bytes: inside records, quoted fields and
multi-byte characters. Concatenating each export into one value would put a
whole file in one task, so instead:

1. Each chunk is read as ISO-8859-1 (one character per byte, so any cut is
   harmless) and summarised on its own executor: for every state in which it may
   start (see :mod:`sluice.functions.csvtext`), the state in which it ends and the records that end in it.
   Quotes, commas and line ends never occur inside a UTF-8
   multi-byte character, so this is exact.
2. The small summaries of a file are followed from chunk to chunk, which gives each
   chunk its starting state and the number of records ended before it.
3. Each chunk is split into pieces at line ends outside quotes. A piece
   that starts and ends on record boundaries is a whole record; only the
   first and last piece of a chunk can be part of a record that spans
   chunks, and only those are shuffled and joined in order.
4. Records are turned back into bytes, decoded as UTF-8 and split into
   fields.

Record numbers count from 0 (the header) in file order.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.csvtext import STATES, first_piece, passed_through, record_pieces, split_fields
from ..operators.joins import broadcast_if_small
from .tables import materialize


def _latin1(content):
    return F.decode(content, "ISO-8859-1")


SUMMARIES = "export_id string, seq int, bytes long, start string, records_before long, ends long, at_boundary boolean, ends_on_boundary boolean"


def _followed(table: pa.Table) -> pa.Table:
    """The summaries of one file, each with the state that the chunks before lead to."""
    start, records, boundary, out = "", 0, True, []
    for r in table.sort_by("seq").to_pylist():
        passed = r["passed"][STATES.index(start)]
        ended = bool(r["bytes"]) and passed["ended"]
        out.append((r["export_id"], r["seq"], r["bytes"], start, records, passed["ends"] if r["bytes"] else 0, boundary, ended))
        if r["bytes"]:
            start, records, boundary = passed["state"], records + passed["ends"], ended
    kinds = [table.schema.field("export_id").type, table.schema.field("seq").type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]
    names = ["export_id", "seq", "bytes", "start", "records_before", "ends", "at_boundary", "ends_on_boundary"]
    return pa.table({n: pa.array(c, k) for n, k, c in zip(names, kinds, zip(*out))})


def chunk_summaries(chunks: DataFrame) -> DataFrame:
    """Per chunk: its place in the file's record structure.

    Columns: export_id, seq, bytes, start (the state in which the chunk
    starts), records_before (record ends before the chunk), ends
    (record ends inside the chunk), at_boundary (a record starts exactly
    where the chunk starts), ends_on_boundary (the chunk's last byte ends a
    record)."""
    text = _latin1(F.col("content"))
    local = chunks.select("export_id", "seq", F.length("content").cast("long").alias("bytes"), F.array(*[passed_through(text, F.lit(s)) for s in STATES]).alias("passed"))
    return local.groupBy("export_id").applyInArrow(_followed, SUMMARIES)


def file_totals(summaries: DataFrame) -> DataFrame:
    """Per export: bytes and records (header included), from summaries only.
    A file's last record counts even without a final line end."""
    last_nonempty = F.max_by(F.col("ends_on_boundary"), F.when(F.col("bytes") > 0, F.col("seq")))
    return summaries.groupBy("export_id").agg(
        F.sum("bytes").cast("bigint").alias("bytes"),
        (F.sum("ends") + F.when((F.sum("bytes") > 0) & ~F.coalesce(last_nonempty, F.lit(True)), 1).otherwise(0))
        .cast("bigint")
        .alias("records"),
    )


def records(chunks: DataFrame, headers_only: bool = False) -> DataFrame:
    """Every record of every export: export_id, record_no (0 = header) and
    fields (array of strings).

    The summaries are computed once and written (they are small). Whole
    records come from splitting each chunk where it lies; the pieces that
    continue across a chunk boundary (at most the first and the last of a
    chunk) are shuffled by record and joined in chunk order.

    With ``headers_only`` just record 0 of each export is returned, and only the
    chunks that hold a part of it are split."""
    summaries = materialize(chunk_summaries(chunks), "chunk_summaries")
    if headers_only:
        summaries = summaries.where("records_before = 0")
    s = broadcast_if_small(
        summaries.select("export_id", "seq", "start", "records_before", "ends", "at_boundary", "ends_on_boundary")
    )
    c = chunks.join(s, ["export_id", "seq"])
    text = _latin1(F.col("content"))

    whole = (
        c.select(
            "export_id",
            "records_before",
            "at_boundary",
            "ends",
            F.posexplode_outer(record_pieces(text, F.col("start"))).alias("i", "piece"),
        )
        .where(
            F.col("piece").isNotNull()
            & (F.col("i") < F.col("ends"))
            & ((F.col("i") > 0) | F.col("at_boundary"))
        )
        .select("export_id", (F.col("records_before") + F.col("i")).alias("record_no"), F.col("piece").alias("text"))
    )

    head = F.when(F.col("ends") == 0, text).otherwise(first_piece(text, F.col("start")))
    fragments = F.array(
        F.when(
            (F.length("content") > 0) & (~F.col("at_boundary") | (F.col("ends") == 0)),
            F.struct(F.col("records_before").alias("record_no"), F.lit(0).alias("part"), head.alias("piece")),
        ),
        F.when(
            (F.col("ends") > 0) & ~F.col("ends_on_boundary"),
            F.struct(
                (F.col("records_before") + F.col("ends")).alias("record_no"),
                F.lit(1).alias("part"),
                F.element_at(record_pieces(text, F.col("start")), -1).alias("piece"),
            ),
        ),
    )
    partial = (
        c.select("export_id", "seq", F.explode(F.filter(fragments, lambda f: f.isNotNull())).alias("f"))
        .groupBy("export_id", F.col("f.record_no").alias("record_no"))
        .agg(F.array_sort(F.collect_list(F.struct("seq", F.col("f.part").alias("part"), F.col("f.piece").alias("piece")))).alias("parts"))
        .select("export_id", "record_no", F.array_join(F.col("parts.piece"), "").alias("text"))
    )
    utf8 = F.decode(F.encode(F.col("text"), "ISO-8859-1"), "UTF-8")
    found = whole.unionByName(partial)
    return (found.where("record_no = 0") if headers_only else found).select(
        "export_id", F.col("record_no").cast("bigint").alias("record_no"), split_fields(utf8).alias("fields")
    )


def chunks_from_files(spark, path: str, glob: str = "*") -> DataFrame:
    """Chunk files laid out as ``<path>/<export_id>/<seq>[.<ext>]`` as
    (export_id, seq, content): one row per file, read by executors."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(path)
    )
    parts = F.regexp_extract(F.col("path"), r"([^/]+)/(\d+)(?:\.[^/]*)?$", 0)
    return files.select(
        F.regexp_extract(F.col("path"), r"([^/]+)/\d+(?:\.[^/]*)?$", 1).alias("export_id"),
        F.regexp_extract(F.col("path"), r"/(\d+)(?:\.[^/]*)?$", 1).cast("int").alias("seq"),
        "content",
    ).where(parts != "")


def scan_chunked_csv(chunks: DataFrame) -> DataFrame:
    """Data records of every export (the header record dropped), numbered
    from 1."""
    return records(chunks).where(F.col("record_no") > 0)
