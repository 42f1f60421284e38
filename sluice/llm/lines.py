"""Reversible removal of lines that many documents repeat.

A :class:`LineIndex` keeps three tables under the shared folder:

* references: which document holds which line, by the line's digest;
* counts: per line the number of documents and the largest id that holds it;
* filters: cuckoo filters, in shards by digest, of the lines that are repeated.

Adding or removing documents updates the counts and filters of their own lines
only. A line that too few documents still hold leaves the filter, and comes back
in later output. When documents are cleaned, the filters screen their lines, so
that only lines that may be repeated are looked up in the exact counts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize, read_table
from .cuckoo import CuckooFilter, as_numbers

MIN_CHARS = 20
MIN_DOCS = 3
LEAST_SHARDS = 64
LINES_PER_SHARD = 1_000_000  # repeated lines a filter shard is planned for, as one task builds it
# Filters are sent to the tasks in groups of so many bytes; each group screens the lines of its shards.
FILTER_BYTES = 64_000_000
SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _shard(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def line_references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id`` and ``key`` of each different line of a document: the MD5 digest of
    the line without outer ASCII white space, A-Z lower-cased. Lines of fewer than ``min_chars``
    characters are never counted."""
    lines = docs.where("text IS NOT NULL").select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    line = F.btrim(F.translate("line", UPPER, LOWER), F.lit(SPACE))
    lines = lines.select("doc_id", line.alias("line")).where(F.char_length("line") >= min_chars)
    return lines.select("doc_id", F.unhex(F.md5(F.col("line").cast("binary"))).alias("key")).distinct()


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))


def _updated_filter(old: pa.Table, changes: pa.Table) -> pa.Table:
    """The filter of one shard after its changes."""
    shard = (old if old.num_rows else changes)["shard"][0].as_py()
    held = CuckooFilter(old.sort_by("layer")["marks"].to_pylist())
    keys = changes["key"].to_pylist()
    put = changes["repeated"].to_pylist()
    held.discard(as_numbers([k for k, p in zip(keys, put) if not p]))
    if any(put):
        held.add(as_numbers([k for k, p in zip(keys, put) if p]))
    layers = held.dump()
    return pa.table({"shard": pa.array([shard] * len(layers), pa.int32()), "layer": pa.array(range(len(layers)), pa.int32()), "marks": pa.array(layers, pa.binary())})


@dataclass(frozen=True)
class LineIndex:
    """The lines of a set of documents. Updates return a new index and leave the
    old one readable. Rows with a null ``doc_id`` are not counted; rows that repeat
    an id count as one document."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_docs: int = MIN_DOCS
    min_chars: int = MIN_CHARS
    shards: int = LEAST_SHARDS

    @classmethod
    def of(cls, docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> LineIndex:
        references = materialize(line_references(docs.where("doc_id IS NOT NULL"), min_chars), "line_references")
        counts = materialize(_counted(references), "line_counts")
        no_filters = docs.sparkSession.createDataFrame([], "shard int, layer int, marks binary")
        repeated = counts.where(F.col("n_docs") >= min_docs).select("key", F.lit(True).alias("repeated"))
        shards = max(LEAST_SHARDS, -(-repeated.count() // LINES_PER_SHARD))
        return cls(references, counts, cls._refiltered(no_filters, repeated, shards), min_docs, min_chars, shards)

    @staticmethod
    def _refiltered(filters: DataFrame, changes: DataFrame, shards: int) -> DataFrame:
        changes = changes.withColumn("shard", _shard(shards))
        new = filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(_updated_filter, "shard int, layer int, marks binary")
        return materialize(new, "line_filters")

    def add(self, docs: DataFrame) -> LineIndex:
        """The index with more documents. One whose id is already in keeps its
        earlier lines beside the new ones."""
        new = line_references(docs.where("doc_id IS NOT NULL"), self.min_chars).join(self.references, ["doc_id", "key"], "left_anti")
        new = materialize(new, "new_line_references")
        return self._changed(self.references.union(new), new)

    def remove(self, ids: DataFrame) -> LineIndex:
        """The index without the documents whose ``doc_id`` is in ``ids``."""
        ids = ids.select("doc_id").distinct()
        gone = materialize(self.references.join(ids, "doc_id", "left_semi").select("doc_id", "key"), "gone_line_references")
        return self._changed(self.references.join(ids, "doc_id", "left_anti").select("doc_id", "key"), gone)

    def _changed(self, references: DataFrame, touched: DataFrame) -> LineIndex:
        references = materialize(references, "line_references")
        keys = touched.select("key").distinct()
        fresh = materialize(_counted(references.join(keys, "key", "left_semi")), "fresh_line_counts")
        counts = materialize(self.counts.join(keys, "key", "left_anti").union(fresh.select(self.counts.columns)), "line_counts")

        def is_repeated(table, name):
            return table.join(keys, "key", "left_semi").where(F.col("n_docs") >= self.min_docs).select("key", F.lit(True).alias(name))

        flipped = is_repeated(self.counts, "was").join(is_repeated(fresh, "is"), "key", "full").where("was IS NULL OR is IS NULL")
        flipped = flipped.select("key", F.col("is").isNotNull().alias("repeated"))
        return LineIndex(references, counts, self._refiltered(self.filters, flipped, self.shards), self.min_docs, self.min_chars, self.shards)

    def _screened(self, references: DataFrame) -> DataFrame:
        """The references whose line may be repeated, by the filters."""
        context, parts = references.sparkSession.sparkContext, []
        references = references.withColumn("shard", _shard(self.shards))

        def part(filters: dict[int, list[bytes]]) -> DataFrame:
            sent = context.broadcast(filters)

            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                held = {shard: CuckooFilter(layers) for shard, layers in sent.value.items()}
                for batch in batches:
                    table = pa.Table.from_batches([batch])
                    for shard in table["shard"].unique().to_pylist():
                        own = table.filter(pa.compute.equal(table["shard"], shard))
                        may = held[shard].holds(as_numbers(own["key"].to_pylist()))
                        yield from own.filter(pa.array(may)).combine_chunks().to_batches()

            return references.where(F.col("shard").isin(*filters)).mapInArrow(run, references.schema)

        group: dict[int, list[bytes]] = {}
        held = 0
        for row in self.filters.orderBy("shard", "layer").toLocalIterator():
            if held + len(row["marks"]) > FILTER_BYTES and group and row["shard"] not in group:
                parts.append(part(group))
                group, held = {}, 0
            group.setdefault(row["shard"], []).append(bytes(row["marks"]))
            held += len(row["marks"])
        parts.append(part(group) if group else references.limit(0))
        out = parts[0]
        for p in parts[1:]:
            out = out.union(p)
        return out

    def cleaned(self, docs: DataFrame, indexed: bool = False) -> DataFrame:
        """``row`` (the columns of ``docs``), ``n_lines``, ``n_dropped`` and ``kept_text``: a line that
        ``min_docs`` documents of the index hold stays only in the one with the largest id,
        as often as it stands there. A null text is one empty line.

        With ``indexed``, ``docs`` are documents of the index in their indexed texts; their lines
        are then taken from its references instead of being extracted again."""
        repeated = self.counts.where(F.col("n_docs") >= self.min_docs).select("key", "last_doc")
        found = self._screened(self.references if indexed else line_references(docs, self.min_chars))
        lost = found.join(repeated, "key").where("doc_id <> last_doc").groupBy("doc_id").agg(F.collect_list("key").alias("lost"))
        rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id").join(lost, "doc_id", "left")
        rows = rows.select("row", F.coalesce("row.text", F.lit("")).cast("binary").alias("text"), "lost")
        kind = docs.schema.simpleString()
        out = rows.mapInArrow(_without_lost, f"row {kind}, n_lines long, n_dropped long, kept_text binary")
        return out.withColumn("kept_text", F.col("kept_text").cast("string"))


def _without_lost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_lines, n_dropped, texts = [], [], []
        for text, lost in zip(batch["text"].to_pylist(), batch["lost"].to_pylist()):
            lines = n = text.count(b"\n") + 1
            if lost:
                gone, space = set(lost), SPACE.encode()
                kept = [x for x in text.split(b"\n") if hashlib.md5(x.strip(space).lower(), usedforsecurity=False).digest() not in gone]
                text, n = b"\n".join(kept), len(kept)
            n_lines.append(lines)
            n_dropped.append(lines - n)
            texts.append(text)
        columns = [batch["row"], pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(texts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["row", "n_lines", "n_dropped", "kept_text"])


def document_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that at least three documents share, removed from all but one."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    cleaned = LineIndex.of(docs).cleaned(docs, indexed=True)
    return cleaned.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
