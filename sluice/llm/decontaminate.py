"""Benchmark decontamination: find and remove passages of test items.

A suffix automaton of the test items goes to every task. Documents stream
through it word by word; runs of words that no item holds are skipped."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .suffix_automaton import SuffixAutomaton

WINDOW_WORDS = 10
# A document that consists of test items by more than this share goes; from
# others only the passages are cut out.
MAX_COVERAGE = 0.5
# Test items are matched in blocks of at most so many words (or one item), each a pass in the same
# stage, so that no task ever holds the automaton of a larger set.
BLOCK_WORDS = 1_000_000
TEXTS_AT_ONCE = 500
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: bytes | None) -> list[bytes]:
    """Words without ASCII punctuation and white space, A-Z lower-cased."""
    return WORD.findall(text.lower()) if text else []


def _automata(items: DataFrame, window: int, block_words: int) -> Iterator[Broadcast]:
    context = items.sparkSession.sparkContext
    block, held = [], 0
    for row in items.toLocalIterator():
        words = words_of(row["text"])
        if block and held + len(words) > block_words:
            yield context.broadcast(SuffixAutomaton(block, window))
            block, held = [], 0
        if words:
            block.append((row["item"], words))
            held += len(words)
    if block:
        yield context.broadcast(SuffixAutomaton(block, window))


def _texts(batch: pa.RecordBatch, place: int) -> list[bytes | None]:
    return batch["row"].field(place).cast(pa.binary()).to_pylist()


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and out[-1][1] >= start:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _matched(automaton: Broadcast, item_type: pa.DataType, place: int):
    """Adds the matches of one automaton; texts are field ``place`` of ``row``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a: SuffixAutomaton = automaton.value
        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
            words = [words_of(t) for t in _texts(batch, place)]
            counts = np.fromiter(map(len, words), np.int64, len(words))
            starts = np.concatenate([[0], np.cumsum(counts)])
            get = a.vocabulary.get
            codes = np.fromiter((get(w, -1) for w in chain.from_iterable(words)), np.int64, starts[-1])
            # runs of known words, ended by unknown words and ends of texts
            stop = np.union1d(np.flatnonzero(codes < 0), starts)
            begins = np.where(np.isin(stop, starts) & (codes[np.minimum(stop, len(codes) - 1)] >= 0), stop, stop + 1)[:-1] if len(codes) else stop[:0]
            long = np.flatnonzero(stop[1:] - begins >= a.shortest)
            spans, found = [_merged([list(s.values()) for s in old]) for old in batch["spans"].to_pylist()], [set(x) for x in batch["items"].to_pylist()]
            for begin, end in zip(begins[long], stop[1:][long]):
                doc = int(np.searchsorted(starts, begin, "right")) - 1
                new: list[list[int]] = []
                a.matches(codes[begin:end].tolist(), int(begin - starts[doc]), new, found[doc])
                spans[doc] += new
            span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"], pa.array(counts),
                    pa.array([[{"start": s, "end": e} for s, e in _merged(x)] for x in spans], span_type),
                    pa.array([sorted(x - {None}) for x in found], pa.list_(item_type)),
                ],
                ["row", "n_words", "spans", "items"],
            )

    return run


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    block_words: int = BLOCK_WORDS,
    finish: tuple[Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], str] | None = None,
) -> DataFrame:
    """``row`` (the columns of ``docs``), ``n_words``, ``spans`` (ranges of words that
    lie in an occurrence of a test item's window) and ``items`` (the ids found).

    ``docs`` needs ``text``; ``items`` needs ``item_id`` and ``text``. A window is ``window``
    consecutive words of an item, or a shorter item whole. Null and empty texts
    have no words and match nothing; an item without id marks passages but is
    not listed. Without items nothing is found. ``finish`` is a function over the resulting
    batches and its schema; it runs in the same Python process as the last search."""
    held = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    no_spans = F.array().cast("array<struct<start:int,end:int>>")
    tests = items.select(F.col("item_id").alias("item"), F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    item_type = tests.schema["item"].dataType.simpleString()
    arrow_type = tests.select("item").limit(0).toArrow().schema.field("item").type
    place = docs.columns.index("text")
    rows = docs.select(
        held.alias("row"), F.lit(0).cast("long").alias("n_words"), no_spans.alias("spans"),
        F.array().cast(f"array<{item_type}>").alias("items"),
    )
    schema = f"row {held_type(docs)}, n_words long, spans array<struct<start:int,end:int>>, items array<{item_type}>"
    passes = list(_automata(tests, window, block_words)) or [docs.sparkSession.sparkContext.broadcast(SuffixAutomaton([], window))]
    *searches, last = [_matched(automaton, arrow_type, place) for automaton in passes]
    for search in searches:
        rows = rows.mapInArrow(search, schema)
    if finish is None:
        return rows.mapInArrow(last, schema)
    then, schema = finish
    return rows.mapInArrow(lambda batches: then(last(batches)), schema)


def held_type(docs: DataFrame) -> str:
    """The columns of ``docs`` as one struct type."""
    return docs.schema.simpleString()


def _cut(place: int, max_coverage: float):
    """Rows that passages cover by at most ``max_coverage``, with ``text``: what is left
    without the matched words, null where nothing was cut. What stands around a cut meets there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, out = [], []
            for text, n_words, spans in zip(_texts(batch, place), batch["n_words"].to_pylist(), batch["spans"].to_pylist()):
                kept.append(sum(s["end"] - s["start"] for s in spans) <= n_words * max_coverage)
                if not spans or not kept[-1]:
                    out.append(None)
                    continue
                places = [m.span() for m in WORD.finditer(text.lower())]
                parts, at = [], 0
                for s in spans:
                    parts.append(text[at : places[s["start"]][0]])
                    at = places[s["end"] - 1][1]
                out.append(b"".join([*parts, text[at:]]))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(out, pa.binary())], ["row", "text"]).filter(pa.array(kept, pa.bool_()))

    return run


def without_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` without test passages: documents that test items cover by more
    than ``max_coverage`` go, other passages are cut out of their texts. Documents without a
    passage stay as they are. A column ``n_chars`` follows the cut text."""
    finish = _cut(docs.columns.index("text"), max_coverage), f"row {held_type(docs)}, text binary"
    cut = find_passages(docs, items, window, finish=finish)
    text = F.col("text").cast("string")
    changed = {"text": F.coalesce(text, "row.text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(text.isNull(), F.col("row.n_chars")).otherwise(F.char_length(text))
    return cut.select(*[changed.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document lies in benchmark items, and in which ones."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, source_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
