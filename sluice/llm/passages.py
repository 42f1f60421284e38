"""Removal of passages that also stand in an earlier document, to the byte.

Every window of 50 bytes has an anchor, the 16 bytes in it with the smallest hash, so equal
windows have equal anchors. A stretch of windows with one anchor is a piece. Pieces whose anchor stands
in one place only cannot repeat and go no further. The others are dealt out by anchor,
different ones once per block of documents, and each shard sorts the suffixes of its pieces: equal windows are neighbours
there, and the smallest document id among them says which copies go.

Documents are handled in blocks of a few megabytes. Only hashes and repeated pieces leave their block."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize, read_table
from .suffix_array import repeats_previous, suffix_array

LENGTH = 50
GRAM = 16  # bytes of an anchor, a power of two
BLOCK_BYTES = 4_000_000
SLICE = 1 << 17  # windows searched for anchors at once, so that their hashes stay in the processor's cache
ANCHOR_BYTES = 17  # of text per anchor, on average
MARKS_PER_BUCKET = 2_000_000
SHARD_BYTES = 2_000_000
# The windows of an anchor that stands in more places are dealt out by their own bytes, so that no shard gets too many.
COMMON = 10_000
NO_ID = 2**63 - 1  # null ids come after all others
MIX = np.uint64(0xD6E8FEB86659FD93)  # an odd number with evenly spread bits

# What tasks tell a block about its texts: anchors that stand in several places, then windows that go
NOTES = "block long, marks binary, common binary, piece binary, repeated binary"
NOTE_KINDS = {"block": pa.int64()} | dict.fromkeys(("marks", "common", "piece", "repeated"), pa.binary())
# A block's texts, one after another and compressed, and beside them rows with the anchors of each bucket of hashes
BLOCKS = "block long, doc_ids array<long>, sizes array<long>, texts binary, bucket int, marks binary, many binary, times binary"
BLOCK_KINDS = {"block": pa.int64(), "doc_ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()), "texts": pa.binary(), "bucket": pa.int32()}
BLOCK_KINDS |= dict.fromkeys(("marks", "many", "times"), pa.binary())
LEVEL = 6  # of compression


class Pieces(NamedTuple):
    """Stretches of windows with one anchor: the first one's place, their number, and the anchor's hash."""

    start: np.ndarray
    windows: np.ndarray
    mark: np.ndarray


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    hashes, width = text.astype(np.uint64) + np.uint64(1), 1
    while width < GRAM:
        mixed = hashes[:-width] * MIX
        mixed ^= mixed >> np.uint64(31)
        mixed += hashes[width:]
        hashes, width = mixed, 2 * width
    hashes *= MIX
    hashes ^= hashes >> np.uint64(32)
    return hashes * MIX


def anchored_pieces(text: np.ndarray, sizes: np.ndarray) -> Pieces:
    """The pieces of documents of ``sizes`` bytes that stand one after another in ``text``. Documents shorter than
    a window have none."""
    ends = np.cumsum(sizes)
    inside = np.ones(len(text), bool)
    for back in range(1, LENGTH):
        inside[ends[sizes >= back] - back] = False
    low = np.uint64((1 << (SLICE + LENGTH).bit_length()) - 1)
    parts = []
    for at in range(0, len(text) - LENGTH + 1, SLICE):
        hashes = _gram_hashes(text[at : at + SLICE + LENGTH - 1])
        least, width, wanted = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1, LENGTH - GRAM + 1
        while width < wanted:  # the smallest of ever more neighbours; of equals the first
            step = min(width, wanted - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        own = inside[at : at + len(least)]
        edge = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (own[1:] != own[:-1])))
        windows, held = np.diff(edge, append=len(least)), own[edge]
        first = edge[held]
        parts.append((first + at, windows[held], hashes[(least[first] & low).astype(np.int64)]))
    if not parts:
        return Pieces(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    return Pieces(*map(np.concatenate, zip(*parts)))


def _packed(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.Table:
    return pa.table({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), zip(*rows) if rows else [[]] * len(kinds))})


def _groups(values: np.ndarray) -> list[np.ndarray]:
    """The places of each different value."""
    order = np.argsort(values, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(values[order])) + 1) if len(values) else []


def _bucket(marks: np.ndarray, buckets: int) -> np.ndarray:
    return ((marks >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)


def _in_blocks(buckets: int):
    def rows_of(block: int, docs: list[tuple[int | None, bytes]]) -> pa.Table:
        docs.sort(key=lambda d: NO_ID if d[0] is None else d[0])
        texts, sizes = b"".join([d[1] for d in docs]), np.array([len(d[1]) for d in docs], np.int64)
        rows = [(block, [d[0] for d in docs], sizes, pa.Codec("zstd", LEVEL).compress(texts, asbytes=True), None, None, None, None)]
        # 32 bits of each different anchor, and how often those that repeat stand in the block
        marks, times = np.unique(anchored_pieces(np.frombuffer(texts, np.uint8), sizes).mark, return_counts=True)
        bucket = _bucket(marks, buckets)
        for own in _groups(bucket):
            short, n = marks[own].astype(np.uint32), times[own].astype(np.uint32)
            rows.append((block, None, None, None, int(bucket[own[0]]), short.tobytes(), short[n > 1].tobytes(), (n[n > 1] - 1).tobytes()))
        return _packed(rows, BLOCK_KINDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, filled, docs = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py()
                if docs and filled + len(text) > BLOCK_BYTES:
                    yield from rows_of(block, docs).to_batches()
                    block, filled, docs = block + 1, 0, []
                docs.append((doc_id, text))
                filled += len(text)
        if docs:
            yield from rows_of(block, docs).to_batches()

    return run


def _repeated_marks(common: int):
    return lambda table: _marks_of_bucket(table, common)


def _marks_of_bucket(table: pa.Table, common: int) -> pa.Table:
    """Of the anchors of one bucket, those that stand in several places, for each block that has them."""
    marks, many, times = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint32) for c in ("marks", "many", "times"))
    found, number, count = np.unique(marks, return_inverse=True, return_counts=True)
    np.add.at(count, np.searchsorted(found, many), times)
    count, rows, at = count[number], [], 0
    bucket = np.uint64(table["bucket"][0].as_py()) << np.uint64(32)
    for block, size in zip(table["block"].to_pylist(), pc.binary_length(table["marks"]).to_pylist()):
        own, at = slice(at, at + size // 4), at + size // 4
        repeated = [(bucket | marks[own][count[own] > n].astype(np.uint64)).tobytes() for n in (1, common)]
        if repeated[0]:
            rows.append((block, *repeated, None, None))
    return _packed(rows, NOTE_KINDS)


class Block:
    """A block's documents by id, and their pieces that may repeat. ``which`` numbers different pieces in the order in which they
    first occur, so that ``owner`` is the smallest document of the block that has the piece."""

    def __init__(self, row: pa.Table, notes: pa.Table, buckets: int) -> None:
        self.doc_ids, sizes = (row[c].combine_chunks().flatten() for c in ("doc_ids", "sizes"))
        self.ids, self.sizes = self.doc_ids.fill_null(NO_ID).to_numpy(), sizes.to_numpy()
        texts = pa.Codec("zstd").decompress(row["texts"][0].as_py(), int(self.sizes.sum()), asbytes=True)
        self.text = np.frombuffer(texts, np.uint8)
        self.pieces = self._repeated(notes, buckets)
        seen: dict[bytes, int] = {}
        ends = self.pieces.start + self.pieces.windows + LENGTH - 1
        self.which = np.array([seen.setdefault(texts[a:b], len(seen)) for a, b in zip(self.pieces.start.tolist(), ends.tolist())], np.int64)
        self.different = list(seen)
        self.doc = np.searchsorted(np.cumsum(self.sizes), self.pieces.start, side="right")
        self.first = np.zeros(len(seen), np.int64)
        self.first[self.which[::-1]] = np.arange(len(self.which))[::-1]
        self.owner = self.ids[self.doc[self.first]]

    def _repeated(self, notes: pa.Table, buckets: int) -> Pieces:
        pieces = anchored_pieces(self.text, self.sizes)
        marks, common = (np.frombuffer(b"".join(x for x in notes[c].to_pylist() if x), np.uint64) for c in ("marks", "common"))
        short = _bucket(pieces.mark, buckets).astype(np.uint64) << np.uint64(32) | pieces.mark & np.uint64(2**32 - 1)
        held = np.isin(short, marks)
        pieces, short = Pieces(*(x[held] for x in pieces)), short[held]
        apart = np.where(np.isin(short, common), pieces.windows, 1)
        if apart.max(initial=1) == 1:
            return pieces
        # each window of a common anchor becomes a piece of its own, dealt out by its bytes
        nth = np.arange(apart.sum()) - np.repeat(np.cumsum(apart) - apart, apart)
        start, split = np.repeat(pieces.start, apart) + nth, np.repeat(apart > 1, apart)
        mark = np.repeat(pieces.mark, apart)
        for offset in range(LENGTH):
            mark[split] = (mark[split] ^ self.text[start[split] + offset]) * MIX
        return Pieces(start, np.where(split, 1, np.repeat(pieces.windows, apart)), mark)


def _sent_pieces(buckets: int, shards: int):
    kinds = {"shard": pa.int32(), "block": pa.int64()} | dict.fromkeys(("piece", "texts", "sizes", "owner"), pa.binary())

    def run(texts: pa.Table, notes: pa.Table) -> pa.Table:
        if not notes.num_rows:
            return _packed([], kinds)
        block, rows = Block(texts, notes, buckets), []
        shard = ((block.pieces.mark[block.first] >> np.uint64(20)) % np.uint64(shards)).astype(np.int32)
        for own in _groups(shard):
            pieces = [block.different[i] for i in own.tolist()]
            sizes = np.array([len(p) for p in pieces], np.uint8)
            rows.append((int(shard[own[0]]), texts["block"][0].as_py(), own.astype(np.int32).tobytes(), b"".join(pieces), sizes.tobytes(), block.owner[own].tobytes()))
        return _packed(rows, kinds)

    return run


def earliest_owners(pieces: list[bytes], owner: np.ndarray) -> np.ndarray:
    """For every window of the pieces, the smallest owner of a piece that has it; a row per piece."""
    data, sizes = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces], np.int64)
    ends = np.cumsum(sizes + 1)
    # UTF-8 has no bytes near 255, so bytes have room for an end of piece (1) and of text (0)
    text = np.ones(len(data) + len(pieces) + 1, np.uint8 if data.max() < 254 else np.uint16)
    within = np.ones(len(text), bool)
    within[ends - 1] = within[-1] = False
    text[within] = data.astype(text.dtype) + 2
    text[-1] = 0
    order, first, windows = suffix_array(text, LENGTH), ends - sizes - 1, sizes - LENGTH + 1
    new = ~repeats_previous(text, order, first, windows, LENGTH)

    row = np.repeat(np.arange(len(pieces)), windows)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    window_at = np.full(len(text), -1, np.int32)
    window_at[first[row] + nth] = np.arange(len(row))
    order = order[window_at[order] >= 0]
    groups = np.flatnonzero(new[order])
    least = np.minimum.reduceat(owner[row[window_at[order]]], groups)
    found = np.full((len(pieces), LENGTH - GRAM + 1), NO_ID, np.int64)
    found[row[window_at[order]], nth[window_at[order]]] = np.repeat(least, np.diff(groups, append=len(order)))
    return found


def _compared(table: pa.Table) -> pa.Table:
    """Which windows of each piece a document with a smaller id has too, as the bits of a number."""
    texts, sizes, owners = (b"".join(table[c].to_pylist()) for c in ("texts", "sizes", "owner"))
    ends = np.cumsum(np.frombuffer(sizes, np.uint8), dtype=np.int64).tolist()
    number: dict[bytes, int] = {}
    which = np.array([number.setdefault(texts[a:b], len(number)) for a, b in zip([0, *ends], ends)])
    owners, least = np.frombuffer(owners, np.int64), np.full(len(number), NO_ID, np.int64)
    np.minimum.at(least, which, owners)
    earlier = earliest_owners(list(number), least)[which] < owners[:, None]
    bits = earlier @ (np.int64(1) << np.arange(earlier.shape[1]))
    rows, at = [], 0
    for block, pieces in zip(table["block"].to_pylist(), table["piece"].to_pylist()):
        pieces = np.frombuffer(pieces, np.int32)
        own = bits[at : at + len(pieces)]
        at += len(pieces)
        if own.any():
            rows.append((block, None, None, pieces[own > 0].tobytes(), own[own > 0].tobytes()))
    return _packed(rows, NOTE_KINDS)


def _cut(buckets: int):
    def run(texts: pa.Table, notes: pa.Table) -> pa.Table:
        block = Block(texts, notes, buckets)
        pieces = block.pieces
        bits = np.zeros(len(block.different), np.int64)
        which, repeated = (b"".join(x for x in notes[c].to_pylist() if x) for c in ("piece", "repeated"))
        bits[np.frombuffer(which, np.int32)] = np.frombuffer(repeated, np.int64)
        # a document of the block with a smaller id has the whole piece
        bits = np.where(block.ids[block.doc] > block.owner[block.which], -1, bits[block.which])
        change = np.zeros(len(block.text) + 1, np.int32)
        for nth in range(int(pieces.windows.max(initial=0))):
            gone = pieces.start[(pieces.windows > nth) & (bits >> nth & 1 > 0)] + nth
            change[gone] += 1  # no two pieces share a window
            change[gone + LENGTH] -= 1
        gone = np.cumsum(change[:-1]) > 0
        ends = np.cumsum(block.sizes)
        starts = ends - block.sizes
        begins = gone & ~np.concatenate([[False], gone[:-1]])
        begins[starts[block.sizes > 0]] = gone[starts[block.sizes > 0]]
        removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[np.concatenate([[0], ends])]) for x in (gone, begins))
        left, at, kept = block.text[~gone].tobytes(), 0, []
        for n in (block.sizes - removed).tolist():
            kept.append(left[at : at + n])
            at += n
        return pa.table({"doc_id": block.doc_ids, "n_bytes": block.sizes, "n_removed": removed, "n_spans": spans, "kept": pa.array(kept, pa.binary())})

    return run


def without_repeated_passages(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes, which may start or end within a character) of every row.

    A byte goes if it lies in 50 bytes of its text that also start in the text of a smaller ``doc_id``. Texts are compared as
    they come in. The windows of anchors that stand in more than ``common`` places are sorted apart. Null texts are empty; null ids count as the largest; rows that repeat an id lose nothing to each other."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    buckets = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ANCHOR_BYTES // MARKS_PER_BUCKET + 1
    blocks = materialize(texts.mapInArrow(_in_blocks(buckets), BLOCKS), "passage_blocks")
    marks = blocks.where("marks IS NOT NULL").select("bucket", "block", "marks", "many", "times")
    repeated = materialize(marks.groupBy("bucket").applyInArrow(_repeated_marks(common), NOTES), "repeated_anchors")

    places = (repeated.agg(F.sum(F.octet_length("marks"))).first()[0] or 0) // 8
    shards = places * (ANCHOR_BYTES + LENGTH) // SHARD_BYTES + 1
    texts = blocks.where("texts IS NOT NULL").select("block", "doc_ids", "sizes", "texts").groupBy("block")
    pieces = texts.cogroup(repeated.groupBy("block")).applyInArrow(_sent_pieces(buckets, shards), "shard int, block long, piece binary, texts binary, sizes binary, owner binary")
    found = materialize(pieces.groupBy("shard").applyInArrow(_compared, NOTES), "repeated_windows")
    return texts.cogroup(repeated.union(found).groupBy("block")).applyInArrow(_cut(buckets), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are gone."""
    left = without_repeated_passages(read_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
