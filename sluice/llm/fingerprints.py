"""Document fingerprints as Merkle trees.

A text is a tree of sections (parted by empty lines), paragraphs (lines) and
phrases. A node's digest covers its children's, so equal roots mean equal texts, and where
roots differ the differing branches lead to the edit. The words themselves decide where a
phrase ends, so that words put in or taken out change only the phrases they touch.

The fingerprint is the tree written as one string: the root's digest and ``:``, then the sections,
parted by ``;``. A section is its digest and its paragraphs, parted by ``,``; a paragraph is its
digest and those of its phrases. All digests below the root have a fixed number of digits."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

# One word in so many ends a phrase; phrases without such a word end after the most words
PHRASE_WORDS = 4
MOST_PHRASE_WORDS = 16
LEAF_DIGITS = 8
BRANCH_DIGITS = 16


def _phrases(words: list[bytes]) -> list[bytes]:
    out, start = [], 0
    ends = [i for i, code in enumerate(map(crc32, words), 1) if not code % PHRASE_WORDS]
    for end in [*ends, len(words)]:
        while end - start > MOST_PHRASE_WORDS:
            out.append(b" ".join(words[start : start + MOST_PHRASE_WORDS]))
            start += MOST_PHRASE_WORDS
        if end > start:
            out.append(b" ".join(words[start:end]))
            start = end
    return out


def fingerprint(text: str) -> str:
    """The fingerprint of a whole text; every character counts. An empty text
    is one section with one paragraph of one empty phrase."""
    digest, sections, roots = xxhash.xxh3_128_digest, [], []
    for section in text.encode("utf-8", "surrogatepass").split(b"\n\n"):
        paragraphs, nodes = [], []
        for paragraph in section.split(b"\n"):
            leaves = list(map(digest, _phrases(paragraph.split(b" "))))
            nodes.append(digest(b"".join(leaves)))
            shown = b"".join([x[: LEAF_DIGITS // 2] for x in leaves])
            paragraphs.append(nodes[-1].hex()[:BRANCH_DIGITS] + shown.hex())
        roots.append(digest(b"".join(nodes)))
        sections.append(roots[-1].hex()[:BRANCH_DIGITS] + ",".join(paragraphs))
    return digest(b"".join(roots)).hex() + ":" + ";".join(sections)


def _sections(mark: str) -> list[str]:
    return mark.partition(":")[2].split(";")


def _paragraphs(section: str) -> list[str]:
    return section[BRANCH_DIGITS:].split(",")


def _leaves(paragraph: str) -> list[str]:
    return [paragraph[i : i + LEAF_DIGITS] for i in range(BRANCH_DIGITS, len(paragraph), LEAF_DIGITS)]


def _opened(nodes: Counter, children: Callable[[str], list[str]]) -> Counter:
    out: Counter = Counter()
    for node, n in nodes.items():
        for child in children(node):
            out[child] += n
    return out


def likeness(a: str, b: str) -> float:
    """Share of phrases that two fingerprints have in common, from 0 to 1. The trees are
    compared from the root down: equal branches are settled whole, only differing ones are opened."""
    if a == b:
        return 1.0
    left, right = Counter(_sections(a)), Counter(_sections(b))
    same = 0  # phrases in equal branches, on both sides
    for children in (_paragraphs, _leaves):
        common = left & right
        same += 2 * sum(n * _size(node, children) for node, n in common.items())
        left, right = _opened(left - common, children), _opened(right - common, children)
    alone = left.total() + right.total()
    return (same + 2 * (left & right).total()) / (same + alone)


def _size(branch: str, children: Callable[[str], list[str]]) -> int:
    """Phrases in a section or paragraph."""
    paragraphs = [branch] if children is _leaves else _paragraphs(branch)
    return sum(len(p) - BRANCH_DIGITS for p in paragraphs) // LEAF_DIGITS


def edited_branches(old: str, new: str) -> list[tuple[int, int]]:
    """Section and paragraph (from 0) of the new text's branches that the old
    text lacks. Branches are told apart by their digests."""
    if old == new:
        return []
    sections = {s[:BRANCH_DIGITS] for s in _sections(old)}
    paragraphs = {p[:BRANCH_DIGITS] for s in _sections(old) for p in _paragraphs(s)}
    changed = ((i, s) for i, s in enumerate(_sections(new)) if s[:BRANCH_DIGITS] not in sections)
    return [(i, j) for i, s in changed for j, p in enumerate(_paragraphs(s)) if p[:BRANCH_DIGITS] not in paragraphs]


def with_next_document(docs: DataFrame) -> DataFrame:
    """Deals ``doc_id`` and ``text`` out by ranges of ids, in descending order, each range
    followed by the first row of the next one (``guest``), so that every document
    stands before its successor and texts move once. Null ids come after all others. The last range
    is followed by the first row of all."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = F.array(*[F.lit((i + 1) / parts) for i in range(parts)])
    ends = docs.agg(F.percentile_approx("doc_id", steps, F.lit(10_000)), F.max("doc_id")).first()
    cuts = np.array(sorted({*(ends[0] or ()), *([ends[1]] if ends[1] is not None else [])}), np.int64)  # an id per partition at most

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            missing = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
            ids = batch["doc_id"].fill_null(0).to_numpy(zero_copy_only=False)
            part = np.where(missing, 0, np.searchsorted(cuts, ids))
            # without any id, the first row of all is one with a null id
            last = np.flatnonzero(~missing & (cuts[part] == ids) if len(cuts) else missing)
            rows = np.concatenate([np.arange(len(ids)), last])
            part = np.concatenate([part, (part[last] + 1) % max(len(cuts), 1)]).astype(np.int32)
            out = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([out["doc_id"], out["text"], pa.array(part), pa.array(np.arange(len(rows)) >= len(ids))], ["doc_id", "text", "part", "guest"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.mapInArrow(dealt, "doc_id long, text string, part int, guest boolean")
    return rows.repartitionById(max(len(cuts), 1), F.col("part")).sortWithinPartitions("guest", F.desc("doc_id"), "text")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document against its edited text and the next document."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    before = None
    for batch in batches:
        out = []
        for doc_id, text, guest in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "guest"))):
            mark = fingerprint(text)
            if before:
                old_id, old, old_mark = before
                tail = len(old) // 3
                edited = old[: len(old) - tail] + text[:tail]
                edited_mark = fingerprint(edited)
                sha = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                out.append((old_id, len(old), sha, old_mark, edited_mark, likeness(old_mark, edited_mark), likeness(old_mark, mark)))
            before = None if guest else (doc_id, text, mark)
        columns = zip(*out) if out else [[] for _ in names]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last third comes
    from the next document by descending id, with the likeness of both
    neighbours: a standing measurement of how well fingerprints tell edits from other texts.
    A null text counts as an empty one; documents without an id follow all others."""
    docs = read_table(spark, source_dir, "documents")
    return with_next_document(docs.select("doc_id", "text")).mapInArrow(
        _compared,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
