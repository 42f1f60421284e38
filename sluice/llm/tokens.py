"""Token counts of texts under a byte-level byte-pair vocabulary.

Texts are split into words as the vocabulary's tokenizer does. In each word the
lowest-ranked adjacent pair is merged again and again, found by a heap over a
linked list of symbols; the count is the number of bytes less the merges. No
token ids are built."""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

TOKEN_LIMIT = 1024
WORDS_KEPT = 2**18  # counts a task remembers, so that common words are merged once
# white space as Unicode defines it, without the separators U+001C to U+001F
SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
WORD = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself where printable, else the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeRanks:
    """The merges of a vocabulary file: (left, right) symbol to (rank, merged)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        known: dict[str, int] = byte_symbols()
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merged = known.setdefault(left + right, len(known))
            self.merges.setdefault((known[left], known[right]), (rank, merged))
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.count_word = lru_cache(WORDS_KEPT)(self._count_word)

    def _count_word(self, word: str) -> int:
        symbols: list[int] = list(word.encode())
        n = len(symbols)
        if n < 2:
            return n
        merges, after, before = self.merges, list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*merges[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in merges]
        heapq.heapify(heap)
        left = n
        while heap:
            _, merged, i, pair = heapq.heappop(heap)
            j = after[i]
            # the pair may be gone: one of its symbols was merged meanwhile
            if j >= n or (symbols[i], symbols[j]) != pair:
                continue
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            left -= 1
            if k < n:
                before[k] = i
                if (p := (merged, symbols[k])) in merges:
                    heapq.heappush(heap, (*merges[p], i, p))
            h = before[i]
            if h >= 0 and (p := (symbols[h], merged)) in merges:
                heapq.heappush(heap, (*merges[p], h, p))
        return left

    def counter(self):
        """A function from text to its number of tokens. A special token's
        string inside a text is one token."""
        words = regex.compile(WORD).findall
        apart = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None

        def count(text: str) -> int:
            parts = apart.split(text) if apart and any(s in text for s in self.special) else [text]
            return sum(sum(map(self.count_word, words(p))) for p in parts) + len(parts) - 1

        return count


def count_tokens(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text; null
    counts as empty. ``vocabulary_path`` is a tokenizer's JSON file on the machine
    that starts the job; its content, some megabytes, goes to every task."""
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = MergeRanks(vocabulary.value).counter()
        for batch in batches:
            counts = [count(t) if t else 0 for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    text = F.col(f"`{text_col}`")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of
    ``TOKEN_LIMIT`` tokens. The vocabulary lies in the folder TOKENIZER_DIR names."""
    counts = count_tokens(read_table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
