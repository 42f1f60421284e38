"""Near-duplicate documents by HyperMinHash sketches.

Documents are sets of word shingles. Copies with equal sets fold into one
representative. Each representative's registers are cut into bands, and
representatives that agree on a band are candidates. Candidates are screened by
the sketch's Jaccard estimate and confirmed on their full sets, in two steps:

1. In every band group each member is compared with the group's smallest id.
   That settles groups of two and joins nearly all true copies.
2. In groups that still hold several components, every member outside the
   largest component is compared with all members of other components. The
   comparison runs in blocks of bounded size inside the tasks, which return
   only links that join components, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize, read_table
from . import hyperminhash as hmh
from .components import connected_components

SHINGLE_WORDS = 5
NEAR_PERCENT = 80
# Estimates have a standard error of 0.032 at a similarity of 0.8; candidates
# this far below the limit are still confirmed on their full sets.
ESTIMATE_MARGIN = 0.15
BLOCK = 512  # members a comparison block takes from each side
TEXTS_AT_ONCE = 500


def _sketched(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                hashes, offsets = hmh.shingle_sets(part["text"].to_pylist(), width)
                sizes = np.diff(offsets)
                keys = hmh.band_keys(*hmh.registers(hashes, offsets))
                digests = [xxhash.xxh3_128_digest(hashes[i:j].tobytes()) if j > i else None for i, j in zip(offsets, offsets[1:])]
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * hmh.BANDS, pa.int32()), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(sizes), pa.array(digests, pa.binary()), bands], ["id", "n_shingles", "digest", "bands"]
                )

    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                hashes, offsets = hmh.shingle_sets(part["text"].to_pylist(), width)
                regs, _ = hmh.registers(hashes, offsets)
                sets = [hashes[i:j].tobytes() for i, j in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array([r.tobytes() for r in regs], pa.binary()), pa.array(sets, pa.binary())], ["id", "registers", "hashes"]
                )

    return run


def _matrix(registers: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(registers.to_pylist()), np.uint16).reshape(-1, hmh.BUCKETS)


def _confirmed(percent: int):
    """Pairs whose estimate comes near the limit and whose full sets reach it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[np.frombuffer(x, np.uint64) for x in batch[c].to_pylist()] for c in ("hashes_a", "hashes_b")]
            sizes = [np.fromiter(map(len, s), np.int64, len(s)) for s in sets]
            estimate = hmh.estimate_jaccard(_matrix(batch["registers_a"]), _matrix(batch["registers_b"]), *sizes)
            near = estimate >= percent / 100 - ESTIMATE_MARGIN
            for i in np.flatnonzero(near):
                near[i] = hmh.is_near(sets[0][i], sets[1][i], percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return run


def _joining_links(percent: int):
    """Links between components inside one block of a band group."""

    def run(table: pa.Table) -> pa.Table:
        ids, comps = table["id"].to_pylist(), table["component"].to_pylist()
        probe = np.array(table["probe"].to_pylist(), bool)
        sets = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        regs = _matrix(table["registers"].combine_chunks())
        group = np.unique(np.array(comps), return_inverse=True)[1]
        members = np.flatnonzero(~probe)
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        found = []
        for p in np.flatnonzero(probe):
            other = members[group[members] != group[p]]
            other = other[100 * np.minimum(sizes[other], sizes[p]) >= percent * np.maximum(sizes[other], sizes[p])]
            if len(other):
                estimate = hmh.estimate_jaccard(regs[other], regs[[p]], sizes[other], sizes[[p]])
                other = other[estimate >= percent / 100 - ESTIMATE_MARGIN]
            if not len(other):
                continue
            flat = np.concatenate([sets[i] for i in other])
            at = np.minimum(np.searchsorted(sets[p], flat), len(sets[p]) - 1)
            common = np.add.reduceat((sets[p][at] == flat).astype(np.int64), np.concatenate([[0], np.cumsum(sizes[other])[:-1]]))
            near = 100 * common >= percent * (sizes[other] + sizes[p] - common)
            for m in other[near]:
                if group[m] != group[p]:
                    found.append((comps[p], comps[m]))
                    group[group == group[m]] = group[p]
        kind = table.schema.field("component").type
        return pa.table({"a": pa.array([a for a, _ in found], kind), "b": pa.array([b for _, b in found], kind)})

    return run


def _unsettled(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of band groups that still hold several components, once per
    block they are compared in; ``probe`` marks the side outside the largest
    component."""
    placed = groups.join(labels, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    placed = materialize(placed, "band_members")
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("sign"))
    open_keys = (
        parts.groupBy("key")
        .agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("top"), F.sum("sign").alias("sign"))
        # groups of two were settled by their comparison with the smallest id
        .where("n > 2 AND n > top.n")
        # many bands hold the same members; one of them is enough
        .groupBy("n", "sign")
        .agg(F.min("key").alias("key"), F.min_by("top", "key").alias("top"))
        .select("key", "top.component", F.ceil((F.col("n") - F.col("top.n")) / BLOCK).alias("probes"), F.ceil(F.col("n") / BLOCK).alias("members"))
        .withColumnRenamed("component", "largest")
    )
    members = placed.join(materialize(open_keys, "open_groups"), "key")
    own = F.pmod(F.xxhash64("id", "key"), F.col("probes")), F.pmod(F.xxhash64("id"), F.col("members"))

    def every(n):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    probes = members.where("component <> largest").select("key", "id", "component", F.lit(True).alias("probe"), own[0].alias("i"), every("members").alias("j"))
    others = members.select("key", "id", "component", F.lit(False).alias("probe"), every("probes").alias("i"), own[1].alias("j"))
    return probes.union(others)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS, percent: int = NEAR_PERCENT) -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` of every document.

    Two documents are linked when their shingle sets have a Jaccard similarity
    of ``percent`` / 100 or more; ``component`` is the smallest id reachable over
    links. Texts that are null or without words have no shingles and are linked
    with nothing. Rows that repeat an id count as one document if their texts
    agree. Ids must not be null. Other columns are ignored; an empty table gives
    an empty result."""
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = materialize(texts.mapInArrow(_sketched(width), f"id {id_type}, n_shingles long, digest binary, bands array<long>"), "sketches")

    classes = materialize(
        sketches.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("first_id"), F.first("bands").alias("bands")), "copy_classes"
    )
    banded = classes.select(F.col("first_id").alias("id"), F.explode("bands").alias("key"))
    hubs = materialize(banded.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("hub")).where("n > 1").drop("n"), "band_hubs")
    groups = materialize(banded.join(hubs, "key"), "band_groups")

    wanted = texts.join(groups.select("id").distinct(), "id", "left_semi")
    sets = materialize(wanted.mapInArrow(_full_sets(width), f"id {id_type}, registers binary, hashes binary"), "candidate_sets")

    def side(name):
        return sets.select(F.col("id").alias(name), F.col("registers").alias(f"registers_{name}"), F.col("hashes").alias(f"hashes_{name}"))

    pairs = materialize(groups.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), "hub_pairs")
    links = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_confirmed(percent), f"a {id_type}, b {id_type}")
    labels = connected_components(links, "a", "b")

    blocks = _unsettled(groups.drop("hub"), labels).join(sets, "id")
    late = blocks.groupBy("key", "i", "j").applyInArrow(_joining_links(percent), f"a {id_type}, b {id_type}")
    merged = connected_components(late, "a", "b").select(F.col("id").alias("component"), F.col("component").alias("joined"))

    first = F.coalesce("component", "first_id")
    classes = classes.select("digest", "first_id").join(labels.withColumnRenamed("id", "first_id"), "first_id", "left").select("digest", first.alias("component"))
    classes = classes.join(merged, "component", "left").select("digest", F.coalesce("joined", "component").alias("component"))
    classes = materialize(classes, "copy_class_components")
    return sketches.join(classes, "digest", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with the
    smallest id stays, in all its columns. Rows are told apart by a stored number, so that rows with
    null or repeated ids stay unless their texts are near duplicates."""
    number = "row_number"
    while number in docs.columns:
        number += "_"
    rows = materialize(docs.withColumn(number, F.monotonically_increasing_id()), "numbered_documents")
    found = near_duplicates(rows, number, text_col).select(F.col("id").alias(number), "component")
    ids = rows.select(number, F.col(f"`{id_col}`").alias("doc"))
    order = F.struct(F.col("doc").isNull(), "doc", number)  # null ids come last
    kept = found.join(ids, number).groupBy("component").agg(F.min(order)[number].alias(number)).select(number)
    return rows.join(kept, number, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table on word pairs, whose
    overlap also catches copies of very short texts."""
    found = near_duplicates(read_table(spark, source_dir, "documents"), width=2)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )
