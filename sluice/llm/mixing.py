"""Mixing sources to target weights.

Every document gets a hash-random key. Within a source, documents are taken in
the order of their keys: whole passes over the source first, then as many more
words as the target still asks for. The key at which a source is cut comes from
running sums in two steps: over the word totals of ``KEY_RANGES`` ranges of keys,
then over the documents of the one range that holds the cut. So a source of any
size is never sorted in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize, read_table

WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
KEY_RANGES = 1024
WORD = r"[^\x20\x09-\x0D]+"


def _key():
    return F.xxhash64("doc_id", F.lit("mixing order"), "text")


def _targets(sizes: DataFrame, weights: tuple[int, ...], max_passes: int) -> DataFrame:
    """The words each source gives. Weights repeat over the sources in
    code-point order, null last. A source stops at ``max_passes`` times its size and the
    others share the rest by weight."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int")))
    sources = sources.withColumn("most", F.col("source_size") * max_passes)
    # in the order in which sources reach their limit as the level of words per weight rises
    rising = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    sources = sources.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    is_open = F.col("most") > F.col("level") * F.col("weight")
    level = F.max(F.when(is_open, F.col("level"))).over(everything)
    return sources.select("source", "source_size", F.when(is_open, level * F.col("weight")).otherwise(F.col("most")).cast("double").alias("target"))


def _same_source(a: DataFrame, b: DataFrame):
    return a["source"].eqNullSafe(b["source"])


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per source: ``source_size`` and ``target`` in words, ``passes`` over
    the whole source, then the documents with keys below ``cut_key`` once more, and
    ``cut_words`` of each document at ``cut_key`` (several are copies of one row)."""
    sizes = docs.select("doc_id", "text", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"), _key().alias("key")).drop("doc_id", "text")
    sizes = materialize(sizes.withColumn("range", F.floor(F.col("key") / F.lit(2**64 // KEY_RANGES)).cast("int")), "mixing_sizes")
    targets = _targets(sizes, weights, max_passes)
    # whole words first, so that a rest of nearly a full pass becomes one
    words = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes).withColumn("rest", words - F.col("passes") * F.col("source_size"))
    targets = materialize(targets, "mixing_targets")

    ranges = sizes.groupBy("source", "range").agg(F.sum("size").alias("words"))
    so_far = Window.partitionBy("source").orderBy("range")
    ranges = ranges.withColumn("end", F.sum("words").over(so_far)).withColumnRenamed("source", "of")
    cut = ranges.join(targets, F.col("of").eqNullSafe(F.col("source"))).where("end > rest AND end - words <= rest")
    cut = materialize(cut.select("of", F.col("range").alias("cut_range"), (F.col("rest") - F.col("end") + F.col("words")).alias("left")), "mixing_ranges")

    near = sizes.join(cut, F.col("of").eqNullSafe(F.col("source")) & (F.col("range") == F.col("cut_range")))
    near = near.groupBy("of", "key", "left").agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
    near = near.withColumn("end", F.sum("size").over(Window.partitionBy("of").orderBy("key")))
    cut_words = F.round((F.col("left") - F.col("end") + F.col("size")) / F.col("copies")).cast("long")
    keys = near.where("end > left AND end - size <= left").select("of", F.col("key").alias("cut_key"), cut_words.alias("cut_words"))
    plan = targets.join(keys, F.col("of").eqNullSafe(F.col("source")), "left")
    return materialize(plan.select("source", "source_size", "target", "passes", "cut_key", "cut_words"), "mixing_plan")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """``docs`` in one struct column ``doc``, with ``size``, ``source_size``, ``target`` and
    ``taken``, the words the mix takes of the document, repeats counted.

    Sources reach their targets to the word; for that the last document of a
    source may be taken in part. Null texts have no words; a null source is a source. Copies of a row
    are taken alike. No documents, no rows."""
    plan = mixing_plan(docs, weights, max_passes).withColumnRenamed("source", "of")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "source", _key().alias("key"))
    size = F.regexp_count(F.coalesce("doc.text", F.lit("")), F.lit(WORD)).cast("long")
    more = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(F.col("key") == F.col("cut_key"), F.least("cut_words", "size")).otherwise(0)
    rows = rows.join(plan, F.col("of").eqNullSafe(F.col("source"))).withColumn("size", size)
    return rows.select("doc", "size", "source_size", "target", (F.col("passes") * F.col("size") + more).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """The mix itself: each document as often as it is taken, in the columns of
    ``docs``. Texts stay whole: a part of at least half a document counts as one copy.
    Documents without words cost nothing and stay once."""
    rows = mix(docs, weights, max_passes)
    copies = F.when(F.col("size") == 0, 1).otherwise(F.floor(F.col("taken") / F.col("size") + 0.5)).cast("int")
    return rows.select("doc", F.explode(F.array_repeat(F.lit(0), copies))).select("doc.*")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a mix of all sources by weight takes of every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return mix(docs).select("doc.doc_id", "size", "source_size", "target", "taken")
