"""Contiguous shards of near-equal bytes.

Documents are ranged by id over many partitions. Each partition's byte total
and a running sum over those few totals give every document its place in the
whole table, and shards are cut at equal steps of that sum. Only ids and sizes
are moved; texts stay where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize, read_table

SHARDS = 24
ROW_BYTES = 8  # what a row takes beside its text


def text_bytes(text_col: str = "text"):
    return F.coalesce(F.octet_length(F.col(f"`{text_col}`")), F.lit(0)).cast("long") + ROW_BYTES


def place_in_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``rows`` (``doc_id``, ``size`` and any others) with ``shard`` and ``slot``, the
    row's place in its shard from 0.

    A row belongs to the shard that holds the middle of its bytes, so a shard
    differs from the equal share by less than one row at each end. Null ids come first; rows
    that repeat an id are neighbours. An empty table gives no rows."""
    ranged = rows.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id())
    ranged = materialize(ranged, "ranged_sizes")
    parts = ranged.groupBy("part").agg(F.sum("size").alias("bytes"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("before"), F.sum("bytes").over(Window.partitionBy()).alias("total")
    )
    within = Window.partitionBy("part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("before") + F.sum("size").over(within)
    middle = (end.cast("double") - F.col("size") / 2) / F.col("total")
    cut = ranged.join(parts, "part").withColumn("shard", F.least(F.floor(middle * shards), F.lit(shards - 1)).cast("int")).drop("before", "total")
    cut = materialize(cut, "cut_sizes")

    runs = cut.groupBy("shard", "part").count()
    before_run = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "part", F.coalesce(F.sum("count").over(before_run), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("part", "shard").orderBy("doc_id", "size"))
    return cut.join(runs, ["part", "shard"]).withColumn("slot", F.col("first") + place - 1).drop("first", "part")


def with_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with the column ``shard``, which replaces one of that name. Each
    shard is a range of ids, so the few first ids are all that the documents are
    compared with. Null ids go to the first shard, rows that repeat an id stay together."""
    placed = place_in_shards(docs.select("doc_id", text_bytes().alias("size")), shards)
    firsts = placed.groupBy("shard").agg(F.min("doc_id").alias("first")).orderBy("shard").collect()  # a row per shard at most
    shard = F.lit(firsts[0]["shard"] if firsts else 0)
    for row in firsts[1:]:
        shard = F.when(F.col("doc_id") >= row["first"], row["shard"]).otherwise(shard)
    return docs.withColumn("shard", shard.cast("int"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum that a
    reader can verify a written shard against."""
    docs = read_table(spark, source_dir, "documents")
    rows = docs.select("doc_id", text_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return place_in_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
