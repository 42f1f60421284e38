"""From raw documents to training shards.

Stages run in order on what the stage before kept; each stage's rows are written as Parquet
and read again. Toxic documents go, one document of each near-duplicate
group stays, benchmark passages are removed, sources are mixed to their
weights, and the mix is cut into shards of equal bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sluice.llm import decontaminate, mixing, neardup, sharding, toxicity
from sluice.sources.tables import materialize, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Removes documents whose toxicity score, learned from the labels, is high."""
    return toxicity.without_toxic(docs, read_table(spark, source_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return neardup.keep_one_per_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts benchmark passages out of texts and drops documents made of them."""
    return decontaminate.without_passages(docs, read_table(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Takes documents from each source, repeatedly if needed, to its share of words."""
    return mixing.mixed_documents(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Adds the shard each document is written to."""
    return sharding.with_shards(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), f"corpus_{name}")
    return docs
