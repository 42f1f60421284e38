"""Connected components of a link table, by alternating star contractions.

Every round points each node's neighbours at the smallest of them, so chains
and stars of any size flatten in a few rounds. A round is two aggregations and
two joins; both sides of each join are written tables, so adaptive execution
can split the neighbours of a hub over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize


def _pointed(edges: DataFrame, towards_larger: bool) -> DataFrame:
    """Each row (u, v) becomes (v, m), m being the smallest node next to u."""
    least = materialize(edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")), "star_centres")
    met = edges.join(least, "u")
    if towards_larger:
        return met.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    near = met.select(F.col("v").alias("u"), F.col("m").alias("v"))
    return near.union(least.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node that
    some link joins to another one. Self-links and nulls join nothing."""
    edges = materialize(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), "links"
    )
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = materialize(_pointed(both, True).where("u <> v").distinct(), "large_stars")
        small = materialize(_pointed(large, False).where("u <> v").distinct(), "small_stars")
        # done when every node points at one centre and no centre points on
        loose = small.groupBy("u").agg(F.count("*").alias("n"), F.min("v").alias("v")).where("n > 1").limit(1).count()
        if not loose and not small.join(small.select(F.col("u").alias("v")).distinct(), "v", "left_semi").limit(1).count():
            break
        edges = small
    centres = small.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return small.select(F.col("u").alias("id"), F.col("v").alias("component")).union(centres)
