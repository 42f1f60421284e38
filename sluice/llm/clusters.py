"""Centroid clustering of vectors in exact integers.

Components become integers, so that sums and distances do not depend on the
order in which tasks add them and every run gives the same clusters. A task
looks squared differences up: for each dimension it tabulates them once per
batch, for the values that occur there against every centroid, and a vector's distances are the
sum of one table row per dimension. Only sums per cluster leave a task."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize, read_table

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
# Larger scaled components are taken for damage: their squared distances would not fit in a long.
LARGEST = 2**27
SLICE_ROWS = 4096  # vectors whose distances a task holds at once


def whole_points(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``id`` and ``point``, the components times ``scale`` rounded down. Vectors of another
    length are left out, and those with a component that is null, not finite or beyond ``LARGEST``."""
    scaled = F.transform(F.col(f"`{vector_col}`"), lambda x: F.floor(x.cast("double") * scale).cast("int"))
    sound = F.forall(F.col(f"`{vector_col}`"), lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    kept = vectors.where((F.size(F.col(f"`{vector_col}`")) == dimensions) & sound)
    return kept.select(F.col(f"`{id_col}`").alias("id"), scaled.alias("point"))


def starting_centroids(points: DataFrame, clusters: int = CLUSTERS, seed: int = 2) -> np.ndarray:
    """The points whose ids come first in an order fixed by ``seed``; rows that repeat an id
    follow the order of their components. Fewer points give fewer centroids."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return np.array([r["point"] for r in points.orderBy(order, "point").limit(clusters).collect()], np.int64)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each point's nearest centroid, the smaller one of equals, and the squared distance."""
    clusters, distances = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    for at in range(0, len(points), SLICE_ROWS):
        part = points[at : at + SLICE_ROWS]
        total = np.zeros((len(part), len(centroids)), np.int64)
        for own, centres in zip(part.T, centroids.T):
            values, row = np.unique(own, return_inverse=True)
            squares = (values[:, None] - centres) ** 2
            total += squares[row]
        clusters[at : at + SLICE_ROWS], distances[at : at + SLICE_ROWS] = total.argmin(1), total.min(1)
    return clusters, distances


def _points(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch["point"].flatten().to_numpy().reshape(-1, dimensions)


def _summed(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums per cluster and dimension over all points of a task; the last dimension counts them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, d = centroids.shape
        sums = np.zeros((k, d + 1), np.int64)
        for batch in batches:
            points = _points(batch, d)
            clusters, _ = nearest(points, centroids)
            order = np.argsort(clusters, kind="stable")
            found, first = np.unique(clusters[order], return_index=True)
            if len(found):
                sums[found, :d] += np.add.reduceat(points[order], first, axis=0, dtype=np.int64)
            sums[:, d] += np.bincount(clusters, minlength=k)
        held = np.flatnonzero(sums[:, d])
        cells = np.repeat(held, d + 1), np.tile(np.arange(d + 1), len(held)), sums[held].ravel()
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in cells], ["cluster", "dimension", "total"])

    return run


def moved_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its points, rounded down; without points it stays."""
    cells = points.select("point").mapInArrow(_summed(centroids), "cluster long, dimension long, total long")
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for r in cells.groupBy("cluster", "dimension").agg(F.sum("total").alias("total")).collect():  # a row per cluster and dimension
        sums[r["cluster"], r["dimension"]] = r["total"]
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)


def clustered(points: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``id``, ``cluster`` and ``distance`` (squared) of every point after ``rounds`` moves of the
    centroids, and the centroids. ``points`` are read in every round, so pass a written table. No points give no rows."""
    spark = points.sparkSession
    centroids = starting_centroids(points, clusters, seed)
    if not len(centroids):
        return spark.createDataFrame([], f"id {points.schema['id'].dataType.simpleString()}, cluster int, distance long"), centroids
    for _ in range(rounds):
        centroids = moved_centroids(points, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, distances = nearest(_points(batch, centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(near, pa.int32()), pa.array(distances)], ["id", "cluster", "distance"])

    return points.mapInArrow(assigned, f"id {points.schema['id'].dataType.simpleString()}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster of every sound embedding, with its distance to the centroid, how tight its
    cluster and the whole clustering are, and a checksum of the centroid to compare runs by."""
    points = materialize(whole_points(read_table(spark, source_dir, "embeddings"), "vec_id", "embedding"), "embedding_points")
    found, centroids = clustered(points)
    found = materialize(found, "embedding_clusters")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    marks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    whole = None if None in inertia.values() else sum(inertia.values())  # null beyond what a long holds
    rows = [(c, i, whole if whole is None or whole < 2**63 else None, marks[c]) for c, i in inertia.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    found = found.join(F.broadcast(about), "cluster")
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
