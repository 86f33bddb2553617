"""Clusters of vectors around centroids, in whole numbers throughout.

Vectors are put on an integer grid, so sums, centroids and distances are exact
and do not depend on how Spark deals out the rows.  In every round each batch of
vectors tabulates, per dimension, the squared difference between the integers
that occur there and every centroid; a distance is then a sum of looked-up
entries.  A task returns one sum per cluster, and only these reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.sources.tables import read_table
from featurekit.storage import materialize

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
SEED = 1

# Grid steps per unit.
SCALE = 64

# Grid values stay below this, so that a squared distance fits 64 bits.
LARGEST = 1 << 27


def on_grid(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``cells``: each component times ``scale``, rounded down.

    Vectors that are null, have another length or hold a null or non-finite
    component are left out, and so are those with a grid value of ``LARGEST`` or
    more either way, whose distances would not fit 64 bits.
    """
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))))
    within = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.abs(x * F.lit(float(scale))) < LARGEST)
    sound = F.forall(within, lambda x: F.coalesce(x, F.lit(False)))
    return vectors.where((F.size("embedding") == dimensions) & sound).select(
        F.col("vec_id").cast("long"), steps.cast("array<int>").alias("cells")
    )


def first_centroids(grid: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these;
    fewer if there are fewer vectors."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = grid.orderBy(order.asc_nulls_last(), "cells").limit(clusters).collect()
    return np.array([row.cells for row in chosen], dtype=np.int64)


def nearest_centroids(cells: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row (ties: the smaller) and the
    squared distance to it."""
    distance = np.zeros((len(cells), len(centroids)), dtype=np.int64)
    for column, targets in zip(cells.T, centroids.T):
        occurring, place = np.unique(column, return_inverse=True)
        table = (occurring[:, None] - targets[None, :]) ** 2
        distance += table[place]
    nearest = distance.argmin(axis=1)
    return nearest, distance[np.arange(len(cells)), nearest]


def _matrix(column: pa.ListArray, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def cluster_sums(grid: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``cluster``, ``place``, ``total``, ``n``: per cluster and dimension the
    sum over its vectors, with their number."""
    clusters, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((clusters, dimensions), dtype=np.int64), np.zeros(clusters, dtype=np.int64)
        for batch in batches:
            cells = _matrix(batch.column(0), dimensions)
            nearest, _ = nearest_centroids(cells, centroids)
            np.add.at(totals, nearest, cells)
            counts += np.bincount(nearest, minlength=clusters)
        columns = [
            np.repeat(np.arange(clusters, dtype=np.int32), dimensions),
            np.tile(np.arange(dimensions, dtype=np.int32), clusters),
            totals.ravel(),
            np.repeat(counts, dimensions),
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "place", "total", "n"])

    sums = grid.select("cells").mapInArrow(add_up, "cluster int, place int, total long, n long")
    return sums.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def moved(grid: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the mean of their vectors, rounded down per
    component; a centroid without vectors stays where it is."""
    centroids = centroids.copy()
    for row in cluster_sums(grid, centroids).where("n > 0").collect():
        centroids[row.cluster, row.place] = row.total // row.n
    return centroids


def assigned(grid: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distance = nearest_centroids(_matrix(batch.column(1), centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nearest.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"]
            )

    return grid.select("vec_id", "cells").mapInArrow(assign, "vec_id long, cluster int, distance long")


def centroid_clusters(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = SEED,
) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``
    and ``centroid_sha256`` of every vector that ``on_grid`` keeps.

    ``vectors`` has ``vec_id`` and ``embedding``.  The inertias are the squared
    distances summed over the cluster and over all vectors (null beyond 64
    bits); the digest is that of the centroid's components, joined by commas.
    Rows that repeat an id or have none are clustered one by one.
    """
    spark = vectors.sparkSession
    grid = materialize(on_grid(vectors, dimensions, scale), spark, "centroid_clusters", "grid")
    centroids = first_centroids(grid, clusters, seed)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved(grid, centroids)
    rows = materialize(assigned(grid, centroids), spark, "centroid_clusters", "assigned")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    # One row per cluster: a parameter bounds both tables.
    inertia = rows.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = rows.agg(F.try_sum("distance").alias("inertia"))
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    return (
        rows.join(F.broadcast(inertia), "cluster")
        .join(F.broadcast(named), "cluster")
        .crossJoin(F.broadcast(total))
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``embeddings`` in 16 clusters."""
    return centroid_clusters(read_table(spark, sf_dir, "embeddings"))
