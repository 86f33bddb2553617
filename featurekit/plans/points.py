"""Clustering jobs over three-coordinate field points: assembly, k-means
centres, assignment and a sweep over k.

Field points may be stored more than once under the same point_id
(identical copies), so every job keeps one row per point_id first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.operators.clustering import (
    assemble,
    assign_clusters,
    centres_table,
    finite_rows,
    kmeans_fit,
)
from featurekit.operators.dedupe import one_per_key
from featurekit.operators.density import density_clusters as _density_clusters
from featurekit.sources.tables import read_table
from featurekit.storage import stable

COORDS = ("col1", "col2", "col3")
SWEEP_K = tuple(range(2, 9))


def distinct_points(spark: SparkSession, folder: str) -> DataFrame:
    return one_per_key(read_table(spark, folder, "field_points"), "point_id")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """col1..col3 packed into one array; rows with NULL or NaN skipped."""
    return assemble(distinct_points(spark, folder), COORDS).select("point_id", "features")


def clustering_input(spark: SparkSession, folder: str) -> DataFrame:
    """Points with three finite coordinates, assembled, one per point_id."""
    return assemble(finite_rows(distinct_points(spark, folder), COORDS), COORDS).select("point_id", "features")


def _fit(spark, folder, k):
    points = stable(clustering_input(spark, folder))
    return points, kmeans_fit(points, "features", k)


def kmeans_centers(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The whole clustering job: centres (numbered by ascending coordinates)
    and the number of points nearest to each."""
    points, centres = _fit(spark, folder, k)
    sizes = assign_clusters(points, "features", centres).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size")
    )
    return centres_table(spark, centres, COORDS).join(sizes, "cluster_id", "left").select(
        "cluster_id", *COORDS, F.coalesce("size", F.lit(0)).cast("bigint").alias("size")
    )


def kmeans_assign(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Every point with its nearest centre and the distance to it."""
    points, centres = _fit(spark, folder, k)
    a = assign_clusters(points, "features", centres)
    c = centres_table(spark, centres, ("c1", "c2", "c3"))
    # k rows: the centres are model-sized.
    return a.join(F.broadcast(c), "cluster_id").select("point_id", "cluster_id", "c1", "c2", "c3", "distance")


def kmeans_k_sweep(spark: SparkSession, folder: str, k_values=SWEEP_K) -> DataFrame:
    """Clustering cost (sum of squared distances to the nearest centre) and
    the smallest cluster size for each k, to choose k.  The fitted centres
    are used as Spark ML returns them: the cost compares k, and needs no
    refinement to a fixed point."""
    points = stable(clustering_input(spark, folder))
    parts = []
    for k in k_values:
        centres = kmeans_fit(points, "features", k, refine=False)
        a = assign_clusters(points, "features", centres)
        per_cluster = a.groupBy("cluster_id").agg(
            F.count(F.lit(1)).alias("size"), F.sum(F.col("distance") * F.col("distance")).alias("sse")
        )
        parts.append(
            per_cluster.agg(
                F.sum("sse").alias("cost"), F.min("size").alias("min_size"), F.count(F.lit(1)).alias("n_clusters")
            ).select(F.lit(k).cast("int").alias("k"), "cost", F.col("min_size").cast("bigint"),
                     F.col("n_clusters").cast("int"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def density_clusters(spark: SparkSession, folder: str, radius: float = 10.0, share: float = 0.01) -> DataFrame:
    """Every finite point with its dense group, or none for scattered noise."""
    return _density_clusters(clustering_input(spark, folder), "point_id", "features", radius, share)


ASSEMBLE_FEATURES_SQL = """
WITH p AS (SELECT DISTINCT ON (point_id) * FROM field_points)
SELECT point_id, [col1, col2, col3]::DOUBLE[] AS features FROM p
WHERE col1 IS NOT NULL AND col2 IS NOT NULL AND col3 IS NOT NULL
  AND NOT isnan(col1) AND NOT isnan(col2) AND NOT isnan(col3)
"""
