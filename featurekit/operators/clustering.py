"""Feature assembly and k-means clustering.

Fitting uses Spark ML's ``KMeans`` (k-means|| initialisation, Lloyd
iterations as distributed aggregates).  Its last iteration moves the centres
without re-assigning the rows, so the fitted centres are then refined with
further Lloyd steps, each one aggregate over the rows, until they settle: each
reported centre is then the mean of the rows nearest to it.
Centres are model-sized (k x dimensions) and are the only thing that reaches
the driver.  Clusters are numbered by ascending centre coordinates, which
makes the numbering independent of initialisation order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekit.functions.numeric import is_finite

# Centres have settled when no coordinate moves by more than this share of its
# standard deviation.
SETTLED = 1e-5


def assemble(df: DataFrame, columns: Sequence[str], out: str = "features", handle_invalid: str = "skip") -> DataFrame:
    """Pack numeric columns into one ``array<double>`` in the given order.

    ``handle_invalid``: ``"skip"`` drops rows with a NULL or NaN value,
    ``"error"`` raises on them, ``"keep"`` keeps them.  Infinite values are
    kept in every mode.
    """
    arr = F.array(*[F.col(c).cast("double") for c in columns])
    bad = None
    for c in columns:
        b = F.col(c).isNull() | F.isnan(F.col(c))
        bad = b if bad is None else bad | b
    if handle_invalid == "skip":
        return df.where(~bad).withColumn(out, arr)
    if handle_invalid == "error":
        return df.withColumn(
            out, F.when(bad, F.raise_error(F.lit("missing value in assembled columns"))).otherwise(arr)
        )
    return df.withColumn(out, arr)


def finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose given columns are all non-NULL and finite."""
    cond = None
    for c in columns:
        ok = F.coalesce(is_finite(c), F.lit(False))
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def _sq_distance(features: Column, centre: Sequence[float]) -> Column:
    total = None
    for j, v in enumerate(centre):
        d = features[j] - F.lit(float(v))
        total = d * d if total is None else total + d * d
    return total


def nearest_centre(features: str, centres: Sequence[Sequence[float]]) -> Column:
    """struct(cluster_id, sq_distance) of the nearest centre; ties go to the
    lower cluster id.  ``centres`` is a short literal list."""
    f = F.col(features)
    cands = [
        F.struct(_sq_distance(f, c).alias("sq"), F.lit(i).alias("cluster_id"))
        for i, c in enumerate(centres)
    ]
    best = F.least(*cands) if len(cands) > 1 else cands[0]
    return F.struct(best["cluster_id"].alias("cluster_id"), best["sq"].alias("sq_distance"))


def _order_centres(centres: list[list[float]]) -> list[list[float]]:
    return sorted(centres, key=lambda c: tuple(c))


def _lloyd_means(points: DataFrame, features: str, centres, dims: int) -> dict[int, list[float]]:
    a = points.select(nearest_centre(features, centres)["cluster_id"].alias("_c"), F.col(features).alias("_f"))
    rows = a.groupBy("_c").agg(*[F.avg(F.col("_f")[j]).alias(f"m{j}") for j in range(dims)]).collect()
    return {r["_c"]: [r[f"m{j}"] for j in range(dims)] for r in rows}


def kmeans_fit(
    points: DataFrame,
    features: str,
    k: int,
    *,
    seed: int = 1,
    max_iter: int = 20,
    tol: float = 1e-4,
    refine: bool = True,
) -> list[list[float]]:
    """Fit k-means on an ``array<double>`` column of finite values and return
    the centres ordered by ascending coordinates.

    ``refine=False`` returns the centres as Spark ML leaves them."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    dims = len(points.select(features).first()[0])
    vecs = points.select(array_to_vector(features).alias("_v"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_v").fit(vecs)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    spread = points.agg(*[F.stddev_pop(F.col(features)[j]) for j in range(dims)]).first()
    settled = not refine
    while not settled:
        means = _lloyd_means(points, features, centres, dims)
        moved = [means.get(i, c) for i, c in enumerate(centres)]
        settled = all(abs(a - b) <= SETTLED * s for m, c in zip(moved, centres) for a, b, s in zip(m, c, spread))
        centres = moved
    return _order_centres(centres)


def assign_clusters(points: DataFrame, features: str, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Add ``cluster_id`` and ``distance`` (Euclidean) to the nearest centre."""
    nc = nearest_centre(features, centres)
    return points.withColumn("_nc", nc).select(
        "*",
        F.col("_nc.cluster_id").cast("int").alias("cluster_id"),
        F.sqrt(F.col("_nc.sq_distance")).alias("distance"),
    ).drop("_nc")


def centres_table(spark, centres: Sequence[Sequence[float]], names: Sequence[str]) -> DataFrame:
    """The centres as a DataFrame: ``cluster_id`` and one column per name."""
    rows = [(i, *map(float, c)) for i, c in enumerate(centres)]
    schema = "cluster_id int, " + ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame(rows, schema)
