"""Approximate quantiles, equal-frequency buckets and distinct counts.

These use Spark's mergeable sketches (``percentile_approx``'s quantile
summaries and HyperLogLog++), which aggregate partially inside each task and
merge small summaries in the shuffle.  A group holding a large share of the
rows is therefore as cheap as any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.functions.numeric import bucket_index, finite_or_null
from featurekit.storage import stable

# Rank error of percentile_approx is about 1 / accuracy of the row count.
DEFAULT_ACCURACY = 10000


def approx_percentiles(
    df: DataFrame,
    value: str,
    probabilities: Sequence[float],
    keys: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per group: n finite values and an array of approximate percentiles
    (NULL when n = 0)."""
    v = finite_or_null(value)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return df.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, probs, accuracy).alias("percentiles"),
    )


def equal_frequency_buckets(
    df: DataFrame, value: str, n_buckets: int = 8, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Split finite values into ``n_buckets`` buckets at approximate
    quantiles and count each bucket, empty buckets included.

    The finite values are checkpointed once, so the input (typically a
    deduplication) runs a single time.  The ``n_buckets - 1`` split points
    are model-sized: they come to the driver and enter the counting pass as
    literals.  Returns bucket, lower (NULL for the first), upper (NULL for
    the last) and cnt.
    """
    spark = df.sparkSession
    finite = stable(df.select(finite_or_null(value).alias("v")).where(F.col("v").isNotNull()))
    probs = [j / n_buckets for j in range(1, n_buckets)]
    row = finite.agg(F.percentile_approx("v", F.array(*[F.lit(p) for p in probs]), accuracy).alias("q")).first()
    splits = [float(x) for x in row["q"]] if row["q"] is not None else []
    if not splits:
        counted = spark.createDataFrame([], "bucket int, cnt bigint")
        edges = [(b, None, None) for b in range(n_buckets)]
    else:
        inner = [F.lit(x) for x in splits]
        counted = (
            finite.select(bucket_index("v", inner=inner).cast("int").alias("bucket"))
            .groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("cnt"))
        )
        edges = [
            (b, splits[b - 1] if b > 0 else None, splits[b] if b < n_buckets - 1 else None)
            for b in range(n_buckets)
        ]
    grid = spark.createDataFrame(edges, "bucket int, lower double, upper double")
    # n_buckets rows per side: bounded by the bucket count.
    return grid.join(F.broadcast(counted), "bucket", "left").select(
        "bucket", "lower", "upper", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt")
    )
