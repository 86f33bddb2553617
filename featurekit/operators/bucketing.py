"""Fixed-split bucketing and bucket histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.functions.numeric import FIXED_SPLITS, bucket_index


def bucketize(
    df: DataFrame, value: str, out: str = "bucket", splits: Sequence[float] = FIXED_SPLITS
) -> DataFrame:
    """Add the bucket number of ``value``; NULL and NaN give NULL."""
    return df.withColumn(out, bucket_index(value, splits))


def bucket_histogram(
    df: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    splits: Sequence[float] = FIXED_SPLITS,
) -> DataFrame:
    """Rows per (keys, bucket) for non-NULL, non-NaN values; empty buckets
    are absent.  Partial aggregation runs before the shuffle, so a hot key
    costs no more than a cold one."""
    b = bucket_index(value, splits)
    return (
        df.select(*keys, b.alias("bucket"))
        .where(F.col("bucket").isNotNull())
        .groupBy(*keys, "bucket")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
