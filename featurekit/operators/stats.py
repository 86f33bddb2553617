"""Column statistics: counts, means, sample deviations, extremes.

All statistics of a table are computed in one aggregate, so the table is
scanned once however many columns are summarised.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekit.functions.numeric import finite_or_null, is_finite, not_nan_or_null


def shape(df: DataFrame, name: str) -> DataFrame:
    """Row count (every stored row) and top-level column count of a table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"),
        F.col("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
    )


def _unpivot(row: DataFrame, columns: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """Turn one wide statistics row into one row per column."""
    entries = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{s}").alias(s) for s in stats])
        for c in columns
    ]
    return row.select(F.explode(F.array(*entries)).alias("_s")).select("_s.*")


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: n (values neither NULL nor NaN), mean and sample standard
    deviation over them.  Infinite values take part as numbers; mean is NULL
    when n = 0 and the deviation NULL when n < 2."""
    aggs = []
    for c in columns:
        v = not_nan_or_null(c)
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            sample_stddev(v).alias(f"{c}__stddev"),
        ]
    return _unpivot(df.agg(*aggs), columns, ["n", "mean", "stddev"])


# Squares of values near the largest double overflow; scaled down by this power
# of two they do not, and scaling by a power of two is exact.
DOWN = 2.0**-600


def finite_or_scaled(of: Callable[[Column], Column], v: Column) -> Column:
    """``of(v)``, or where that overflows, ``of`` of the values scaled down,
    scaled back up.  ``of`` is an aggregate that grows in step with its values."""
    plain = of(v)
    return F.when(is_finite(plain), plain).otherwise(of(v * F.lit(DOWN)) / F.lit(DOWN))


def sample_stddev(v: Column) -> Column:
    """Sample standard deviation, right for values of every magnitude."""
    return finite_or_scaled(F.stddev_samp, v)


def finite_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: n finite values, mean, sample deviation, min and max over
    them (NULL, NaN and infinite values ignored)."""
    v = finite_or_null(value)
    return df.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        sample_stddev(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def zscore(value: str, mean: str, stddev: str):
    """(value - mean) / stddev, NULL when the value is not finite or the
    deviation is NULL or zero."""
    v = finite_or_null(value)
    sd = F.col(stddev)
    return F.when((sd.isNotNull()) & (sd != 0), (v - F.col(mean)) / sd)


# Exact sums take values scaled to at most 2, with 27 fractional digits.  Their
# sums have 11 digits before the point.
EXACT_SUM_TYPE = "decimal(28,27)"


def _unit(largest: Column) -> Column:
    """A power of two near ``largest``, by which values are scaled (1 for 0)."""
    power = F.floor(F.log2(largest))
    return F.when(largest > 0, F.pow(F.lit(2.0), F.greatest(power, F.lit(-1000)).cast("double"))).otherwise(F.lit(1.0))


def exact_mean_sd(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Per group: mean and sample standard deviation of each column, in
    columns ``<c>__mean`` and ``<c>__sd``, that do not depend on row order or
    partitioning.

    Floating-point sums change in their last bits with the order rows are
    added, and scaled features inherit that noise; a neighbour search on them
    could then rank near-ties differently from run to run.  Here the sums are
    exact decimal sums and each statistic is rounded to a double once: the
    mean from the exact sum of values, the deviation from the exact sum of
    squared deviations from that mean.  Before each sum the values are scaled by
    a power of two taken from the group's extremes, so one method serves
    every magnitude.  NULL, NaN and infinite values are ignored.

    Groups must be few: each pass joins their statistics by broadcast.
    """
    values = df.select(*keys, *[finite_or_null(c).alias(c) for c in columns])

    def with_stats(stats: DataFrame) -> DataFrame:
        return values.join(F.broadcast(stats), list(keys)) if keys else values.crossJoin(F.broadcast(stats))

    def per_column(make, name):
        return [make(c).alias(f"{c}__{name}") for c in columns]

    def exact_sum(x: Column) -> Column:
        return F.sum(x.cast(EXACT_SUM_TYPE)).cast("double")

    # Half the range bounds half of every deviation and cannot overflow.
    extremes = values.groupBy(*keys).agg(
        *per_column(lambda c: _unit(F.max(F.abs(c))), "unit"),
        *per_column(lambda c: _unit(F.max(c) / 2 - F.min(c) / 2), "half"),
    )
    means = with_stats(extremes).groupBy(*keys).agg(
        *per_column(lambda c: F.first(f"{c}__half"), "half"),
        *per_column(lambda c: F.count(c), "n"),
        *per_column(lambda c: exact_sum(F.col(c) / F.col(f"{c}__unit")) / F.nullif(F.count(c), F.lit(0)) * F.first(f"{c}__unit"), "mean"),
    )

    def squared(c: str) -> Column:
        # At most 1: a deviation is at most the range, which is below 4 halves.
        d = (F.col(c) / 4 - F.col(f"{c}__mean") / 4) / F.col(f"{c}__half")
        return d * d

    spread = with_stats(means).groupBy(*keys).agg(
        *per_column(lambda c: F.first(f"{c}__mean"), "mean"),
        *per_column(
            lambda c: F.when(
                F.first(f"{c}__n") >= 2,
                F.sqrt(exact_sum(squared(c)) / (F.first(f"{c}__n") - 1)) * 4 * F.first(f"{c}__half"),
            ),
            "sd",
        ),
    )
    return spread


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: ``table_name, n_rows, n_columns``."""
    parts = [shape(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def zscore_columns(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Replace each of ``columns`` by ``(x - mean) / stddev`` under the same
    name, with the statistics of ``column_stats`` (NULL and NaN ignored).
    A value is NULL when it is NULL or the deviation is 0 or undefined; NaN
    stays NaN.  Output: ``keep`` columns, the scaled columns, in that order.

    The statistics are one row, broadcast to every row; one aggregate and
    one projection in all.
    """
    aggs = []
    for c in columns:
        v = not_nan_or_null(c)
        aggs += [F.avg(v).alias(f"{c}__mean"), sample_stddev(v).alias(f"{c}__sd")]
    stats = df.agg(*aggs)
    scaled = []
    for c in columns:
        sd = F.col(f"{c}__sd")
        scaled.append(F.when(sd.isNotNull() & (sd != 0), (F.col(c) - F.col(f"{c}__mean")) / sd).alias(c))
    return df.crossJoin(F.broadcast(stats)).select(*keep, *scaled)
