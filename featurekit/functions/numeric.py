"""Numeric predicates and fixed-split bucketing as column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# Split points of the fixed bucketing job: eight buckets between -inf and +inf.
FIXED_SPLITS = (-INF, -500.0, -100.0, -10.0, 0.0, 10.0, 100.0, 500.0, INF)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for finite numbers; false for NaN and +/-inf; NULL for NULL.

    Spark orders NaN above +inf, so ``abs(x) < inf`` rejects both.
    """
    return F.abs(col_of(c)) < F.lit(INF)


def finite_or_null(c: str | Column) -> Column:
    """The value when finite, else NULL."""
    c = col_of(c)
    return F.when(is_finite(c), c)


def not_nan_or_null(c: str | Column) -> Column:
    """The value unless it is NaN (infinite values are kept)."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def is_negative_zero(c: str | Column) -> Column:
    """True only for -0.0.  SQL compares -0.0 equal to 0.0, so the sign is
    read from the value's text form, which only the zero branch evaluates."""
    c = col_of(c)
    return (c == F.lit(0.0)) & c.cast("string").startswith("-")


def _below(v: Column, split: float | Column) -> Column:
    """v < split under total double order, where -0.0 sorts below 0.0."""
    if isinstance(split, Column):
        return (v < split) | ((v == split) & is_negative_zero(v) & ~is_negative_zero(split))
    if split == 0.0 and math.copysign(1.0, split) > 0:
        return (v < F.lit(split)) | is_negative_zero(v)
    return v < F.lit(split)


def bucket_index(
    value: str | Column,
    splits: Sequence[float] | None = None,
    inner: Sequence[Column] | None = None,
) -> Column:
    """Bucket number (double) of ``value`` for ascending split points.

    Bucket ``b`` holds ``splits[b] <= v < splits[b + 1]`` and the last bucket
    also holds its upper edge.  NULL and NaN give NULL.  Values are compared
    in total double order, so -0.0 falls below a split at 0.0.  The outer
    splits of ``splits`` are expected to be -inf and +inf.

    ``inner`` gives the inner split points as columns instead, for splits
    computed by the same plan (for example approximate quantiles).
    """
    v = col_of(value)
    if inner is None and splits is None:
        splits = FIXED_SPLITS
    points: list = list(inner) if inner is not None else list(splits[1:-1])
    expr = None
    for b, s in enumerate(points):
        cond = _below(v, s)
        expr = F.when(cond, F.lit(float(b))) if expr is None else expr.when(cond, F.lit(float(b)))
    last = F.lit(float(len(points)))
    expr = last if expr is None else expr.otherwise(last)
    return F.when(v.isNull() | F.isnan(v), F.lit(None).cast("double")).otherwise(expr)
