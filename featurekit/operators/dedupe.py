"""Keeping one copy per key.

Both helpers are aggregates that Spark combines map-side before the
shuffle, so a key that holds a large share of the rows is reduced inside
each input task and never gathered whole into one task.  They are written so
the aggregation buffers are fixed-width wherever the columns allow it, which
lets Spark use its hash aggregate instead of sorting every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FIXED_WIDTH = (
    T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
    T.DateType, T.TimestampType, T.TimestampNTZType,
)


def _has_floating(dt: T.DataType) -> bool:
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return True
    if isinstance(dt, T.ArrayType):
        return _has_floating(dt.elementType)
    if isinstance(dt, T.MapType):
        return _has_floating(dt.keyType) or _has_floating(dt.valueType)
    if isinstance(dt, T.StructType):
        return any(_has_floating(f.dataType) for f in dt.fields)
    return False


def earliest_copy(
    df: DataFrame, key: str, order_by: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``key``: the copy with the smallest ``order_by``.

    ``columns`` limits the carried columns (the key and ``order_by`` are
    always kept), which lets the scan read only what the caller needs.
    Copies that tie on ``order_by`` must be identical.  Fixed-width columns
    are each taken with their own ``min_by`` (all pick the same copy), so the
    aggregate hashes; other columns travel together in one struct.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    carried = [c for c in cols if c != key]
    if order_by not in carried:
        carried.append(order_by)
    types = {f.name: f.dataType for f in df.schema.fields}
    fixed = [c for c in carried if isinstance(types[c], _FIXED_WIDTH)]
    other = [c for c in carried if c not in fixed]
    aggs = [F.min_by(F.col(c), F.col(order_by)).alias(c) for c in fixed if c != order_by]
    aggs.append(F.min(order_by).alias(order_by))
    if other:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in other]), F.col(order_by)).alias("_row"))
    out = df.groupBy(key).agg(*aggs)
    picked = {c: F.col(c) for c in fixed}
    picked.update({c: F.col("_row")[c] for c in other})
    return out.select(key, *[picked[c].alias(c) for c in carried])


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for tables whose rows sharing a key are copies.

    Without floating-point columns the copies collapse by ``distinct`` (a
    hash aggregate on all columns).  Grouping normalises -0.0 to 0.0, so
    tables with floating-point columns keep each value exactly through
    ``dropDuplicates`` on the key instead.
    """
    if any(_has_floating(f.dataType) for f in df.schema.fields):
        return df.dropDuplicates([key])
    return df.distinct()
