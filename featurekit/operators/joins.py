"""Joins to small tables.

``checked_broadcast`` broadcasts a side only after counting it; beyond the
bound the join stays a shuffle join, where adaptive execution can still split
skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a small side may have to be broadcast.  At a few dozen bytes per row
# this keeps broadcast tables within tens of megabytes.
BROADCAST_MAX_ROWS = 500_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else
    ``df`` unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
