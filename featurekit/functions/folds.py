"""Repeatable fold assignment.

A row's fold depends only on its id: the first 8 hex digits of
``md5('<seed>:<id>')`` read as an unsigned integer, modulo the fold count.
Unlike ``randomSplit``, this does not change with partitioning or row order,
and a row keeps its fold when other rows come and go.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_of(row_id: str | Column, n_folds: int = 5, seed: int = 42) -> Column:
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    digest = F.md5(F.concat(F.lit(f"{seed}:"), rid.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(n_folds)).cast("int")
