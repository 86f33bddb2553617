"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "readings",
    "sensors",
    "specimens",
    "specimen_csv",
    "field_points",
    "feature_vectors",
    "sentences",
)


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (np.floating,)):
        return _norm_value(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if isinstance(v, datetime.date):
        return _norm_value(pd.Timestamp(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(None if (not isinstance(x, (list, tuple, np.ndarray)) and pd.isna(x)) else x) for x in rec))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=abs_) or (math.isinf(a) and a == b)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_same(spark_df, duck_df: pd.DataFrame, key, rel=1e-9, abs_=1e-9):
    """Equal rows, matched on ``key``, with a tolerance on doubles."""
    columns = list(spark_df.columns)
    left = rows_of(spark_df.toPandas(), columns)
    right = rows_of(duck_df, columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    idx = [columns.index(k) for k in key]
    lmap = {tuple(r[i] for i in idx): r for r in left}
    rmap = {tuple(r[i] for i in idx): r for r in right}
    assert len(lmap) == len(left), "key repeats in the Spark result"
    assert set(lmap) == set(rmap), f"keys differ, e.g. {list(set(lmap) ^ set(rmap))[:5]}"
    bad = [(k, lmap[k], rmap[k]) for k in lmap if not _close(lmap[k], rmap[k], rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
