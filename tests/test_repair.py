"""Filled measurements, label audits and classified uploads against
brute-force versions over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from featurekit.operators.imputation import fill_missing
from featurekit.plans import repair
from tests import brute as B
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _filled(x: np.ndarray, donors: int = 5):
    """Each row with its missing values filled, and how many were."""
    complete = x[np.isfinite(x).all(axis=1)]
    stats = [B.exact_stats(complete[:, j]) if len(complete) else (0, None) for j in range(x.shape[1])]
    z, zc = B.zscore(np.nan_to_num(x, posinf=0, neginf=0), stats), B.zscore(complete, stats)
    for row, zr in zip(x, z):
        has = np.isfinite(row)
        out = [float(v) if h else None for v, h in zip(row, has)]
        if has.any() and not has.all() and len(complete):
            d = np.round(B.distances(zr[None, has], zc[:, has])[0], 9)
            near = complete[d <= np.sort(d)[min(donors, len(d)) - 1]]
            out = [v if h else float(near[:, j].mean()) for j, (v, h) in enumerate(zip(out, has))]
        yield out, sum(v is not None and not h for v, h in zip(out, has))


def _same(got, want):
    assert all((a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9)) for a, b in zip(got, want)), (got, want)


def test_imputed_measurements(spark, folder):
    rows = duck(folder, "SELECT DISTINCT ON (specimen_id) * FROM specimens")
    got = {r.specimen_id: r for r in repair.impute_measurements(spark, folder).collect()}
    assert len(got) == len(rows)
    for i, label, (values, n) in zip(rows["specimen_id"], rows["class"], _filled(rows[list(B.MEASURES)].to_numpy(float))):
        _same([got[i][c] for c in B.MEASURES], values)
        assert got[i].n_filled == n
        assert got[i]["class"] == (None if label is None or label != label else label)


def test_few_donors_ties_and_constant_columns(spark):
    nan, inf = float("nan"), float("inf")
    tied = [(1.0, 1.0, 7.0), (3.0, 2.0, 7.0), (1.0, 4.0, 7.0), (3.0, 8.0, 7.0), (2.0, nan, 7.0), (nan, None, inf), (None, 2.0, None)]
    for rows in (tied, tied[:2] + tied[4:], tied[4:]):
        df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, a double, b double, c double")
        got = {r.id: r for r in fill_missing(df, "id", ["a", "b", "c"], donors=3).collect()}
        for i, (values, n) in enumerate(_filled(np.array(rows, dtype=float), donors=3)):
            _same([got[i].a, got[i].b, got[i].c], values)
            assert got[i].n_filled == n


def test_label_audit(spark, folder):
    lab, _ = B.specimen_sets(folder)
    cleaned = [c.strip().lower() for c in lab["class"]]
    lab = lab[[bool(c) for c in cleaned]]
    cleaned = [c for c in cleaned if c]
    x, ids = lab[list(B.MEASURES)].to_numpy(float), lab["specimen_id"].to_numpy()
    z = B.zscore(x, [B.exact_stats(x[:, j]) for j in range(4)])
    d, expected = np.round(B.distances(z, z), 9), {}
    for i, row in enumerate(ids):
        near = [cleaned[j] for j in B.ranked(d[i], ids, ids != row)[:5]]
        if near and cleaned[i] not in near:
            expected[int(row)] = (lab["class"].iloc[i], *B.vote(near))
    got = {r.specimen_id: (r["class"], r.suggested_class, r.votes) for r in repair.audit_specimen_labels(spark, folder).collect()}
    assert got == expected
