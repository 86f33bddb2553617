"""Density clusters against all pairs compared directly."""

from __future__ import annotations

import numpy as np
import pytest

from featurekit.operators.density import density_clusters
from featurekit.plans import points as P
from tests.oracle import duck


def _expected(ids, x, radius, share):
    d = np.round(sum((x[:, j, None] - x[None, :, j]) ** 2 for j in range(x.shape[1])), 8)
    close = d <= radius**2
    core = close.sum(axis=1) >= share * len(x)
    group = np.where(core, np.arange(len(x)), -1)
    for i in np.flatnonzero(core):
        for g in np.unique(group[close[i] & core]):
            group[group == g] = group[i]
    order = sorted(set(group[core]), key=lambda g: (-(group == g).sum(), ids[group == g].min()))
    number = {g: i for i, g in enumerate(order)}
    out = {}
    for i, point in enumerate(ids):
        near = np.flatnonzero(close[i] & core)
        best = min(((d[i, j], number[group[j]]) for j in near), default=(0, None))[1]
        out[int(point)] = (number[group[i]] if core[i] else best, bool(core[i]))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_field_points(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = duck(folder, "SELECT DISTINCT ON (point_id) * FROM field_points WHERE isfinite(col1) AND isfinite(col2) AND isfinite(col3)")
    got = {r.point_id: (r.group_id, r.is_core) for r in P.density_clusters(spark, folder).collect()}
    assert got == _expected(rows["point_id"].to_numpy(), rows[["col1", "col2", "col3"]].to_numpy(float), 10.0, 0.01)


def test_chains_ties_and_exact_distances(spark):
    # Made-up points on a lattice: many lie exactly on the radius.
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.integers(0, 6, (150, 2)), rng.integers(9, 14, (80, 2)), rng.integers(-30, 40, (60, 2))]).astype(float)
    ids = rng.permutation(len(x))
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x)], "id long, f array<double>")
    for radius, share in ((2.0, 0.05), (4.0, 0.02), (1.0, 0.9)):
        got = {r.id: (r.group_id, r.is_core) for r in density_clusters(df, "id", "f", radius, share).collect()}
        assert got == _expected(ids, x, radius, share)
    assert density_clusters(df.limit(0), "id", "f", 1.0, 0.1).count() == 0
