"""Clusters against the same rounds in plain Python."""

from __future__ import annotations

import hashlib
import math
import random

from featurekit.llm import centroid_clusters as cc


def _expected(rows, clusters, rounds, dimensions):
    kept = []
    for vec_id, v in rows:
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v):
            kept.append((vec_id, [math.floor(64 * x) for x in v]))
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [list(v) for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, vs in groups.items():
            centres[i] = [sum(x) // len(vs) for x in zip(*vs)]
    found = [(vec_id, *reversed(nearest(v))) for vec_id, v in kept]
    inertia = {i: sum(d for _, c, d in found if c == i) for i in range(clusters)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((v, c, d, inertia[c], sum(inertia.values()), digest[c]) for v, c, d in found)


def test_clusters_match_plain_rounds(spark):
    rng = random.Random(3)
    # Few distinct values, so that distances tie and vectors repeat.
    rows = [(i, [rng.choice([-1.5, -0.01, 0.0, 0.3, 2.0]) for _ in range(4)]) for i in range(300)]
    rows += [(9, rows[9][1]), (400, None), (401, []), (402, [1.0] * 5), (403, [1.0, None, 0.0, 0.0])]
    rows += [(404, [float("nan")] * 4), (405, [float("inf"), 0.0, 0.0, 0.0]), (406, [5000.0, 0.0, -0.0, 1.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string")
    for clusters in (1, 7):
        got = cc.centroid_clusters(df.repartition(5), clusters, 3, 4)
        assert sorted(map(tuple, got.collect())) == _expected(rows, clusters, 3, 4)


def test_fewer_vectors_than_clusters(spark):
    df = spark.createDataFrame([(1, [0.5, 0.5]), (2, [1e300, 0.0]), (None, [0.0, 0.0])], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.distance, r.inertia) for r in cc.centroid_clusters(df, dimensions=2).collect()}
    assert got == {1: (0, 0), None: (0, 0)}
    assert cc.centroid_clusters(df.limit(0)).count() == 0
