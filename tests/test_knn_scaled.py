"""Scaled neighbour jobs against the brute-force versions."""

import numpy as np
import pytest

from featurekit.plans import knn as K
from tests import brute as B


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _cv_sweep(lab, skip, k_values):
    x = lab[list(B.MEASURES)].to_numpy(float)
    stats = [B.exact_stats(x[:, j]) for j in range(4)]
    z = B.zscore(x, stats)
    d = B.distances(z, z)
    ids = lab["specimen_id"].to_numpy()
    folds = lab["fold"].to_numpy()
    classes = lab["class"].to_numpy()
    per_k = {}
    for k in k_values:
        accs = []
        for f in sorted(set(folds)):
            rows = np.flatnonzero(folds == f)
            correct = 0
            for i in rows:
                order = B.ranked(d[i], ids, folds != f)
                pred, _ = B.vote([classes[j] for j in order[skip: skip + k]])
                correct += pred == classes[i]
            accs.append(100.0 * correct / len(rows))
        per_k[k] = (len(accs), float(np.mean(accs)))
    return per_k


@pytest.mark.parametrize("skip", [0, 1])
def test_cv_sweep_matches_brute_force(spark, folder, skip):
    lab, _ = B.specimen_sets(folder)
    expected = _cv_sweep(lab, skip, K.K_SWEEP)
    job = K.knn_cv_sweep if skip else K.knn_cv_sweep_all_neighbours
    got = {r.k: (r.folds_scored, r.accuracy_pct) for r in job(spark, folder).collect()}
    assert set(got) == set(expected)
    for k in expected:
        assert got[k][0] == expected[k][0]
        assert got[k][1] == pytest.approx(expected[k][1], abs=1e-9), k


def test_classify_scaled_matches_brute_force(spark, folder):
    lab, qry = B.specimen_sets(folder)
    x = lab[list(B.MEASURES)].to_numpy(float)
    stats = [B.exact_stats(x[:, j]) for j in range(4)]
    d = B.distances(B.zscore(qry[list(B.MEASURES)].to_numpy(float), stats), B.zscore(x, stats))
    ids = lab["specimen_id"].to_numpy()
    classes = lab["class"].to_numpy()
    expected = {}
    for i, qid in enumerate(qry["specimen_id"]):
        order = B.ranked(d[i], ids, np.ones(len(ids), bool))
        expected[int(qid)] = B.vote([classes[j] for j in order[:5]])
    got = {r.specimen_id: (r.predicted_class, r.votes) for r in K.classify_specimens_scaled(spark, folder).collect()}
    assert got == expected


def test_fold_scaled_matches_brute_force(spark, folder):
    lab, _ = B.specimen_sets(folder)
    x = lab[list(B.MEASURES)].to_numpy(float)
    ids = lab["specimen_id"].to_numpy()
    folds = lab["fold"].to_numpy()
    classes = lab["class"].to_numpy()
    expected = {}
    for f in sorted(set(folds)):
        train = folds != f
        stats = [B.exact_stats(x[train, j]) for j in range(4)]
        z = B.zscore(x, stats)
        rows = np.flatnonzero(folds == f)
        d = B.distances(z[rows], z)
        correct = 0
        for n, i in enumerate(rows):
            order = B.ranked(d[n], ids, train)
            pred, _ = B.vote([classes[j] for j in order[:5]])
            correct += pred == classes[i]
        expected[int(f)] = (len(rows), correct, 100.0 * correct / len(rows))
    got = {r.fold: (r.n_rows, r.n_correct, r.accuracy_pct) for r in K.knn_cv_fold_scaled(spark, folder).collect()}
    assert set(got) == set(expected)
    for f in expected:
        assert got[f][:2] == expected[f][:2], f
        assert got[f][2] == pytest.approx(expected[f][2])


def test_rows_at_one_point_are_searched_for_once(spark):
    rows = [(i, [float(i % 3)], i % 2, "ab"[i % 5 == 0]) for i in range(60)]
    points = K.held_out_points(spark.createDataFrame(rows, "specimen_id bigint, features array<double>, fold int, class string"))
    held = {r.specimen_id: sorted(map(tuple, r.held)) for r in points.collect()}
    assert held == {i: [("a", 8), ("b", 2)] for i in range(6)}
