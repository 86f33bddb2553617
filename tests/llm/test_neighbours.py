"""Recall against all inner products, and rows that take no part."""

from __future__ import annotations

import numpy as np

from featurekit.llm import neighbours
from featurekit.sources.tables import read_table


def test_recall_on_stored_vectors(spark, data_root):
    folder = f"{data_root}/sf0.1"
    table = read_table(spark, folder, "embeddings").toPandas()
    data, ids = np.stack(table["embedding"]).astype(float), table["vec_id"].to_numpy()
    got = neighbours.embedding_neighbours(spark, folder).toPandas()
    hits = 0
    for query, rows in got.groupby("query_id"):
        scores = data @ data[ids == query][0]
        scores[ids == query] = -np.inf
        hits += len(set(ids[np.lexsort((ids, -scores))[:20]]) & set(rows["vec_id"]))
    assert got["query_id"].nunique() == (ids % 20 == 0).sum()
    assert hits >= 0.9 * len(got)


def test_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 3)
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [-1e200, 1.0]), (3, [-1e200, 1.0]), (4, [0.0, 0.0])]
    rows += [(5, None), (6, [1.0, None]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, [1.0]), (None, [1.0, 1.0]), (20, [0.0, 5.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [
        (0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 20, 0.0), (0, 4, 3, -1e200),
        (20, 1, 3, 5.0), (20, 2, 0, 0.0), (20, 3, 1, 0.0), (20, 4, 2, 0.0),
    ]
    assert neighbours.nearest(df.limit(0), df, 20).count() == 0


def test_search_stops_early_on_clustered_vectors():
    """Vectors around a few directions: most leaves are never verified, and the
    nearest rows are found all the same."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 32))
    rows = centres[np.arange(8000) % 40] + 0.05 * rng.standard_normal((8000, 32))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    ids = np.arange(8000)
    scores = neighbours.verified(ids, rows, ids[:200], rows[:200], 20)
    assert np.isfinite(scores).mean() < 0.3
    true = rows[:200] @ rows.T
    true[ids[:200], ids[:200]] = -np.inf
    kth = np.sort(true, axis=1)[:, -20]
    assert (scores >= kth[:, None] - 1e-12).sum() >= 0.9 * 20 * 200
