import math

import numpy as np
import pytest

from featurekit.plans import points as P
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job,sql,key",
    [
        (P.assemble_features, P.ASSEMBLE_FEATURES_SQL, ["point_id"]),
    ],
)
def test_match_sql(spark, folder, job, sql, key):
    assert_same(job(spark, folder), duck(folder, sql), key)


def test_kmeans_laws(spark, folder):
    centres = P.kmeans_centers(spark, folder).orderBy("cluster_id").toPandas()
    assigned = P.kmeans_assign(spark, folder).toPandas()
    pts = duck(folder, """SELECT DISTINCT ON (point_id) point_id, col1, col2, col3 FROM field_points
                          WHERE isfinite(col1) AND isfinite(col2) AND isfinite(col3)""")
    assert list(centres["cluster_id"]) == [0, 1, 2]
    assert (centres["size"] > 0).all() and centres["size"].sum() == len(pts)
    assert len(assigned) == len(pts)
    c = centres[["col1", "col2", "col3"]].to_numpy()
    assert [tuple(r) for r in c] == sorted(tuple(r) for r in c)
    x = pts.set_index("point_id").loc[assigned["point_id"], ["col1", "col2", "col3"]].to_numpy()
    d = np.sqrt(((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2))
    best = d.argmin(axis=1)
    assert (assigned["cluster_id"].to_numpy() == best).all()
    assert np.allclose(assigned["distance"].to_numpy(), d.min(axis=1), rtol=1e-12, atol=1e-12)
    sd = x.std(axis=0, ddof=1)
    for i in range(3):
        members = x[best == i]
        assert len(members) == centres["size"][i]
        assert np.all(np.abs(members.mean(axis=0) - c[i]) <= 1e-3 * sd)


def test_kmeans_k_sweep_laws(spark, folder):
    n = duck(folder, """SELECT count(DISTINCT point_id) AS n FROM field_points
                        WHERE isfinite(col1) AND isfinite(col2) AND isfinite(col3)""")["n"][0]
    rows = P.kmeans_k_sweep(spark, folder).orderBy("k").collect()
    assert [r.k for r in rows] == list(P.SWEEP_K)
    for r in rows:
        assert r.n_clusters == r.k and r.min_size > 0 and r.cost >= 0
    assert sum(1 for _ in rows) == len(P.SWEEP_K) and n >= max(P.SWEEP_K)
