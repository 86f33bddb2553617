"""Hand-built cases with known answers: neighbour ranks and votes (with and
without skipping the nearest), label indexing ties, folds, accuracy."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featurekit.functions.folds import fold_of
from featurekit.operators.evaluation import accuracy, cross_validate_with, vote
from featurekit.operators.labels import label_dictionary
from featurekit.operators.neighbours import _distances, knn_classify, nearest_neighbours, pairwise_distance

TRAIN = [(1, [0.0, 1.0], "a"), (2, [2.0, 0.0], "b"), (3, [0.0, -2.0], "c"), (4, [3.0, 4.0], "b"), (5, [6.0, 8.0], "a")]


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(TRAIN, "id bigint, features array<double>, label string")


@pytest.fixture(scope="module")
def query(spark):
    return spark.createDataFrame([(100, [0.0, 0.0])], "id bigint, features array<double>")


def test_neighbour_order_breaks_distance_ties_by_id(spark, train, query):
    nb = nearest_neighbours(query, train, 5, query_id="id", candidate_id="id", candidate_payload=["label"])
    got = [(r.rank, r.neighbour_id, r.distance) for r in nb.orderBy("rank").collect()]
    assert got == [(1, 1, 1.0), (2, 2, 2.0), (3, 3, 2.0), (4, 4, 5.0), (5, 5, 10.0)]


@pytest.mark.parametrize(
    "k,skip,expected",
    [
        (1, 0, ("a", 1)), (2, 0, ("a", 1)), (3, 0, ("a", 1)), (4, 0, ("b", 2)), (5, 0, ("a", 2)),
        (1, 1, ("b", 1)), (2, 1, ("b", 1)), (3, 1, ("b", 2)), (4, 1, ("b", 2)), (5, 1, ("b", 2)),
    ],
)
def test_votes_with_and_without_the_nearest(spark, train, query, k, skip, expected):
    got = knn_classify(query, train, k, row_id="id", label="label", skip_nearest=skip).collect()
    assert [(r.predicted, r.votes) for r in got] == [expected]


def test_query_without_candidates_gets_null(spark, query):
    empty = query.sparkSession.createDataFrame([], "id bigint, features array<double>, label string")
    got = knn_classify(query, empty, 3, row_id="id", label="label").collect()
    assert [(r.id, r.predicted, r.votes) for r in got] == [(100, None, 0)]


def test_label_index_by_frequency_then_label(spark):
    df = spark.createDataFrame([(x,) for x in "bbaaccc"], "label string")
    got = {r.label: (r.class_index, r.n) for r in label_dictionary(df, "label").collect()}
    assert got == {"c": (0.0, 3), "a": (1.0, 2), "b": (2.0, 2)}


def test_label_index_keeps_variants_apart(spark):
    # Made-up labels differing only in case and spacing.
    df = spark.createDataFrame([("x",), ("X",), ("x ",), ("x\xa0",), ("x",)], "label string")
    got = {r.label: r.class_index for r in label_dictionary(df, "label").collect()}
    assert got == {"x": 0.0, "X": 1.0, "x ": 2.0, "x\xa0": 3.0}


def test_folds_depend_only_on_the_id(spark):
    a = spark.range(0, 2000).select(F.col("id"), fold_of("id").alias("f"))
    b = spark.range(0, 2000).repartition(7).select(F.col("id"), fold_of("id").alias("f"))
    fa = {r.id: r.f for r in a.collect()}
    assert fa == {r.id: r.f for r in b.collect()}
    counts = [list(fa.values()).count(f) for f in range(5)]
    assert sum(counts) == 2000 and min(counts) > 300


def test_vote_rank_windows(spark):
    nb = spark.createDataFrame(
        [(1, 1, "a"), (1, 2, "b"), (1, 3, "b"), (1, 4, "c")], "q int, rank int, label string"
    )
    got = {(r.k, r.predicted, r.votes) for r in vote(nb, ["q"], "label", 3, skip_nearest=1).collect()}
    assert got == {(1, "b", 1), (2, "b", 2), (3, "b", 2)}


def test_pluggable_cross_validation(spark):
    rows = spark.createDataFrame(
        [(i, i % 5, "even" if i % 2 == 0 else "odd") for i in range(50)], "id bigint, fold int, label string"
    )

    def always_even(train, test):
        return test.select("id", F.lit("even").alias("predicted"))

    got = {r.fold: (r.n_rows, r.n_correct, r.accuracy_pct) for r in
           cross_validate_with(rows, always_even, row_id="id", label="label").collect()}
    assert got == {f: (10, 5, 50.0) for f in range(5)}
    scored = rows.withColumn("predicted", F.lit(None).cast("string"))
    assert [tuple(r) for r in accuracy(scored, "label", "predicted").collect()] == [(50, 0, 0.0)]


@pytest.mark.parametrize("tiles", [(16, 32, 8), (64, 4096, 40), (1024, 4096, 1000)])
def test_neighbours_with_a_hot_group_match_brute_force(spark, tiles):
    import numpy as np

    # Made-up points: a third of them identical, the rest spread out.
    rng = np.random.default_rng(7)
    pts = [(i, [1.0, 1.0]) for i in range(100)] + [
        (100 + i, [float(x), float(y)]) for i, (x, y) in enumerate(rng.integers(0, 5, size=(200, 2)))
    ]
    df = spark.createDataFrame(pts, "id bigint, features array<double>")
    got = nearest_neighbours(df, df, 4, query_id="id", candidate_id="id", exclude_self=True,
                             tile_queries=tiles[0], tile_candidates=tiles[1], cell_rows=tiles[2]).collect()
    ids = np.array([p[0] for p in pts])
    f = np.array([p[1] for p in pts])
    expected = {}
    for i, qid in enumerate(ids):
        d = np.sqrt(((f - f[i]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, d)) if ids[j] != qid][:4]
        for r, j in enumerate(order, start=1):
            expected[(int(qid), r)] = (int(ids[j]), float(d[j]))
    assert {(r.id, r.rank): (r.neighbour_id, r.distance) for r in got} == expected


def test_exact_statistics_survive_extreme_values(spark):
    from featurekit.operators.stats import exact_mean_sd

    # Made-up values: one group small, one with huge and one with tiny
    # values, one without any.
    df = spark.createDataFrame(
        [("a", 1.5), ("a", 2.5), ("a", 3.5), ("b", 1e30), ("b", -1e30), ("b", 0.0)]
        + [("c", 1e-10), ("c", 2e-10), ("c", 3e-10), ("d", None)],
        "g string, x double",
    )
    got = {r.g: (r.x__mean, r.x__sd) for r in exact_mean_sd(df, ["x"], keys=["g"]).collect()}
    assert got["a"] == (2.5, 1.0)
    assert got["b"][0] == 0.0
    assert got["b"][1] == pytest.approx(1e30)
    assert got["c"] == pytest.approx((2e-10, 1e-10))
    assert got["d"] == (None, None)


def test_csv_file_readers(spark, tmp_path):
    from featurekit.sources.csv_files import read_csv_inferred, read_csv_strings

    # Made-up specimen rows.
    path = tmp_path / "specimens.csv"
    path.write_text("id,culm_len,class\n1,5.1,crispa\n2,4.9,glauca\n")
    strings = read_csv_strings(spark, str(path))
    assert [f.dataType.simpleString() for f in strings.schema.fields] == ["string"] * 3
    assert [tuple(r) for r in strings.orderBy("id").collect()] == [("1", "5.1", "crispa"), ("2", "4.9", "glauca")]
    inferred = read_csv_inferred(spark, str(path))
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["int", "double", "string"]


def test_checked_broadcast_only_within_bound(spark):
    from featurekit.operators.joins import checked_broadcast

    small = spark.range(10)
    big = spark.range(100)
    plan_small = small.join(checked_broadcast(small, max_rows=10), "id")._jdf.queryExecution().analyzed().toString()
    plan_big = big.join(checked_broadcast(big, max_rows=10), "id")._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in plan_small.lower() and "broadcast" not in plan_big.lower()


def test_assemble_modes(spark):
    from featurekit.operators.clustering import assemble

    df = spark.createDataFrame(
        [(1, 1.0, 2.0), (2, None, 1.0), (3, float("nan"), 1.0), (4, float("inf"), 0.0)], "id int, a double, b double"
    )
    kept = {r.id: r.features for r in assemble(df, ["a", "b"]).collect()}
    assert set(kept) == {1, 4} and kept[4] == [float("inf"), 0.0]
    assert assemble(df, ["a", "b"], handle_invalid="keep").count() == 4
    with pytest.raises(Exception):
        assemble(df, ["a", "b"], handle_invalid="error").collect()


def test_pruned_search_matches_brute_force(spark):
    """Made-up points in clusters, with far outliers and groups: folds, parts
    and rounded ties together, over many cells."""
    import numpy as np

    rng = np.random.default_rng(3)
    centres = rng.normal(0, 20, (6, 3))
    f = np.round(centres[rng.integers(0, 6, 900)] + rng.normal(0, 1, (900, 3)), 1)
    f[::97] *= 50
    group, part = rng.integers(0, 3, 900), np.where(np.arange(900) < 4, 2, rng.integers(0, 2, 900))
    rows = [(i, [float(x) for x in v], int(g), int(p)) for i, (v, g, p) in enumerate(zip(f, group, part))]
    df = spark.createDataFrame(rows, "id bigint, features array<double>, fold int, part int")
    got = nearest_neighbours(df, df, 4, query_id="id", candidate_id="id", group="fold", within="part", decimals=3, cell_rows=20)
    expected = {}
    for i in range(900):
        d = np.round(np.sqrt(((f - f[i]) ** 2).sum(axis=1)), 3)
        order = [j for j in np.lexsort((np.arange(900), d)) if group[j] != group[i] and part[j] == part[i]][:4]
        expected |= {(i, r): (int(j), float(d[j])) for r, j in enumerate(order, 1)}
    assert {(r.id, r.rank): (r.neighbour_id, r.distance) for r in got.collect()} == expected


def test_compared_pairs_grow_slower_than_the_square():
    """Cells within reach of a query stay few while their number grows."""
    import numpy as np

    from featurekit.operators.neighbours import Cells

    seen = []
    for bins in (8, 32):
        low = np.stack(np.meshgrid(np.arange(bins), np.arange(bins)), -1).reshape(-1, 2) / bins
        rows = [(i, 0, 100, 100, *a, *(a + 1 / bins)) for i, a in enumerate(low)]
        points = np.random.default_rng(1).random((200, 2))
        visits = list(Cells(rows, 2).within_reach(points, 0, np.full(200, 0.2 / bins), 5, 0.0))
        assert all(len(v) for v in visits)
        seen.append(sum(map(len, visits)))
    assert seen[1] < 1.5 * seen[0]


def test_near_queries_share_the_candidates_in_reach():
    rng = np.random.default_rng(5)
    table = lambda name, points, ids: pa.table({name: ids, "_f": list(points), "_g": ids % 3})
    queries, candidates = rng.random((2000, 3)), rng.random((4000, 3))
    left, right = table("_qid", queries, np.arange(2000)), table("_cid", candidates, np.arange(4000))
    limits = np.full(2000, 0.1)
    for limit in (None, limits):
        compared, answered = 0, []
        for rows, columns, distance in _distances(left, right, 4, True, 0.0, limit):
            compared += distance.size
            answered += rows.tolist()
            for i, found in zip(rows, distance):
                every = np.sqrt(((queries[i] - candidates) ** 2).sum(axis=1))
                every[np.arange(4000) % 3 == i % 3] = np.inf
                wanted = np.sort(every)[:4] if limit is None else np.sort(every[every <= limit[i]])
                assert np.allclose(np.sort(found)[: len(wanted)], wanted)
        assert sorted(answered) == list(range(2000))
        assert compared < 2000 * 4000 / 6


def test_all_pairs_are_formed_without_copies_of_the_rows(spark):
    left = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(7)], "id long, features array<double>")
    right = spark.createDataFrame([(i, [2.0, float(i)]) for i in range(4)], "id long, features array<double>")
    for a, b in ((left, right), (right, left)):
        pairs = pairwise_distance(a, b, query_id="id", candidate_id="id", dims=2)
        far = lambda x, y: math.sqrt((x[0] - y[0]) ** 2 + (x[1] - y[1]) ** 2)
        expected = [(x.id, y.id, far(x.features, y.features)) for x in a.collect() for y in b.collect()]
        assert sorted(map(tuple, pairs.collect())) == sorted(expected)
        assert "Generate" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_one_far_query_does_not_widen_the_search_of_others():
    """Made-up points: most in a cluster, some queries far outside of it."""
    rng = np.random.default_rng(8)
    candidates = rng.random((20_000, 4))
    queries = rng.random((2000, 4))
    queries[::50] += 30
    left, right = pa.table({"_qid": np.arange(2000), "_f": list(queries)}), pa.table({"_cid": np.arange(20_000), "_f": list(candidates)})
    compared = sum(distance.size for _, _, distance in _distances(left, right, 5, False, 0.0))
    assert compared < 2000 * 20_000 / 20
