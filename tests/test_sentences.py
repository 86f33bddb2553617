import pytest

from featurekit.functions.text import term_bucket, tokenize
from tests import textref as R


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_token_edge_cases(spark):
    cases = [
        ("A  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a  ", ["a"]),
        ("", [""]),
        (" ", []),
        ("a\tb\nc", ["a", "b", "c"]),
        ("Hi, X.", ["hi,", "x."]),
        ("a\xa0b", ["a\xa0b"]),
        ("ÄÉ", ["äé"]),
        ("ΟΔΟΣ", ["οδος"]),
        ("İx", ["i̇x"]),
        (None, None),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = {r.i: r.tok for r in df.select("i", tokenize("t").alias("tok")).collect()}
    for i, (text, expected) in enumerate(cases):
        assert got[i] == expected, text
        assert R.tokens(text) == expected, text


def test_term_buckets_known_values(spark):
    words = {"fox": 5, "über": 10, "red": 11, "hen": 17, "owl": 18}
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r.w: r.b for r in df.select("w", term_bucket("w", 20).alias("b")).collect()}
    assert got == words
    assert {w: R.bucket(w, 20) for w in words} == words


def test_clusters_of_few_vectors(spark):
    from featurekit.operators.sparse_clustering import sparse_kmeans

    rows = [(5, [0], [1.0]), (3, [0], [1.0]), (9, [2], [1.0])]
    df = spark.createDataFrame(rows, "id long, idx array<int>, val array<double>")
    assert {tuple(r) for r in sparse_kmeans(df, 4, 3).collect()} == {(3, 0, 0.0), (5, 0, 0.0), (9, 1, 0.0)}
    assert sparse_kmeans(df.limit(0), 4, 3).count() == 0
