"""Line deduplication against a dictionary of first holders."""

from __future__ import annotations

import random
import re

from featurekit.llm.line_dedup import drop_repeated_lines


def _key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))


def _expected(docs):
    first = {}
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(_key(line)) >= 10:
                first[_key(line)] = min(doc_id, first.get(_key(line), doc_id))
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or doc_id <= first.get(_key(x), doc_id)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def _actual(df):
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in df.collect()), key=repr)


def test_against_dictionary(spark):
    rng = random.Random(2)
    lines = ["A long common line", " a LONG common line\t", "short", "", "ÉTOILE du matin", "étoile du matin", "tenletters", "another line here\r"]
    lines += [f"line number {i} of some" for i in range(40)]
    docs = [(rng.randint(0, 60), "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 12)))) for _ in range(80)]
    docs += [(100, None), (101, ""), (102, "\n\n"), (None, "A long common line"), docs[0], docs[0]]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    for batches in (1, 4, 7):
        assert _actual(drop_repeated_lines(df, batches=batches)) == _expected(docs)


def test_columns_and_empty_table(spark):
    df = spark.createDataFrame([(1, "x", 3, "h")], "doc_id long, text string, n_lines int, h1 string")
    assert drop_repeated_lines(df).columns == ["doc_id", "text", "h1", "n_lines", "n_dropped"]
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_own_columns_stay(spark):
    line = "a line of two documents"
    df = spark.createDataFrame(
        [(i, line, "id", "version", "dropped", 7) for i in (1, 2)], "doc_id long, text string, _id string, _version string, _dropped string, n_lines int"
    )
    rows = sorted(map(tuple, drop_repeated_lines(df, counts=False).collect()))
    assert rows == [(1, line, "id", "version", "dropped", 7), (2, "", "id", "version", "dropped", 7)]
