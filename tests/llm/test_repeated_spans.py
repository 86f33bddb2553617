"""Removed passages against a dictionary of all 50-byte strings."""

from __future__ import annotations

import random

import numpy as np

from featurekit.llm import repeated_spans as rs


def _expected(docs, size=50):
    first = {}
    order = lambda d: (d is None, d or 0)
    for doc_id, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - size + 1):
            key = data[i : i + size]
            if key not in first or order(doc_id) < order(first[key]):
                first[key] = doc_id
    out = []
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if order(first[data[i : i + size]]) < order(doc_id):
                gone[i : i + size] = b"\1" * size
        runs = sum(b and not a for a, b in zip(b"\0" + gone, gone))
        out.append((doc_id, len(data), bytes(b for b, g in zip(data, gone) if not g), runs))
    return sorted(out, key=repr)


def test_against_all_strings(spark, monkeypatch):
    monkeypatch.setattr(rs, "SORT_BYTES", 4000)
    rng = random.Random(6)
    noise = lambda n: "".join(rng.choice("abcdé \n\x00") for _ in range(n))
    shared = [noise(n) for n in (30, 49, 50, 51, 60, 90, 200, 700)]
    docs = []
    for i in range(150):
        parts = [rng.choice(shared)[rng.randint(0, 5) :] if rng.random() < 0.5 else noise(rng.randint(0, 80)) for _ in range(rng.randint(0, 6))]
        docs.append((rng.randint(0, 100), "".join(parts)))
    docs += [(200, "a" * 500), (201, "a" * 300 + "b"), (202, "ab" * 200), (203, "ab" * 100), (204, None), (205, ""), (None, shared[-1]), (None, shared[-1]), docs[0]]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = [(r.doc_id, r.n_bytes, bytes(r.kept), len(r.removed)) for r in rs.remove_repeats(df).collect()]
    assert sorted(got, key=repr) == _expected(docs)


def test_no_rows_and_nothing_shared(spark):
    df = spark.createDataFrame([(1, "short"), (2, "x y z" * 30)], "doc_id long, text string")
    assert {bytes(r.kept) for r in rs.remove_repeats(df).collect()} == {b"short", b"x y z" * 30}
    assert rs.remove_repeats(df.limit(0)).count() == 0


def test_each_suffix_is_sorted_once(monkeypatch):
    rng = np.random.default_rng(3)
    width = rs.WINDOW + rs.RUN - 1
    text = rng.integers(97, 123, 40_000).astype(np.uint8)
    first, windows = rs.anchor_runs(rs.window_anchors(text))
    sizes = windows + rs.WINDOW - 1
    pieces = np.zeros((len(first), width), dtype=np.uint8)
    for row, (a, size) in enumerate(zip(first, sizes)):
        pieces[row, width - size :] = text[a : a + size]
    twice, sizes = np.concatenate([pieces, pieces]), np.concatenate([sizes, sizes])
    sort, rows = np.argsort, []
    monkeypatch.setattr(rs.np, "argsort", lambda x, **kind: rows.append(len(x)) or sort(x, **kind))
    low = rs.repeated_windows(twice, sizes, np.arange(len(twice)))
    assert sum(rows) <= twice.size
    assert (low[: len(first)] == low[len(first) :]).all()
    assert (low.max(axis=1, where=np.arange(rs.RUN) < sizes[:, None] - rs.WINDOW + 1, initial=-1) == np.tile(np.arange(len(first)), 2)).all()
