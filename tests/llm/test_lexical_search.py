"""Ranked search against scores computed document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from featurekit.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _expected(docs, items, top=10):
    counts = [(d, Counter(_terms(t))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    merged = {}
    for item_id, text in items:
        merged.setdefault(item_id, set()).update(_terms(text))
    out = []
    for item_id, terms in merged.items():
        scores = []
        for d, c in counts:
            m = 100 - 90 + (90 * sum(c.values()) * n) // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms
                if t in c
            )
            if score > 0 and d is not None:
                scores.append((-score, d))
        out += [(item_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("part_bytes", [1 << 20, 40])
def test_against_scores_of_every_document(spark, part_bytes, monkeypatch):
    monkeypatch.setattr(lexical_search, "SCORE_CELLS", 100)
    rng = random.Random(11)
    words = ["Ab", "ab-", "abc", "cé", "CÉ", "d1", "x", "yy", "zzz", "b"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(words) for _ in range(n))
    docs = [(i, text(rng.choice([0, 1, 3, 20, 90]))) for i in range(150)]
    docs += [(200 + i, "ab cé ab") for i in range(15)] + [(5, "ab x"), (None, "zzz yy"), (300, None), (301, " ?!"), (302, "[ab]ab ab")]
    items = [(i, text(rng.choice([1, 3, 8]))) for i in range(12)] + [(3, "d1"), (None, "cé x"), (40, None), (41, "?"), (42, "unseen")]
    d = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, rank int").repartition(6)
    b = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, score int")
    got = lexical_search.best_documents(d, b, part_bytes=part_bytes)
    assert sorted(map(tuple, got.collect()), key=str) == _expected(docs, items)


def test_empty_tables(spark):
    d = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    b = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert lexical_search.best_documents(d, b.limit(0)).count() == 0
    assert lexical_search.best_documents(d.limit(0), b).count() == 0
    assert [tuple(r)[:3] for r in lexical_search.best_documents(d, b).collect()] == [("q", 1, 1)]
