"""Near-duplicate classes against all pairs compared directly."""

from __future__ import annotations

import random
import re

import numpy as np

from featurekit.llm import near_duplicates as nd


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(docs):
    sets = [_set(t) for _, t in docs]
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    low = {}
    for i, (doc_id, _) in enumerate(docs):
        low[find(i)] = min(doc_id, low.get(find(i), doc_id))
    return sorted((d, len(s), low[find(i)]) for i, ((d, _), s) in enumerate(zip(docs, sets)))


def test_classes_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_NODES", 20)
    rng = random.Random(8)
    word = lambda: f"W{rng.randint(0, 3000)}é"
    docs = []
    for length in [1, 3, 5, 6, 7, 9, 14, 30, 80, 200, 900]:
        for _ in range(3):
            base = [word() for _ in range(length)]
            for copy in range(12):
                words = list(base)
                # Changes on either side of the threshold, and chains of them.
                for _ in range(rng.randint(0, max(1, length // 25))):
                    words[rng.randrange(len(words))] = word()
                docs.append((len(docs), " ".join(words[: len(words) - rng.randint(0, length // 12)])))
                base = words if copy % 3 == 0 else base
    passage = " ".join(word() for _ in range(60))
    docs += [(len(docs) + i, passage + " " + " ".join(word() for _ in range(rng.choice([8, 14, 20])))) for i in range(60)]
    docs += [(5000, None), (5001, ""), (5002, " \n\t"), (5003, docs[9][1].upper()), (5004, docs[9][1]), (7, docs[7][1])]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(map(tuple, nd.near_duplicate_classes(df).collect())) == _expected(docs)


def test_linked_sets_share_a_part_key():
    rng = np.random.default_rng(1)
    for _ in range(3000):
        n = int(rng.integers(1, 60))
        base = rng.integers(0, 2**63, n, dtype=np.uint64)
        a, b = np.unique(base[rng.random(n) < 0.93]), np.unique(base[rng.random(n) < 0.93])
        both = len(np.intersect1d(a, b))
        if both and 100 * both >= 80 * (len(a) + len(b) - both):
            assert np.intersect1d(nd.part_keys(a), nd.part_keys(b)).size


def test_one_document_per_class_stays(spark):
    text = "one two three four five six seven"
    df = spark.createDataFrame([(3, text, "a"), (1, text, "b"), (2, "other", "c"), (None, "x", "d")], "doc_id long, text string, node string")
    kept = nd.one_per_class(df)
    assert kept.columns == df.columns
    assert sorted(r.node for r in kept.collect()) == ["b", "c", "d"]
    assert nd.one_per_class(df.limit(0)).count() == 0
