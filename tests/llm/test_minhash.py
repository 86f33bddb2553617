"""MinHash classes against all pairs compared directly."""

from __future__ import annotations

import random
import re

import numpy as np

from featurekit.llm import minhash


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
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                root[find(i)] = find(j)
    low = {}
    for i, (doc_id, _) in enumerate(docs):
        low[find(i)] = min(doc_id, low.get(find(i), doc_id))
    return sorted((d, len(s), low[find(i)], low[find(i)] == d) for i, ((d, _), s) in enumerate(zip(docs, sets)))


def test_classes_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 12 * minhash.LEAST_LOAD)
    rng = random.Random(8)
    word = lambda: f"W{rng.randint(0, 3000)}é"
    docs = []
    for length in [1, 3, 5, 6, 10, 11, 12, 14, 30, 80, 200, 900]:
        for _ in range(3):
            base = [word() for _ in range(length)]
            for copy in range(14):
                words = list(base)
                # Changes on either side of the threshold, and chains of them.
                for _ in range(rng.randint(0, max(1, length // 40))):
                    words[rng.randrange(len(words))] = word()
                docs.append((len(docs), " ".join(words[: len(words) - rng.randint(0, length // 12)])))
                base = words if copy % 3 == 0 else base
    passage = " ".join(word() for _ in range(60))
    docs += [(len(docs) + i, passage + " " + " ".join(word() for _ in range(rng.choice([4, 6, 8, 14])))) for i in range(60)]
    docs += [(5000, None), (5001, ""), (5002, " \n\t"), (5003, docs[9][1].upper()), (5004, docs[9][1]), (5004, docs[9][1])]
    rng.shuffle(docs)
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, node int")
    assert sorted(map(tuple, minhash.minhash_classes(df).collect())) == _expected(docs)


def test_chains_of_links_hold_together(spark):
    docs = []
    for chain in range(40):
        rng = random.Random(chain)
        words = [f"w{rng.randrange(10**6)}" for _ in range(104)]
        for i in range(6):
            docs.append((10 * chain + i, " ".join(words)))
            # Only neighbours in the chain link, and many of their keys are theirs alone.
            words = words[7:] + [f"w{rng.randrange(10**6)}" for _ in range(7)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(map(tuple, minhash.minhash_classes(df).collect())) == _expected(docs)


def test_sketches_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(4)
    for size in (1, 7, 150, 3000):
        shares = []
        for _ in range(60):
            both = rng.integers(0, 2**63, size, dtype=np.uint64)
            own = rng.integers(0, 2**63, (2, size // 7), dtype=np.uint64)
            bins = minhash.sketches([np.concatenate([both, o]) for o in own])
            assert not (bins == minhash._FREE).any()
            shares.append((bins[0] == bins[1]).mean())
        assert abs(np.mean(shares) - size / (size + 2 * (size // 7))) < 0.02


def test_rows_without_id_and_empty_table(spark):
    text = "one two three four five six seven"
    df = spark.createDataFrame([(3, text), (None, text), (1, "other"), (None, "x")], "doc_id long, text string")
    got = sorted(map(tuple, minhash.minhash_classes(df).collect()), key=str)
    assert got == [(1, 1, 1, True), (3, 3, 3, True), (None, 1, None, False), (None, 3, 3, False)]
    assert minhash.minhash_classes(df.limit(0)).count() == 0
