"""Passage search against a direct search over word lists."""

from __future__ import annotations

import hashlib
import random
import re

from featurekit.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items, window=10):
    words, hit, met = _words(text), set(), set()
    for item_id, item in items:
        w = _words(item)
        for at in range(max(1, len(w) - window + 1) if w else 0):
            pattern = w[at : at + window]
            for i in range(len(words) - len(pattern) + 1):
                if words[i : i + len(pattern)] == pattern:
                    hit |= set(range(i, i + len(pattern)))
                    if item_id is not None:
                        met.add(str(item_id))
    return len(words), len(hit), len(met), hashlib.sha256(",".join(sorted(met)).encode()).hexdigest(), bool(hit)


def test_against_direct_search(spark):
    rng = random.Random(5)
    # Few distinct words, so that patterns overlap and repeat.
    text = lambda n: " ".join(rng.choice(["Ab", "ab,", "cé", "d1", "ÉE"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 2, 4, 10, 14]))) for i in range(12)] + [(3, "ab cé ab cé"), (None, "zz yy"), (40, None)]
    docs = [(i, text(rng.randint(0, 400))) for i in range(40)] + [(90, None), (91, ""), (92, "?!"), (93, "zz-yy"), (93, "zz-yy")]
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(map(tuple, decontaminate.contamination_report(d, b).collect()))
    assert got == sorted((i, *_expected(t, items)) for i, t in docs)


def test_spans_are_offsets_of_the_original(spark):
    passage = "Öne two—three FOUR five six seven eight nine ten"
    text = f"É start; {passage}! end"
    d = spark.createDataFrame([(1, text, 5)], "doc_id long, text string, hits int")
    b = spark.createDataFrame([(7, passage.replace("FOUR", "four"))], "item_id long, text string")
    hits = decontaminate.find_passages(d, b, ["doc_id"]).first().hits
    assert [text[s.start : s.end] for s in hits.spans] == [passage]
    assert hits.item_ids == ["7"]
    assert decontaminate.clean_documents(d, b).count() == 0


def test_empty_benchmark_and_documents(spark):
    d = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    b = spark.createDataFrame([], "item_id long, text string")
    assert not decontaminate.contamination_report(d, b).first().contaminated
    assert decontaminate.contamination_report(d.limit(0), b).count() == 0
    assert decontaminate.clean_documents(d, b).columns == d.columns


def test_own_columns_stay(spark):
    d = spark.createDataFrame([(1, "a b", 3, 4, 5), (2, "c d", 3, 4, 5)], "doc_id long, text string, hits int, _hits int, _scanned int")
    b = spark.createDataFrame([(7, "c d")], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.clean_documents(d, b).collect()] == [(1, "a b", 3, 4, 5)]
