"""Shards hold every row once, are level, and number their rows without gaps."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from featurekit.llm.sharding import number_slots, pack_shards


def test_shards_are_level_and_whole(spark):
    rng = random.Random(4)
    docs = [(i, "x" * rng.randint(1, 900) + f" {i}") for i in range(3000)]
    docs += [(5000 + i, "one text in many copies " * 20) for i in range(1500)]  # more than a shard
    docs += [(9000, None), (9001, ""), (9001, ""), (None, "no id"), (9002, "ö" * 40), (9003, "ö" * 40)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    rows = pack_shards(df, shards=8).collect()
    key = lambda i, t: (i is None, i or 0, len((t or "").encode()) + 16, zlib.crc32((t or "").encode()))
    assert sorted((r.doc_id is None, r.doc_id or 0, r["size"], r.text_crc32) for r in rows) == sorted(key(*d) for d in docs)
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(8))
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert max(sizes) - min(sizes) <= 0.01 * sum(sizes) / 8
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    assert len({r.shard for r in rows if r.doc_id in (9002, 9003)}) == 1


def test_slots_over_many_lanes(spark):
    df = spark.range(1000).selectExpr("id", "id % 3 AS g")
    slots = defaultdict(list)
    for r in number_slots(df, "g", ["id"], per_sort=50).collect():
        slots[r.g].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table(spark):
    assert pack_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
