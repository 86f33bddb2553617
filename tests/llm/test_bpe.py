"""Token ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from featurekit.llm import bpe

# Made-up texts that meet the edges of the split pattern.
TEXTS = [
    "",
    None,
    "plain words, it's fine",
    "a" * 5000 + " " * 70 + "é" * 300,
    "½ Ⅷ ² x\x1cy\u0085z  ",
    "</s><|endoftext|> 12 345",
    "same",
    "same",
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks.codec().ranks, special_tokens={}
    )


def test_random_strings_match_library(ranks, library):
    rng = random.Random(3)
    parts = ["'s", " ", "  ", "\n", "ab", "Zé", "ß", "1", "٣", "½", "_", "!", "́", "\x1c", "一", "😀", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 90))) for _ in range(500)]
    got = [np.frombuffer(x, dtype=np.int32).tolist() for x in ranks.codec().encode(texts)]
    assert got == [library.encode_ordinary(t) for t in texts]


def test_every_character_is_classed_as_in_the_library(ranks, library):
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}'s 1{c} {c}\n" for c in every[i : i + 2000]) for i in range(0, len(every), 2000)]
    for i, text in enumerate(texts):
        pieces = ranks.codec().split(text)
        assert "".join(pieces) == text
        if i < 34 or i % 100 == 0:
            got = np.frombuffer(next(iter(ranks.codec().encode([text]))), dtype=np.int32).tolist()
            assert got == library.encode_ordinary(text), hex(ord(every[2000 * i]))


def test_digests(spark, ranks, library):
    docs = spark.createDataFrame(
        [(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string"
    )
    rows = {r.doc_id: r for r in bpe.token_digests(docs, ranks).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_keeps_other_columns_and_empty_table(spark, ranks):
    docs = spark.createDataFrame([(1, "a b", "x")], "doc_id long, text string, `odd name` string")
    out = bpe.encode_texts(docs, ranks)
    assert out.columns == ["doc_id", "text", "odd name", "token_ids"]
    assert out.first()["odd name"] == "x"
    assert bpe.token_digests(docs.limit(0), ranks).count() == 0
