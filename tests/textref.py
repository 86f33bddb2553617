"""Plain-Python statements of the text rules, sharing no code with the
library: tokens, the seed-42 Murmur3 term hash and TF-IDF weights."""

from __future__ import annotations

import math
import os
from collections import Counter

import pyarrow.parquet as pq

SEPARATORS = " \t\n\x0b\f\r"
_M = 0xFFFFFFFF


def tokens(text):
    if text is None:
        return None
    t = text.lower()
    if t == "":
        return [""]
    end = len(t)
    while end > 0 and t[end - 1] in SEPARATORS:
        end -= 1
    if end == 0:
        return []
    out, cur = [], []
    for ch in t[:end]:
        if ch in SEPARATORS:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def _rotl(x, r):
    return ((x << r) | (x >> (32 - r))) & _M


def _mix(h, k):
    k = (k * 0xCC9E2D51) & _M
    k = _rotl(k, 15)
    k = (k * 0x1B873593) & _M
    h ^= k
    h = _rotl(h, 13)
    return (h * 5 + 0xE6546B64) & _M


def murmur3(data: bytes, seed: int = 42) -> int:
    h = seed
    n = len(data)
    aligned = n - n % 4
    for i in range(0, aligned, 4):
        h = _mix(h, int.from_bytes(data[i:i + 4], "little"))
    for b in data[aligned:]:
        h = _mix(h, (b - 256 if b > 127 else b) & _M)
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & _M
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & _M
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def bucket(token: str, n: int) -> int:
    return murmur3(token.encode("utf-8")) % n


def sentences(folder: str):
    """{sentence_id: (source, sent_at, sentence)}, one per id."""
    t = pq.read_table(os.path.join(folder, "sentences.parquet")).to_pylist()
    return {r["sentence_id"]: (r["source"], r["sent_at"], r["sentence"]) for r in t}


def term_counts(text, n):
    toks = tokens(text)
    return Counter(bucket(t, n) for t in toks) if toks else Counter()


def idf(docs, n):
    m = len(docs)
    df = Counter()
    for text in docs:
        df.update(set(term_counts(text, n)))
    return {b: (df[b], math.log((m + 1) / (df[b] + 1))) for b in range(n)}
