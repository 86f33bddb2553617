"""Brute-force NumPy versions of the scaled neighbour jobs.

They share nothing with the library but the definitions: every pair's
distance is computed, neighbours are ranked by (distance, id) and votes are
counted in plain Python.  Statistics follow the library's exact-sum rule:
the exact sum of each value's shortest text form, rounded once.
"""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import numpy as np

from tests.oracle import duck

MEASURES = ("culm_len", "culm_wid", "bract_len", "bract_wid")


def exact_stats(x: np.ndarray):
    n = len(x)
    mean = float(sum(Fraction(repr(float(v))) for v in x)) / n
    if n < 2:
        return mean, None
    ss = sum(Fraction(repr(float((v - mean) * (v - mean)))) for v in x)
    return mean, math.sqrt(float(ss) / (n - 1))


def specimen_sets(folder: str):
    finite = " AND ".join(f"isfinite({c})" for c in MEASURES)
    base = f"WITH s AS (SELECT DISTINCT ON (specimen_id) * FROM specimens) SELECT specimen_id, class, {', '.join(MEASURES)}, (('0x' || substr(md5('42:' || specimen_id::VARCHAR), 1, 8))::BIGINT % 5)::INTEGER AS fold FROM s WHERE {finite}"
    lab = duck(folder, base + " AND class IS NOT NULL")
    qry = duck(folder, base + " AND class IS NULL")
    return lab, qry


def zscore(x: np.ndarray, stats):
    out = np.zeros_like(x)
    for j, (m, sd) in enumerate(stats):
        if sd is not None and sd != 0:
            out[:, j] = (x[:, j] - m) / sd
    return out


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    acc = np.zeros((len(a), len(b)))
    for j in range(a.shape[1]):
        d = a[:, j][:, None] - b[:, j][None, :]
        acc += d * d
    return np.sqrt(acc)


def ranked(dist_row: np.ndarray, ids: np.ndarray, allowed: np.ndarray):
    idx = np.flatnonzero(allowed)
    order = np.lexsort((ids[idx], dist_row[idx]))
    return idx[order]


def vote(labels):
    if not labels:
        return None, 0
    c = Counter(labels)
    best = max(c.values())
    return min(l for l, n in c.items() if n == best), best
