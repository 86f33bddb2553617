"""Approximate nearest neighbours by inner product.

Vectors are lifted onto a sphere, which turns the largest inner product into
the smallest distance, and projected onto a few random directions drawn from a
stable (normal) distribution.  The squared length of a projected difference,
over the true one, follows a chi-square distribution.  A kd-tree over the
projections hands out candidates nearest first; each is verified with its true
inner product, and the search stops once the chi-square distribution says that
a better neighbour would have come up by now with probability ``CONFIDENCE``.

Rows are indexed in blocks of bounded size, one tree each; every query visits
every block and the best of all blocks are kept.  The queries of a task search
together: in each round all that go on take their next leaves, and a leaf is
verified for all who want it by one matrix product.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.sources.tables import read_table
from featurekit.storage import materialize

DIRECTIONS = 8  # even, for the closed form of the chi-square distribution
CONFIDENCE = 0.3
LEAF_ROWS = 256

# Share of the leaves that a query takes in one round.
ROUND_SHARE = 1 / 4

# Rows per tree, and queries that meet it in one task.
BLOCK_ROWS = 20_000
QUERY_ROWS = 500


def chi_square(x: np.ndarray, degrees: int = DIRECTIONS) -> np.ndarray:
    """Distribution function of chi-square for an even number of degrees."""
    term = total = np.ones_like(x)
    for i in range(1, degrees // 2):
        term = term * x / 2 / i
        total = total + term
    return 1 - np.exp(-x / 2) * total


class ProjectionTree:
    """A kd-tree over projected points: ``leaves`` hold rows, within boxes from
    ``low`` to ``high``."""

    def __init__(self, points: np.ndarray):
        self.leaves: list[np.ndarray] = []
        self._split(points, np.arange(len(points)))
        self.low = np.array([points[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in self.leaves])

    def _split(self, points: np.ndarray, rows: np.ndarray) -> None:
        if len(rows) <= LEAF_ROWS:
            self.leaves.append(rows)
            return
        axis = int(np.argmax(np.ptp(points[rows], axis=0)))
        rows = rows[np.argpartition(points[rows, axis], len(rows) // 2)]
        self._split(points, rows[: len(rows) // 2])
        self._split(points, rows[len(rows) // 2 :])

    def distances(self, queries: np.ndarray) -> np.ndarray:
        """Squared distance of each query to the box of each leaf."""
        total = np.zeros((len(queries), len(self.leaves)))
        for query, low, high in zip(queries.T, self.low.T, self.high.T):
            total += np.maximum(np.maximum(low - query[:, None], query[:, None] - high), 0) ** 2
        return total


def verified(ids: np.ndarray, lifted: np.ndarray, query_ids: np.ndarray, units: np.ndarray, k: int) -> np.ndarray:
    """Inner product of each query (a row of ``units``, as long as the rows of
    ``lifted``) with the rows that its search visits, minus infinity elsewhere."""
    directions = np.random.default_rng(7).standard_normal((lifted.shape[1], DIRECTIONS))
    tree = ProjectionTree(lifted @ directions)
    far = tree.distances(units @ directions)
    order = np.argsort(far, axis=1)
    scores = np.full((len(units), len(ids)), -np.inf)
    step, active, longest = max(1, int(len(tree.leaves) * ROUND_SHARE)), np.arange(len(units)), 2 * (units[0] @ units[0])
    for at in range(0, len(tree.leaves), step):
        wanted = np.zeros((len(active), len(tree.leaves)), dtype=bool)
        np.put_along_axis(wanted, order[active, at : at + step], True, axis=1)
        for leaf, asked in zip(tree.leaves, wanted.T):
            who = active[asked]
            if len(who):
                found = units[who] @ lifted[leaf].T
                found[query_ids[who, None] == ids[leaf]] = -np.inf
                scores[np.ix_(who, leaf)] = found
        if at + step >= len(tree.leaves) or len(ids) < k:
            continue
        # Squared distance of the k-th best, on the sphere.
        radius = longest - 2 * np.partition(scores[active], -k, axis=1)[:, -k]
        following = far[active, order[active, at + step]]
        active = active[chi_square(following / np.maximum(radius, 1e-300)) < CONFIDENCE]
        if not len(active):
            break
    return scores


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of one block for each query."""
    if queries.empty or rows.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    data, ids = np.stack(rows["vector"].to_list()), rows["vec_id"].to_numpy()
    asked, query_ids = np.stack(queries["vector"].to_list()), queries["vec_id"].to_numpy()
    # Scaled by the longest vector, so that no finite component overflows.
    lifted = data / np.abs(data).max()
    squares = (lifted**2).sum(axis=1)
    lifted = np.column_stack([lifted, np.sqrt(np.maximum(squares.max() - squares, 0))])
    units = asked / np.abs(asked).max(axis=1, keepdims=True)
    units *= math.sqrt(squares.max()) / np.linalg.norm(units, axis=1, keepdims=True)
    scores = verified(ids, lifted, query_ids, np.column_stack([units, np.zeros(len(units))]), k)
    least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), -np.inf)
    # All as good as the k-th: rounding must not decide between equal vectors.
    place, row = np.nonzero((scores >= least[:, None] - 1e-12 * squares.max()) & (scores > -np.inf))
    score = np.concatenate([(data[row[i : i + 50_000]] * asked[place[i : i + 50_000]]).sum(axis=1) for i in range(0, max(1, len(row)), 50_000)])
    best = np.lexsort((ids[row], -score, place))
    place = place[best]
    top = np.arange(len(place)) - np.searchsorted(place, place) < k
    return pd.DataFrame({"query_id": query_ids[place[top]], "vec_id": ids[row[best][top]], "score": score[best][top]})


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: for each row of
    ``queries`` the ``k`` rows of ``vectors`` with the largest inner product
    found, the query's own id left out; ties go to the smaller id.

    Both have ``vec_id`` and ``embedding``.  Vectors that are null, zero, of
    another length than most or hold a null or non-finite component take no
    part, nor do rows without id; rows that repeat an id are searched once.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")
    sound = lambda df: (
        df.select(F.col("vec_id").cast("long"), vector.alias("vector"))
        .where("vec_id IS NOT NULL AND vector IS NOT NULL AND exists(vector, x -> x <> 0)")
        .where("forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
        .groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    rows = materialize(sound(vectors), spark, "neighbours", "vectors")
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = common["n"] if common else 0
    rows = rows.where(F.size("vector") == length)
    asked = materialize(sound(queries).where(F.size("vector") == length), spark, "neighbours", "queries")
    blocks, groups = 1 + rows.count() // BLOCK_ROWS, 1 + asked.count() // QUERY_ROWS
    # A tree meets its queries in one task: each side is repeated once per block
    # of the other.
    rows = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    )
    asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    )
    found = asked.groupBy("block", "part").cogroup(rows.groupBy("block", "part")).applyInPandas(
        lambda q, r: search_block(q, r, k), "query_id long, vec_id long, score double"
    )
    ranked = found.selectExpr("*", "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank")
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest rows of every 20th row of ``embeddings``."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)
