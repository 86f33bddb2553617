"""Exact k-nearest-neighbour search that skips what is too far away.

Space is cut into cells at approximate quantiles of the candidates, about
``CELL_ROWS`` of them each, and every cell knows the box that its candidates
fill.  A search has two steps, both ``cogroup`` joins of bounded tiles that
NumPy computes:

1. each query meets the candidates of its own cell.  Its k-th distance there
   is an upper bound, so only cells whose box is no farther can hold a
   neighbour.  In a cell with too few candidates the bound comes from the
   boxes and counts of the others;
2. each query visits those cells, and the best of all visits are merged.

Candidates with the same coordinates are thinned first to the ``k + 1`` of
smallest id, since no more can be among the k nearest of any query.  So a
point that holds a third of all rows costs no more than any other.

The table of cells is the only thing that reaches the driver and all tasks; its
size is bounded by ``MAX_CELLS``.  For n rows spread over d dimensions a query
meets a few cells instead of n rows.  Queries far outside the data see more of
them, and beyond ``MAX_CELLS * CELL_ROWS`` rows the cells grow.

Distances are summed one dimension at a time, in the order of
``sqrt((a1-b1)^2 + (a2-b2)^2 + ...)`` in SQL.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekit.operators.joins import checked_broadcast
from featurekit.storage import stable

DEFAULT_TILE_QUERIES = 1024
DEFAULT_TILE_CANDIDATES = 4096

# Rows of a tile in the search: the more candidates, the fewer tiles a query has
# to visit.
SEARCH_TILE_QUERIES = 1 << 14
SEARCH_TILE_CANDIDATES = 1 << 17

# Candidates per cell, and cells at most.
CELL_ROWS = 1 << 14
MAX_CELLS = 1 << 17

# Quantiles computed per dimension; cells are cut at some of them.
QUANTILES = 128

# Pairs up to which all are compared, unless the caller sets the size of cells.
FEW_PAIRS = 1 << 28

# Candidates in the smallest boxes of a tile, and queries and pairs compared at once.
LEAF = 32
QUERIES = 2048
PAIRS = 1 << 20

# Room for rounding when a bound is compared with the distance to a box.
SLACK = 1e-9

def block_counts(spark, n_queries: int, n_candidates: int, tile_q: int, tile_c: int) -> tuple[int, int]:
    """Blocks per side: enough that a tile stays within the tile sizes, and
    at least enough tiles to keep the cluster's cores busy."""
    bq = max(1, math.ceil(n_queries / tile_q))
    bc = max(1, math.ceil(n_candidates / tile_c))
    cores = max(1, spark.sparkContext.defaultParallelism)
    # Split queries further (small tiles are cheap) until every core has a tile.
    while bq * bc < cores and bq < max(1, n_queries // 64):
        bq += 1
    return bq, bc


# A task takes so many tiles once every core has a few tasks: starting a task
# costs more than computing a tile.
TILES_PER_TASK = 8
TASKS_PER_CORE = 4


def tile_partitions(spark, n_tiles: int) -> int:
    """Shuffle partitions for a tiled join.

    Tiles are small in bytes but heavy in CPU, so they are repartitioned
    explicitly: adaptive execution would otherwise merge them by size into a
    few long tasks.
    """
    cores = max(1, spark.sparkContext.defaultParallelism)
    return max(1, min(n_tiles, max(TASKS_PER_CORE * cores, n_tiles // TILES_PER_TASK)))


def co_tiled(left, right, keys, n_tiles):
    """Both sides hash-partitioned alike on the tile keys, ready to cogroup
    without a further shuffle."""
    n = tile_partitions(left.sparkSession, n_tiles)
    return left.repartition(n, *keys), right.repartition(n, *keys)


def pandas_dtypes(schema: T.StructType) -> dict[str, str]:
    """pandas dtype names for the fields of an output schema, so an empty
    result still converts to Arrow with the declared types."""
    names = {
        T.LongType: "int64", T.IntegerType: "int32", T.ShortType: "int16", T.ByteType: "int8",
        T.DoubleType: "float64", T.FloatType: "float32", T.BooleanType: "bool",
    }
    return {f.name: names.get(type(f.dataType), "object") for f in schema.fields}


def feature_matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    """Arrays of one length as a matrix."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(rows, -1).astype(np.float64)


class Tree:
    """Points in boxes of about ``LEAF`` of them, the boxes in pairs up to the root."""

    def __init__(self, points: np.ndarray):
        self.depth = max(0, math.ceil(math.log2(max(1, len(points)) / LEAF)))
        parts = [np.arange(len(points))]
        for _ in range(self.depth):
            halves = []
            for part in parts:
                some = points[part]
                order = np.argpartition(some[:, np.ptp(some, axis=0).argmax()], len(part) // 2)
                halves += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
            parts = halves
        self.order = np.concatenate(parts)
        self.points = points[self.order]
        self.start = np.concatenate([[0], np.cumsum([len(part) for part in parts])])
        low, high = (f.reduceat(self.points, self.start[:-1], axis=0) for f in (np.minimum, np.maximum))
        self.boxes = [(low, high)]
        for _ in range(self.depth):
            low, high = low.reshape(-1, 2, low.shape[1]).min(axis=1), high.reshape(-1, 2, high.shape[1]).max(axis=1)
            self.boxes.insert(0, (low, high))

    def away(self, level: int, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Distance of each point to the box of the node beside it."""
        low, high = self.boxes[level]
        gap = np.maximum(np.maximum(low[nodes] - points, points - high[nodes]), 0)
        return np.sqrt(np.einsum("ij,ij->i", gap, gap))

    def home(self, points: np.ndarray, level: int) -> np.ndarray:
        """For each point a node of ``level`` near it."""
        node = np.zeros(len(points), dtype=int)
        for depth in range(1, level + 1):
            left = self.away(depth, points, 2 * node)
            node = 2 * node + (self.away(depth, points, 2 * node + 1) < left)
        return node

    def within(self, points: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point and a leaf whose box is within the point's limit."""
        rows, nodes = np.arange(len(points)), np.zeros(len(points), dtype=int)
        for depth in range(1, self.depth + 1):
            rows, nodes = np.repeat(rows, 2), np.stack([2 * nodes, 2 * nodes + 1], axis=1).ravel()
            near = self.away(depth, points[rows], nodes) <= limit[rows]
            rows, nodes = rows[near], nodes[near]
        return rows, nodes

    def members(self, rows: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row once for every point of the leaf beside it, and that point's place."""
        first, n = self.start[leaves], np.diff(self.start)[leaves]
        return np.repeat(rows, n), np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


def _distances(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool, slack: float, limit: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The distances of all pairs that may count, for some queries at a time:
    places of the queries, and for each of them a row of places of candidates and a
    row of distances, infinite where a pair is not admissible or the row has ended.

    Candidates count if they lie in a box no farther than the query's ``limit``, or,
    without limits, than ``k`` others."""
    a, tree = feature_matrix(queries["_f"], len(queries)), Tree(feature_matrix(candidates["_f"], len(candidates)))
    limit = np.full(len(a), np.inf) if limit is None else limit
    skipped = [(queries["_qid"], candidates["_cid"])] if exclude_self else []
    skipped += [(queries["_g"], candidates["_g"])] if "_g" in queries.column_names else []
    skipped = [(x.to_numpy(), y.to_numpy()[tree.order]) for x, y in skipped]
    columns = tree.points.T.copy()

    def measured(rows: np.ndarray, places: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for x, y in zip(a.T, columns):
            diff = x[rows] - y[places]
            total += np.multiply(diff, diff, out=diff)
        total = np.sqrt(total)
        for x, y in skipped:
            total[x[rows] == y[places]] = np.inf
        return total

    # Any k admissible candidates bound the distance of the k-th: first those of a
    # box near the query, then, if they are too few, those of a box twice as large.
    limit, loose = limit.copy(), np.flatnonzero(np.isinf(limit))
    for level in range(max(0, tree.depth - math.ceil(math.log2(1 + 12 * k / LEAF))), -1, -1):
        short = []
        wide = 1 << (tree.depth - level)
        for some in np.array_split(loose, 1 + len(loose) * wide * LEAF // PAIRS):
            node = tree.home(a[some], level)
            first, last = tree.start[node * wide], tree.start[(node + 1) * wide]
            size = int((last - first).max(initial=0))
            if size < k:
                short.append(some)
                continue
            places = np.minimum(first[:, None] + np.arange(size), last[:, None] - 1)
            far = measured(np.repeat(some, size), places.ravel()).reshape(len(some), size)
            far[first[:, None] + np.arange(size) >= last[:, None]] = np.inf
            bound = np.partition(far, k - 1, axis=1)[:, k - 1]
            limit[some] = np.minimum(limit[some], bound * (1 + SLACK) + slack)
            short.append(some[np.isinf(limit[some])])
        loose = np.concatenate(short)
        if not len(loose):
            break

    free = np.isinf(limit)
    left = np.array_split(np.flatnonzero(free), 1 + int(free.sum()) * len(tree.points) // PAIRS)
    left += np.array_split(np.flatnonzero(~free), 1 + len(a) // QUERIES)
    while left:
        rows = left.pop()
        asked, leaves = tree.within(a[rows], limit[rows])
        if len(rows) > 1 and len(leaves) * LEAF > PAIRS:
            left += np.array_split(rows, 2)
            continue
        asked, places = tree.members(asked, leaves)
        distance = measured(rows[asked], places)
        # Rows of about the same length go together.
        first = np.searchsorted(asked, np.arange(len(rows) + 1))
        length = np.diff(first)
        size = np.frexp(length)[1]
        for some in (np.flatnonzero(size == each) for each in np.unique(size)):
            place = first[some, None] + np.arange(length[some].max())
            ended = place >= first[some + 1, None]
            place[ended] = 0
            yield rows[some], tree.order[places[place]], np.where(ended, np.inf, distance[place])


class Cells:
    """The boxes that candidates fill, and how many any query may count on."""

    def __init__(self, rows: list, dims: int):
        columns = np.array([tuple(row) for row in rows], dtype=object).reshape(len(rows), 4 + 2 * dims)
        self.code, self.part, self.rows, self.sure = columns[:, :4].astype(np.int64).T
        self.low, self.high = columns[:, 4 : 4 + dims].astype(float), columns[:, 4 + dims :].astype(float)

    def within_reach(self, points: np.ndarray, part: int, limit: np.ndarray, k: int, slack: float) -> Iterator[np.ndarray]:
        """For each point the cells, nearest first, that may hold one of its
        ``k`` nearest candidates, which lie within ``limit`` if that is finite."""
        some = np.flatnonzero(self.part == part)
        for i in np.flatnonzero(np.isinf(limit)):
            far = np.maximum(np.abs(points[i] - self.low[some]), np.abs(points[i] - self.high[some]))
            far = np.sqrt((far**2).sum(axis=1))
            order = np.argsort(far)
            enough = np.searchsorted(np.cumsum(self.sure[some][order]), k)
            limit[i] = far[order[enough]] if enough < len(order) else np.inf
        limit = limit * (1 + SLACK) + slack
        step = max(1, PAIRS // max(1, len(some)))
        for start in range(0, len(points), step):
            asked = points[start : start + step]
            away = np.zeros((len(asked), len(some)))
            for x, low, high in zip(asked.T, self.low[some].T, self.high[some].T):
                away += np.maximum(np.maximum(low - x[:, None], x[:, None] - high), 0) ** 2
            away = np.sqrt(away)
            rows, near = np.nonzero(away <= limit[start : start + step, None])
            order = np.lexsort((away[rows, near], rows))
            yield from np.split(self.code[some[near[order]]], np.searchsorted(rows, np.arange(1, len(asked))))


def _route(queries: pa.Table, candidates: pa.Table, cells: Cells, k: int, exclude_self: bool, slack: float, probes: int | None) -> pa.Table:
    """The queries with their bound (``_limit``) and the cells to visit (``_to``)."""
    limit = np.full(len(queries), np.inf)
    if len(candidates) >= k and len(queries):
        for rows, _, distance in _distances(queries, candidates, k, exclude_self, slack):
            if distance.shape[1] >= k:
                limit[rows] = np.partition(distance, k - 1, axis=1)[:, k - 1]
    visits = []
    if len(queries):
        points = feature_matrix(queries["_f"], len(queries))
        visits = [to[:probes] for to in cells.within_reach(points, queries["_w"][0].as_py(), limit, k, slack)]
    reach = np.full(len(queries), np.inf) if probes else limit * (1 + SLACK) + slack
    return queries.append_column("_limit", pa.array(reach)).append_column("_to", pa.array(visits, pa.list_(pa.int64())))


def _nearest(queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool, decimals: int | None, ties: bool) -> pa.Table:
    """The ``k`` nearest candidates of a tile within each query's bound, with
    ``ties`` also those as far as the k-th."""
    left_ids, right_ids, found = [], [], []
    limit, ids = queries["_limit"].to_numpy(), candidates["_cid"].to_numpy()
    slack = 0.0 if decimals is None else 10.0**-decimals
    for asked, near, distance in _distances(queries, candidates, k, exclude_self, slack, limit) if len(queries) and len(candidates) else ():
        reach = limit[asked]
        if distance.shape[1] > k and (loose := np.isinf(reach)).any():
            reach[loose] = np.partition(distance[loose], k - 1, axis=1)[:, k - 1] + slack
        rows, columns = np.nonzero((distance <= reach[:, None]) & (distance < np.inf))
        some = distance[rows, columns]
        if decimals is not None:
            some = np.round(some, decimals)
        # Rows come in order, so sorting moves nothing from one to another.
        order = np.lexsort((ids[near[rows, columns]], some, rows))
        place = np.arange(len(rows))
        if ties:
            fresh = np.ones(len(rows), dtype=bool)
            fresh[1:] = (rows[1:] != rows[:-1]) | (np.diff(some[order]) != 0)
            place = np.maximum.accumulate(np.where(fresh, place, 0))
        order = order[place - np.searchsorted(rows, rows) < k]
        found.append(some[order])
        left_ids.append(asked[rows[order]])
        right_ids.append(near[rows[order], columns[order]])
    rows, columns, distance = (np.concatenate([np.zeros(0, t), *x]) for x, t in ((left_ids, int), (right_ids, int), (found, float)))
    left = [name for name in queries.column_names if name == "_qid" or name.startswith("q_")]
    right = [name for name in candidates.column_names if name == "_cid" or name.startswith("c_")]
    taken = [*queries.select(left).take(rows).columns, *candidates.select(right).take(columns).columns]
    return pa.table([*taken, pa.array(distance)], names=[*left, *right, "distance"])


def _cut(points: DataFrame, dims: int, n: int, cell_rows: int) -> list[list[float]]:
    """Per dimension the values at which cells are cut."""
    steps = [i / QUANTILES for i in range(1, QUANTILES)]
    quantiles = [F.percentile_approx(F.col("_f")[j], steps, 2000).alias(f"_{j}") for j in range(dims)]
    found = points.agg(*quantiles).first()
    bins = min(QUANTILES, math.floor(MAX_CELLS ** (1 / dims)), math.ceil((n / cell_rows) ** (1 / dims)))
    return [sorted({values[round(QUANTILES * i / bins) - 1] for i in range(1, bins)}) for values in found]


def _cell(cuts: list[list[float]]) -> Column:
    """Number of the cell that ``_f`` lies in, apart for each ``_w``."""
    code = F.col("_w")
    for j, values in enumerate(cuts):
        place = reduce(Column.__add__, [(F.col("_f")[j] > value).cast("long") for value in values], F.lit(0).cast("long"))
        code = code * F.lit(len(values) + 1) + place
    return code


def cell_tiles(queries: DataFrame, candidates: DataFrame, blocks: list[tuple[int, int, int]], spread: bool):
    """Both sides grouped alike by cell and block, and the queries' schema there.

    Queries have ``_cell`` and ``_qid``, candidates ``_cell`` and ``_cid``, and
    ``blocks`` the number of query and candidate blocks of each cell.  Without
    ``spread`` only the first block of candidates takes part."""
    spark = queries.sparkSession
    # One row per cell.
    table = F.broadcast(spark.createDataFrame(blocks, "_cell long, _nq long, _nc long"))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    own = lambda column, n: F.pmod(F.xxhash64(column), n)
    q = queries.join(table, "_cell").withColumn("_qb", own("_qid", F.col("_nq")))
    c = candidates.join(table, "_cell").withColumn("_cb", own("_cid", F.col("_nc")))
    q = q.withColumn("_cb", each(F.col("_nc"))) if spread else q.withColumn("_cb", F.lit(0).cast("long"))
    c = (c if spread else c.where("_cb = 0")).withColumn("_qb", each(F.col("_nq")))
    keys = ["_cell", "_qb", "_cb"]
    q, c = co_tiled(q.drop("_nq", "_nc"), c.drop("_nq", "_nc"), keys, sum(nq * (nc if spread else 1) for _, nq, nc in blocks))
    return q.groupBy(*keys).cogroup(c.groupBy(*keys)), q.schema


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    query_id: str,
    candidate_id: str,
    features: str = "features",
    exclude_self: bool = False,
    group: str | None = None,
    within: str | None = None,
    decimals: int | None = None,
    ties: bool = False,
    probes: int | None = None,
    query_payload: Sequence[str] = (),
    candidate_payload: Sequence[str] = (),
    checkpointed: bool = False,
    tile_queries: int = SEARCH_TILE_QUERIES,
    tile_candidates: int = SEARCH_TILE_CANDIDATES,
    cell_rows: int | None = None,
) -> DataFrame:
    """The ``k`` nearest candidates of every query by Euclidean distance.

    Both inputs carry an id column of whole numbers and an ``array<double>``
    feature column of one common length, with finite values.  Ids must be
    unique on each side (on the candidates' side for each value of ``within``).
    Returns ``query_id, rank (1..k), neighbour_id, distance`` plus the payload
    columns; ranks order by distance, then neighbour id.  Queries without any
    admissible candidate are absent.

    ``exclude_self`` skips pairs with equal ids.  ``group`` and ``within`` name
    whole-number columns of both sides, never null: pairs with equal values of
    the first are skipped, pairs with different values of the second as well.
    ``decimals`` rounds distances before they are ranked.  With ``ties`` equal
    distances share a rank, and all candidates as far as the k-th are returned.

    ``probes`` makes the search approximate: each query visits only that many
    cells, its own or the nearest ones.

    Queries are read more than once, so they are checkpointed here, unless
    ``checkpointed`` says that they are cheap to read again already.
    """
    part = F.col(within).cast("long") if within else F.lit(0).cast("long")
    common = [F.col(features).alias("_f"), part.alias("_w"), *([F.col(group).cast("long").alias("_g")] if group else [])]
    q = queries.select(F.col(query_id).alias("_qid"), *common, *[F.col(c).alias(f"q_{c}") for c in query_payload])
    c = candidates.select(F.col(candidate_id).alias("_cid"), *common, *[F.col(c).alias(f"c_{c}") for c in candidate_payload])
    q = q if checkpointed else stable(q)
    same_point = Window.partitionBy("_f", "_w", *(["_g"] if group else [])).orderBy("_cid")
    c = stable(c.withColumn("_n", F.row_number().over(same_point)).where(F.col("_n") <= k + 1).drop("_n"))

    names = [f"q_{x}" for x in query_payload] + [f"c_{x}" for x in candidate_payload]
    types = {f.name: f.dataType for f in [*q.schema, *c.schema]}
    out = T.StructType(
        [T.StructField(n, types[n]) for n in ["_qid", *names[: len(query_payload)], "_cid", *names[len(query_payload) :]]]
        + [T.StructField("distance", T.DoubleType())]
    )
    n, dims = c.agg(F.count("*"), F.coalesce(F.max(F.size("_f")), F.lit(0))).first()
    # A few pairs are compared sooner than cells are found.
    few = cell_rows is None and n * q.count() <= FEW_PAIRS
    cuts = _cut(c, dims, n, cell_rows or CELL_ROWS) if dims and not few else []
    code = _cell(cuts).alias("_cell")
    q, c = q.select("*", code), c.select("*", code)
    ends = [f(F.col("_f")[j]).alias(f"{n}{j}") for n, f in (("low", F.min), ("high", F.max)) for j in range(dims)]
    boxes = c.groupBy("_cell", "_w", *(["_g"] if group else [])).agg(F.count("*").alias("n"), *ends)
    boxes = boxes.groupBy("_cell", "_w").agg(
        F.sum("n"),
        # Admissible for any query: one group or the query itself may be missing.
        F.sum("n") - (F.max("n") if group else F.lit(0)) - F.lit(int(exclude_self)),
        *[F.min(f"low{j}") for j in range(dims)],
        *[F.max(f"high{j}") for j in range(dims)],
    )
    cells = Cells(boxes.collect(), dims)
    blocks = {int(code): 1 + (int(n) - 1) // tile_candidates for code, n in zip(cells.code, cells.rows)}

    def planned(asked: DataFrame) -> list[tuple[int, int, int]]:
        found = asked.groupBy("_cell").count().collect()
        return [(row[0], 1 + (row[1] - 1) // tile_queries, blocks.get(row[0], 1)) for row in found]

    slack = 0.0 if decimals is None else 10.0**-decimals
    if any(cuts):
        tiles, schema = cell_tiles(q, c, planned(q), spread=False)
        route = lambda left, right: _route(left, right, cells, k, exclude_self, slack, probes).drop_columns(["_cell", "_qb", "_cb"])
        schema = T.StructType([f for f in schema if f.name not in ("_cell", "_qb", "_cb")]).add("_limit", T.DoubleType()).add("_to", T.ArrayType(T.LongType()))
        routed = stable(tiles.applyInArrow(route, schema))
        visits = routed.withColumn("_cell", F.explode("_to")).drop("_to")
    else:
        visits = q.withColumn("_limit", F.lit(math.inf))
    tiles, _ = cell_tiles(visits, c, planned(visits), spread=True)
    found = tiles.applyInArrow(lambda left, right: _nearest(left, right, k, exclude_self, decimals, ties), out)

    w = Window.partitionBy("_qid")
    rank = F.rank().over(w.orderBy("distance")) if ties else F.row_number().over(w.orderBy("distance", "_cid"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(
        F.col("_qid").alias(query_id),
        F.col("rank").cast("int"),
        F.col("_cid").alias("neighbour_id"),
        "distance",
        *[F.col(f"q_{c}").alias(c) for c in query_payload],
        *[F.col(f"c_{c}").alias(c) for c in candidate_payload],
    )


# Pairs per task of a full product, and tasks at most.
PRODUCT_PAIRS = 1 << 28
MAX_PRODUCT_TASKS = 20_000


def euclidean(a, b, dims: int):
    """sqrt of the sum of squared differences of two array columns, summed
    left to right over ``dims`` elements as plain arithmetic."""
    total = None
    for j in range(dims):
        d = a[j] - b[j]
        total = d * d if total is None else total + d * d
    return F.sqrt(total)


def pairwise_distance(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    query_id: str,
    candidate_id: str,
    dims: int,
    features: str = "features",
) -> DataFrame:
    """Euclidean distance of every (query, candidate) pair.

    The output is the full product by definition, so it is never stored on the
    way: the larger side is read once, in tasks of ``PRODUCT_PAIRS`` pairs, and
    the smaller one is broadcast, or beyond the bound on broadcasts read again
    for each part of the larger one.
    """
    cores = max(1, queries.sparkSession.sparkContext.defaultParallelism)
    queries = stable(queries.select(F.col(query_id).alias("query_id"), F.col(features).alias("_qf")))
    candidates = stable(candidates.select(F.col(candidate_id).alias("neighbour_id"), F.col(features).alias("_cf")))
    n_queries, n_candidates = queries.count(), candidates.count()
    small, large = (queries, candidates) if n_queries <= n_candidates else (candidates, queries)
    tasks = min(MAX_PRODUCT_TASKS, max(cores, math.ceil(n_queries * n_candidates / PRODUCT_PAIRS)))
    return large.repartition(tasks, large.columns[0]).crossJoin(checked_broadcast(small)).select(
        "query_id", "neighbour_id", euclidean(F.col("_qf"), F.col("_cf"), dims).alias("distance")
    )


def knn_classify(
    queries: DataFrame,
    labelled: DataFrame,
    k: int,
    *,
    row_id: str,
    label: str,
    features: str = "features",
    skip_nearest: int = 0,
    decimals: int | None = None,
) -> DataFrame:
    """Predict each query's label by majority vote of its ``k`` nearest
    labelled rows (ranks ``skip_nearest + 1 .. skip_nearest + k``).

    The most frequent label wins and ties go to the smallest label.  Returns
    ``row_id, predicted, votes``; a query without labelled rows gets NULL
    and 0.
    """
    from featurekit.operators.evaluation import vote

    nb = nearest_neighbours(
        queries.select(row_id, features), labelled.select(row_id, features, label), k + skip_nearest,
        query_id=row_id, candidate_id=row_id, features=features, candidate_payload=[label], decimals=decimals,
    )
    votes = vote(nb, [row_id], label, k, skip_nearest=skip_nearest, k_min=k).where(F.col("k") == k)
    return queries.select(row_id).join(votes, row_id, "left").select(
        row_id, "predicted", F.coalesce("votes", F.lit(0)).cast("int").alias("votes")
    )
