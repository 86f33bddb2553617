"""Density clustering: dense groups of points, and scattered noise.

Two points are close within a radius, and a point is core if a given share of all
points is close to it.  Space is cut into a grid of cells a quarter of the radius
wide.  Cells that lie within the radius as a whole are counted, not compared; only
points whose count then still hangs on the cells at the rim are compared with the
points there, in tiles of bounded size.

At most 1 / share balls with that share of all points fit beside each other, so the
cells that hold core points, or are near enough to, number some thousands however
many points there are.  These cells are what reaches the driver, where core cells
are joined into groups.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.operators.neighbours import DEFAULT_TILE_CANDIDATES, DEFAULT_TILE_QUERIES, cell_tiles, feature_matrix
from featurekit.storage import stable

# Cells per radius.
FINENESS = 4

# Squared distances count to so many decimals.
DECIMALS = 8


def _offsets(dims: int, radius: float) -> list[tuple]:
    """Steps from a cell to those within the radius: the steps, and whether all
    points of both cells are close."""
    side, found = radius / FINENESS, []
    for steps in itertools.product(range(-FINENESS - 1, FINENESS + 2), repeat=dims):
        apart = np.abs(steps)
        if round(float(((np.maximum(apart - 1, 0) * side) ** 2).sum()), DECIMALS) <= radius**2:
            found.append((*steps, bool((((apart + 1) * side) ** 2).sum() < radius**2 * (1 - 1e-9))))
    return found


def _squares(left: pa.Table, right: pa.Table) -> np.ndarray:
    total = np.zeros((len(left), len(right)))
    if not total.size:
        return total
    for x, y in zip(feature_matrix(left["_f"], len(left)).T, feature_matrix(right["_f"], len(right)).T):
        total += (x[:, None] - y[None, :]) ** 2
    return np.round(total, DECIMALS)


class _Groups:
    """Cells joined into groups, each known by one of its cells."""

    def __init__(self, cells):
        self.parent = {cell: cell for cell in cells}

    def find(self, cell):
        while self.parent[cell] != cell:
            self.parent[cell] = cell = self.parent[self.parent[cell]]
        return cell

    def join(self, a, b):
        self.parent[self.find(a)] = self.find(b)


def density_clusters(points: DataFrame, point_id: str, features: str, radius: float, share: float) -> DataFrame:
    """``point_id``, ``group_id`` and ``is_core`` of every point.

    A point is core if at least ``share`` of all points, itself included, lie
    within ``radius``.  Core points that are close, directly or through others,
    form a group; another point close to a core point joins the group of the
    nearest one (ties: the lower ``group_id``), and the rest is noise, with NULL.
    Groups are numbered by falling number of core points, then by smallest id.
    ``points`` have unique whole-number ids and finite features of one length.
    """
    spark = points.sparkSession
    first = points.select(F.size(features)).first()
    dims = first[0] if first else 1
    axes = [f"c{j}" for j in range(dims)]
    place = [F.floor(F.col(features)[j] / F.lit(radius / FINENESS)).alias(axis) for j, axis in enumerate(axes)]
    points = stable(points.select(F.col(point_id).alias("_qid"), F.col(features).alias("_f"), *place))
    least = share * points.count()
    offsets = _offsets(dims, radius)
    steps = spark.createDataFrame(offsets, ", ".join(f"d{j} int" for j in range(dims)) + ", inside boolean")

    def around(rows: DataFrame) -> DataFrame:
        """Each row once for every cell near its own: ``t0``, ``t1``, ..."""
        return rows.crossJoin(F.broadcast(steps)).select(
            "*", *[(F.col(a) + F.col(f"d{j}")).alias(f"t{j}") for j, a in enumerate(axes)]
        ).drop(*[f"d{j}" for j in range(dims)])

    targets = [f"t{j}" for j in range(dims)]
    cells = points.groupBy(*axes).agg(F.count("*").alias("n"))
    near = around(cells.drop("n")).join(cells.select("n", *[F.col(a).alias(t) for a, t in zip(axes, targets)]), targets)
    counts = near.groupBy(*axes).agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("sure"), F.sum("n").alias("most"))
    # Only cells that can hold core points; they are few, see above.
    dense = F.broadcast(stable(counts.where(F.col("most") >= least)))

    def tiled(left: DataFrame, right: DataFrame, work: Callable, schema: str) -> DataFrame:
        """``work`` on the rows of ``left`` and the points ``right`` of the cell
        that they look at."""
        left = left.withColumn("_cell", F.xxhash64(*targets))
        # Named anew, as both sides may come from the same table.
        names = {"_qid": "_cid"}
        right = right.select(F.xxhash64(*axes).alias("_cell"), *[F.col(c).alias(names.get(c, c)) for c in right.columns])
        sizes = right.groupBy("_cell").agg(F.count("*").alias("n"))
        plan = left.groupBy("_cell").agg(F.count("*").alias("asked")).join(sizes, "_cell").collect()
        blocks = [(r["_cell"], 1 + (r["asked"] - 1) // DEFAULT_TILE_QUERIES, 1 + (r["n"] - 1) // DEFAULT_TILE_CANDIDATES) for r in plan]
        return cell_tiles(left, right, blocks, spread=True)[0].applyInArrow(work, schema)

    def close(left: pa.Table, right: pa.Table) -> pa.Table:
        found = (_squares(left, right) <= radius**2).sum(axis=1)
        return pa.table({"_qid": left["_qid"], "n": found})

    open_points = points.join(dense, axes)
    rim = around(open_points.where(F.col("sure") < least)).where("NOT inside").select("_qid", "_f", *targets)
    counted = tiled(rim, points, close, "_qid long, n long").groupBy("_qid").agg(F.sum("n").alias("n"))
    total = F.col("sure") + F.when(F.col("sure") >= least, 0).otherwise(F.coalesce("n", F.lit(0)))
    core = stable(open_points.join(counted, "_qid", "left").where(total >= least).select("_qid", "_f", *axes))

    held = {tuple(r[:dims]): tuple(r[dims:]) for r in core.groupBy(*axes).agg(F.count("*"), F.min("_qid")).collect()}
    groups, rims = _Groups(held), []
    for *step, inside in sorted(offsets, key=lambda o: not o[-1]):
        for cell in held:
            other = tuple(a + b for a, b in zip(cell, step))
            if other in held and groups.find(cell) != groups.find(other):
                groups.join(cell, other) if inside else rims.append((*cell, *other))
    if rims:
        pairs = spark.createDataFrame(rims, ", ".join(f"{name} long" for name in [*axes, *targets]))
        asked = core.join(F.broadcast(pairs), axes)

        def linked(left: pa.Table, right: pa.Table) -> pa.Table:
            hit = (_squares(left, right) <= radius**2).any(axis=1)
            return left.select([*axes, *targets]).filter(pa.array(hit)).group_by([*axes, *targets]).aggregate([])

        links = tiled(asked, core, linked, ", ".join(f"{name} long" for name in [*axes, *targets])).distinct()
        for row in links.collect():
            groups.join(tuple(row[:dims]), tuple(row[dims:]))

    sizes: dict = {}
    for cell, (n, low) in held.items():
        before = sizes.get(groups.find(cell), (0, low))
        sizes[groups.find(cell)] = (before[0] - n, min(before[1], low))
    number = {root: i for i, root in enumerate(sorted(sizes, key=sizes.get))}
    named = spark.createDataFrame([(*cell, number[groups.find(cell)]) for cell in held], ", ".join(f"{a} long" for a in axes) + ", group_id int")
    core = core.join(F.broadcast(named), axes)

    def nearest(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"_qid": pa.array([], pa.int64()), "far": pa.array([], pa.float64()), "group_id": pa.array([], pa.int32())})
        right = right.sort_by("group_id")
        squares = _squares(left, right)
        best = squares.argmin(axis=1)
        return pa.table({"_qid": left["_qid"], "far": squares.min(axis=1), "group_id": right["group_id"].take(best)})

    others = points.join(core.select("_qid"), "_qid", "left_anti")
    beside = around(others).select("_qid", "_f", *targets).join(F.broadcast(named.select(*[F.col(a).alias(t) for a, t in zip(axes, targets)])), targets)
    border = tiled(beside, core, nearest, "_qid long, far double, group_id int").where(F.col("far") <= radius**2)
    border = border.groupBy("_qid").agg(F.min(F.struct("far", "group_id"))["group_id"].alias("group_id"))
    found = core.select("_qid", "group_id", F.lit(True).alias("is_core")).unionByName(border.withColumn("is_core", F.lit(False)))
    return points.select("_qid").join(found, "_qid", "left").select(
        F.col("_qid").alias(point_id), "group_id", F.coalesce("is_core", F.lit(False)).alias("is_core")
    )
