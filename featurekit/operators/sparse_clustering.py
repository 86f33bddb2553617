"""k-means over sparse vectors of unit length, such as weighted words.

Every pass reads the vectors once: a task turns some of them into a dense block
at a time, assigns them to the nearest centre and returns one sum per cluster.
Only the centres and these sums, k x dimensions numbers, reach the driver.

The first centres are drawn as k-means++ does, each with a probability in
proportion to its squared distance from those before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors made dense at once.
BLOCK_ROWS = 2048

# Share of vectors that may still lie nearer to another cluster's mean.
UNSETTLED = 0.005


def _blocks(batches: Iterator[pa.RecordBatch], dim: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            ids, places, values = batch.slice(at, BLOCK_ROWS).columns
            dense = np.zeros((len(ids), dim))
            dense[np.repeat(np.arange(len(ids)), np.diff(places.offsets.to_numpy())), places.flatten().to_numpy()] = values.flatten().to_numpy()
            yield ids, dense


def _squares(dense: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of unit vectors to each centre."""
    return np.maximum(1 - 2 * dense @ centres.T + (centres**2).sum(axis=1), 0)


def distances(vectors: DataFrame, centres: np.ndarray, means: np.ndarray | None = None) -> DataFrame:
    """``id``, ``cluster`` of the nearest centre (ties: the lower) and the
    ``distance`` to it, or to that cluster's row of ``means``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, dense in _blocks(batches, centres.shape[1]):
            cluster = _squares(dense, centres).argmin(axis=1)
            far = np.sqrt(((dense - (centres if means is None else means)[cluster]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(far)], names=["id", "cluster", "distance"])

    return vectors.mapInArrow(run, f"id {vectors.schema['id'].dataType.simpleString()}, cluster int, distance double")


def _pass(vectors: DataFrame, before: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sums and sizes of the clusters of ``centres``, and how many vectors had
    another cluster ``before``."""
    k, dim = centres.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes, moved = np.zeros((k, dim)), np.zeros(k, dtype=np.int64), np.zeros(k, dtype=np.int64)
        for _, dense in _blocks(batches, dim):
            cluster = _squares(dense, centres).argmin(axis=1)
            sums += np.eye(k)[cluster].T @ dense
            sizes += np.bincount(cluster, minlength=k)
            moved += np.bincount(cluster[cluster != _squares(dense, before).argmin(axis=1)], minlength=k)
        columns = [pa.array(np.arange(k, dtype=np.int32)), pa.array(list(sums)), pa.array(sizes), pa.array(moved)]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "sums", "size", "moved"])

    parts = vectors.mapInArrow(run, "cluster int, sums array<double>, size long, moved long")
    sums, sizes, moved = np.zeros((k, dim)), np.zeros(k, dtype=np.int64), 0
    summed = parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("total"))
    for row in summed.collect():
        sums[row.cluster, row.pos] = row.total
    for row in parts.groupBy("cluster").agg(F.sum("size").alias("size"), F.sum("moved").alias("moved")).collect():
        sizes[row.cluster], moved = row.size, moved + row.moved
    return sums, sizes, moved


def _draw(vectors: DataFrame, centres: np.ndarray, seed: int) -> np.ndarray | None:
    """One more centre; None if every vector equals one of ``centres``."""
    uniform = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 1) / F.lit(float(1 << 52) + 1)
    far = distances(vectors, centres) if len(centres) else vectors.select("id", F.lit(1.0).alias("distance"))
    far = far.where(F.col("distance") > 1e-6)
    chosen = far.orderBy((F.log(uniform) / (F.col("distance") * F.col("distance"))).desc(), "id").first()
    if chosen is None:
        return None
    row = vectors.where(F.col("id") == chosen["id"]).first()
    dense = np.zeros(centres.shape[1])
    dense[row["idx"]] = row["val"]
    return dense


def sparse_kmeans(vectors: DataFrame, dim: int, k: int, seed: int = 1) -> DataFrame:
    """``id``, ``cluster_id`` and ``distance`` to the mean of its cluster for
    each of the ``vectors``, which have a unique ``id`` and unit length, given by
    ``idx`` (array<int>, below ``dim``) and ``val`` (array<double>).  They are read
    many times: they come from a checkpoint.

    Clusters are numbered by falling size, then by smallest id; there are fewer
    than ``k`` if there are fewer distinct vectors.  At most ``UNSETTLED`` of the
    vectors lie nearer to another cluster's mean than to their own.
    """
    vectors = vectors.select("id", "idx", "val")
    centres = np.zeros((0, dim))
    while len(centres) < k and (drawn := _draw(vectors, centres, seed + len(centres))) is not None:
        centres = np.vstack([centres, drawn])
    if not len(centres):
        return vectors.selectExpr("id", "0 AS cluster_id", "0D AS distance")
    sums, sizes, _ = _pass(vectors, centres, centres)
    while True:
        before = centres
        for empty in np.flatnonzero(sizes == 0):
            sums[empty], sizes[empty] = _draw(vectors, centres, seed + k + int(empty)), 1
        centres = sums / sizes[:, None]
        found, counts, moved = _pass(vectors, before, centres)
        # Cells of ``before`` have these means; few vectors would change now.
        if moved <= UNSETTLED * counts.sum() and (sizes > 0).all():
            break
        sums, sizes = found, counts
    rows = distances(vectors, before, centres)
    order = rows.groupBy("cluster").agg(F.count("*").alias("n"), F.min("id").alias("first")).orderBy(F.desc("n"), "first").collect()
    names = F.create_map(*[F.lit(x) for i, row in enumerate(order) for x in (row.cluster, i)])
    return rows.select("id", names[F.col("cluster")].alias("cluster_id"), "distance")
