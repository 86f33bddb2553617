"""Groups of documents whose word shingles overlap by a Jaccard similarity of
at least ``SIMILARITY``, found exactly by a parity-sketch join.

A sketch cuts the space of shingle hashes into parts and XORs the hashes that
fall into each.  A shingle that only one of two documents has changes one part,
so the number of differing parts is at most the symmetric difference, which a
linked pair keeps within ``gap`` of its sizes.  Documents are sketched per size
band with more parts than that gap allows to differ; by the pigeonhole principle
a linked pair then shares one of the ``gap + 1`` parts that come first in a
fixed order (parts with most shingles first, as these are the most telling).

Documents with equal shingle sets are one node.  Nodes that share a part form a
candidate group, and a group is settled in two steps, so that a thousand near
copies do not make a million pairs:

1. every node is verified against one partner: of the most central nodes of
   its groups, which share most parts overall, the one it shares most with;
2. groups that still span several classes compare the nodes of different
   classes by bit sketches, whose Hamming distance also bounds the symmetric
   difference.  First each node is verified against the nearest it finds, then,
   in groups that are still open, against all that pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm.shingles import mix, shingle_set
from featurekit.operators.joins import checked_broadcast
from featurekit.sources.tables import read_table
from featurekit.storage import materialize

# Two documents link when 100 * shared >= SIMILARITY * union.
SIMILARITY = 80

# Text bytes whose parts one task sorts together.
BUCKET_BYTES = 48 << 20

# Nodes of an unsettled group compared at once.
BLOCK_NODES = 1500

BATCH_ROWS = 2000


def gap(total: int | np.ndarray):
    """Largest symmetric difference of a linked pair whose sizes sum to
    ``total``."""
    return total * (100 - SIMILARITY) // (100 + SIMILARITY)


def _bands() -> list[int]:
    """First size of each band; a set links only within its own band and the
    next one."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(edges[-1] * 100 // SIMILARITY + 1)
    return edges


_BANDS = np.array(_bands())


def part_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of the parts by which a set is joined, in its own band and, as the
    larger partner, in the one below."""
    n, keys = len(shingles), []
    own = int(np.searchsorted(_BANDS, n, side="right")) - 1
    for band in range(max(0, own - 1), own + 1):
        # The partner is at most 100 / SIMILARITY times as large, or, in the
        # band below, no larger than this set.
        most = int(gap(n + n * 100 // SIMILARITY)) if band == own else int(gap(2 * n))
        widest = int(_BANDS[band + 1]) - 1
        parts = 3 * (int(gap(widest + widest * 100 // SIMILARITY)) + 1) // 2
        most = min(most, parts - 1)
        part = (mix(shingles + np.uint64(band)) % np.uint64(parts)).astype(np.int64)
        value = np.zeros(parts, dtype=np.uint64)
        np.bitwise_xor.at(value, part, shingles)
        count = np.bincount(part, minlength=parts)
        key = mix(value + mix(np.arange(parts, dtype=np.uint64) * np.uint64(64) + np.uint64(band)))
        keys.append(key[np.lexsort((key, -count))[: most + 1]])
    return np.concatenate(keys)


def bit_sketch(shingles: np.ndarray) -> bytes:
    """Parity of the number of shingles per bit; at least two bits a shingle,
    and a power of two, so that a longer sketch folds onto a shorter one."""
    bits = max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _folded(sketch: bytes, size: int) -> int:
    """The sketch folded onto ``size`` bytes, as a number."""
    bits, width = int.from_bytes(sketch, "little"), len(sketch)
    while width > size:
        width //= 2
        bits = bits & ((1 << 8 * width) - 1) ^ bits >> 8 * width
    return bits


def tile_pairs(rows: list[tuple], nearest: bool = False) -> list[tuple[int, int]]:
    """Pairs of nodes that may link, of rows (node, class, block, size, sketch)
    in ascending size.  Rows of one class, or of one block unless that is None,
    are not paired.  With ``nearest``, each row is paired at most with the
    nearest one after it and the nearest one before it."""
    found, width, bits = [], 0, {}
    best: dict[int, tuple[int, int, int]] = {}
    for i, (node, label, block, size, sketch) in enumerate(rows):
        if len(sketch) != width:
            width, bits = len(sketch), {}
        for j in range(i + 1, len(rows)):
            other, other_label, other_block, other_size, other_sketch = rows[j]
            if other_size * SIMILARITY > size * 100:
                break
            if other_label == label or (block is not None and other_block == block):
                continue
            for k, s in ((i, sketch), (j, other_sketch)):
                if k not in bits:
                    bits[k] = _folded(s, width)
            far = (bits[i] ^ bits[j]).bit_count()
            if far > gap(size + other_size):
                continue
            if not nearest:
                found.append((node, other))
                continue
            for key in (2 * i, 2 * j + 1):
                if key not in best or far < best[key][0]:
                    best[key] = (far, node, other)
    return found + [(a, b) for _, a, b in best.values()]


def node_of(shingles: np.ndarray) -> int:
    """64-bit identity of a shingle set."""
    return int(mix(np.bitwise_xor.reduce(mix(shingles ^ np.uint64(77))) + shingles.sum() + np.uint64(len(shingles))).view(np.int64))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(at, BATCH_ROWS) for b in batches for at in range(0, b.num_rows, BATCH_ROWS))


def sketch_documents(docs: DataFrame, buckets: int) -> DataFrame:
    """Two kinds of rows.  With ``bucket`` -1: a document's ``doc_id``,
    ``n_shingles`` and ``node`` (null without words).  Otherwise: part keys of
    many nodes packed together, as ``keys`` and the ``nodes`` they belong to."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            ids, sizes, nodes, seen = batch.column(0).to_pylist(), [], [], {}
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text)
                node = node_of(shingles) if len(shingles) else None
                sizes.append(len(shingles))
                nodes.append(node)
                if node is not None and node not in seen:
                    seen[node] = part_keys(shingles)
            n = len(ids)
            rows = [[-1] * n, ids, sizes, nodes, [None] * n, [None] * n]
            if seen:
                keys = np.concatenate(list(seen.values()))
                owners = np.repeat(np.array(list(seen), dtype=np.int64), [len(k) for k in seen.values()])
                target = (keys % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(target, kind="stable")
                cuts = np.searchsorted(target[order], np.arange(buckets + 1))
                for bucket in np.flatnonzero(np.diff(cuts)).tolist():
                    some = order[cuts[bucket] : cuts[bucket + 1]]
                    row = [bucket, None, None, None, keys[some].tobytes(), owners[some].tobytes()]
                    for column, value in zip(rows, row):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(rows, schema)], schema=schema)

    schema = pa.schema(
        [("bucket", pa.int32()), ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("keys", pa.binary()), ("nodes", pa.binary())]
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "bucket int, doc_id long, n_shingles long, node long, keys binary, nodes binary"
    )


def candidate_groups(packed: DataFrame) -> DataFrame:
    """``group``, ``node``, ``weight``: nodes that share a part.  Parts shared
    by the same nodes are one group, weighted by their number."""

    def gather(batch: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in batch.column("keys").combine_chunks()])
        nodes = np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.int64) for x in batch.column("nodes").combine_chunks()])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        shared = np.zeros(len(keys) + 1, dtype=bool)
        shared[1:-1] = keys[1:] == keys[:-1]
        shared = shared[1:] | shared[:-1]
        keys, nodes = keys[shared], nodes[order[shared]]
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        once = np.ones(len(keys), dtype=bool)
        once[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        keys, nodes = keys[once], nodes[once]
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1))) if len(keys) else np.zeros(0, dtype=int)
        lengths = np.diff(starts, append=len(keys))
        if len(keys):
            same = np.bitwise_xor.reduceat(mix(nodes.view(np.uint64)), starts)
            same = mix(same + lengths.astype(np.uint64))
            _, first, weight = np.unique(same, return_index=True, return_counts=True)
            keep = np.zeros(len(starts), dtype=np.int64)
            keep[first] = weight
            keep[lengths < 2] = 0
            weights = np.repeat(keep, lengths)
            groups = np.repeat(same.view(np.int64), lengths)
        else:
            weights = groups = np.zeros(0, dtype=np.int64)
        some = weights > 0
        return pa.table({"group": groups[some], "node": nodes[some], "weight": weights[some]})

    found = packed.select("bucket", "keys", "nodes").groupBy("bucket").applyInArrow(gather, "group long, node long, weight long")
    # The same nodes may share parts in several buckets.
    return found.groupBy("group", "node").agg(F.sum("weight").alias("weight"))


def linked_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of nodes whose ``sets`` are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= SIMILARITY * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    return pairs.join(left, "a").join(right, "b").where(similar("left", "right")).select("a", "b")


def connected(links: DataFrame, spark: SparkSession) -> DataFrame:
    """``node``, ``class``: the smallest node reachable over ``links``, for all
    nodes that have one.  Each round points every node and its neighbours at the
    smallest one near it; rounds grow with the logarithm of the longest chain."""
    edges = links.select("a", "b")
    while True:
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        near = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # Neighbours above a node move to its smallest neighbour, then those
        # below it do; what remains is a star around each class's smallest.
        large = both.where("b > a").join(near, "a").selectExpr("b AS a", "low AS b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(down, "a").selectExpr("b AS a", "low AS b").where("a <> b")
        new = small.unionByName(down.selectExpr("a", "low AS b")).where("a <> b").distinct()
        new = materialize(new, spark, "near_duplicates", "links")
        if not new.exceptAll(edges).limit(1).count() and not edges.exceptAll(new).limit(1).count():
            return new.selectExpr("a AS node", "b AS class").unionByName(new.selectExpr("b AS node", "b AS class").distinct())
        edges = new


def unsettled_pairs(groups: DataFrame, classes: DataFrame, sets: DataFrame, nearest: bool) -> DataFrame:
    """Pairs of nodes of different classes that share a group and whose bit
    sketches allow a link.  Large groups are compared in blocks."""
    labelled = groups.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    spans = labelled.groupBy("group").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("size"))
    open_groups = spans.where("low <> high").selectExpr("group", f"CAST(ceil(size / {BLOCK_NODES}) AS INT) AS blocks")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = labelled.join(open_groups, "group").withColumn("block", block)
    tiles = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).selectExpr(
        "group", "node", "class", "block", "least(block, other) AS i", "greatest(block, other) AS j"
    )
    tiles = tiles.join(sets.select("node", "n_shingles", "sketch"), "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, rows = None, []
        for batch in batches:
            found: list[tuple[int, int]] = []
            for key, *row in zip(zip(*(batch.column(i).to_pylist() for i in range(3))), *(c.to_pylist() for c in batch.columns[3:])):
                if key != tile:
                    found += tile_pairs(rows, nearest)
                    tile, rows = key, []
                # Within a block all pairs count, across two those between them.
                rows.append((row[0], row[1], row[2] if key[1] != key[2] else None, row[3], row[4]))
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], schema=schema)
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in tile_pairs(rows, nearest)], schema=schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    dealt = tiles.select("group", "i", "j", "node", "class", "block", "n_shingles", "sketch").repartition("group", "i", "j")
    pairs = dealt.sortWithinPartitions("group", "i", "j", "n_shingles").mapInArrow(compare, "a long, b long")
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Words are runs of characters other than ASCII blanks, ASCII letters in
    lower case; a document is the set of its runs of five words, or the whole
    sequence if it has fewer.  ``component_id`` is the smallest ``doc_id`` that
    links lead to.  A document without words has no shingles and stands alone.
    Rows that repeat an id are answered one by one; a row without id is grouped
    but names no class, and its own class may be null.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sketched = materialize(sketch_documents(docs, 8 + size // BUCKET_BYTES), spark, "near_duplicates", "sketches")
    members = sketched.where("bucket = -1").select("doc_id", "n_shingles", "node")
    groups = materialize(candidate_groups(sketched.where("bucket >= 0")), spark, "near_duplicates", "groups")

    # One text per node that is in a group, as a sorted set.
    wanted = members.join(groups.select("node").distinct(), "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = [shingle_set(text) for text in batch.column(1).to_pylist()]
            # A repeated id may stand for another text.
            same = [i for i, (node, s) in enumerate(zip(batch.column(0).to_pylist(), sets)) if len(s) and node_of(s) == node]
            sets = [sets[i] for i in same]
            columns = [batch.column(0).take(pa.array(same, pa.int64())), [len(s) for s in sets], [bit_sketch(s) for s in sets], [s.tobytes() for s in sets]]
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [columns[0], *(pa.array(c, k) for c, k in zip(columns[1:], kinds[1:]))], names=["node", "n_shingles", "sketch", "shingles"]
            )

    texts = docs.select("doc_id", "text").join(checked_broadcast(wanted), docs["doc_id"].eqNullSafe(wanted["doc_id"]))
    sets = texts.select("node", "text").mapInArrow(collect_sets, "node long, n_shingles long, sketch binary, shingles binary")
    sets = materialize(sets.dropDuplicates(["node"]), spark, "near_duplicates", "sets")

    central = groups.join(groups.groupBy("node").agg(F.sum("weight").alias("total")), "node")
    first = central.groupBy("group").agg(F.max_by("node", F.struct("total", "node")).alias("a"))
    stars = groups.join(first, "group").where("node <> a").groupBy("node", "a").agg(F.sum("weight").alias("weight"))
    nearest = stars.groupBy("node").agg(F.max_by("a", F.struct("weight", "a")).alias("a")).selectExpr("a", "node AS b")
    links = materialize(linked_pairs(nearest, sets), spark, "near_duplicates", "star_links")
    classes = connected(links, spark)
    for nearest_only in (True, False):
        more = linked_pairs(unsettled_pairs(groups, classes, sets, nearest_only), sets)
        more = materialize(more, spark, "near_duplicates", "more_links")
        # Classes found so far are links too: each node to its class's smallest.
        classes = connected(classes.selectExpr("node AS a", "class AS b").where("a <> b").unionByName(more), spark)

    labelled = members.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    labelled = materialize(labelled, spark, "near_duplicates", "labelled")
    names = labelled.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n"))
    shared = names.where("n > 1").drop("n")
    return labelled.join(shared, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_per_class(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, without those that have a near
    duplicate of smaller id.  Rows that share an id and a class all stay."""
    classes = near_duplicate_classes(docs)
    gone = classes.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(checked_broadcast(gone), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of ``documents``."""
    return near_duplicate_classes(read_table(spark, sf_dir, "documents"))
