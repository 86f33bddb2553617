"""Classes of near-duplicate documents, found by MinHash and confirmed on whole
shingle sets.

The sketch of a set has ``COORDINATES`` bins, filled in rounds: each round
throws every shingle into one bin, at a value that lies above those of all
earlier rounds, and a bin keeps its least value.  From round ``COORDINATES`` on,
all shingles go to the same bin, another each round, so every bin fills however
small the set.  Two sets agree in a bin with a probability of their similarity,
closely concentrated over all bins.  ``BAND`` bins together make a key; a linked
pair shares none of the keys once in 10^8.

Documents with equal sets are one node, named by its smallest document.  Nodes
that share a key form a bucket, and buckets are settled without forming all of
their pairs:

1. each node is confirmed against the most central node of its buckets;
2. in buckets that still hold several classes, the nodes outside the largest
   class meet all others, and sketches tell which pairs can link.  First each of
   them is confirmed against its nearest; the rest is decided on the whole sets
   inside the tasks, which return one link per node and class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekit.llm.near_duplicates import connected
from featurekit.llm.shingles import mix, shingle_set
from featurekit.operators.joins import checked_broadcast
from featurekit.sources.tables import read_table
from featurekit.storage import materialize

# Two documents link when 100 * shared >= SIMILARITY * union.
SIMILARITY = 85

COORDINATES = 160
BAND = 5

# Sketches of a linked pair agree in fewer bins once in 10^10.
LEAST_EQUAL = 104

# Shingles of an unsettled bucket that a task holds at once, on either side; a
# node counts as LEAST_LOAD of them at least.
BLOCK_SHINGLES = 1 << 20
LEAST_LOAD = 500

BATCH_ROWS = 2000

_FREE = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``COORDINATES`` values for each of the non-empty ``sets``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
    bins = np.full((len(sets), COORDINATES), _FREE)
    for turn in range(2 * COORDINATES):
        value = mix(shingles + mix(np.uint64([turn + 1])))
        bin_ = (value % np.uint64(COORDINATES)).astype(np.int64) if turn < COORDINATES else turn - COORDINATES
        # The round leads the value; the rest is independent of the bin.
        value = np.uint64(turn << 54) | (mix(value) >> np.uint64(10))
        np.minimum.at(bins.ravel(), owner * COORDINATES + bin_, value)
        open_sets = (bins == _FREE).any(axis=1)
        if not open_sets.any():
            break
        some = open_sets[owner]
        owner, shingles = owner[some], shingles[some]
    return bins


def band_keys(bins: np.ndarray) -> np.ndarray:
    """The keys of each sketch: one per ``BAND`` bins."""
    bands = bins.reshape(len(bins), -1, BAND)
    keys = np.broadcast_to(mix(np.arange(1, bands.shape[1] + 1, dtype=np.uint64)), bands.shape[:2])
    for i in range(BAND):
        keys = mix(keys * np.uint64(3) + bands[:, :, i])
    return keys


def identity(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a set."""
    first, second = mix(shingles ^ np.uint64(77)), mix(shingles + np.uint64(177))
    return int(np.bitwise_xor.reduce(first).view(np.int64)), int(second.sum().view(np.int64))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(at, BATCH_ROWS) for b in batches for at in range(0, b.num_rows, BATCH_ROWS))


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, the set's identity (``high``, ``low``), its
    band ``keys`` and ``marks``, one byte per bin; the last four are null
    without words."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("high", pa.int64()), ("low", pa.int64()), ("keys", pa.list_(pa.int64())), ("marks", pa.binary())]
    )

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = [shingle_set(text) for text in batch.column(1).to_pylist()]
            # Copies within a batch are sketched once.
            names = [identity(s) if len(s) else None for s in sets]
            place = {name: i for i, name in enumerate(dict.fromkeys(n for n in names if n))}
            distinct = dict(zip(names, sets))
            bins = sketches([distinct[name] for name in place])
            keys = band_keys(bins).view(np.int64).tolist()
            marks = [row.tobytes() for row in (mix(bins) & np.uint64(255)).astype(np.uint8)]
            rows = [(*name, keys[place[name]], marks[place[name]]) if name else (None,) * 4 for name in names]
            columns = [[len(s) for s in sets], *zip(*rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))], schema=schema
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, high long, low long, keys array<long>, marks binary"
    )


def shared_buckets(nodes: DataFrame, spark: SparkSession) -> DataFrame:
    """``bucket``, ``node``, ``weight``: nodes that share a key.  Keys shared by
    the same nodes are one bucket, weighted by their number."""
    keys = nodes.select("node", F.explode("keys").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")).where("size > 1")
    buckets = shared.groupBy("size", "members").agg(F.min("bucket").alias("bucket"), F.count("*").alias("weight"))
    buckets = materialize(buckets.select("bucket", "weight"), spark, "minhash", "buckets")
    return materialize(keys.join(checked_broadcast(buckets), "bucket"), spark, "minhash", "members")


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node`` and its sorted ``shingles`` for the nodes of ``wanted``."""

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            node, high, low, text = (c.to_pylist() for c in batch.columns)
            sets = [shingle_set(t) for t in text]
            # A repeated id may stand for another text.
            same = [i for i, s in enumerate(sets) if len(s) and identity(s) == (high[i], low[i])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([node[i] for i in same], pa.int64()), pa.array([sets[i].tobytes() for i in same], pa.binary())],
                names=["node", "shingles"],
            )

    wanted = wanted.select("node", "high", "low")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(checked_broadcast(wanted), "node")
    found = texts.select("node", "high", "low", "text").mapInArrow(collect_sets, "node long, shingles binary")
    return found.dropDuplicates(["node"])


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of nodes whose whole sets link."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * shared >= SIMILARITY * (len(x) + len(y) - shared))
        return pd.Series(out, dtype=bool)

    left, right = sets.selectExpr("node AS a", "shingles AS x"), sets.selectExpr("node AS b", "shingles AS y")
    return pairs.join(left, "a").join(right, "b").where(similar("x", "y")).select("a", "b")


def central_pairs(members: DataFrame) -> DataFrame:
    """Each node with one other: of the nodes that meet most others in one of
    its buckets, the one it shares most keys with."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    weighed = members.join(sizes, "bucket").withColumn("met", F.col("weight") * (F.col("size") - 1))
    central = weighed.groupBy("node").agg(F.sum("met").alias("met"))
    centres = members.join(central, "node").groupBy("bucket").agg(F.max_by("node", F.struct("met", "node")).alias("a"))
    near = members.join(centres, "bucket").where("node <> a").groupBy("node", "a").agg(F.sum("weight").alias("weight"))
    return near.groupBy("node").agg(F.max_by("a", F.struct("weight", "a")).alias("a")).selectExpr("a", "node AS b")


def _columns(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [rows.column(name).to_numpy() for name in names]


def possible_links(asked: pa.Table, others: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each row of ``asked`` with any: its place, the places in ``others``
    of nodes of other classes that may link with it, by size and ``marks``, and
    the number of equal bins.  A pair that shares several buckets counts in the
    one with the smallest key."""
    marks = lambda rows: np.frombuffer(b"".join(rows.column("marks").to_pylist()), dtype=np.uint8).reshape(-1, COORDINATES)
    keys = lambda rows: rows.column("keys").combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES // BAND)
    label, size = _columns(others, "class", "n_shingles")
    their_marks, their_keys = marks(others), keys(others)
    for i, (bucket, own, n, mark, key) in enumerate(zip(*_columns(asked, "bucket", "class", "n_shingles"), marks(asked), keys(asked))):
        some = np.flatnonzero((label != own) & (100 * np.minimum(size, n) >= SIMILARITY * np.maximum(size, n)))
        equal = (their_marks[some] == mark).sum(axis=1)
        some, equal = some[equal >= LEAST_EQUAL], equal[equal >= LEAST_EQUAL]
        first = np.where(their_keys[some] == key, key, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        if (first == bucket).any():
            yield i, some[first == bucket], equal[first == bucket]


def nearest_pairs(rows: pa.Table) -> pa.Table:
    """Each asked node of a tile with the nearest node that it may link with."""
    asked, others = rows.filter(rows.column("asked")), rows.filter(pc.invert(rows.column("asked")))
    best = [(i, places[equal.argmax()], equal.max()) for i, places, equal in possible_links(asked, others)]
    i, j, equal = np.array(best, dtype=np.int64).reshape(-1, 3).T
    return pa.table({"a": asked.column("node").take(i), "b": others.column("node").take(j), "equal": equal})


def undecided(rows: pa.Table) -> pa.Table:
    """The rows of a tile that are part of a possible link."""
    asked, others = rows.filter(rows.column("asked")), rows.filter(pc.invert(rows.column("asked")))
    left, right = np.zeros(len(asked), dtype=bool), np.zeros(len(others), dtype=bool)
    for i, places, _ in possible_links(asked, others):
        left[i], right[places] = True, True
    return pa.concat_tables([asked.filter(left), others.filter(right)])


def tile_links(rows: pa.Table) -> pa.Table:
    """Links between nodes of a tile by their whole sets: for each asked node,
    one to every other class that it links with."""
    asked, others = rows.filter(rows.column("asked")), rows.filter(pc.invert(rows.column("asked")))
    sets = lambda rows: [np.frombuffer(s, dtype=np.uint64) for s in rows.column("shingles").to_pylist()]
    own, theirs = sets(asked), sets(others)
    (label,), found = _columns(others, "class"), []
    for i, places, _ in possible_links(asked, others):
        sizes = np.array([len(theirs[j]) for j in places])
        shingles = np.concatenate([theirs[j] for j in places])
        place = np.minimum(np.searchsorted(own[i], shingles), len(own[i]) - 1)
        shared = np.add.reduceat(own[i][place] == shingles, np.cumsum(sizes) - sizes, dtype=np.int64)
        linked = places[100 * shared >= SIMILARITY * (len(own[i]) + sizes - shared)]
        found += [(i, linked[k]) for k in np.unique(label[linked], return_index=True)[1]]
    i, j = np.array(found, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"a": asked.column("node").take(i), "b": others.column("node").take(j)})


def per_tile(tiles: DataFrame, work: Callable[[pa.Table], pa.Table], schema: T.StructType | str) -> DataFrame:
    """``work`` applied to the rows of each ``tile``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            tile = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(tile)) + 1).tolist(), len(tile)]
            for start, end in zip(cuts, cuts[1:]):
                if held and held[-1].column(0)[0].as_py() != int(tile[start]):
                    yield from work(pa.Table.from_batches(held)).to_batches()
                    held = []
                if end > start:
                    held.append(batch.slice(start, end - start))
        if held:
            yield from work(pa.Table.from_batches(held)).to_batches()

    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, schema)


def open_tiles(members: DataFrame, classes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Buckets that hold several classes, cut into tiles of bounded size: the
    nodes outside the largest class (``asked``) meet all nodes of the bucket."""
    labelled = members.select("bucket", "node").join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    labelled = labelled.join(nodes.select("node", "n_shingles"), "node")
    load = F.sum(F.greatest("n_shingles", F.lit(LEAST_LOAD)))
    counts = labelled.groupBy("bucket", "class").agg(F.count("*").alias("n"), load.alias("load"))
    spans = counts.groupBy("bucket").agg(
        F.count("*").alias("classes"), F.sum("load").alias("load"), F.max_by(F.struct("class", "load"), F.struct("n", "class")).alias("main")
    )
    # Also those of two nodes: each may have met another node as its central one.
    open_buckets = spans.where("classes > 1").selectExpr(
        "bucket", "main.class AS main", f"1 + (load - main.load) div {BLOCK_SHINGLES} AS i", f"1 + load div {BLOCK_SHINGLES} AS j"
    )
    rows = labelled.join(open_buckets, "bucket")
    deal = lambda rows, own, other, asked: rows.select(
        "bucket", "node", "class", F.lit(asked).alias("asked"),
        F.pmod(F.xxhash64("node"), F.col(own)).alias(own),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other),
    )
    both = deal(rows.where("class <> main"), "i", "j", True).unionByName(deal(rows, "j", "i", False))
    both = both.select(F.xxhash64("bucket", "i", "j").alias("tile"), "bucket", "asked", "node", "class")
    return both.join(nodes.select("node", "n_shingles", "keys", "marks"), "node").select("tile", "bucket", "asked", "node", "class", "n_shingles", "keys", "marks")


def links_to_nearest(tiles: DataFrame, sets: DataFrame) -> DataFrame:
    """Each asked node with its nearest possible partner, if they link."""
    found = per_tile(tiles, nearest_pairs, "a long, b long, equal long")
    return confirmed(found.groupBy("a").agg(F.max_by("b", F.struct("equal", "b")).alias("b")), sets)


def links_to_all(tiles: DataFrame, sets: DataFrame) -> DataFrame:
    """What is left: every possible link, decided inside the tiles."""
    left = per_tile(tiles, undecided, tiles.schema)
    return per_tile(left.join(sets, "node").select(*tiles.columns, "shingles"), tile_links, "a long, b long")


def minhash_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every
    document.

    Words are runs of characters other than ASCII blanks, ASCII letters in
    lower case; a document is the set of its runs of five words, or the whole
    sequence if it has fewer.  ``component_id`` is the smallest ``doc_id`` that
    links lead to, and the document of that id is ``kept``.  A document without
    words has no shingles and stands alone.  Rows that repeat an id are answered
    one by one, but texts whose smallest id is the same share a class.  A row
    without id belongs to the class of the documents with its set, if any, and
    is not kept.
    """
    spark = docs.sparkSession
    sketched = materialize(sketch_documents(docs), spark, "minhash", "sketches")
    first = F.min_by(F.struct("n_shingles", "keys", "marks"), "doc_id")
    sets = sketched.where("high IS NOT NULL").groupBy("high", "low").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), first.alias("s"))
    nodes = materialize(sets.where("node IS NOT NULL").select("node", "high", "low", "copies", "s.*"), spark, "minhash", "nodes")

    members = shared_buckets(nodes, spark)
    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi")
    sets = materialize(shingle_sets(docs, wanted), spark, "minhash", "sets")
    links = materialize(confirmed(central_pairs(members), sets), spark, "minhash", "central_links")
    classes = connected(links, spark)
    for decide in (links_to_nearest, links_to_all):
        more = materialize(decide(open_tiles(members, classes, nodes), sets), spark, "minhash", "more_links")
        # Classes found so far are links too: each node to its class's smallest.
        classes = connected(classes.selectExpr("node AS a", "class AS b").where("a <> b").unionByName(more), spark)

    named = nodes.join(classes, "node", "left").selectExpr("high", "low", "copies", "node", "coalesce(class, node) AS component_id")
    named = materialize(named.where("copies > 1 OR node <> component_id").select("high", "low", "component_id"), spark, "minhash", "classes")
    answered = sketched.select("doc_id", "n_shingles", "high", "low").join(checked_broadcast(named), ["high", "low"], "left")
    component = F.coalesce("component_id", "doc_id")
    return answered.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept"))


def document_sketch_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of ``documents``."""
    return minhash_classes(read_table(spark, sf_dir, "documents"))
