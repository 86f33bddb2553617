"""Rank documents for short texts by the words that they share.

The words of all items form one Aho-Corasick automaton, each guarded by a blank
on either side, and every document is scanned once with it: the automaton's
matches are the counts, so there is no index of the documents.  Sums over all
documents then give each word its weight, and a second pass over the counts adds
up the scores.  A task keeps the best documents of each item, so what leaves it
does not grow with its rows.

The items reach the tasks whole, in parts of bounded size; each part is a scan
of its own.
"""

from __future__ import annotations

import functools
import math
import pickle
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekit.llm.decontaminate import fold
from featurekit.sources.tables import read_table
from featurekit.storage import materialize

TOP = 10

# UTF-8 bytes of item texts whose words one automaton holds.
PART_BYTES = 1 << 20

# Scores held at once in a task: documents times items.
SCORE_CELLS = 1 << 21


@functools.lru_cache(maxsize=1)
def _automaton(packed: bytes) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(pickle.loads(packed)):
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    if len(automaton):
        automaton.make_automaton()
    return automaton


def term_counts(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Per document ``doc_id``, its number of words ``n``, and of the ``terms``
    that occur in it the numbers (``found``) and counts (``tf``)."""
    packed = docs.sparkSession.sparkContext.broadcast(pickle.dumps(terms))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(packed.value)
        for batch in batches:
            lengths, ends, found, counts = [], [0], [], []
            for text in batch.column(1):
                folded = fold(text.as_py())
                lengths.append(len(folded.split()))
                if lengths[-1] and len(automaton):
                    # One character a byte, so that no word has to be decoded.
                    hits = Counter(map(itemgetter(1), automaton.iter(f" {folded.decode('latin-1')} ")))
                    found.extend(hits.keys())
                    counts.extend(hits.values())
                ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(lengths, pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64())),
                ],
                names=["doc_id", "n", "found", "tf"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n long, found array<int>, tf array<long>"
    )


class Scorer:
    """Adds up the scores of documents and keeps the ``top`` of each item."""

    def __init__(self, weights: np.ndarray, owners: list[list[int]], items: int, n_docs: int, n_words: int, top: int):
        self.weights, self.items, self.n_docs, self.n_words, self.top = weights, items, n_docs, n_words, top
        self.sizes = np.array([len(o) for o in owners], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.owners = np.array([item for o in owners for item in o], dtype=np.int64)
        self.best = np.zeros((3, 0), dtype=np.int64)  # item, score, doc_id

    def add(self, doc_ids: np.ndarray, n: np.ndarray, sizes: np.ndarray, found: np.ndarray, tf: np.ndarray) -> None:
        """``found`` and ``tf`` of all documents in one run, ``sizes`` of each."""
        doc = np.repeat(np.arange(len(doc_ids)), sizes)
        length = 100 - 90 + (90 * n * self.n_docs) // self.n_words
        gain = self.weights[found] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
        # Each match counts for every item that holds the word.
        shares = self.sizes[found]
        offset = np.arange(shares.sum()) - np.repeat(np.cumsum(shares) - shares, shares)
        item = self.owners[np.repeat(self.starts[found], shares) + offset]
        scores = np.zeros((self.items, len(doc_ids)), dtype=np.int64)
        np.add.at(scores.ravel(), item * len(doc_ids) + np.repeat(doc, shares), np.repeat(gain, shares))
        last = max(0, len(doc_ids) - self.top)
        least = np.maximum(1, np.partition(scores, last, axis=1)[:, last])
        item, doc = np.nonzero(scores >= least[:, None])
        best = np.concatenate([self.best, [item, scores[item, doc], doc_ids[doc]]], axis=1)
        best = best[:, np.lexsort((best[2], -best[1], best[0]))]
        first = np.searchsorted(best[0], best[0])
        self.best = best[:, np.arange(best.shape[1]) - first < self.top]


def _search_part(docs: DataFrame, items: list[tuple], top: int) -> DataFrame:
    """``item`` (its place in ``items``), ``doc_id`` and ``score``."""
    spark = docs.sparkSession
    owners: dict[bytes, list[int]] = {}
    for number, (_, texts) in enumerate(items):
        for term in {term for text in texts for term in fold(text).split()}:
            owners.setdefault(term, []).append(number)
    counts = materialize(term_counts(docs, list(owners)), spark, "lexical_search", "counts")
    n_docs, n_words = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per word of the items.
    frequency = dict(map(tuple, counts.select(F.explode("found").alias("term")).groupBy("term").count().collect()))
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency.get(i, 0) + 1))) for i in range(len(owners))]
    shared = spark.sparkContext.broadcast((np.array(weights, dtype=np.int64), list(owners.values())))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*shared.value, len(items), n_docs, n_words, top)
        step = max(1, SCORE_CELLS // len(items))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                doc_ids, n, found, tf = batch.slice(at, step).columns
                sizes = np.diff(found.offsets.to_numpy())
                scorer.add(doc_ids.to_numpy(), n.to_numpy(), sizes, found.flatten().to_numpy(), tf.flatten().to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in scorer.best], names=["item", "score", "doc_id"])

    hits = counts.where("doc_id IS NOT NULL AND size(found) > 0")
    return hits.mapInArrow(score, "item long, score long, doc_id long")


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP, part_bytes: int = PART_BYTES) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score``: for each item the ``top``
    documents with the highest score above 0, ties by ascending ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``.
    Words are runs of letters, digits and non-ASCII characters, ASCII letters in
    lower case; null and wordless texts have none and are not found.  Rows that
    share an ``item_id``, null included, are one item.  Documents without id
    count in the weights but are not ranked; rows that repeat an id are ranked
    one by one.
    """
    spark = docs.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // part_bytes
    dealt = items.select("item_id", "text", F.pmod(F.xxhash64("item_id"), F.lit(parts)).alias("part"))
    found = []
    for part in range(parts):
        texts = dealt.where(F.col("part") == part).groupBy("item_id").agg(F.collect_list("text").alias("texts")).collect()
        if texts:
            names = spark.createDataFrame(
                [(i, row.item_id) for i, row in enumerate(texts)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}"
            )
            found.append(_search_part(docs, [tuple(row) for row in texts], top).join(F.broadcast(names), "item"))
    if not found:
        return items.limit(0).selectExpr("item_id", "0 AS rank", "0L AS doc_id", "0L AS score")
    rows = functools.reduce(DataFrame.unionByName, found)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best ``documents`` for each ``benchmark`` item."""
    return best_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
