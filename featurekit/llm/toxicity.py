"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary
texts.

The models predict each character of a word from the characters before it.
The highest order counts toxic and ordinary texts apart; below it both back off
to the same continuation counts, which come from every document.  A word stem
seen in a few toxic texts thus speaks for its rarer forms too, and where
neither model has seen a context the two cancel.

A text is described by its log-likelihood ratio per character, by the highest
ratios of its words, and by its length; a logistic model fitted on
labelled texts that the character models have not seen turns these into a
score.
"""

from __future__ import annotations

import heapq
import math
import pickle
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm.columns import free_name
from featurekit.sources.tables import read_table
from featurekit.storage import materialize

# Characters per n-gram that the classes count apart, and of the shared counts.
ORDER = 5
SHARED_ORDER = 3
DISCOUNT = 0.9

# Labelled texts used at most: for the character models, and for the logistic
# model.  Those with the smallest id hashes are taken.
MAX_MODEL_TEXTS = 20_000
MAX_SCORE_TEXTS = 8_000

THRESHOLD = 0.3

# Words remembered per Python worker; dropped and refilled beyond this.
MEMO_WORDS = 500_000
BATCH_ROWS = 1000

_EDGES = re.compile(r"^\W+|\W+$")


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def word_grams(word: str, order: int) -> Iterator[str]:
    """For each character of the word, and the blank after it: that character
    with up to ``order - 1`` before it, the blank before the word included."""
    word = f" {word} "
    return (word[max(0, end - order) : end] for end in range(2, len(word) + 1))


def _words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(at, BATCH_ROWS) for b in batches for at in range(0, b.num_rows, BATCH_ROWS))


def continuation_counts(docs: DataFrame) -> DataFrame:
    """``gram``, ``n``: by how many different characters each n-gram of
    ``SHARED_ORDER`` characters is preceded, over all documents; n-grams that
    begin a word count once."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: set[str] = set()
        words: set[str] = set()
        for batch in _slices(batches):
            for text in batch.column(0).to_pylist():
                words.update(_words(text))
            if len(words) > MEMO_WORDS:
                grams.update(g for w in words for g in word_grams(_EDGES.sub("", w), SHARED_ORDER + 1))
                words.clear()
        grams.update(g for w in words for g in word_grams(_EDGES.sub("", w), SHARED_ORDER + 1))
        grams = sorted(grams)
        for at in range(0, len(grams), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(grams[at : at + 50_000], pa.string())], names=["wide"])

    wide = docs.select("text").mapInArrow(distinct, "wide string").distinct()
    return wide.groupBy(F.right("wide", F.lit(SHARED_ORDER)).alias("gram")).agg(F.count("*").alias("n"))


def class_counts(texts: DataFrame) -> DataFrame:
    """``gram``, ``toxic``, ``ordinary``: occurrences of each n-gram of
    ``ORDER`` characters in the labelled texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = [Counter(), Counter()]
        for batch in _slices(batches):
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words[toxic].update(_words(text))
        grams = defaultdict(lambda: [0, 0])
        for toxic in (0, 1):
            for word, n in words[toxic].items():
                for gram in word_grams(_EDGES.sub("", word), ORDER):
                    grams[gram][toxic] += n
        columns = [pa.array(grams.keys(), pa.string()), *(pa.array((n[i] for n in grams.values()), pa.int64()) for i in (1, 0))]
        yield pa.RecordBatch.from_arrays(columns, names=["gram", "toxic", "ordinary"])

    counted = texts.select("text", "toxic").mapInArrow(count, "gram string, toxic long, ordinary long")
    return counted.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


class RatioModel:
    """Log-likelihood ratio (toxic over ordinary) of a word."""

    def __init__(self, seen: dict[str, float], backoff: dict[str, float]):
        self.seen, self.backoff, self.memo = seen, backoff, {}

    def word(self, word: str) -> float:
        ratio = self.memo.get(word)
        if ratio is None:
            ratio = 0.0
            for gram in word_grams(_EDGES.sub("", word), ORDER):
                found = self.seen.get(gram)
                ratio += self.backoff.get(gram[:-1], 0.0) if found is None else found
            if len(self.memo) >= MEMO_WORDS:
                self.memo.clear()
            self.memo[word] = ratio
        return ratio

    def features(self, text: str | None) -> tuple[float, ...]:
        """Ratio per character, highest ratio of a word, mean of the three
        highest, log of the length."""
        words = _words(text)
        if not words:
            return 0.0, 0.0, 0.0, 0.0
        ratios = list(map(self.word, words))
        top = heapq.nlargest(3, ratios)
        return sum(ratios) / len(text), top[0], sum(top) / len(top), math.log1p(len(words))


def fit_ratios(docs: DataFrame, texts: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Ratios of all n-grams seen in the labelled ``texts``, and of the backoff
    weights of their contexts.  Only shared counts that these n-grams need are
    fetched, so the tables stay as small as the sample."""
    counts = materialize(class_counts(texts), docs.sparkSession, "toxicity", "classes")
    shared = materialize(continuation_counts(docs), docs.sparkSession, "toxicity", "shared")
    stem = F.expr("left(gram, length(gram) - 1)")
    contexts = shared.groupBy(stem.alias("stem")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    needed = counts.select(F.right("gram", F.lit(SHARED_ORDER)).alias("gram")).distinct()
    lower = shared.join(needed, "gram").withColumn("stem", stem).join(contexts, "stem")
    ends = shared.groupBy(F.right("gram", F.lit(1)).alias("end")).agg(F.sum("n").alias("n"))
    overall = max(1, ends.agg(F.sum("n")).first()[0] or 0)
    single = {r.end: r.n / overall for r in ends.join(needed.select(F.right("gram", F.lit(1)).alias("end")).distinct(), "end").collect()}
    base = {
        r.gram: (max(r.n - DISCOUNT, 0) + DISCOUNT * r.kinds * single[r.gram[-1]]) / r.total for r in lower.collect()
    }
    table = counts.toPandas()
    grams = table["gram"].tolist()
    below = np.array([base[g[-SHARED_ORDER:]] for g in grams])
    codes, stems = table["gram"].str[:-1].factorize()
    logs, weights = [], []
    for side in ("toxic", "ordinary"):
        n = table[side].to_numpy(dtype=float)
        total = np.bincount(codes, n, len(stems))
        kinds = np.bincount(codes, n > 0, len(stems))
        weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        weights.append(np.log(weight))
        logs.append(np.log(np.maximum(n - DISCOUNT, 0) / np.maximum(total[codes], 1) + weight[codes] * below))
    return dict(zip(grams, (logs[0] - logs[1]).tolist())), dict(zip(stems.tolist(), (weights[0] - weights[1]).tolist()))


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic model, the constant last, with a slight pull of the
    others to zero so that separable labels have a finite answer."""
    x = np.column_stack([x, np.ones(len(x))])
    pull = np.array([0.01] * (x.shape[1] - 1) + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + np.diag(pull), x.T @ (y - p) - pull * w)
        w += np.clip(step, -5, 5)
    return w


def _with_features(docs: DataFrame, keep: list[str], model, into: str = "features") -> DataFrame:
    """Columns ``keep`` of every document and its features in column ``into``."""
    names = [*keep, into]
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep), f"`{into}` array<double>"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = RatioModel(*pickle.loads(model.value))
        for batch in _slices(batches):
            rows = [ratios.features(text) for text in batch.column(len(keep)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(rows, pa.list_(pa.float64()))], names=names)

    return docs.select(*[F.col(f"`{c}`") for c in keep], F.col("text").alias(into)).mapInArrow(score, schema)


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None, into: str = "score") -> DataFrame:
    """Columns ``keep`` (all by default) of every document, with a score from 0
    to 1 in column ``into``, higher where label 1 is likelier.

    ``labels`` has ``doc_id`` and ``toxic``; held-out documents' labels and
    null ones are not used, and of several labels of one document the highest
    counts.  Null and empty texts have no words and all get the same low-ratio
    score.  With no toxic label to learn from, every score is 0.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() != into.lower()]
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 3
    order = F.xxhash64("doc_id")
    texts = lambda which, most: docs.select("doc_id", "text").join(
        F.broadcast(known.where(which).orderBy(order, "doc_id").limit(most)), "doc_id"
    )
    seen, backoff = fit_ratios(docs, texts(~fold, MAX_MODEL_TEXTS))
    model = docs.sparkSession.sparkContext.broadcast(pickle.dumps((seen, backoff)))
    sample = _with_features(texts(fold, MAX_SCORE_TEXTS), ["toxic"], model).toPandas()
    if not sample["toxic"].any():
        return docs.select(*[F.col(f"`{c}`") for c in keep], F.lit(0.0).alias(into))
    *slopes, constant = fit_logistic(np.array(sample["features"].tolist()), sample["toxic"].to_numpy(dtype=float)).tolist()
    features = free_name(keep, "features")
    logit = sum((F.col(features)[i] * slope for i, slope in enumerate(slopes)), F.lit(constant))
    scored = _with_features(docs, keep, model, features)
    return scored.select(*[F.col(f"`{c}`") for c in keep], (1 / (1 + F.exp(-logit))).alias(into))


def ordinary_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that score below ``THRESHOLD``."""
    score = free_name(docs.columns, "score")
    return score_toxicity(docs, labels, into=score).where(F.col(score) < THRESHOLD).drop(score)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every text of ``documents``."""
    scored = score_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), ["doc_id"])
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
