"""Find passages of benchmark items inside documents.

Texts are compared as sequences of words: ASCII letters are lower-cased and a
word is a run of ASCII letters, digits and non-ASCII characters.  Every run of
``WINDOW_WORDS`` words of an item is a pattern; an item with fewer words is one
pattern as a whole.  One Aho-Corasick automaton over word numbers holds all
patterns, so a document is scanned once however many items there are.

The benchmark is the small side: it reaches the tasks whole, after its size has
been checked against ``BENCHMARK_MAX_BYTES``.
"""

from __future__ import annotations

import functools
import hashlib
import pickle
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekit.llm.columns import free_name
from featurekit.sources.tables import read_table

WINDOW_WORDS = 10

# Largest benchmark (UTF-8 bytes of text) that is sent to every task.
BENCHMARK_MAX_BYTES = 64 << 20

# Bytes of words keep their value (A-Z become a-z); all others become blanks.
_FOLD = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A else byte if byte >= 0x80 or 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A else 0x20
    for byte in range(256)
)

HITS = T.StructType(
    [
        T.StructField("n_words", T.LongType(), False),
        T.StructField("n_hit", T.LongType(), False),
        T.StructField("item_ids", T.ArrayType(T.StringType(), False), False),
        T.StructField(
            "spans",
            T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]), False),
            False,
        ),
    ]
)


def fold(text: str | None) -> bytes:
    """The text in UTF-8 with everything outside words blanked; byte offsets
    stay those of the text."""
    return (text or "").encode("utf-8").translate(_FOLD)


class PassageFinder:
    """The automaton over one set of items, given as (item id, text) pairs."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            words = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in fold(text).split())
            for at in range(max(1, len(words) - window + 1) if words else 0):
                found = owners.setdefault(words[at : at + window], set())
                if item_id is not None:
                    found.add(item_id)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for pattern, found in owners.items():
            self.automaton.add_word(pattern, (len(pattern), found))
        if owners:
            self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, int, list[str], list[tuple[int, int]]]:
        """Number of words, of words inside a pattern, the items met (sorted)
        and the character ranges of the text that the hit words cover."""
        folded = fold(text)
        words = folded.split()
        if not words or not len(self.automaton):
            return len(words), 0, [], []
        runs: list[list[int]] = []  # first word and word after the last, ascending
        items: set[str] = set()
        for last, (length, found) in self.automaton.iter(tuple(map(self.numbers.get, words, repeat(0)))):
            first = last + 1 - length
            while runs and runs[-1][0] >= first:
                runs.pop()
            if runs and first <= runs[-1][1]:
                runs[-1][1] = last + 1
            else:
                runs.append([first, last + 1])
            items |= found
        if not runs:
            return len(words), 0, [], []
        data = np.frombuffer((text or "").encode("utf-8"), dtype=np.uint8)
        edges = np.flatnonzero(np.diff(np.frombuffer(b" " + folded + b" ", dtype=np.uint8) != 0x20))
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        spans = [(int(chars[edges[2 * a]]), int(chars[edges[2 * b - 1]])) for a, b in runs]
        return len(words), sum(b - a for a, b in runs), sorted(items), spans


@functools.lru_cache(maxsize=2)
def _finder(packed: bytes) -> PassageFinder:
    return PassageFinder(*pickle.loads(packed))


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str],
    text: str = "text",
    window: int = WINDOW_WORDS,
    into: str = "hits",
) -> DataFrame:
    """Columns ``keep`` of every document plus struct column ``into``.

    ``into`` holds the document's number of words, how many of them lie inside
    an occurrence of a pattern, the ids (as strings, sorted, distinct) of the
    items whose patterns occur, and the character ranges of ``text`` covered.
    A null or wordless text has no words and no hits; so has every text when
    the benchmark is empty.  Repeated documents are answered one by one.  The
    patterns of an item without id count as hits but name no item.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > BENCHMARK_MAX_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text, more than {BENCHMARK_MAX_BYTES}; pass it in parts")
    items = [tuple(row) for row in benchmark.select(F.col("item_id").cast("string"), "text").collect()]
    packed = docs.sparkSession.sparkContext.broadcast(pickle.dumps((items, window)))
    kept = [c for c in keep if c != into]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(into, HITS, False)])
    names = [f.name for f in HITS]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(packed.value)
        for batch in batches:
            found = [finder.scan(value.as_py()) for value in batch.column(len(kept))]
            hits = [
                {"n_words": n, "n_hit": h, "item_ids": i, "spans": [{"start": a, "end": b} for a, b in s]}
                for n, h, i, s in found
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(hits, type=arrow)], names=[*kept, into])

    arrow = pa.struct(
        [
            pa.field(names[0], pa.int64(), False),
            pa.field(names[1], pa.int64(), False),
            pa.field(names[2], pa.list_(pa.field("element", pa.string(), False)), False),
            pa.field(
                names[3],
                pa.list_(pa.field("element", pa.struct([("start", pa.int32()), ("end", pa.int32())]), False)),
                False,
            ),
        ]
    )
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias(into))
    return source.mapInArrow(scan, schema)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words hit, items met with a digest of their ids,
    and whether anything was hit."""
    hits = find_passages(docs, benchmark, ["doc_id"])
    return hits.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hits.item_ids"), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark passage."""
    hits = free_name(docs.columns, "hits")
    return find_passages(docs, benchmark, docs.columns, into=hits).where(F.col(hits)["n_hit"] == 0).drop(hits)


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages inside ``documents``."""
    return contamination_report(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
