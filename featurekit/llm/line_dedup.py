"""Drop lines that an earlier document already holds.

The lines seen so far are kept as sorted runs: tables of (line hash, smallest
document id), bucketed and sorted by hash, that share no hash.  A new batch of
documents brings its own lines down to one row per hash, merge-anti-joins the
runs to find which are new, and leaves those as a run of level 0.  When a level
has ``FAN_IN`` runs they are merged into one run of the next level, so a batch
meets few runs and a hash is rewritten once per level.

Batches take documents in ascending id order, which makes the first holder of
a line final as soon as its batch is done.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm.columns import free_name
from featurekit.sources.tables import read_table
from featurekit.storage import materialize, run_folder

# Lines whose key is shorter are never dropped.
MIN_KEY_CHARS = 10

# Batches that one call cuts its documents into, and runs per level before
# they are merged.
BATCHES = 4
FAN_IN = 3

_BLANKS = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HASH = ["h1", "h2"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_key(line: Column) -> Column:
    """The line without blanks at its ends, ASCII letters in lower case."""
    return F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _UPPER.lower())


def line_hashes(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per line that may be dropped: ``doc_id``, ``version`` (hash of
    the whole text, telling apart rows that share an id), ``pos`` (from 0) and
    the 96 bits ``h1``, ``h2`` of its key.  Rows without id are left out."""
    body = F.col(f"`{text}`")
    lines = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.xxhash64(body).alias("version"), F.posexplode(_lines(body)).alias("pos", "line")
    )
    keyed = lines.select("doc_id", "version", "pos", _line_key(F.col("line")).alias("key"))
    return keyed.where(F.char_length("key") >= MIN_KEY_CHARS).select(
        "doc_id", "version", "pos", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2")
    )


class LineRuns:
    """The levelled runs of one deduplication, as tables of the session."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = run_folder(spark, "line_runs")
        # As many buckets as shuffle partitions: an aggregate by hash is then
        # already dealt like the runs, so that it joins them, and is written as
        # one file a bucket, without being moved again.
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _write(self, rows: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (
            rows.write.bucketBy(self.buckets, *_HASH)
            .sortBy(*_HASH)
            .option("path", f"{self.folder}/{name}")
            .saveAsTable(name)
        )
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, lines: DataFrame) -> None:
        """Take in a batch whose ids are all above those taken in before."""
        own = lines.groupBy(*_HASH).agg(F.min("doc_id").alias("first_doc"))
        for run in self.runs():
            own = own.join(run.hint("merge"), _HASH, "left_anti")
        self._write(own, 0)
        level = 0
        while len(self.levels[level]) >= FAN_IN:
            names, self.levels[level] = self.levels[level], []
            merged = reduce(DataFrame.unionByName, map(self.spark.table, names))
            self._write(merged.repartition(self.buckets, *_HASH), level + 1)
            level += 1

    def firsts(self) -> DataFrame:
        """Smallest document id per line hash."""
        return reduce(DataFrame.unionByName, self.runs())

    def forget(self) -> None:
        """Take the runs' names out of the session's catalog; their files stay
        in the run's folder for results that are still to be computed."""
        for level in self.levels:
            for name in level:
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def dropped_lines(docs: DataFrame, text: str = "text", batches: int = BATCHES) -> DataFrame:
    """Per document that loses lines: ``doc_id``, ``version`` and ``dropped``,
    the ascending positions of those lines."""
    spark = docs.sparkSession
    lines = materialize(line_hashes(docs, text), spark, "line_hashes", "lines")
    shares = [i / batches for i in range(1, batches)]
    cuts = lines.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] if shares else None
    edges = [None, *sorted(set(cuts or [])), None]
    runs = LineRuns(spark)
    for low, high in zip(edges, edges[1:]):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        runs.add(batch)
    firsts = runs.firsts()
    runs.forget()
    late = lines.join(firsts, _HASH).where(F.col("doc_id") > F.col("first_doc"))
    return late.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("pos")).alias("dropped"))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the given positions, as the stretches between them.
    The one-element array binds the split text once for all stretches."""

    def stretches(all_lines: Column) -> Column:
        ends = F.concat(dropped, F.array(F.size(all_lines)))
        starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda p: p + 1))
        cut = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda s: F.slice(all_lines, s["a"] + 1, s["b"] - s["a"]))
        return F.flatten(cut)

    return F.transform(F.array(lines), stretches)[0]


def drop_repeated_lines(docs: DataFrame, text: str = "text", batches: int = BATCHES, counts: bool = True) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``, plus ``n_lines``
    (before) and ``n_dropped`` unless ``counts`` is off; these replace columns
    of the same names.

    A line's key is the line without ASCII blanks at both ends and with ASCII
    letters lower-cased.  A key of at least ``MIN_KEY_CHARS`` characters that
    several documents hold keeps its lines only in the document of smallest
    id (all of them there).  A null or empty text is one empty line.  Rows
    that share an id count as one document; rows without id stay unchanged and
    hold nothing.  All rows and columns are kept.
    """
    owner, version, dropped = (free_name(docs.columns, name) for name in ("_id", "_version", "_dropped"))
    drops = dropped_lines(docs, text, batches).select(
        F.col("doc_id").alias(owner), F.col("version").alias(version), F.col("dropped").alias(dropped)
    )
    body = F.col(f"`{text}`")
    joined = docs.join(drops, (F.col("doc_id") == F.col(owner)) & (F.xxhash64(body) == F.col(version)), "left")
    kept = F.when(F.col(dropped).isNull(), body).otherwise(F.array_join(_without(_lines(body), F.col(dropped)), "\n"))
    n_lines = F.char_length(F.coalesce(body, F.lit(""))) - F.char_length(F.replace(F.coalesce(body, F.lit("")), F.lit("\n"), F.lit(""))) + 1
    added = {"n_lines": n_lines.cast("long"), "n_dropped": F.coalesce(F.size(dropped), F.lit(0)).cast("long")} if counts else {}
    return joined.select(
        *[kept.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c.lower() not in added],
        *[column.alias(name) for name, column in added.items()],
    )


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines dropped per text of ``documents``, with a digest of what stays."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
