"""Pack documents into shards that are level in bytes, words and rows at once.

Documents with equal texts form a group.  Each group is a vector (bytes,
words, rows) and goes to the shard where the dot product of that vector with
the shard's residual capacity is highest, largest groups first.

Only a bounded number of vectors is placed one by one: groups of at least
``1 / FINENESS`` of a shard (there are at most ``shards * FINENESS`` of them),
and bundles of the smaller groups, whose number is fixed.  Bundles come in a
coarse and a fine size; the fine ones are placed last and even out what the
others left.  A group larger than a whole shard is cut into equal parts by
document id.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.sources.tables import read_table
from featurekit.storage import materialize

SHARDS = 40

# Groups of at least this fraction of a shard are placed one by one.
FINENESS = 200

# Bundles of smaller groups, and the share of them that is cut finely.
COARSE_BUNDLES = 4096
FINE_BUNDLES = 4096
FINE_SHARE = 16  # one small group in so many

# Rows numbered together by one sort.
SLOT_ROWS = 100_000

# Bytes counted for a row besides its text.
ROW_BYTES = 16


def place(vectors: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each vector (rows of ``vectors``, in the order of placing).

    Dimensions are scaled to a mean shard of 1, the first one counting most:
    it is the one that shards are balanced by when the others disagree.
    """
    total = vectors.sum(axis=0)
    scaled = vectors / np.where(total > 0, total, 1) * shards * np.array([1.0] + [0.05] * (vectors.shape[1] - 1))
    residual = np.tile(scaled.sum(axis=0) / shards, (shards, 1))
    chosen = np.empty(len(vectors), dtype=np.int32)
    for i, vector in enumerate(scaled):
        chosen[i] = shard = np.argmax(residual @ vector)
        residual[shard] -= vector
    return chosen


def number_slots(rows: DataFrame, group: str, order: list[str], per_sort: int = SLOT_ROWS) -> DataFrame:
    """``rows`` with ``slot``: 0, 1, 2... within each value of ``group``.

    Rows are dealt to lanes by a hash of ``order``, numbered within a lane and
    moved up by the sizes of the lanes before it, so no sort holds a group."""
    counted = rows.count()
    lanes = max(1, math.ceil(counted / per_sort))
    dealt = rows.withColumn("_lane", F.pmod(F.xxhash64(*order), F.lit(lanes)))
    sizes = dealt.groupBy(group, "_lane").count()
    before = sizes.selectExpr(
        group, "_lane", f"sum(count) OVER (PARTITION BY {group} ORDER BY _lane) - count AS _before"
    )
    ranked = dealt.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {group}, _lane ORDER BY {', '.join(order)}) - 1 AS _rank"
    )
    return ranked.join(before, [group, "_lane"]).withColumn("slot", F.col("_before") + F.col("_rank")).drop("_lane", "_before", "_rank")


def pack_shards(docs: DataFrame, shards: int = SHARDS, text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (UTF-8 bytes of the text plus
    ``ROW_BYTES``), ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless
    from 0 within the shard).

    A null text counts as an empty one.  Equal texts share a shard unless they
    exceed one together.  Repeated rows and repeated or null ids are packed
    like any others.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"),
        F.regexp_count(body, F.lit(r"\S+")).cast("long").alias("words"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.md5(body).alias("text_key"),
    )
    rows = materialize(rows, docs.sparkSession, "sharding", "rows")
    measures = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("rows")]
    total = rows.agg(F.sum("size")).first()[0] or 0
    shard_bytes = max(1.0, total / shards)
    # At most shards * FINENESS rows, since together they hold ``total``.
    large = (
        rows.groupBy("text_key")
        .agg(F.sum("size").alias("group_size"))
        .where(F.col("group_size") >= shard_bytes / FINENESS)
        .select("text_key", F.ceil(F.col("group_size") / shard_bytes).alias("parts"))
    )
    spread = F.xxhash64("text_key")
    small_unit = F.when(
        F.pmod(spread, F.lit(FINE_SHARE)) == 0,
        F.concat(F.lit("fine"), F.pmod(F.shiftright(spread, 8), F.lit(FINE_BUNDLES)).cast("string")),
    ).otherwise(F.concat(F.lit("coarse"), F.pmod(F.shiftright(spread, 8), F.lit(COARSE_BUNDLES)).cast("string")))
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts")).cast("string")
    units = rows.join(F.broadcast(large), "text_key", "left").withColumn(
        "unit", F.when(F.col("parts").isNull(), small_unit).otherwise(F.concat_ws("/", "text_key", part))
    )
    # Bounded by the constants above: large groups, their parts and bundles.
    sizes = units.groupBy("unit").agg(*measures).orderBy(F.desc("size"), "unit").toPandas()
    sizes["shard"] = place(sizes[["size", "words", "rows"]].to_numpy(dtype=float), shards)
    placed = docs.sparkSession.createDataFrame(
        list(zip(sizes["unit"].tolist(), sizes["shard"].tolist())), "unit string, shard int"
    )
    packed = units.join(F.broadcast(placed), "unit").select("doc_id", "size", "text_crc32", "shard", "text_key")
    return number_slots(packed, "shard", ["doc_id", "text_key"]).drop("text_key")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``documents`` packed into 40 shards of near-equal bytes."""
    packed = pack_shards(read_table(spark, sf_dir, "documents"))
    return packed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
