"""Curated specimen tables: CSV export that reads back unchanged, and daily
upserts keyed by specimen_id that survive a stop and a re-run.

Upserts.  The curated table is kept in buckets by key, each a folder of its own.
Batches are days.  A commit merges some of them into the buckets that their keys
fall in, and leaves the files of all other buckets alone: for every key the row
of the newest day stays.  It then appends one row to a small ``progress`` table:
which folder now holds each bucket, and for each day taken in a count and digest
of its rows.  So a stop before that row leaves the previous state current, a
restart resumes with the days not yet committed, a day committed before changes
nothing, and a day that has got more rows since is merged again.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions.dates import utc_day
from featurekit.operators.dedupe import one_per_key
from featurekit.sources.csv_files import read_csv, write_csv
from featurekit.sources.tables import read_table
from featurekit.storage import run_folder

SPECIMEN_SCHEMA = (
    "specimen_id bigint, lot string, collected_at timestamp, culm_len double, culm_wid double, "
    "bract_len double, bract_wid double, class string"
)
SPECIMEN_COLUMNS = [c.split()[0] for c in SPECIMEN_SCHEMA.split(", ")]
PROGRESS_SCHEMA = (
    "version bigint, batches array<struct<day: date, n: bigint, digest: string>>, folders map<int, string>"
)
# Rows without a day form the earliest batch.
NO_DAY = datetime.date(1600, 1, 1)
# Batches applied per commit: bounds the work a restart can repeat.
BATCHES_PER_COMMIT = 31
# Buckets of a new table; each is merged and written by one task.
BUCKETS = 32


def export_specimens_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the distinct specimens to a CSV folder with a header and read
    the folder back with the specimens schema given explicitly."""
    specimens = one_per_key(read_table(spark, folder, "specimens"), "specimen_id").select(*SPECIMEN_COLUMNS)
    path = f"{run_folder(spark, 'export_specimens_csv')}/specimens_csv"
    write_csv(specimens, path)
    return read_csv(spark, path, SPECIMEN_SCHEMA)


def _progress(spark: SparkSession, root: str) -> list:
    """The committed progress rows (one per commit), oldest first."""
    try:
        p = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{root}/progress")
    except Exception as err:  # no commit yet
        if "PATH_NOT_FOUND" in str(err):
            return []
        raise
    return p.orderBy("version").collect()


def curated_table(spark: SparkSession, root: str) -> DataFrame:
    """The curated table as last committed."""
    commits = _progress(spark, root)
    if not commits:
        return spark.createDataFrame([], SPECIMEN_SCHEMA)
    return spark.read.schema(SPECIMEN_SCHEMA).parquet(*commits[-1]["folders"].values())


def batch_digests(batches: DataFrame, day: str) -> list[tuple[datetime.date, int, str]]:
    """Each day with the number and a digest of its rows, in order: a short
    list.  The digest does not depend on the order of rows."""
    total = F.sum(F.xxhash64(*batches.columns).cast("decimal(20,0)")).cast("string")
    return [tuple(r) for r in batches.groupBy(day).agg(F.count("*").alias("n"), total.alias("digest")).orderBy(day).collect()]


def apply_batches(
    batches: DataFrame,
    root: str,
    *,
    key: str = "specimen_id",
    day: str = "batch_date",
    columns=SPECIMEN_COLUMNS,
    batches_per_commit: int = BATCHES_PER_COMMIT,
    buckets: int = BUCKETS,
    stop_after: int | None = None,
) -> int:
    """Upsert the batches that are new or have changed, in date order.

    ``batches`` holds the rows with a ``day`` column naming their batch; rows
    without a day form the earliest batch.  ``buckets`` must stay the same for
    one ``root``.  Returns the number of commits made; ``stop_after`` stops
    after that many commits, as a stopped job would.
    """
    spark = batches.sparkSession
    batches = batches.select(*columns, F.coalesce(F.col(day), F.lit(NO_DAY)).alias(day))
    done = _progress(spark, root)
    folders = dict(done[-1]["folders"]) if done else {}
    taken = {tuple(b) for row in done for b in row["batches"]}
    pending = [b for b in batch_digests(batches, day) if b not in taken]
    starts = range(0, len(pending), batches_per_commit)
    for version, at in enumerate(starts[:stop_after], start=len(done)):
        some = pending[at : at + batches_per_commit]
        # The same hash as a shuffle's, so that a task writes one bucket.
        bucket = F.pmod(F.hash(key), F.lit(buckets))
        rows = batches.where(F.col(day).isin([b[0] for b in some])).withColumn("_new", F.lit(True))
        touched = [r[0] for r in rows.select(bucket).distinct().collect()]
        held = [folders[b] for b in touched if b in folders]
        if held:
            stored = spark.read.schema(batches.schema).parquet(*held)
            rows = rows.unionByName(stored.withColumn("_new", F.lit(False)))
        values = F.struct(*[c for c in batches.columns if c != key])
        newest = rows.repartition(buckets, key).groupBy(key).agg(F.max_by(values, F.struct(day, "_new")).alias("_r"))
        folder = f"{root}/commits/{version}-{uuid.uuid4().hex}"
        merged = newest.select(key, "_r.*").select(*batches.columns, bucket.alias("_bucket"))
        merged.write.mode("errorifexists").partitionBy("_bucket").parquet(folder)
        folders |= {b: f"{folder}/_bucket={b}" for b in touched}
        spark.createDataFrame([(version, some, folders)], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/progress")
    return len(starts[:stop_after])


def daily_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Specimens grouped into batches by calendar day (UTC) of collection."""
    s = read_table(spark, folder, "specimens").select(*SPECIMEN_COLUMNS)
    return s.withColumn("batch_date", F.date_from_unix_date(utc_day("collected_at")))


def merge_specimen_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the daily batches into a fresh curated table and return it."""
    root = run_folder(spark, "merge_specimen_batches")
    apply_batches(daily_batches(spark, folder), root)
    return curated_table(spark, root)


EXPORT_SPECIMENS_SQL = "SELECT DISTINCT ON (specimen_id) * FROM specimens"
MERGE_SPECIMEN_BATCHES_SQL = EXPORT_SPECIMENS_SQL
