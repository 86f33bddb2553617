"""Streaming jobs over readings as they arrive.

Only rows equal in (reading_id, arrived_at) are promised to be copies, so a
redelivery may differ and the copy that counts is the earliest.  Every job
therefore starts from ``first_arrivals``: a streaming aggregate whose state
is, per reading_id seen, its earliest copy.  Each micro-batch's update names
the readings that are new in that batch; the clean-table job appends them,
and the counting jobs aggregate just them into a per-batch delta written to
``deltas/batch=<id>`` (overwritten on a replay, so nothing doubles).  The
current result merges the deltas: counts add, and per-sensor statistics
merge as (n, mean, deviation, min, max) partials with the parallel-variance
rule.

No watermark is set: a copy or a late measurement is handled however late it
comes, so the state grows with the number of readings and should live in
the RocksDB state store on a cluster.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions.numeric import bucket_index, finite_or_null, is_finite
from featurekit.operators.bucketing import bucket_histogram
from featurekit.operators.stats import DOWN, finite_or_scaled
from featurekit.storage import run_folder
from featurekit.streaming.runner import (
    COMPACT_EVERY,
    delta_rows,
    delta_writer,
    first_arrivals,
    log_writer,
    new_rows,
    read_log,
    run_available,
    table_stream,
)

HISTOGRAM_SCHEMA = "bucket double, cnt bigint"
HOURLY_SCHEMA = "window_start timestamp, bucket double, cnt bigint"
PARTIAL_SCHEMA = "sensor_id bigint, n bigint, mean double, deviation double, min double, max double"
READING_SCHEMA = "reading_id bigint, sensor_id bigint, read_at timestamp, arrived_at timestamp, value double"


def run_new_readings(stream: DataFrame, root: str, out: str, per_batch: Callable[[DataFrame], DataFrame],
                     write=None) -> None:
    """Run ``first_arrivals`` over the stream and write ``per_batch`` of each
    batch's new readings to the log ``root/out`` (with ``write``, a
    ``foreachBatch`` function, when given)."""
    write = write or log_writer(f"{root}/{out}")

    def batch(updates: DataFrame, batch_id: int) -> None:
        write(per_batch(new_rows(updates, "reading_id")), batch_id)

    agg = first_arrivals(stream.select(*[c.split()[0] for c in READING_SCHEMA.split(", ")]), "reading_id", "arrived_at")
    run_available(agg.writeStream.outputMode("update").foreachBatch(batch), f"{root}/checkpoint")


def _counts_merge(keys):
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("cnt").cast("bigint").alias("cnt"))

    return merge


def run_bucket_histogram(stream: DataFrame, root: str, every: int = COMPACT_EVERY) -> None:
    write = delta_writer(f"{root}/deltas", HISTOGRAM_SCHEMA, _counts_merge(["bucket"]), every)
    run_new_readings(stream, root, "deltas", lambda new: bucket_histogram(new, "value"), write)


def bucket_histogram_result(spark: SparkSession, root: str) -> DataFrame:
    return _counts_merge(["bucket"])(delta_rows(spark, f"{root}/deltas", HISTOGRAM_SCHEMA))


def utc_hour(at: str) -> Column:
    """The hour a timestamp falls in, by UTC whatever the session's time zone."""
    hour = F.lit(3_600_000_000)
    micros = F.unix_micros(at)
    return F.timestamp_micros(micros - F.pmod(micros, hour))


def _hourly(new: DataFrame) -> DataFrame:
    return (
        new.where(F.col("read_at").isNotNull())
        .select(utc_hour("read_at").alias("window_start"), bucket_index("value").alias("bucket"))
        .where(F.col("bucket").isNotNull())
        .groupBy("window_start", "bucket")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def run_hourly_bucket_counts(stream: DataFrame, root: str, every: int = COMPACT_EVERY) -> None:
    write = delta_writer(f"{root}/deltas", HOURLY_SCHEMA, _counts_merge(["window_start", "bucket"]), every)
    run_new_readings(stream, root, "deltas", _hourly, write)


def hourly_bucket_counts_result(spark: SparkSession, root: str) -> DataFrame:
    return _counts_merge(["window_start", "bucket"])(delta_rows(spark, f"{root}/deltas", HOURLY_SCHEMA))


def _partials(new: DataFrame) -> DataFrame:
    v = finite_or_null("value")
    return new.groupBy("sensor_id").agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        finite_or_scaled(F.stddev_pop, v).alias("deviation"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def merge_partials(parts: DataFrame) -> DataFrame:
    """Merge (n, mean, deviation, min, max) partials per sensor into one partial.
    ``deviation`` is the population deviation.

    n and the extremes merge directly.  The mean and the squared deviation are
    weighted by each part's share of n, so that neither outgrows the values; a
    part deviates by its own deviation and its distance to the merged mean."""
    totals = parts.groupBy("sensor_id").agg(
        F.sum("n").alias("_n"), F.min("min").alias("min"), F.max("max").alias("max")
    )
    live = parts.where(F.col("n") > 0).join(totals.select("sensor_id", "_n"), "sensor_id")
    share = F.col("n") / F.col("_n")
    means = live.groupBy("sensor_id").agg(F.sum(F.col("mean") * share).alias("mean"))

    def root(scale: float) -> Column:
        own = F.col("deviation") * F.lit(scale)
        moved = (F.col("mean") - F.col("_m")) * F.lit(scale)
        return F.sqrt(F.sum(share * (own * own + moved * moved))) / F.lit(scale)

    deviations = (
        live.join(means.select("sensor_id", F.col("mean").alias("_m")), "sensor_id")
        .groupBy("sensor_id")
        .agg(F.when(is_finite(root(1.0)), root(1.0)).otherwise(root(DOWN)).alias("deviation"))
    )
    return (
        totals.join(means, "sensor_id", "left")
        .join(deviations, "sensor_id", "left")
        .select("sensor_id", F.col("_n").cast("bigint").alias("n"), "mean", "deviation", "min", "max")
    )


def run_sensor_stats(stream: DataFrame, root: str, every: int = COMPACT_EVERY) -> None:
    write = delta_writer(f"{root}/deltas", PARTIAL_SCHEMA, merge_partials, every)
    run_new_readings(stream, root, "deltas", _partials, write)


def sensor_stats_result(spark: SparkSession, root: str) -> DataFrame:
    """Per-sensor statistics from the merged partials."""
    merged = merge_partials(delta_rows(spark, f"{root}/deltas", PARTIAL_SCHEMA))
    return merged.select(
        "sensor_id",
        "n",
        F.when(F.col("n") > 0, F.col("mean")).alias("mean"),
        F.when(F.col("n") >= 2, F.col("deviation") * F.sqrt(F.col("n") / (F.col("n") - 1))).alias("stddev"),
        "min",
        "max",
    )


# KLL sketch size: about 0.2 % normalised rank error, a few kilobytes per
# sensor and batch.
SKETCH_K = 2048
SKETCH_SCHEMA = "sensor_id bigint, n bigint, sketch binary"


def _sketches(new: DataFrame) -> DataFrame:
    v = finite_or_null("value")
    return new.groupBy("sensor_id").agg(
        F.count(v).alias("n"), F.kll_sketch_agg_double(v, SKETCH_K).alias("sketch")
    )


def merge_sketches(parts: DataFrame) -> DataFrame:
    """Merge per-batch KLL sketches per sensor (a sketch is NULL while the
    sensor has no finite value)."""
    return parts.groupBy("sensor_id").agg(
        F.sum("n").cast("bigint").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch")
    )


def run_sensor_percentiles(stream: DataFrame, root: str, every: int = COMPACT_EVERY) -> None:
    write = delta_writer(f"{root}/deltas", SKETCH_SCHEMA, merge_sketches, every)
    run_new_readings(stream, root, "deltas", _sketches, write)


def sensor_percentiles_result(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: finite readings so far and approximate median and 99th
    percentile, NULL without finite readings."""
    merged = merge_sketches(delta_rows(spark, f"{root}/deltas", SKETCH_SCHEMA))
    q = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.5), F.lit(0.99)))
    return merged.select(
        "sensor_id",
        "n",
        F.when(F.col("n") > 0, q[0]).alias("p50"),
        F.when(F.col("n") > 0, q[1]).alias("p99"),
    )


def run_dedup_readings(stream: DataFrame, root: str) -> None:
    """Append each reading once, its earliest copy, to ``root/clean``."""
    run_new_readings(stream, root, "clean", lambda new: new)


def dedup_readings_result(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, f"{root}/clean", READING_SCHEMA).drop("batch")


# --- whole jobs over the stored readings table ------------------------------


def stream_bucket_histogram(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream_bucket_histogram")
    run_bucket_histogram(table_stream(spark, folder, "readings"), root)
    return bucket_histogram_result(spark, root)


def stream_hourly_bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream_hourly_bucket_counts")
    run_hourly_bucket_counts(table_stream(spark, folder, "readings"), root)
    return hourly_bucket_counts_result(spark, root)


def stream_sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream_sensor_stats")
    run_sensor_stats(table_stream(spark, folder, "readings"), root)
    return sensor_stats_result(spark, root)


def stream_sensor_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate per-sensor median and 99th percentile kept current from
    the reading stream with mergeable KLL sketches."""
    root = run_folder(spark, "stream_sensor_percentiles")
    run_sensor_percentiles(table_stream(spark, folder, "readings"), root)
    return sensor_percentiles_result(spark, root)


def stream_dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream_dedup_readings")
    run_dedup_readings(table_stream(spark, folder, "readings"), root)
    return dedup_readings_result(spark, root)
