"""Jobs over sensor readings: deduplication, bucketing, per-sensor statistics
and approximate percentiles.

Readings are redelivered: a reading_id may appear several times, and the copy
that arrived first is the one that counts.  Every job starts from that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekit.functions.dates import monday_of, utc_day
from featurekit.functions.numeric import is_finite
from featurekit.operators.bucketing import bucket_histogram, bucketize
from featurekit.operators.dedupe import earliest_copy
from featurekit.operators.quantiles import approx_percentiles, equal_frequency_buckets
from featurekit.operators.stats import finite_or_scaled, finite_stats, sample_stddev, zscore
from featurekit.sources.tables import read_table
from featurekit.storage import materialize, stable

READING_COLUMNS = ("reading_id", "sensor_id", "read_at", "arrived_at", "value")


def first_deliveries(spark: SparkSession, folder: str, columns=READING_COLUMNS) -> DataFrame:
    """One reading per reading_id, the copy with the earliest arrived_at,
    carrying only ``columns``."""
    readings = read_table(spark, folder, "readings")
    return earliest_copy(readings, "reading_id", "arrived_at", columns)


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated readings table and return it as read back."""
    clean = first_deliveries(spark, folder).select(*READING_COLUMNS)
    return materialize(clean, spark, "dedupe_readings", "readings_clean")


def readings_bucketized(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's value with its fixed-split bucket (NULL for NULL/NaN)."""
    r = first_deliveries(spark, folder, ("reading_id", "arrived_at", "value"))
    return bucketize(r, "value").select("reading_id", "value", "bucket")


def readings_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per fixed-split bucket, empty buckets absent."""
    r = first_deliveries(spark, folder, ("reading_id", "arrived_at", "value"))
    return bucket_histogram(r, "value").select("bucket", "cnt")


def readings_histogram_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor and fixed-split bucket."""
    r = first_deliveries(spark, folder, ("reading_id", "sensor_id", "arrived_at", "value"))
    return bucket_histogram(r, "value", keys=["sensor_id"]).select("sensor_id", "bucket", "cnt")


def readings_histogram_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor site and fixed-split bucket.

    Counts are first reduced per (sensor, bucket), so the join to the sensor
    table sees at most sensors x buckets rows, whatever the reading volume.
    Readings of unknown sensors, or of sensors without a site, fall under a
    NULL site.
    """
    per_sensor = readings_histogram_by_sensor(spark, folder)
    sensors = read_table(spark, folder, "sensors").select("sensor_id", "site")
    return (
        per_sensor.join(sensors, "sensor_id", "left")
        .groupBy("site", "bucket")
        .agg(F.sum("cnt").cast("bigint").alias("cnt"))
    )


def sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: n finite values, mean, sample deviation, min, max."""
    r = first_deliveries(spark, folder, ("reading_id", "sensor_id", "arrived_at", "value"))
    return finite_stats(r, ["sensor_id"], "value").select(
        "sensor_id", "n", "mean", "stddev", "min", "max"
    )


def zscore_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading z-scored against its own sensor's finite values.

    The deduplicated readings are checkpointed once and feed both the
    statistics and the join.  The statistics are one row per sensor; the
    join back to the readings lets adaptive execution broadcast them once
    their measured size is small, and split the partition of a hot sensor
    otherwise.
    """
    r = stable(first_deliveries(spark, folder, ("reading_id", "sensor_id", "arrived_at", "value")).drop("arrived_at"))
    stats = finite_stats(r, ["sensor_id"], "value").select("sensor_id", "mean", "stddev")
    return r.join(stats, "sensor_id", "left").select(
        "reading_id", "sensor_id", "value", zscore("value", "mean", "stddev").alias("z")
    )


def approx_quantile_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Eight equal-frequency buckets of finite values at approximate
    quantiles, with their edges and counts."""
    r = first_deliveries(spark, folder, ("reading_id", "arrived_at", "value"))
    return equal_frequency_buckets(r, "value", 8)


def approx_sensor_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th percentile of finite values per sensor."""
    r = first_deliveries(spark, folder, ("reading_id", "sensor_id", "arrived_at", "value"))
    p = approx_percentiles(r, "value", [0.5, 0.99], keys=["sensor_id"])
    return p.select(
        "sensor_id",
        "n",
        F.col("percentiles")[0].alias("p50"),
        F.col("percentiles")[1].alias("p99"),
    )


def _per_day(spark: SparkSession, folder: str, day) -> DataFrame:
    """Finite readings per sensor and ``day``: ``n``, ``mean``, ``stddev``."""
    r = first_deliveries(spark, folder, ("reading_id", "sensor_id", "read_at", "arrived_at", "value"))
    v = F.when(is_finite("value"), F.col("value"))
    return r.where(v.isNotNull()).groupBy("sensor_id", day.alias("day")).agg(
        F.count("*").alias("n"), finite_or_scaled(F.avg, F.col("value")).alias("mean"), sample_stddev(F.col("value")).alias("stddev")
    )


def sensor_weekly_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and week (from Monday, UTC): number, mean and sample deviation
    of its finite readings, next to the mean of all its readings.  That mean is
    put together from the weeks, so the readings are aggregated once; those
    without a time of measurement count in it and in no week."""
    weeks = _per_day(spark, folder, monday_of(utc_day("read_at")))
    # A few dozen rows per sensor and year.
    all_weeks = Window.partitionBy("sensor_id")
    share = F.col("n") / F.sum("n").over(all_weeks)
    weeks = weeks.withColumn("part", F.col("mean") * share).withColumn("overall_mean", F.sum("part").over(all_weeks))
    return weeks.where("day IS NOT NULL").select(
        "sensor_id", F.date_from_unix_date("day").alias("week_start"), "n", "mean", "stddev", "overall_mean"
    )


def daily_sensor_series(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sensor and day (UTC) from its first finite reading to its
    last: number and mean of the day's readings.  A day without readings has the
    value on the straight line between its neighbours."""
    days = _per_day(spark, folder, utc_day("read_at")).where("day IS NOT NULL")
    order = Window.partitionBy("sensor_id").orderBy("day")
    days = days.withColumn("after", F.lead("day").over(order)).withColumn("next", F.lead("mean").over(order))
    gap = F.coalesce(F.col("after") - F.col("day"), F.lit(1))
    each = days.withColumn("gap", gap).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
    share = F.col("i") / F.col("gap")
    # Weighted, so that no difference overflows.
    between = F.col("mean") * (1 - share) + F.col("next") * share
    return each.select(
        "sensor_id",
        F.date_from_unix_date(F.col("day") + F.col("i")).alias("day"),
        F.when(F.col("i") == 0, F.col("n")).otherwise(0).cast("bigint").alias("n"),
        F.when(F.col("i") == 0, F.col("mean")).otherwise(between).alias("value"),
    )


# --- DuckDB statements of the same results --------------------------------

_FIRST_DELIVERY_SQL = """
    first AS (
        SELECT * FROM readings
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrived_at) = 1
    )"""

_BUCKET_SQL = """
    CASE WHEN value IS NULL OR isnan(value) THEN NULL
         WHEN value < -500 THEN 0.0 WHEN value < -100 THEN 1.0
         WHEN value < -10 THEN 2.0
         WHEN value < 0 OR (value = 0 AND signbit(value)) THEN 3.0
         WHEN value < 10 THEN 4.0 WHEN value < 100 THEN 5.0
         WHEN value < 500 THEN 6.0 ELSE 7.0 END::DOUBLE"""

DEDUPE_READINGS_SQL = f"""
WITH {_FIRST_DELIVERY_SQL}
SELECT reading_id, sensor_id, read_at, arrived_at, value FROM first
"""

BUCKETIZE_READINGS_SQL = f"""
WITH {_FIRST_DELIVERY_SQL}
SELECT reading_id, value, {_BUCKET_SQL} AS bucket FROM first
"""

BUCKET_HISTOGRAM_SQL = f"""
WITH {_FIRST_DELIVERY_SQL}, b AS (SELECT {_BUCKET_SQL} AS bucket FROM first)
SELECT bucket, count(*) AS cnt FROM b WHERE bucket IS NOT NULL GROUP BY bucket
"""

BUCKET_HISTOGRAM_BY_SENSOR_SQL = f"""
WITH {_FIRST_DELIVERY_SQL}, b AS (SELECT sensor_id, {_BUCKET_SQL} AS bucket FROM first)
SELECT sensor_id, bucket, count(*) AS cnt FROM b WHERE bucket IS NOT NULL
GROUP BY sensor_id, bucket
"""

BUCKET_HISTOGRAM_BY_SITE_SQL = f"""
WITH {_FIRST_DELIVERY_SQL},
b AS (SELECT sensor_id, {_BUCKET_SQL} AS bucket FROM first)
SELECT s.site, b.bucket, count(*) AS cnt
FROM b LEFT JOIN sensors s USING (sensor_id)
WHERE b.bucket IS NOT NULL GROUP BY s.site, b.bucket
"""

# Values are divided by the sensor's largest one, so that no square overflows.
_SENSOR_VALUES_SQL = f"""{_FIRST_DELIVERY_SQL},
f AS (SELECT reading_id, sensor_id, value, CASE WHEN isfinite(value) THEN value END AS v FROM first),
u AS (SELECT sensor_id, coalesce(nullif(max(abs(v)), 0), 1) AS unit FROM f GROUP BY sensor_id),
s AS (SELECT sensor_id, count(v) AS n, avg(v) AS mean, stddev_samp(v / unit) * any_value(unit) AS stddev,
             min(v) AS min, max(v) AS max
      FROM f JOIN u USING (sensor_id) GROUP BY sensor_id)"""

SENSOR_STATS_SQL = f"WITH {_SENSOR_VALUES_SQL} SELECT sensor_id, n, mean, stddev, min, max FROM s"

ZSCORE_BY_SENSOR_SQL = f"""
WITH {_SENSOR_VALUES_SQL}
SELECT reading_id, sensor_id, value, CASE WHEN stddev <> 0 THEN (v - mean) / stddev END AS z
FROM f JOIN s USING (sensor_id)
"""

HOURLY_BUCKET_COUNTS_SQL = f"""
WITH {_FIRST_DELIVERY_SQL}, b AS (SELECT date_trunc('hour', read_at) AS window_start, {_BUCKET_SQL} AS bucket FROM first
                                WHERE read_at IS NOT NULL)
SELECT window_start, bucket, count(*) AS cnt FROM b WHERE bucket IS NOT NULL GROUP BY ALL
"""

# Means of values scaled down by a power of two, which is exact, cannot overflow.
_DAYS_SQL = f"""{_FIRST_DELIVERY_SQL},
v AS (SELECT sensor_id, read_at, value * pow(2, -600) AS x FROM first WHERE isfinite(value))"""

SENSOR_WEEKLY_DRIFT_SQL = f"""
WITH {_DAYS_SQL},
w AS (SELECT *, date_trunc('week', read_at)::DATE AS week_start, avg(x) OVER (PARTITION BY sensor_id) AS overall,
             coalesce(nullif(max(abs(x)) OVER (PARTITION BY sensor_id, date_trunc('week', read_at)), 0), 1) AS unit FROM v)
SELECT sensor_id, week_start, count(*) AS n, avg(x) * pow(2, 600) AS mean,
       stddev_samp(x / unit) * any_value(unit) * pow(2, 600) AS stddev, any_value(overall) * pow(2, 600) AS overall_mean
FROM w WHERE week_start IS NOT NULL GROUP BY sensor_id, week_start
"""

DAILY_SENSOR_SERIES_SQL = f"""
WITH {_DAYS_SQL},
d AS (SELECT sensor_id, read_at::DATE AS day, count(*) AS n, avg(x) AS m FROM v WHERE read_at IS NOT NULL GROUP BY 1, 2),
s AS (SELECT sensor_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM d GROUP BY 1),
j AS (SELECT s.sensor_id, s.day, n, m,
             last_value(m IGNORE NULLS) OVER back AS m0, last_value(CASE WHEN n > 0 THEN s.day END IGNORE NULLS) OVER back AS d0,
             first_value(m IGNORE NULLS) OVER ahead AS m1, first_value(CASE WHEN n > 0 THEN s.day END IGNORE NULLS) OVER ahead AS d1
      FROM s LEFT JOIN d USING (sensor_id, day)
      WINDOW back AS (PARTITION BY s.sensor_id ORDER BY s.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             ahead AS (PARTITION BY s.sensor_id ORDER BY s.day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT sensor_id, day, coalesce(n, 0) AS n,
       coalesce(m, m0 + (m1 - m0) * (day - d0) / (d1 - d0)) * pow(2, 600) AS value FROM j
"""
