import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from featurekit.functions.numeric import FIXED_SPLITS, bucket_index
from featurekit.operators.stats import finite_stats
from featurekit.plans import readings as R
from featurekit.streaming import readings as stream_readings
from tests.oracle import assert_same, duck


@pytest.mark.parametrize(
    "job,sql,key",
    [
        (R.dedupe_readings, R.DEDUPE_READINGS_SQL, ["reading_id"]),
        (R.readings_bucketized, R.BUCKETIZE_READINGS_SQL, ["reading_id"]),
        (R.readings_histogram, R.BUCKET_HISTOGRAM_SQL, ["bucket"]),
        (R.readings_histogram_by_sensor, R.BUCKET_HISTOGRAM_BY_SENSOR_SQL, ["sensor_id", "bucket"]),
        (R.readings_histogram_by_site, R.BUCKET_HISTOGRAM_BY_SITE_SQL, ["site", "bucket"]),
        (R.sensor_stats, R.SENSOR_STATS_SQL, ["sensor_id"]),
        (R.zscore_by_sensor, R.ZSCORE_BY_SENSOR_SQL, ["reading_id"]),
        (R.sensor_weekly_drift, R.SENSOR_WEEKLY_DRIFT_SQL, ["sensor_id", "week_start"]),
        (R.daily_sensor_series, R.DAILY_SENSOR_SERIES_SQL, ["sensor_id", "day"]),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_readings_match_sql(spark, request, which, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql), key)


def test_bucket_edges(spark):
    values = [-math.inf, -500.01, -500.0, -100.0, -10.0, -0.0, 0.0, 10.0, 100.0, 500.0, math.inf, None, math.nan, 1e300]
    expected = [0, 0, 1, 2, 3, 3, 4, 5, 6, 7, 7, None, None, 7]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = {r.i: r.b for r in df.select("i", bucket_index("v", FIXED_SPLITS).alias("b")).collect()}
    assert [got[i] for i in range(len(values))] == expected


def test_quantile_buckets_rank_bound(spark, sf001):
    got = R.approx_quantile_buckets(spark, sf001).orderBy("bucket").collect()
    ref = duck(sf001, """
        WITH first AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrived_at) = 1)
        SELECT value FROM first WHERE isfinite(value)""")["value"].to_numpy()
    n = len(ref)
    assert [r.bucket for r in got] == list(range(8))
    assert sum(r.cnt for r in got) == n
    for j in range(1, 8):
        q = got[j].lower
        assert q == got[j - 1].upper
        assert (ref < q).sum() <= (j / 8 + 0.001) * n
        assert (ref <= q).sum() >= (j / 8 - 0.001) * n
    for r in got:
        lo = -math.inf if r.lower is None else r.lower
        hi = math.inf if r.upper is None else r.upper
        assert r.cnt == ((ref >= lo) & (ref < hi)).sum()


def test_sensor_percentiles_rank_bound(spark, sf001):
    got = R.approx_sensor_percentiles(spark, sf001).toPandas().set_index("sensor_id")
    ref = duck(sf001, """
        WITH first AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrived_at) = 1)
        SELECT sensor_id, CASE WHEN isfinite(value) THEN value END AS v FROM first""")
    assert set(got.index) == set(ref["sensor_id"])
    for sid, grp in ref.groupby("sensor_id"):
        vals = grp["v"].dropna().to_numpy()
        n = len(vals)
        assert got.loc[sid, "n"] == n
        for p, col in ((0.5, "p50"), (0.99, "p99")):
            est = got.loc[sid, col]
            if n == 0:
                assert est is None or math.isnan(est)
                continue
            assert (vals < est).sum() <= p * n + 0.001 * n + 1
            assert (vals <= est).sum() >= p * n - 0.001 * n - 1


def _exact(values):
    """Mean and sample deviation by fractions, free of overflow."""
    x = [Fraction(v) for v in values]
    mean = sum(x) / len(x)
    var = sum((v - mean) ** 2 for v in x) / (len(x) - 1)
    # Taken at a scale where the variance fits a double.
    unit = Fraction(max(abs(v) for v in x)) or Fraction(1)
    return float(mean), float(Fraction(math.sqrt(var / unit**2)) * unit)


def test_deviation_of_values_whose_squares_overflow(spark):
    # Made-up readings of three sensors: huge, mixed and very small values.
    groups = {1: [1e300, 5.0, -3.0, 8.0], 2: [1.7e308, -1.7e308, 0.0], 3: [1.0, 2.0, 4.0]}
    rows = [(s, i, v) for s, vs in groups.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "sensor_id long, i int, value double")
    stats = finite_stats(df, ["sensor_id"], "value")
    # The same readings as partial statistics of two batches.
    first = stream_readings._partials(df.where("i < 2"))
    merged = stream_readings.merge_partials(first.unionByName(stream_readings._partials(df.where("i >= 2"))))
    streamed = {r.sensor_id: r.deviation * math.sqrt(r.n / (r.n - 1)) for r in merged.collect()}
    for r in stats.collect():
        mean, sd = _exact(groups[r.sensor_id])
        assert r.mean == pytest.approx(mean, rel=1e-12, abs=1e290)
        assert r.stddev == pytest.approx(sd, rel=1e-12)
        assert streamed[r.sensor_id] == pytest.approx(sd, rel=1e-12)


def test_zscores_have_deviation_one(spark, sf001):
    z = R.zscore_by_sensor(spark, sf001).groupBy("sensor_id").agg(F.avg("z").alias("m"), F.stddev_samp("z").alias("sd"))
    for r in z.where("sd is not null").collect():
        assert r.m == pytest.approx(0, abs=1e-9) and r.sd == pytest.approx(1)


def test_hours_are_utc_in_every_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.sql("select timestamp_micros(v) as at from values (5400000000L), (-1L) t(v)")
        got = df.select(F.unix_micros(stream_readings.utc_hour("at"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in got] == [3_600_000_000, -3_600_000_000]
