"""Jobs over the labelled specimen table: statistics, z-scores, label
dictionaries, validity counts and cross-validation folds.

Specimens may be stored more than once; rows sharing a specimen_id are
identical copies, so every job keeps one row per specimen_id first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions.numeric import finite_or_null, is_finite
from featurekit.operators.dedupe import one_per_key
from featurekit.operators.evaluation import assign_folds, training_sets
from featurekit.operators.labels import index_labels, label_dictionary
from featurekit.operators.stats import column_stats as _column_stats
from featurekit.operators.stats import zscore_columns as _zscore_columns
from featurekit.operators.stats import _unpivot
from featurekit.operators.quantiles import DEFAULT_ACCURACY
from featurekit.operators.stats import table_shapes
from featurekit.sources.tables import INPUT_TABLES, read_table
from featurekit.storage import stable

MEASURES = ("culm_len", "culm_wid", "bract_len", "bract_wid")
LABEL = "class"


def distinct_specimens(spark: SparkSession, folder: str) -> DataFrame:
    return one_per_key(read_table(spark, folder, "specimens"), "specimen_id")


def all_finite(columns=MEASURES):
    cond = None
    for c in columns:
        c_ok = F.coalesce(is_finite(c), F.lit(False))
        cond = c_ok if cond is None else cond & c_ok
    return cond


def labelled_specimens(spark: SparkSession, folder: str) -> DataFrame:
    """Rows usable for neighbour search and cross-validation: a class and
    four finite measurements, one per specimen_id, with ``features``."""
    s = distinct_specimens(spark, folder)
    return s.where(F.col(LABEL).isNotNull() & all_finite()).select(
        "specimen_id", LABEL, *MEASURES, F.array(*MEASURES).alias("features")
    )


def unlabelled_specimens(spark: SparkSession, folder: str) -> DataFrame:
    """Rows to classify: no class, four finite measurements."""
    s = distinct_specimens(spark, folder)
    return s.where(F.col(LABEL).isNull() & all_finite()).select(
        "specimen_id", *MEASURES, F.array(*MEASURES).alias("features")
    )


def split_specimens(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(labelled, unlabelled)`` rows with four finite measurements and
    ``features``, from one deduplication checkpointed once, for jobs that
    need both sides."""
    base = stable(
        distinct_specimens(spark, folder)
        .where(all_finite())
        .select("specimen_id", LABEL, *MEASURES, F.array(*MEASURES).alias("features"))
    )
    labelled = base.where(F.col(LABEL).isNotNull())
    unlabelled = base.where(F.col(LABEL).isNull()).drop(LABEL)
    return labelled, unlabelled


def column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample deviation of each measurement over values that are
    neither NULL nor NaN."""
    return _column_stats(distinct_specimens(spark, folder), MEASURES)


def zscore_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each measurement replaced by its z-score, class kept last."""
    rows = stable(distinct_specimens(spark, folder).select("specimen_id", *MEASURES, LABEL))
    z = _zscore_columns(rows, MEASURES, keep=["specimen_id", LABEL])
    return z.select("specimen_id", *MEASURES, LABEL)


def class_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct classes with their frequency index and row count."""
    return label_dictionary(distinct_specimens(spark, folder), LABEL).select(
        LABEL, "class_index", "n"
    )


def class_indexed(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled specimen with its class index; unlabelled rows skipped."""
    s = distinct_specimens(spark, folder).select("specimen_id", LABEL)
    return index_labels(s, LABEL).select("specimen_id", LABEL, "class_index")


def specimen_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Specimens per validity status for neighbour search."""
    s = distinct_specimens(spark, folder)

    def any_of(pred):
        cond = None
        for c in MEASURES:
            p = F.coalesce(pred(F.col(c)), F.lit(False))
            cond = p if cond is None else cond | p
        return cond

    status = (
        F.when(F.col(LABEL).isNull(), "unlabelled")
        .when(any_of(lambda c: c.isNull()), "missing_measure")
        .when(any_of(F.isnan), "nan_measure")
        .when(any_of(lambda c: ~is_finite(c)), "infinite_measure")
        .otherwise("ok")
    )
    return s.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n"))


def specimen_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled specimen with its cross-validation fold."""
    return assign_folds(labelled_specimens(spark, folder), "specimen_id").select("specimen_id", "fold")


def fold_training_sets(spark: SparkSession, folder: str) -> DataFrame:
    """For each held-out fold, the labelled rows of the other folds."""
    rows = assign_folds(labelled_specimens(spark, folder), "specimen_id")
    return training_sets(rows).select(
        F.col("held_out").alias("fold"), "specimen_id", LABEL
    )


def approx_feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median of each measurement over its finite values."""
    s = distinct_specimens(spark, folder)
    aggs = []
    for c in MEASURES:
        v = finite_or_null(c)
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.percentile_approx(v, 0.5, DEFAULT_ACCURACY).alias(f"{c}__median_est"),
        ]
    return _unpivot(s.agg(*aggs), MEASURES, ["n", "median_est"])


def shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row count (every stored row) and column count of each input table."""
    return table_shapes({t: read_table(spark, folder, t) for t in INPUT_TABLES})


# --- DuckDB statements of the same results --------------------------------

_DISTINCT_SQL = "s AS (SELECT DISTINCT ON (specimen_id) * FROM specimens)"
_FINITE4_SQL = " AND ".join(f"isfinite({c})" for c in MEASURES)

COLUMN_STATS_SQL = f"""
WITH {_DISTINCT_SQL}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev "
    f"FROM (SELECT CASE WHEN NOT isnan({c}) THEN {c} END AS v FROM s)"
    for c in MEASURES
)

ZSCORE_COLUMNS_SQL = f"""
WITH {_DISTINCT_SQL},
st AS (SELECT {", ".join(f"avg(CASE WHEN NOT isnan({c}) THEN {c} END) AS m_{c}, stddev_samp(CASE WHEN NOT isnan({c}) THEN {c} END) AS d_{c}" for c in MEASURES)} FROM s)
SELECT specimen_id, {", ".join(f"CASE WHEN d_{c} IS NOT NULL AND d_{c} <> 0 THEN ({c} - m_{c}) / d_{c} END AS {c}" for c in MEASURES)}, class
FROM s, st
"""

LABEL_DICTIONARY_SQL = f"""
WITH {_DISTINCT_SQL},
c AS (SELECT class, count(*) AS n FROM s WHERE class IS NOT NULL GROUP BY class)
SELECT class, (row_number() OVER (ORDER BY n DESC, class) - 1)::DOUBLE AS class_index, n FROM c
"""

INDEX_LABELS_SQL = f"""
WITH {_DISTINCT_SQL},
c AS (SELECT class, count(*) AS n FROM s WHERE class IS NOT NULL GROUP BY class),
d AS (SELECT class, (row_number() OVER (ORDER BY n DESC, class) - 1)::DOUBLE AS class_index FROM c)
SELECT specimen_id, class, class_index FROM s JOIN d USING (class)
"""

SPECIMEN_VALIDATION_SQL = f"""
WITH {_DISTINCT_SQL}
SELECT CASE WHEN class IS NULL THEN 'unlabelled'
            WHEN {" OR ".join(f"{c} IS NULL" for c in MEASURES)} THEN 'missing_measure'
            WHEN {" OR ".join(f"isnan({c})" for c in MEASURES)} THEN 'nan_measure'
            WHEN {" OR ".join(f"isinf({c})" for c in MEASURES)} THEN 'infinite_measure'
            ELSE 'ok' END AS status,
       count(*) AS n
FROM s GROUP BY 1
"""

_LABELLED_SQL = f"""
    s AS (SELECT DISTINCT ON (specimen_id) * FROM specimens),
    lab AS (SELECT *, (('0x' || substr(md5('42:' || specimen_id::VARCHAR), 1, 8))::BIGINT % 5)::INTEGER AS fold
            FROM s WHERE class IS NOT NULL AND {_FINITE4_SQL})"""

ASSIGN_FOLDS_SQL = f"""
WITH {_LABELLED_SQL}
SELECT specimen_id, fold FROM lab
"""

TRAINING_UNION_SQL = f"""
WITH {_LABELLED_SQL}
SELECT f.fold, lab.specimen_id, lab.class
FROM lab, (SELECT range::INTEGER AS fold FROM range(5)) f
WHERE lab.fold <> f.fold
"""

SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INTEGER AS n_columns"
    for t in ("readings", "sensors", "specimens", "specimen_csv", "field_points", "feature_vectors", "sentences")
)
