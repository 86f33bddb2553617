"""k-nearest-neighbour jobs over specimens: distances, neighbour lists,
classification of unlabelled rows and cross-validated accuracy.

All of them run on the cell-pruned search of
``featurekit.operators.neighbours``.  Cross-validation needs a single join:
every labelled row is a query and a candidate at once, pairs in the same fold
are masked, and each held-out row keeps its best neighbours from the other
folds.  A sweep over k ranks once to the largest k.

Two settings give the variants some kNN evaluations use: ``skip_nearest=1``
lets ranks 2..k+1 vote (the nearest neighbour is discarded), and the
indexed-label job can add the class index as an extra coordinate of the
distance.  Both change results and are off unless asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.operators.stats import exact_mean_sd
from featurekit.operators.evaluation import assign_folds, fold_accuracy, neighbour_lists, sweep_summary, vote, vote_lists
from featurekit.operators.labels import label_dictionary
from featurekit.operators.joins import checked_broadcast
from featurekit.operators.neighbours import knn_classify, nearest_neighbours, pairwise_distance
from featurekit.plans.specimens import LABEL, MEASURES, all_finite, labelled_specimens, split_specimens
from featurekit.plans.uploads import accepted_table, ingest, upload_lines
from featurekit.storage import run_folder, stable

K_SWEEP = tuple(range(1, 11))


def zscored_features(rows: DataFrame, stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Replace ``features`` by the measurements z-scored with ``stats`` (one
    row of mean and sample deviation per measurement, or one for each value of
    ``keys``).  A measurement with zero or undefined deviation becomes 0 on
    every row, which leaves it out of the distance."""
    zs = []
    for c in MEASURES:
        sd = F.col(f"{c}__sd")
        zs.append(
            F.when(sd.isNotNull() & (sd != 0), (F.col(c) - F.col(f"{c}__mean")) / sd).otherwise(F.lit(0.0))
        )
    scaled = rows.join(F.broadcast(stats), list(keys), "left") if keys else rows.crossJoin(F.broadcast(stats))
    return scaled.withColumn("features", F.array(*zs)).drop(*[f"{c}__mean" for c in MEASURES], *[f"{c}__sd" for c in MEASURES])


def measure_stats(rows: DataFrame) -> DataFrame:
    """Mean and sample deviation of each measurement, independent of
    partitioning (see ``exact_mean_sd``): one row, computed here, once for all
    later reads."""
    stats = exact_mean_sd(rows, MEASURES)
    return rows.sparkSession.createDataFrame(stats.collect(), stats.schema)


# --- distances and neighbours of unlabelled rows ---------------------------


def specimen_pairwise_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance from every unlabelled specimen to every labelled one."""
    labelled, unlabelled = split_specimens(spark, folder)
    return pairwise_distance(
        unlabelled,
        labelled,
        query_id="specimen_id",
        candidate_id="specimen_id",
        dims=len(MEASURES),
    )


def _query_neighbours(queries: DataFrame, labelled: DataFrame, k: int) -> DataFrame:
    return nearest_neighbours(
        queries,
        labelled,
        k,
        query_id="specimen_id",
        candidate_id="specimen_id",
        candidate_payload=[LABEL],
    ).withColumnRenamed("specimen_id", "query_id")


def specimen_neighbours(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k nearest labelled specimens of each unlabelled specimen."""
    labelled, unlabelled = split_specimens(spark, folder)
    nb = _query_neighbours(unlabelled, labelled, k)
    return nb.select("query_id", "rank", "neighbour_id", "distance", LABEL)


def _classify(queries: DataFrame, labelled: DataFrame, k: int) -> DataFrame:
    return knn_classify(queries, labelled, k, row_id="specimen_id", label=LABEL).select(
        "specimen_id", F.col("predicted").alias("predicted_class"), "votes"
    )


def classify_specimens(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Predict each unlabelled specimen's class by vote of its k nearest
    labelled specimens (unscaled measurements)."""
    labelled, unlabelled = split_specimens(spark, folder)
    return _classify(unlabelled, labelled, k)


def classify_specimens_scaled(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """As ``classify_specimens`` with measurements z-scored by statistics of
    the labelled rows, applied to labelled and unlabelled rows alike."""
    labelled, unlabelled = split_specimens(spark, folder)
    stats = measure_stats(labelled)
    return _classify(
        zscored_features(unlabelled, stats),
        zscored_features(labelled, stats),
        k,
    )


def specimen_self_neighbours(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k nearest other labelled specimens of every labelled specimen."""
    labelled = labelled_specimens(spark, folder)
    return nearest_neighbours(
        labelled, labelled, k, query_id="specimen_id", candidate_id="specimen_id", exclude_self=True
    ).select("specimen_id", "rank", "neighbour_id", "distance")


# --- cross-validation -------------------------------------------------------


def held_out_points(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """The points that labelled rows (with ``fold``) hold in each fold, since rows
    of one fold with equal features have the same neighbours.  ``specimen_id`` is
    the smallest there, and ``held`` lists each ``actual`` label with its number of
    rows ``n``."""
    labels = rows.groupBy("features", "fold", F.col(label).alias("actual")).agg(F.min("specimen_id").alias("specimen_id"), F.count("*").alias("n"))
    return stable(labels.groupBy("features", "fold").agg(F.min("specimen_id").alias("specimen_id"), F.collect_list(F.struct("actual", "n")).alias("held")))


def cross_validated_neighbours(
    points: DataFrame, training: DataFrame, k_max: int, *, label: str = LABEL, apart: bool = False
) -> DataFrame:
    """For each of the ``held_out_points``, its k_max nearest training rows,
    carrying the point's fold and the neighbour's label.

    Training rows are those of ``training`` in other folds, or with ``apart`` in the
    same, ``fold`` then being the fold that a row is trained on for."""
    return nearest_neighbours(
        points,
        training.select("specimen_id", "features", "fold", F.col(label).alias("neighbour_label")),
        k_max,
        query_id="specimen_id",
        candidate_id="specimen_id",
        group=None if apart else "fold",
        within="fold" if apart else None,
        checkpointed=True,
        query_payload=["fold", "held"],
        candidate_payload=["neighbour_label"],
    )


def cross_validate(
    rows: DataFrame,
    k_values,
    *,
    label: str = LABEL,
    skip_nearest: int = 0,
    training: DataFrame | None = None,
    checkpointed: bool = False,
) -> DataFrame:
    """Per-fold accuracy of the neighbour vote for each k in ``k_values``.

    ``rows``: one labelled row per id with ``features`` and ``fold``; checkpointed
    here unless they already come from a checkpoint.  ``training`` gives the rows of
    every fold's training set, ``fold`` being the fold held out; without it they are
    the rows of the other folds.
    Returns ``k, fold, n_rows, n_correct, accuracy_pct``.
    """
    k_values = sorted(set(int(k) for k in k_values))
    k_max = max(k_values)
    rows = rows.select("specimen_id", "features", "fold", label)
    rows = rows if checkpointed else stable(rows)
    points = held_out_points(rows, label)
    nb = cross_validated_neighbours(
        points, rows if training is None else training, k_max + skip_nearest, label=label, apart=training is not None
    )
    # Points with the same labels around them vote alike.
    lists = neighbour_lists(nb, ["specimen_id", "fold", "held"], "neighbour_label", skip_nearest)
    lists = lists.select("fold", "_nb", F.inline("held")).groupBy("fold", "_nb", "actual").agg(F.sum("n").alias("n"))
    votes = vote_lists(
        lists, ["fold", "actual", "n"], k_max, skip_nearest=skip_nearest, k_min=min(k_values)
    ).where(F.col("k").isin(k_values))
    held = points.select("fold", F.inline("held"))
    return fold_accuracy(held, votes, k_values=k_values, weight="n")


def _folded(rows: DataFrame) -> DataFrame:
    return assign_folds(rows, "specimen_id")


def knn_fold_accuracy(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Five-fold accuracy of the k-neighbour vote, per held-out fold."""
    per_fold = cross_validate(_folded(labelled_specimens(spark, folder)), [k])
    return per_fold.select("fold", "n_rows", "n_correct", "accuracy_pct")


def knn_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Mean five-fold accuracy for k = 1..10, unscaled, ranks 1..k vote."""
    per_fold = cross_validate(_folded(labelled_specimens(spark, folder)), K_SWEEP)
    return sweep_summary(per_fold).select("k", "folds_scored", "accuracy_pct")


def _zscored_labelled(spark: SparkSession, folder: str) -> DataFrame:
    labelled = stable(labelled_specimens(spark, folder))
    return zscored_features(labelled, measure_stats(labelled))


def knn_cv_sweep(spark: SparkSession, folder: str, skip_nearest: int = 1) -> DataFrame:
    """The whole labelled-kNN job: z-score the measurements over all
    labelled rows, fold, and report the mean held-out accuracy for
    k = 1..10.  By default ranks 2..k+1 vote (the nearest neighbour is skipped);
    ``skip_nearest=0`` lets the nearest neighbour vote."""
    per_fold = cross_validate(_folded(_zscored_labelled(spark, folder)), K_SWEEP, skip_nearest=skip_nearest, checkpointed=True)
    return sweep_summary(per_fold).select("k", "folds_scored", "accuracy_pct")


def knn_cv_sweep_all_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """``knn_cv_sweep`` with ranks 1..k voting."""
    return knn_cv_sweep(spark, folder, skip_nearest=0)


def _indexed(spark: SparkSession, folder: str, label_in_distance: bool) -> DataFrame:
    labelled = labelled_specimens(spark, folder)
    dictionary = label_dictionary(labelled, LABEL, "class_index").select(LABEL, "class_index")
    rows = labelled.join(checked_broadcast(dictionary), LABEL)
    if label_in_distance:
        rows = rows.withColumn("features", F.array(*MEASURES, "class_index"))
    return _folded(rows)


def knn_indexed_cv(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The indexed-label kNN job with both variants on: classes
    encoded by frequency index, the index used as a fifth coordinate of the
    distance, ranks 2..k+1 vote, five folds."""
    per_fold = cross_validate(_indexed(spark, folder, True), [k], label="class_index", skip_nearest=1)
    return sweep_summary(per_fold).select("k", "folds_scored", "accuracy_pct")


def knn_indexed_cv_clean(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The indexed-label job with the index kept out of the distance and
    ranks 1..k voting."""
    per_fold = cross_validate(_indexed(spark, folder, False), [k], label="class_index")
    return sweep_summary(per_fold).select("k", "folds_scored", "accuracy_pct")


def knn_cv_fold_scaled(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Cross-validated accuracy with z-scoring fitted on each fold's own
    training rows, so held-out rows never shape their scaling.

    The five sets of statistics come from one aggregate over the rows
    replicated to the folds they train.  The same replicas, scaled with the
    statistics of the fold they train, are what that fold's rows search.
    """
    rows = stable(_folded(labelled_specimens(spark, folder)))
    train = rows.withColumn("held_out", F.explode(F.sequence(F.lit(0), F.lit(4)))).where("held_out <> fold")
    fitted = exact_mean_sd(train, MEASURES, keys=["held_out"])
    # One row per fold: a bounded broadcast.
    stats = spark.createDataFrame(fitted.collect(), fitted.schema).withColumnRenamed("held_out", "fold")
    train = zscored_features(train.drop("fold").withColumnRenamed("held_out", "fold"), stats, ["fold"])
    per_fold = cross_validate(zscored_features(rows, stats, ["fold"]), [k], training=train)
    return per_fold.select("fold", "n_rows", "n_correct", "accuracy_pct")


def knn_confusion_matrix(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Counts of (actual class, predicted class) over all held-out rows of
    the five-fold, k-neighbour vote on unscaled measurements.  Rows whose
    vote had no voters are counted under a NULL prediction.  The diagonal
    sums to the correct predictions of ``knn_fold_accuracy``."""
    rows = stable(_folded(labelled_specimens(spark, folder)))
    points = held_out_points(rows)
    nb = cross_validated_neighbours(points, rows, k)
    votes = vote(nb, ["specimen_id"], "neighbour_label", k, k_min=k).where(F.col("k") == k)
    return (
        points.join(votes.select("specimen_id", "predicted"), "specimen_id", "left")
        .select("predicted", F.inline("held"))
        .groupBy("actual", "predicted")
        .agg(F.sum("n").alias("n"))
    )


def classify_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every uploaded specimen without one.

    Uploads are ingested first, bad records going to the quarantine table.  The
    labelled specimens are cross-validated for k = 1..10, and the k with the
    highest accuracy (the smallest of several) classifies the uploads, scaled
    with the labelled rows' statistics.  An upload that lacks a measurement has
    no prediction."""
    root = run_folder(spark, "classify_uploads")
    ingest(upload_lines(spark, folder), root)
    uploads = accepted_table(spark, root).where(F.col(LABEL).isNull())
    uploads = stable(uploads.withColumn("row", F.monotonically_increasing_id()))

    labelled = stable(labelled_specimens(spark, folder))
    stats = measure_stats(labelled)
    scaled = zscored_features(labelled, stats)
    sweep = sweep_summary(cross_validate(_folded(scaled), K_SWEEP, checkpointed=True))
    best = sweep.orderBy(F.desc("accuracy_pct"), "k").first()
    k = F.lit(best.k if best else None).cast("int").alias("k")
    queries = zscored_features(uploads.where(all_finite()), stats).select(F.col("row").alias("specimen_id"), "features")
    classes = knn_classify(queries, scaled, best.k if best else 1, row_id="specimen_id", label=LABEL, decimals=9)
    return uploads.join(classes.withColumnRenamed("specimen_id", "row"), "row", "left").select(
        "file_name", "line_no", "specimen_id", k, F.col("predicted").alias("predicted_class"), F.coalesce("votes", F.lit(0)).alias("votes")
    )


# --- DuckDB statements of the same results --------------------------------
# Brute force: every admissible pair, ranked with row_number.

_X = ("x1", "x2", "x3", "x4")

_BASE_SQL = f"""
    s AS (SELECT DISTINCT ON (specimen_id) * FROM specimens),
    lab AS (SELECT specimen_id, class,
                   {", ".join(f"{m} AS {x}" for m, x in zip(MEASURES, _X))},
                   (('0x' || substr(md5('42:' || specimen_id::VARCHAR), 1, 8))::BIGINT % 5)::INTEGER AS fold
            FROM s WHERE class IS NOT NULL AND {" AND ".join(f"isfinite({m})" for m in MEASURES)}),
    qry AS (SELECT specimen_id, {", ".join(f"{m} AS {x}" for m, x in zip(MEASURES, _X))}
            FROM s WHERE class IS NULL AND {" AND ".join(f"isfinite({m})" for m in MEASURES)})"""


def _dist_sql(q: str, c: str, cols=_X) -> str:
    return "sqrt(" + " + ".join(f"({q}.{x} - {c}.{x}) * ({q}.{x} - {c}.{x})" for x in cols) + ")"


def _cv_sql(rows: str, k_values, skip: int, label: str, cols=_X, pair_dist: str | None = None,
            extra_ctes: str = "", per_fold: bool = False) -> str:
    k_max = max(k_values)
    dist = pair_dist or _dist_sql("q", "c", cols)
    ks = ", ".join(f"({k})" for k in k_values)
    final = (
        "SELECT fold, n_rows, n_correct, acc AS accuracy_pct FROM per_fold"
        if per_fold else
        "SELECT k, count(*)::INTEGER AS folds_scored, avg(acc) AS accuracy_pct FROM per_fold GROUP BY k"
    )
    return f"""
WITH {_BASE_SQL}{extra_ctes},
rows AS ({rows}),
pairs AS (SELECT q.specimen_id AS qid, q.fold, q.{label} AS actual, c.specimen_id AS cid,
                 c.{label} AS nlabel, {dist} AS d
          FROM rows q JOIN rows c ON q.fold <> c.fold),
ranked AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY d, cid) AS rn FROM pairs
           QUALIFY rn <= {k_max + skip}),
ks AS (SELECT * FROM (VALUES {ks}) t(k)),
voters AS (SELECT qid, fold, actual, k, nlabel FROM ranked, ks WHERE rn > {skip} AND rn <= k + {skip}),
counts AS (SELECT qid, fold, actual, k, nlabel, count(*) AS n FROM voters GROUP BY ALL),
pred AS (SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY qid, k ORDER BY n DESC, nlabel) = 1),
held AS (SELECT fold, count(*) AS n_rows FROM rows GROUP BY fold),
corr AS (SELECT fold, k, sum(CASE WHEN nlabel = actual THEN 1 ELSE 0 END) AS n_correct FROM pred GROUP BY ALL),
per_fold AS (SELECT k, held.fold, n_rows, coalesce(n_correct, 0)::BIGINT AS n_correct,
                    100.0 * coalesce(n_correct, 0) / n_rows AS acc
             FROM held CROSS JOIN ks LEFT JOIN corr USING (fold, k))
{final}
"""


_DICT_CTE = """,
    dict AS (SELECT class, (row_number() OVER (ORDER BY n DESC, class) - 1)::DOUBLE AS class_index
             FROM (SELECT class, count(*) AS n FROM lab GROUP BY class))"""

KNN_FOLD_ACCURACY_SQL = _cv_sql("SELECT * FROM lab", [5], 0, "class", per_fold=True)
KNN_K_SWEEP_RAW_SQL = _cv_sql("SELECT * FROM lab", K_SWEEP, 0, "class")
KNN_INDEXED_CV_SQL = _cv_sql(
    "SELECT lab.*, dict.class_index AS x5 FROM lab JOIN dict USING (class)", [5], 1, "x5",
    cols=_X + ("x5",), extra_ctes=_DICT_CTE)
KNN_INDEXED_CV_CLEAN_SQL = _cv_sql(
    "SELECT lab.*, dict.class_index AS x5 FROM lab JOIN dict USING (class)", [5], 0, "x5", extra_ctes=_DICT_CTE)
PAIRWISE_DISTANCE_SQL = f"""
WITH {_BASE_SQL}
SELECT q.specimen_id AS query_id, c.specimen_id AS neighbour_id, {_dist_sql("q", "c")} AS distance
FROM qry q, lab c
"""

KNN_NEIGHBOURS_SQL = f"""
WITH {_BASE_SQL}
SELECT q.specimen_id AS query_id,
       row_number() OVER (PARTITION BY q.specimen_id ORDER BY {_dist_sql("q", "c")}, c.specimen_id)::INTEGER AS rank,
       c.specimen_id AS neighbour_id, {_dist_sql("q", "c")} AS distance, c.class
FROM qry q, lab c
QUALIFY rank <= 5
"""


def _classify_sql() -> str:
    q, c = "qry", "lab"
    return f"""
WITH {_BASE_SQL},
nb AS (SELECT q.specimen_id, c.class,
              row_number() OVER (PARTITION BY q.specimen_id ORDER BY {_dist_sql("q", "c")}, c.specimen_id) AS rn
       FROM {q} q, {c} c QUALIFY rn <= 5),
cnt AS (SELECT specimen_id, class, count(*) AS n FROM nb GROUP BY ALL),
best AS (SELECT * FROM cnt QUALIFY row_number() OVER (PARTITION BY specimen_id ORDER BY n DESC, class) = 1)
SELECT q.specimen_id, best.class AS predicted_class, coalesce(best.n, 0)::INTEGER AS votes
FROM qry q LEFT JOIN best USING (specimen_id)
"""


KNN_CLASSIFY_SQL = _classify_sql()

KNN_SELF_NEIGHBOURS_SQL = f"""
WITH {_BASE_SQL}
SELECT q.specimen_id,
       row_number() OVER (PARTITION BY q.specimen_id ORDER BY {_dist_sql("q", "c")}, c.specimen_id)::INTEGER AS rank,
       c.specimen_id AS neighbour_id, {_dist_sql("q", "c")} AS distance
FROM lab q JOIN lab c ON q.specimen_id <> c.specimen_id
QUALIFY rank <= 10
"""

KNN_CONFUSION_MATRIX_SQL = _cv_sql("SELECT * FROM lab", [5], 0, "class").split("per_fold AS")[0].rstrip().rstrip(",") + """
SELECT r.class AS actual, p.nlabel AS predicted, count(*) AS n
FROM rows r LEFT JOIN pred p ON p.qid = r.specimen_id AND p.k = 5
GROUP BY ALL
"""
