"""Neighbour votes, folds and cross-validated accuracy.

Everything here is a hash aggregate over neighbour rows, so the cost is
linear in the neighbour table and partial aggregation absorbs skew.  A sweep
over k ranks the neighbours once, up to the largest k, and lets each
neighbour vote for every k that reaches its rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.functions.folds import fold_of


def assign_folds(df: DataFrame, row_id: str, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Add a ``fold`` column from a hash of the row id (see ``fold_of``)."""
    return df.withColumn("fold", fold_of(row_id, n_folds, seed))


def training_sets(df: DataFrame, n_folds: int = 5) -> DataFrame:
    """For each held-out fold f, the rows of every other fold, tagged with f
    in column ``held_out``."""
    return df.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))).alias("held_out")
    ).where(F.col("held_out") != F.col("fold"))


def vote(
    neighbours: DataFrame,
    query_keys: Sequence[str],
    label: str,
    k_max: int,
    *,
    skip_nearest: int = 0,
    k_min: int = 1,
) -> DataFrame:
    """Majority vote of the neighbours for every k in ``k_min..k_max``.

    ``neighbours`` has a ``rank`` column (1 = nearest).  For a given k the
    voters are ranks ``skip_nearest + 1 .. skip_nearest + k``; fewer vote when
    fewer exist.  The most frequent label wins and ties go to the smallest
    label.  Returns ``query_keys, k, predicted, votes`` (no row for a k
    without voters).

    Each query's neighbours (at most ``skip_nearest + k_max`` rows) are
    gathered into one array and voted in place, so the only grouping is by
    query, which the ranking window before it has already partitioned.
    """
    lists = neighbour_lists(neighbours, query_keys, label, skip_nearest)
    return vote_lists(lists, query_keys, k_max, skip_nearest=skip_nearest, k_min=k_min)


def neighbour_lists(neighbours: DataFrame, query_keys: Sequence[str], label: str, skip_nearest: int = 0) -> DataFrame:
    """Each query's neighbours beyond ``skip_nearest`` as ``_nb``, an array of rank
    and label."""
    return neighbours.where(F.col("rank") > skip_nearest).groupBy(*query_keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank").alias("r"), F.col(label).alias("l")))).alias("_nb")
    )


def vote_lists(lists: DataFrame, query_keys: Sequence[str], k_max: int, *, skip_nearest: int = 0, k_min: int = 1) -> DataFrame:
    """``vote`` of the ``neighbour_lists``, each row keeping its ``query_keys``."""
    per_k = lists.select(
        *query_keys,
        F.inline(
            F.transform(
                F.sequence(F.lit(k_min), F.lit(k_max)),
                lambda k: F.struct(
                    k.alias("k"),
                    F.transform(
                        F.filter("_nb", lambda x: x["r"] <= F.lit(skip_nearest) + k), lambda x: x["l"]
                    ).alias("_voters"),
                ),
            )
        ),
    ).where(F.size("_voters") > 0)
    counted = per_k.select(
        *query_keys,
        "k",
        F.transform(
            F.array_distinct("_voters"),
            lambda x: F.struct(F.size(F.filter("_voters", lambda y: y == x)).alias("n"), x.alias("l")),
        ).alias("_counts"),
    )
    best = counted.select(*query_keys, "k", "_counts", F.array_max(F.transform("_counts", lambda c: c["n"])).alias("_best"))
    return best.select(
        *query_keys,
        F.col("k").cast("int").alias("k"),
        F.array_min(
            F.transform(F.filter("_counts", lambda c: c["n"] == F.col("_best")), lambda c: c["l"])
        ).alias("predicted"),
        F.col("_best").cast("int").alias("votes"),
    )


def fold_accuracy(
    held_out: DataFrame,
    predictions: DataFrame,
    *,
    fold: str = "fold",
    actual: str = "actual",
    k_values: Sequence[int] = (5,),
    weight: str | None = None,
) -> DataFrame:
    """Accuracy per (k, fold): n_rows held out, n_correct, accuracy_pct.

    ``held_out`` has one row per held-out query with its fold; ``predictions``
    has ``fold, k, predicted`` and the ``actual`` label.  Held-out rows
    without a prediction count as wrong.  Folds without rows are absent.
    ``weight`` names a column of both that holds how many queries a row stands for.
    """
    spark = held_out.sparkSession
    each = F.col(weight) if weight else F.lit(1)
    n_rows = held_out.groupBy(fold).agg(F.sum(each).alias("n_rows"))
    ks = spark.createDataFrame([(int(k),) for k in k_values], "k int")
    correct = predictions.groupBy(fold, "k").agg(
        F.sum(F.when(F.col("predicted") == F.col(actual), each).otherwise(0)).alias("n_correct")
    )
    # n_rows has one row per fold and ks one per k: both tiny by construction.
    grid = F.broadcast(n_rows).crossJoin(F.broadcast(ks))
    return grid.join(F.broadcast(correct), [fold, "k"], "left").select(
        "k",
        F.col(fold).cast("int").alias("fold"),
        F.col("n_rows").cast("bigint"),
        F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"),
        (F.lit(100.0) * F.coalesce("n_correct", F.lit(0)) / F.col("n_rows")).alias("accuracy_pct"),
    )


def sweep_summary(per_fold: DataFrame) -> DataFrame:
    """Per k: folds scored and the unweighted mean of fold accuracies."""
    return per_fold.groupBy("k").agg(
        F.count(F.lit(1)).cast("int").alias("folds_scored"),
        F.avg("accuracy_pct").alias("accuracy_pct"),
    )


def accuracy(df: DataFrame, actual: str, predicted: str, keys: Sequence[str] = ()) -> DataFrame:
    """``n_rows``, ``n_correct`` and ``accuracy_pct = 100 * correct / rows``
    per group; a NULL prediction counts as wrong."""
    hit = F.when(F.col(actual) == F.col(predicted), 1).otherwise(0)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(hit).cast("bigint").alias("n_correct"),
    ).withColumn("accuracy_pct", F.lit(100.0) * F.col("n_correct") / F.col("n_rows"))


def cross_validate_with(
    rows: DataFrame,
    classifier,
    *,
    row_id: str,
    label: str,
    fold: str = "fold",
    n_folds: int = 5,
) -> DataFrame:
    """Per held-out fold accuracy of any classifier.

    ``classifier(train, test)`` takes two DataFrames (test rows keep their
    label column out of reach: it is dropped) and returns ``row_id,
    predicted``.  Each fold's plan is built lazily and the folds are
    unioned, so the whole evaluation runs as one job; test rows without a
    prediction count as wrong.  Returns ``fold, n_rows, n_correct,
    accuracy_pct`` for each non-empty fold.
    """
    parts = []
    for f in range(n_folds):
        train = rows.where(F.col(fold) != f)
        test = rows.where(F.col(fold) == f)
        pred = classifier(train, test.drop(label)).select(row_id, "predicted")
        parts.append(
            test.select(row_id, label, fold).join(pred, row_id, "left")
        )
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return accuracy(scored, label, "predicted", [fold])
