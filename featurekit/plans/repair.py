"""Jobs that mend specimens before they are scaled or learnt from: fill missing
measurements, and find labels that their neighbours contradict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekit.functions.text import clean_label
from featurekit.operators.evaluation import vote
from featurekit.operators.imputation import fill_missing
from featurekit.operators.neighbours import nearest_neighbours
from featurekit.plans.knn import measure_stats, zscored_features
from featurekit.plans.specimens import LABEL, MEASURES, distinct_specimens, labelled_specimens
from featurekit.storage import stable


def impute_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Every specimen, missing measurements filled with the mean of the five
    most similar complete specimens and those as similar as the fifth."""
    rows = distinct_specimens(spark, folder).select("specimen_id", *MEASURES, LABEL)
    return fill_missing(rows, "specimen_id", MEASURES)


def audit_specimen_labels(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Labelled specimens whose class none of their k nearest others has, with
    the class that most of these have.  Classes are compared without case and
    outer white space."""
    labelled = stable(labelled_specimens(spark, folder).withColumn("cleaned", clean_label(LABEL)).where("cleaned IS NOT NULL"))
    rows = zscored_features(labelled, measure_stats(labelled))
    near = nearest_neighbours(
        rows, rows, k, query_id="specimen_id", candidate_id="specimen_id", exclude_self=True, decimals=9,
        query_payload=[LABEL, "cleaned"], candidate_payload=[],
    )
    near = near.join(labelled.selectExpr("specimen_id AS neighbour_id", "cleaned AS suggested"), "neighbour_id")
    agreed = F.max(F.col("suggested") == F.col("cleaned")).over(Window.partitionBy("specimen_id"))
    suspects = near.withColumn("agreed", agreed).where("NOT agreed")
    votes = vote(suspects, ["specimen_id", LABEL], "suggested", k, k_min=k)
    return votes.select("specimen_id", LABEL, F.col("predicted").alias("suggested_class"), "votes")
