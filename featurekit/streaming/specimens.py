"""Streaming classification of unlabelled specimens as they arrive.

The labelled rows of the stored table are the fixed training set.  Each
micro-batch of new queries (repeats dropped by streaming deduplication on
specimen_id) is classified with the tiled neighbour search and written to
``predictions/batch=<id>`` with overwrite, so a replayed batch rewrites its
own output and every query is predicted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.plans.knn import _classify
from featurekit.plans.specimens import LABEL, MEASURES, all_finite, labelled_specimens
from featurekit.storage import run_folder, stable
from featurekit.streaming.runner import held, log_writer, read_log, run_available, table_stream

PREDICTION_SCHEMA = "specimen_id bigint, predicted_class string, votes int"


def run_classify(stream: DataFrame, labelled: DataFrame, root: str, k: int = 5) -> None:
    # The training set is fixed: checkpoint it once, not once per batch.
    labelled = stable(labelled.select("specimen_id", "features", LABEL))
    queries = (
        stream.where(F.col(LABEL).isNull() & all_finite())
        .select("specimen_id", *MEASURES)
        .dropDuplicates(["specimen_id"])
    )
    write = log_writer(f"{root}/predictions")

    def classify(batch: DataFrame, batch_id: int) -> None:
        with held(batch):
            q = batch.select("specimen_id", *MEASURES, F.array(*MEASURES).alias("features"))
            write(_classify(q, labelled, k), batch_id)

    run_available(queries.writeStream.foreachBatch(classify), f"{root}/checkpoint")


def predictions_result(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, f"{root}/predictions", PREDICTION_SCHEMA).drop("batch")


def stream_knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream_knn_classify")
    run_classify(table_stream(spark, folder, "specimens"), labelled_specimens(spark, folder), root)
    return predictions_result(spark, root)
