"""Label dictionaries and label indexing.

Labels are indexed by falling frequency, ties by ascending label in code-point
order, from 0.0, the order Spark ML's ``StringIndexer`` uses.  Labels compare
exactly: case, spaces and no-break spaces make different labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurekit.operators.joins import checked_broadcast


def label_dictionary(df: DataFrame, label: str, out: str = "class_index") -> DataFrame:
    """One row per non-NULL label: label, index (double) and row count n.

    The dictionary is model-sized (one row per distinct label); the counts
    are aggregated across the cluster before the small ranking step.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col(label).asc())
    return counts.select(
        label, (F.row_number().over(order) - 1).cast("double").alias(out), "n"
    )


def index_labels(df: DataFrame, label: str, out: str = "class_index", dictionary: DataFrame | None = None) -> DataFrame:
    """Add the frequency index of each row's label.  Rows with a NULL label
    are skipped.  The dictionary is broadcast when its row count is within
    the broadcast bound, else joined by shuffle."""
    labelled = df.where(F.col(label).isNotNull())
    d = dictionary if dictionary is not None else label_dictionary(labelled, label, out)
    return labelled.join(checked_broadcast(d.select(label, out)), label, "inner")
