"""Fill missing values from the most similar complete rows.

A row is compared with complete rows over the columns that it has, so every set
of missing columns is a search of its own.  All of them are one neighbour join:
coordinates that a row lacks are 0 on both sides, and rows only meet points made
for their own set.  Complete rows that agree in the columns compared are one
point with their number and sums, which keeps ties small however often values
repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurekit.functions.numeric import is_finite
from featurekit.operators.neighbours import nearest_neighbours
from featurekit.operators.stats import exact_mean_sd
from featurekit.storage import stable


def fill_missing(rows: DataFrame, row_id: str, columns: Sequence[str], donors: int = 5) -> DataFrame:
    """``rows`` with missing values of ``columns`` (NULL, NaN, infinite) filled,
    and ``n_filled``, their number.

    The donors of a row are its ``donors`` nearest complete rows by Euclidean
    distance over the columns that it has, z-scored over the complete rows, and
    all others as far as the last of them; distances count to 9 decimals.  A
    missing value becomes the donors' mean, or NULL without donors or in a row
    that has none of the columns.  A column with zero or undefined deviation is
    left out of the distance.  ``row_id`` is a unique whole number.
    """
    spark = rows.sparkSession
    has = [F.coalesce(is_finite(c), F.lit(False)) for c in columns]
    full = (1 << len(columns)) - 1
    held = sum((h.cast("int") * (1 << i) for i, h in enumerate(has)), F.lit(0)).alias("_held")
    rows = stable(rows.select("*", held))
    complete = rows.where(F.col("_held") == full)
    stats = exact_mean_sd(complete, columns)
    stats = F.broadcast(spark.createDataFrame(stats.collect(), stats.schema))

    def coordinates(i: int, c: str):
        mean, sd = F.col(f"{c}__mean"), F.col(f"{c}__sd")
        used = (F.col("_held").bitwiseAND(1 << i) != 0) & (sd > 0)
        return F.when(used, (F.col(c) - mean) / sd).otherwise(0.0)

    features = F.array(*[coordinates(i, c) for i, c in enumerate(columns)]).alias("features")
    asked = rows.where((F.col("_held") != full) & (F.col("_held") != 0))
    queries = stable(asked.crossJoin(stats).select(row_id, "_held", features))
    # One row per set of columns that occurs.
    sets = F.broadcast(spark.createDataFrame(queries.select("_held").distinct().collect(), "_held int"))
    points = complete.drop("_held").crossJoin(sets).crossJoin(stats).select("_held", features, *columns)
    totals = F.array(*[F.sum(c) for c in columns]).alias("totals")
    points = points.groupBy("_held", "features").agg(F.count("*").alias("n"), totals)
    points = stable(points.withColumn("point", F.monotonically_increasing_id()))

    near = nearest_neighbours(
        queries, points, donors, query_id=row_id, candidate_id="point", within="_held",
        decimals=9, ties=True, candidate_payload=["n", "totals"], checkpointed=True,
    )
    sums = lambda: [F.sum(F.col("totals")[i]).alias(f"s{i}") for i in range(len(columns))]
    rings = near.groupBy(row_id, "distance").agg(F.sum("n").alias("n"), F.array(*sums()).alias("totals"))
    nearer = Window.partitionBy(row_id).orderBy("distance").rowsBetween(Window.unboundedPreceding, -1)
    used = rings.withColumn("_nearer", F.coalesce(F.sum("n").over(nearer), F.lit(0))).where(F.col("_nearer") < donors)
    means = used.groupBy(row_id).agg(F.sum("n").alias("_n"), *sums())
    means = means.select(row_id, *[(F.col(f"s{i}") / F.col("_n")).alias(f"_mean{i}") for i in range(len(columns))])

    missing = [F.col("_held").bitwiseAND(1 << i) == 0 for i in range(len(columns))]
    filled = {c: F.when(missing[i], F.col(f"_mean{i}")).otherwise(F.col(c)) for i, c in enumerate(columns)}
    n_filled = sum(((missing[i] & F.col(f"_mean{i}").isNotNull()).cast("int") for i in range(len(columns))), F.lit(0))
    out = [filled.get(c, F.col(c)).alias(c) for c in rows.columns if c != "_held"]
    return rows.join(means, row_id, "left").select(*out, n_filled.alias("n_filled"))
