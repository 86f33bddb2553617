"""Reading the input tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Reading goes through ``spark.read.parquet`` so that column pruning and
predicate pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "readings",
    "sensors",
    "specimens",
    "specimen_csv",
    "field_points",
    "feature_vectors",
    "sentences",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
