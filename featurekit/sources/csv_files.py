"""CSV folders that round-trip exactly.

Spark's CSV writer trims spaces and writes NULL and '' alike unless told
otherwise; these options keep every value: NULL is an empty unquoted field,
'' is a quoted empty field, spaces and no-break spaces stay, quotes are
doubled inside quoted fields, line breaks inside values are quoted (so the
reader runs in multi-line mode), NaN and infinities are spelled out, and
timestamps carry microseconds and an offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header line."""
    df.write.options(**_COMMON, nullValue="", emptyValue='""', quoteAll="false").mode("errorifexists").csv(path)


# The parser hands an unquoted empty field over as the null marker and a
# quoted empty field as the empty value; a marker no text contains keeps the
# two apart, so NULL and '' both survive.
_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a folder written by ``write_csv`` with an explicit schema."""
    return (
        spark.read.options(**_COMMON, nullValue=_NULL_MARKER, emptyValue="", multiLine="true", mode="FAILFAST")
        .schema(schema)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, inferring column types from values."""
    return spark.read.options(header="true", inferSchema="true").csv(path)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, every column as text."""
    return spark.read.options(header="true").csv(path)
