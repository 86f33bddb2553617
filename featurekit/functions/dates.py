"""Calendar days and weeks in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def utc_day(at: str) -> Column:
    """The UTC day of a timestamp, in days since 1970-01-01."""
    return F.floor(F.unix_micros(F.col(at)) / F.lit(_DAY_MICROS)).cast("int")


def monday_of(day: Column) -> Column:
    """The Monday on or before a day given in days since 1970-01-01."""
    # Day 0 was a Thursday.
    return day - F.pmod(day + 3, F.lit(7))
