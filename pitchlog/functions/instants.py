"""Arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_instant(utc_timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to a ``timestamp``."""
    return F.timestamp_seconds((utc_timestamp - F.expr(_EPOCH)).cast("decimal(20,6)"))


def interval_seconds(seconds: int) -> Column:
    return F.expr(f"INTERVAL {seconds:d} SECONDS")
