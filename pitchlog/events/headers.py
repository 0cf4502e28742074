"""Decoded page headers. A match may have more than one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_headers(headers: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each match's latest header. Nulls are not filled from older headers."""
    return headers.groupBy("match_id").agg(
        *(F.max_by(column, "header_id").alias(column) for column in columns)
    )
