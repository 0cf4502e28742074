"""Join helpers that avoid shuffling the large side by broadcasting the other side when its row count is small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.operators.skew import salted_join
from pitchlog.sources.scratch import materialize

# Broadcast tables only have a few numeric columns, so this limit amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a narrow, materialized ``table`` with one row per key."""
    if table.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how, spread_by=spread_by)


def document_key() -> list[Column]:
    """Return the composite key (``doc_id``, ``text_hash``), which distinguishes documents with null or repeated ids."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against ``rejected`` on ``document_key``, preserving all document columns."""
    keys = materialize(rejected.select("doc_id", "text_hash").distinct())
    condition = documents["doc_id"].eqNullSafe(keys["doc_id"]) & (
        F.xxhash64(documents["text"]) == keys["text_hash"]
    )
    return documents.join(broadcast_if_small(keys), condition, "left_anti")
