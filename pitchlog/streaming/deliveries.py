"""Deduplicate and store deliveries from the event feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlog.functions.instants import interval_seconds
from pitchlog.schemas import INPUT_TABLES, to_ddl
from pitchlog.sources.buckets import AffectedBuckets, time_stripe
from pitchlog.sources.versioned import VersionedTable
from pitchlog.streaming.runner import start_table_update_stream

LATE_AFTER_SECONDS = 600


def is_late() -> Column:
    """Return whether a delivery's delay exceeds ``LATE_AFTER_SECONDS``, or null if the event time is missing."""
    return F.col("received_at") > F.col("occurred_at") + interval_seconds(
        LATE_AFTER_SECONDS
    )


def _append_new_deliveries(table: VersionedTable, deliveries: DataFrame) -> None:
    buckets = AffectedBuckets(table, deliveries, "received_at", time_stripe)
    existing_df = buckets.read_range("deliveries", deliveries)
    buckets.append(
        "deliveries",
        deliveries.distinct().join(
            existing_df.select("delivery_id"), "delivery_id", "left_anti"
        ),
    )


def start_distinct_deliveries(
    deliveries: DataFrame, table: VersionedTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends deduplicated deliveries to the table, however late they arrive.

    Duplicates share the same ``received_at``, so each batch is checked only against stored deliveries
    in its own time range. Unlike a watermark, this never drops late data, and heavily duplicated
    deliveries are partially deduplicated before the shuffle.
    """
    return start_table_update_stream(
        table, deliveries, _append_new_deliveries, "deliveries", trigger_interval
    )


def read_deliveries(table: VersionedTable) -> DataFrame:
    """Return all deduplicated deliveries."""
    return table.read("deliveries", to_ddl(INPUT_TABLES["raw_events"]))


def summarise_delivery_health(deliveries: DataFrame) -> DataFrame:
    """Count events, missing sequence numbers and late arrivals per match. Expects deduplicated deliveries."""
    event_count = F.count_distinct("event_seq")
    return deliveries.groupBy("match_id").agg(
        F.count("*").alias("deliveries"),
        event_count.alias("events"),
        (
            F.max("event_seq").cast("bigint") - F.min("event_seq") + 1 - event_count
        ).alias("missing"),
        F.count_if(is_late()).alias("late"),
        F.max("received_at").alias("last_received"),
    )
