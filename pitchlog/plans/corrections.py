"""Upsert event deliveries, keeping each event's latest version across duplicates, late arrivals and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlog.sources.buckets import AffectedBuckets, latest_value_aggregates
from pitchlog.sources.scratch import checkpoint
from pitchlog.sources.versioned import VersionedTable

_EVENT_KEY = ["match_id", "event_seq"]
_VERSIONED_COLUMNS = ["delivery_id", "event_type", "team_id", "player_id", "x", "y"]
_SCHEMA = """match_id bigint, event_seq int, delivery_id bigint, event_type string, team_id bigint,
    player_id double, x double, y double, versions bigint, first_received timestamp_ntz"""


def _merge_event_versions(events: DataFrame) -> DataFrame:
    history_aggregates = F.sum("versions").alias("versions"), F.min(
        "first_received"
    ).alias("first_received")
    return events.groupBy(*_EVENT_KEY).agg(
        *latest_value_aggregates("delivery_id", _VERSIONED_COLUMNS), *history_aggregates
    )


def current_events(table: VersionedTable) -> DataFrame:
    """Return the latest version of every merged event."""
    return _merge_event_versions(table.read("events", _SCHEMA))


def merge_deliveries(table: VersionedTable, deliveries: DataFrame) -> None:
    """Upsert a batch of deliveries. The result is independent of batch boundaries, order and replays.

    An event's latest version is the one with the highest delivery id. The table also tracks processed
    delivery ids, so that a duplicate delivery is not counted as a new version.
    """
    batch = deliveries.withColumn(
        "event_type", F.col("event_kind.display_name")
    ).select(
        *_EVENT_KEY,
        *_VERSIONED_COLUMNS,
        F.lit(1).cast("bigint").alias("versions"),
        F.col("received_at").alias("first_received")
    )
    with table.transaction():
        affected_buckets = AffectedBuckets(table, batch, "match_id")
        seen_ids = affected_buckets.read(
            "seen", like=batch.select("match_id", "delivery_id")
        )
        new_deliveries = checkpoint(
            batch.distinct().join(seen_ids, "delivery_id", "left_anti")
        )
        if new_deliveries.isEmpty():
            return
        affected_buckets.append(
            "seen", new_deliveries.select("match_id", "delivery_id")
        )
        affected_buckets.append(
            "events", _merge_event_versions(new_deliveries), _merge_event_versions
        )
