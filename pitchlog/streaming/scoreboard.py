"""A live scoreboard that recomputes its totals when events are corrected.

A correction can arrive at any time, so no watermark could safely evict an event's state. The latest
versions are therefore kept in the table instead of the state store, and use no executor memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlog.functions.football import SHOTS, is_type
from pitchlog.sources.buckets import (
    AffectedBuckets,
    latest_value_aggregates,
    read_latest_records,
)
from pitchlog.sources.versioned import VersionedTable
from pitchlog.streaming.runner import start_table_update_stream

_EVENT_KEY = ["match_id", "event_seq"]
_VERSIONED_COLUMNS = ["delivery_id", "team_id", "event_type", "event_minute"]
_SCHEMA = """match_id bigint, team_id bigint, events bigint, goals bigint, own_goals bigint,
    shots bigint, passes bigint, last_minute int"""


def _get_latest_versions(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy(*_EVENT_KEY).agg(
        *latest_value_aggregates("delivery_id", _VERSIONED_COLUMNS)
    )


def _apply_batch(table: VersionedTable, deliveries: DataFrame) -> None:
    affected_buckets = AffectedBuckets(table, deliveries, "match_id")
    affected_buckets.append(
        "events", _get_latest_versions(deliveries), _get_latest_versions
    )
    # Aggregate events with a null team too, so a match left with only those still gets a row superseding its old totals.
    scores = (
        _get_latest_versions(affected_buckets.read("events", deliveries))
        .groupBy("match_id", "team_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_type("Goal")).alias("goals"),
            F.count_if(is_type("OwnGoal")).alias("own_goals"),
            F.count_if(is_type(*SHOTS)).alias("shots"),
            F.count_if(is_type("Pass")).alias("passes"),
            F.max("event_minute").alias("last_minute"),
        )
    )
    affected_buckets.restate("scoreboard", scores)


def start_scoreboard(
    deliveries: DataFrame, table: VersionedTable, every: str | None = None
) -> StreamingQuery:
    """Update the scoreboard after every batch of deliveries, which may arrive out of order."""
    flattened = deliveries.withColumn(
        "event_type", F.col("event_kind.display_name")
    ).select(*_EVENT_KEY, *_VERSIONED_COLUMNS)
    return start_table_update_stream(
        table, flattened, _apply_batch, "scoreboard", every
    )


def read_scoreboard(table: VersionedTable) -> DataFrame:
    """Return goals, shots and passes per match and team, as of the last batch."""
    return read_latest_records(table, "scoreboard", _SCHEMA, "match_id").filter(
        F.isnotnull("team_id")
    )
