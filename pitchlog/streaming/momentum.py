"""Each team's attacking pressure over sliding event-time windows.

Distinct counts are not additive across batches, so the table stores mergeable bitmaps. Each event maps to one bit in
a 64-bit word of its window's bitmap. Counts are therefore exact regardless of arrival order, and need no watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlog.functions.football import SHOTS
from pitchlog.schemas import INPUT_TABLES, to_ddl
from pitchlog.sources.buckets import AffectedBuckets
from pitchlog.sources.versioned import VersionedTable
from pitchlog.streaming.deliveries import is_late
from pitchlog.streaming.runner import start_table_update_stream

WINDOW_LENGTH = "10 minutes"
WINDOW_STEP = "5 minutes"
ATTACKING_MIN_X = 70

_WINDOW_KEY = ["match_id", "team_id", "window_start"]
_MEASURES = ("events", "attacking", "shots")
_SCHEMA = """match_id bigint, team_id bigint, window_start timestamp_ntz, word int,
    events bigint, attacking bigint, shots bigint"""


def _build_event_bitmaps(deliveries: DataFrame) -> DataFrame:
    conditions = (
        F.lit(True),
        F.col("x") >= ATTACKING_MIN_X,
        F.col("event_kind.display_name").isin(*SHOTS),
    )
    bitmask = F.expr("shiftleft(1L, event_seq & 63)")
    return deliveries.select(
        "match_id",
        "team_id",
        F.window("occurred_at", WINDOW_LENGTH, WINDOW_STEP)["start"].alias(
            "window_start"
        ),
        F.shiftright("event_seq", 6).alias("word"),
        *(
            F.when(condition, bitmask).otherwise(0).alias(name)
            for name, condition in zip(_MEASURES, conditions, strict=True)
        ),
    )


def _merge_bitmaps(words: DataFrame) -> DataFrame:
    return words.groupBy(*_WINDOW_KEY, "word").agg(
        *(F.bit_or(name).alias(name) for name in _MEASURES)
    )


def _apply_batch(table: VersionedTable, deliveries: DataFrame) -> None:
    is_valid = F.isnotnull("team_id") & is_late().eqNullSafe(False)
    buckets = AffectedBuckets(table, deliveries, "match_id")
    buckets.append(
        "window_words",
        _merge_bitmaps(_build_event_bitmaps(deliveries.filter(is_valid))),
        _merge_bitmaps,
    )
    buckets.append("set_aside", deliveries.filter(~is_valid))


def start_momentum(
    deliveries: DataFrame, table: VersionedTable, every: str | None = None
) -> StreamingQuery:
    """Start a stream that counts distinct events, attacking events and shots per match, team and window.

    Windows are written incrementally, so the table always includes the latest ones. Late deliveries and
    those missing a team or timestamp are quarantined in a separate dataset.
    """
    return start_table_update_stream(
        table, deliveries, _apply_batch, "window_words", every
    )


def read_windows(table: VersionedTable) -> DataFrame:
    """Return counts of events, attacking events and shots per match, team and window."""
    bitmaps_df = _merge_bitmaps(table.read("window_words", _SCHEMA))
    return bitmaps_df.groupBy(*_WINDOW_KEY).agg(
        *(F.sum(F.bit_count(name)).alias(name) for name in _MEASURES)
    )


def read_set_aside(table: VersionedTable) -> DataFrame:
    """Return the deliveries quarantined for arriving late or missing a team or timestamp."""
    return table.read("set_aside", to_ddl(INPUT_TABLES["raw_events"]))
