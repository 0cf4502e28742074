"""Precomputed totals for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlog.functions.football import is_successful, season

# Each HyperLogLog (HLL) sketch has 2 ** SKETCH_BITS registers, uses at most 16 KB and has about 0.8% relative error.
SKETCH_BITS = 14


def build_totals_cube(events: DataFrame) -> DataFrame:
    """Build a cube of event totals over season, team and event type.

    ``rolled_up`` is a bitmask that distinguishes rolled-up dimensions from real nulls: 4 for season, 2 for team
    and 1 for event type. Events are pre-aggregated per match to reduce the number of rows the cube expands.
    """
    dimensions = ["season", "team_id", "event_type"]
    match_totals = events.groupBy(season(), "team_id", "event_type", "match_id").agg(
        F.count("*").alias("events"), F.count_if(is_successful()).alias("successful")
    )
    cube = match_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("events").alias("events"),
        F.sum("successful").alias("successful"),
        F.count_distinct("match_id").alias("matches"),
    )
    return cube.select("rolled_up", *dimensions, "events", "successful", "matches")


def player_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and a mergeable HLL sketch of player ids per event type and season."""
    # Adding zero normalizes -0.0 to 0.0 so that equal ids cast to the same string.
    player_key = (F.col("player_id") + 0.0).cast("string")
    return (
        events.dropna(subset=["player_id", "event_type", "match_date"])
        .groupBy("event_type", season())
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg(player_key, SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct players per event type and season. Rows with a null season roll up all seasons."""
    return sketches.groupingSets(
        [["event_type", "season"], ["event_type"]], "event_type", "season"
    ).agg(
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players"),
    )
