"""Qualifier usage analysis: search, profiling, key drift across seasons and promotion to typed columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlog.functions.football import season
from pitchlog.functions.qualifiers import (
    FLAG_VALUE,
    has_key,
    qualifier,
    with_qualifier_map,
)
from pitchlog.functions.text import plain_number

# Qualifiers to promote, as column name -> (key, data type). Boolean columns indicate key presence.
HOT_QUALIFIERS = {
    "pass_length": ("PassLength", "string"),
    "pitch_zone": ("Zone", "string"),
    "length_m": ("Length", "double"),
    "angle_rad": ("Angle", "double"),
    "accurate": ("Accurate", "boolean"),
}


def qualifier_entries(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per event and qualifier, with ``columns``, ``qualifier_key`` and ``qualifier_value``."""
    # Exploding the map column itself would make Catalyst add a filter that parses the text again.
    entry = F.inline(F.map_entries("qualifiers")).alias(
        "qualifier_key", "qualifier_value"
    )
    return with_qualifier_map(events).select(*columns, entry)


def get_distinct_keys(events: DataFrame) -> DataFrame:
    return qualifier_entries(events).select("qualifier_key").distinct()


def search_by_qualifiers(
    events: DataFrame, searches: Mapping[str, Column]
) -> DataFrame:
    """Evaluate named qualifier conditions in one scan, returning one row per event and matching condition."""
    matched_searches = F.array(
        *(F.when(condition, name) for name, condition in searches.items())
    )
    return (
        with_qualifier_map(events)
        .select(F.explode(matched_searches).alias("search_name"), "*")
        .filter(F.isnotnull("search_name"))
    )


def catalog(events: DataFrame) -> DataFrame:
    """Profile qualifiers per event type and key: frequency, flag count, cardinality and most common value."""
    value_groups = qualifier_entries(events, "event_type").groupBy(
        "event_type", "qualifier_key", "qualifier_value"
    )
    count = F.col("count")
    key_stats = (
        value_groups.count()
        .groupBy("event_type", "qualifier_key")
        .agg(
            F.sum(count).alias("events"),
            F.sum(
                F.when(F.col("qualifier_value") == FLAG_VALUE, count).otherwise(0)
            ).alias("flags"),
            F.count("*").alias("distinct_values"),
            F.min(F.struct(-count, "qualifier_value"))["qualifier_value"].alias(
                "top_value"
            ),
        )
    )
    type_counts = events.groupBy(F.col("event_type").alias("counted_type")).count()
    return key_stats.join(
        type_counts, F.col("event_type").eqNullSafe(F.col("counted_type"))
    ).select(
        "event_type",
        "qualifier_key",
        "events",
        (F.col("events") / count).alias("share"),
        "flags",
        "distinct_values",
        "top_value",
    )


def detect_key_drift(events: DataFrame) -> DataFrame:
    """Label each key per season as NEW, KEPT or GONE relative to the previous season with events."""
    dated_events = events.filter(F.isnotnull("match_date"))
    # There is only one row per season, so the unpartitioned window and the broadcast stay small.
    seasons = F.broadcast(
        dated_events.groupBy(season())
        .count()
        .select(
            "season",
            F.struct("season", F.col("count").alias("season_rows")).alias("this"),
        )
        .withColumn("following", F.lead("this").over(Window.orderBy("season")))
    )
    key_counts = (
        qualifier_entries(dated_events, season())
        .groupBy("season", "qualifier_key")
        .count()
    )
    count = F.col("count")
    zero = F.lit(0).cast("bigint")
    current_and_next_season = F.array(
        F.struct("this.*", count.alias("events"), zero.alias("previous_events")),
        F.struct("following.*", zero.alias("events"), count.alias("previous_events")),
    )
    trend = (
        F.when(F.col("previous_events") == 0, "NEW")
        .when(F.col("events") == 0, "GONE")
        .otherwise("KEPT")
    )
    return (
        key_counts.join(seasons, "season")
        .select("qualifier_key", F.inline(current_and_next_season))
        .filter(F.isnotnull("season"))
        .groupBy("season", "qualifier_key")
        .agg(
            F.sum("events").alias("events"),
            F.sum("previous_events").alias("previous_events"),
            (F.sum("events") / F.max("season_rows")).alias("share"),
        )
        .withColumn("trend", trend)
    )


def find_frequent_pairs(events: DataFrame, min_share: float) -> DataFrame:
    """Return the key-value pairs that make up at least ``min_share`` of all qualifier entries.

    Counts are exact. Partial aggregation keeps the shuffle about as small as one sketch per task,
    and unlike sketches, the counts are merged in parallel across many tasks.
    """
    pairs = (
        qualifier_entries(events)
        .groupBy("qualifier_key", "qualifier_value")
        .agg(F.count("*").alias("entries"))
    )
    return pairs.filter(
        F.col("entries") >= min_share * pairs.select(F.sum("entries")).scalar()
    )


def promote(
    events: DataFrame, column_specs: Mapping[str, tuple[str, str]] = HOT_QUALIFIERS
) -> DataFrame:
    """Copy qualifiers into typed columns to enable Parquet statistics and predicate pushdown."""

    def build_column(key: str, data_type: str) -> Column:
        if data_type == "boolean":
            return has_key(key)
        return (
            qualifier(key)
            if data_type == "string"
            else plain_number(qualifier(key), data_type)
        )

    other_key_count = F.size(
        F.array_except(
            F.map_keys("qualifiers"), F.lit([key for key, _ in column_specs.values()])
        )
    )
    columns = {
        name: build_column(key, data_type)
        for name, (key, data_type) in column_specs.items()
    }
    return with_qualifier_map(events).withColumns(
        {**columns, "other_keys": other_key_count}
    )
