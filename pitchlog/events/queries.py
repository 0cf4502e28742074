"""Queries over the stored and raw events in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.events import browse, deliveries, qualifier_usage, wide
from pitchlog.events.audit import audit_matches
from pitchlog.events.player_names import suggest_names
from pitchlog.events.team_names import build_alias_report
from pitchlog.functions.qualifiers import (
    contains_pairs,
    has_all_keys,
    has_any_key,
    with_qualifier_map,
)
from pitchlog.sources.scratch import scratch_path, write_table
from pitchlog.sources.tables import read_for_parsing, read_optional_table, read_table


def latest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent stored matches with both team names."""
    return browse.get_latest_matches(read_table(spark, data_dir, "match_events"))


def accurate_short_passes(
    spark: SparkSession, data_dir: str, team_name: str = "Brumavia"
) -> DataFrame:
    """Return the player and minute for each of a team's accurate short passes."""
    passes = browse.get_completed_passes(
        read_table(spark, data_dir, "match_events"), team_name, "Short"
    )
    return passes.select("id", "player_name", "minuto")


def pass_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 1,000 passes with all columns."""
    return browse.preview(read_table(spark, data_dir, "match_events"), "Pass")


def known_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match ids in either store. A missing store is treated as empty."""
    return wide.get_match_presence(
        read_optional_table(spark, data_dir, "match_events"),
        read_optional_table(spark, data_dir, "wide_events"),
    )


def raw_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw events to their fixed fields, applying overrides from qualifiers with the same name."""
    return deliveries.extract_fixed_fields(read_table(spark, data_dir, "raw_events"))


def fold_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode raw event qualifiers, filling in flag values and suffixing duplicate keys."""
    return deliveries.explode_qualifiers(read_table(spark, data_dir, "raw_events"))


def resolve_event_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw event's date, player name, team name and side in its match header."""
    return deliveries.resolve_names(
        read_table(spark, data_dir, "raw_events"),
        read_table(spark, data_dir, "match_headers"),
    )


def canonical_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map stored team names to canonical names and flag those missing from the alias table."""
    return build_alias_report(
        read_table(spark, data_dir, "match_events"),
        read_table(spark, data_dir, "team_aliases"),
    )


def qualifiers_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events with one column per qualifier key and return the commonly used columns."""
    output_columns = wide.assign_column_names(
        [
            "Zone",
            "Length",
            "PassLength",
            "Accurate",
            "BodyPart",
            "Opponent_1",
            "Off Ball",
        ]
    )
    events = with_qualifier_map(read_for_parsing(spark, data_dir, "match_events"))
    columns = wide.discover_columns(events)
    wide_df = wide.to_wide(events.withColumn("filled", F.size("qualifiers")), columns)
    select_exprs = (
        (F.col(columns[key]) if key in columns else F.lit(None).cast("string")).alias(
            name
        )
        for key, name in output_columns.items()
    )
    return write_table(wide_df, scratch_path(spark, "wide-events")).select(
        "id", "match_id", *select_exprs, "filled"
    )


def qualifier_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headed shots on target, set pieces and events with two opponents by their qualifiers."""
    headed_shot_pairs = {"BodyPart": "Head", "ShotOnTarget": "Yes"}
    set_pieces = ("Corner", "FreeKick", "Penalty")
    searches = {
        "headers_on_target": contains_pairs(headed_shot_pairs),
        "set_pieces": has_any_key(set_pieces),
        "two_opponents": has_all_keys(["Opponent", "Opponent_1"]),
    }
    events = with_qualifier_map(
        read_table(spark, data_dir, "match_events"),
        "ShotOnTarget",
        *set_pieces,
        "Opponent_1"
    )
    return qualifier_usage.search_by_qualifiers(events, searches).select(
        "search_name", "id", "match_id", "event_type"
    )


def qualifier_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and cardinality of each qualifier key per event type."""
    return qualifier_usage.catalog(read_for_parsing(spark, data_dir, "match_events"))


def qualifier_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which qualifier keys are added, retained or dropped between seasons."""
    return qualifier_usage.detect_key_drift(
        read_for_parsing(spark, data_dir, "match_events")
    )


def approx_frequent_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key-value pairs making up at least 0.15% of all entries, as candidates for dedicated columns."""
    return qualifier_usage.find_frequent_pairs(
        read_for_parsing(spark, data_dir, "match_events"), min_share=0.0015
    )


def promote_hot_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events with the most queried qualifiers as typed columns and read those columns back."""
    promoted = qualifier_usage.promote(
        read_for_parsing(spark, data_dir, "match_events")
    )
    table = write_table(promoted, scratch_path(spark, "promoted-events"))
    return table.select("id", *qualifier_usage.HOT_QUALIFIERS, "other_keys")


def union_event_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the long store and the wide archive by column name."""
    return wide.union_stores(
        read_for_parsing(spark, data_dir, "match_events"),
        read_table(spark, data_dir, "wide_events"),
        wide.ORIGINAL_COLUMNS,
        keys=["Zone", "TapeMark", "PassEndX"],
    )


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each stored match for missing names, invalid coordinates, clock errors and conflicting dates."""
    return audit_matches(read_table(spark, data_dir, "match_events"))


def missing_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player ids with missing names, each with a name suggested from the player's other events."""
    return suggest_names(read_table(spark, data_dir, "match_events"))
