"""Transformations for decoded feed events, which are nested, may be duplicated and have ids instead of names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.events.headers import get_latest_headers
from pitchlog.functions.football import player_key
from pitchlog.functions.qualifiers import (
    FLAG_VALUE,
    OVERRIDE_NAMES,
    overridden,
    unique_keys,
)
from pitchlog.functions.text import leading_date
from pitchlog.operators.skew import SaltedRows

# Maps each event column to its field path in a delivery.
DELIVERY_PATHS = {
    "player_id": "player_id",
    "event_type": "event_kind.display_name",
    "event_value": "event_kind.code",
    "outcome": "outcome_kind.display_name",
    "minuto": "event_minute",
    "secondo": "event_second",
    "team_id": "team_id",
    "start_x": "x",
    "start_y": "y",
    "end_x": "end_x",
    "end_y": "end_y",
}


def _qualifier_values(entries: Column) -> Column:
    return F.transform(
        entries["raw_value"], lambda value: F.coalesce(value, F.lit(FLAG_VALUE))
    )


def extract_fixed_fields(deliveries: DataFrame) -> DataFrame:
    """Extract the eleven fixed fields of each distinct delivery. ``overridden`` counts qualifier overrides."""
    overrides = F.filter(
        "qualifiers", lambda entry: entry["display_name"].isin(*OVERRIDE_NAMES.values())
    )
    entries = F.col("entries")
    replacements = F.col("replacements")
    return (
        deliveries.withColumn("entries", F.coalesce(overrides, F.array()))
        # Duplicate names get suffixed keys, so the first occurrence takes precedence.
        .withColumn(
            "replacements",
            F.map_from_arrays(
                unique_keys(entries["display_name"]), _qualifier_values(entries)
            ),
        )
        .select(
            "delivery_id",
            *(
                overridden(replacements, column, F.col(path)).alias(column)
                for column, path in DELIVERY_PATHS.items()
            ),
            F.size(F.array_distinct(entries["display_name"])).alias("overridden"),
        )
        .distinct()
    )


def explode_qualifiers(deliveries: DataFrame) -> DataFrame:
    """Return one row per distinct delivery and named qualifier, with its position, unique key and value."""
    indexed_entries = F.transform(
        "qualifiers", lambda entry, position: entry.withField("position", position)
    )
    entries = F.col("entries")
    return (
        deliveries.select("delivery_id", "qualifiers")
        .distinct()
        .withColumn(
            "entries",
            F.filter(indexed_entries, lambda entry: F.isnotnull(entry["display_name"])),
        )
        .select(
            "delivery_id",
            F.inline(
                F.arrays_zip(
                    entries["position"],
                    unique_keys(entries["display_name"]),
                    _qualifier_values(entries),
                )
            ),
        )
        .toDF("delivery_id", "entry_pos", "qualifier_key", "qualifier_value")
    )


def resolve_names(deliveries: DataFrame, headers: DataFrame) -> DataFrame:
    """Look up each distinct delivery's date, player name, team name and side in its latest match header."""
    team_columns = ("home_team_id", "home_name", "away_team_id", "away_name")
    # Reverse so that a duplicated player's last entry takes precedence; array_position finds the first match.
    reversed_players = F.reverse("players")
    header_lookup = get_latest_headers(
        headers, "start_date", "players", *team_columns
    ).select(
        "match_id",
        leading_date(F.col("start_date")).alias("match_date"),
        reversed_players["player_key"].alias("player_keys"),
        reversed_players["player_name"].alias("player_names"),
        *team_columns,
    )
    events = deliveries.select(
        "delivery_id", "match_id", "player_id", "team_id"
    ).distinct()
    is_away, is_home = (
        F.col("team_id") == F.col(f"{side}_team_id") for side in ("away", "home")
    )
    player_index = (
        F.array_position("player_keys", player_key(F.col("player_id"))) - 1
    ).cast("int")
    salted_events = SaltedRows(
        events,
        ["match_id"],
        ["delivery_id"],
        counts=deliveries.groupBy("match_id").count(),
    )
    return salted_events.join(header_lookup, "left").select(
        "delivery_id",
        "match_id",
        "match_date",
        F.get("player_names", player_index).alias("player_name"),
        F.when(is_away, F.col("away_name"))
        .when(is_home, F.col("home_name"))
        .alias("team_name"),
        F.when(is_away, "away").when(is_home, "home").alias("side"),
    )
