"""Schemas of the input tables and the event table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    return spark.createDataFrame([], schema).limit(0)


# Event type, player, team, time and position columns shared by every event table format.
EVENT_COLUMNS = {
    "player_id": "double",
    "player_name": "string",
    "event_type": "string",
    "event_value": "int",
    "outcome": "string",
    "minuto": "int",
    "secondo": "double",
    "team_id": "bigint",
    "team_name": "string",
    "start_x": "double",
    "start_y": "double",
    "end_x": "double",
    "end_y": "double",
}

QUALIFIER_MAP = "map<string,string>"

EVENT_TABLE = {
    "id": "bigint",
    "match_id": "bigint",
    "match_date": "date",
    **EVENT_COLUMNS,
    "qualifiers": QUALIFIER_MAP,
}

# Maximum length, in characters, of each string column in the event table.
LENGTH_LIMITS = {"player_name": 100, "event_type": 50, "outcome": 50, "team_name": 100}

# Qualifier keys of the original wide archives, whose column names do not preserve the key's case.
ORIGINAL_WIDE_KEYS = (
    "Zone",
    "Length",
    "Angle",
    "PassLength",
    "PassType",
    "Accurate",
    "Corner",
    "BodyPart",
    "ShotOnTarget",
    "CardType",
    "Opponent",
    "Opponent_1",
    "TapeMark",
)

WIDE_FIXED_COLUMNS = {
    "match_id": "bigint",
    "match_date": "timestamp_ntz",
    **EVENT_COLUMNS,
}

# Top-level subfolder of a page folder, holding pages that have been fetched but not yet loaded.
INBOX_FOLDER = "_inbox"

_CODED_NAME_SCHEMA = "struct<code:int,display_name:string>"

INPUT_TABLES = {
    "match_events": {**EVENT_TABLE, "qualifiers": "string"},
    "wide_events": {
        **WIDE_FIXED_COLUMNS,
        **{f"q_{key.lower()}": "string" for key in ORIGINAL_WIDE_KEYS},
    },
    "match_files": {
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "content": "binary",
    },
    "calendar_pages": {
        "calendar_id": "bigint",
        "run_id": "bigint",
        "competition_id": "bigint",
        "week_start": "date",
        "captured_at": "timestamp_ntz",
        "html": "string",
    },
    "page_captures": {
        "capture_id": "bigint",
        "run_id": "bigint",
        "url": "string",
        "captured_at": "timestamp_ntz",
        "title": "string",
        "html": "string",
    },
    "raw_events": {
        "delivery_id": "bigint",
        "match_id": "bigint",
        "event_seq": "int",
        "occurred_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "player_id": "double",
        "event_kind": _CODED_NAME_SCHEMA,
        "outcome_kind": _CODED_NAME_SCHEMA,
        "event_minute": "int",
        "event_second": "double",
        "team_id": "bigint",
        "x": "double",
        "y": "double",
        "end_x": "double",
        "end_y": "double",
        "qualifiers": "array<struct<display_name:string,raw_value:string>>",
    },
    "match_headers": {
        "header_id": "bigint",
        "match_id": "bigint",
        "competition_id": "bigint",
        "start_date": "string",
        "home_team_id": "bigint",
        "home_name": "string",
        "away_team_id": "bigint",
        "away_name": "string",
        "players": "array<struct<player_key:string,player_name:string>>",
    },
    "team_aliases": {"site_name": "string", "canonical_name": "string"},
}
