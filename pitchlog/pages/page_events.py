"""Map a match page's JSON events to the columns of the event table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlog.functions.football import player_key
from pitchlog.functions.json_values import restore_decimal_notation, try_cast_leaf
from pitchlog.functions.qualifiers import (
    FLAG_VALUE,
    OVERRIDE_NAMES,
    overridden,
    unique_keys,
)
from pitchlog.functions.reuse import bind
from pitchlog.schemas import EVENT_COLUMNS


def _event_schema(number: str, team: str, text: str, qualifiers: str) -> str:
    return f"""struct<
        playerId:{number}, teamId:{team}, minute:{number}, second:{number},
        x:{number}, y:{number}, endX:{number}, endY:{number},
        type:struct<value:{number},displayName:{text}>,
        outcomeType:struct<displayName:{text}>,
        qualifiers:{qualifiers}>"""


def _qualifiers_schema(text: str) -> str:
    return f"array<struct<type:struct<displayName:{text}>,value:{text}>>"


# The typed schema is fast to parse; the raw schemas preserve the original values for validation.
TYPED_EVENT_SCHEMA = _event_schema(
    number="double",
    team="bigint",
    text="string",
    qualifiers=_qualifiers_schema("string"),
)
RAW_EVENT_SCHEMA = _event_schema(
    number="variant", team="variant", text="variant", qualifiers="variant"
)
RAW_QUALIFIERS_SCHEMA = _qualifiers_schema("variant")

# Maps each event column to its JSON path in the source event.
EVENT_PATHS = {
    "player_id": ("playerId",),
    "event_type": ("type", "displayName"),
    "event_value": ("type", "value"),
    "outcome": ("outcomeType", "displayName"),
    "minuto": ("minute",),
    "secondo": ("second",),
    "team_id": ("teamId",),
    "start_x": ("x",),
    "start_y": ("y",),
    "end_x": ("endX",),
    "end_y": ("endY",),
}
OPTIONAL_COLUMNS = ("player_id", "secondo", "end_x", "end_y")
REQUIRED_COLUMNS = tuple(
    column for column in EVENT_PATHS if column not in OPTIONAL_COLUMNS
)
NUMERIC_COLUMNS = tuple(
    column for column in EVENT_PATHS if EVENT_COLUMNS[column] != "string"
)


def get_event_field(event: Column, column: str) -> Column:
    """Return the source JSON field of an event column, or an array of them if given an array of events."""
    for key in EVENT_PATHS[column]:
        event = event[key]
    return event


def get_qualifier_names(qualifiers: Column) -> Column:
    """Return the raw names in a qualifier array, including duplicates and nulls."""
    return qualifiers["type"]["displayName"]


def folded_qualifiers(event: Column) -> Column:
    """Convert a typed event's qualifiers to a map with unique keys. A NaN entry keeps its key with a null value."""

    def normalise_value(raw_value: Column) -> Column:
        return try_cast_leaf(
            F.coalesce(
                restore_decimal_notation(raw_value, F.col("payload")), F.lit(FLAG_VALUE)
            ),
            "string",
        )

    return bind(
        F.filter(
            F.coalesce(event["qualifiers"], F.array()),
            lambda entry: F.isnotnull(get_qualifier_names(entry)),
        ),
        lambda entries: F.map_from_arrays(
            unique_keys(get_qualifier_names(entries)),
            F.transform(entries["value"], normalise_value),
        ),
    )


def event_fields(event: Column, qualifiers: Column) -> Column:
    """Return a struct of a typed event's fixed fields, with overrides applied, and its remaining qualifiers."""
    fields = (
        overridden(
            qualifiers,
            column,
            try_cast_leaf(get_event_field(event, column), EVENT_COLUMNS[column]),
        ).alias(column)
        for column in EVENT_PATHS
    )
    remaining_qualifiers = F.map_filter(
        qualifiers,
        lambda key, value: F.isnotnull(value) & ~key.isin(*OVERRIDE_NAMES.values()),
    )
    return F.struct(*fields, remaining_qualifiers.alias("qualifiers"))


def named_event(fields: Column) -> Column:
    """Add ``player_name`` and ``team_name``, looked up from the header columns of the event's page."""
    is_away, is_home = (
        fields["team_id"] == F.col(f"{side}_team_id") for side in ("away", "home")
    )
    team_name = F.when(is_away, F.col("away_name")).when(is_home, F.col("home_name"))
    player_name = F.col("players")[player_key(fields["player_id"])]
    return fields.withField("player_name", player_name).withField(
        "team_name", team_name
    )
