"""Helpers for qualifiers: free-form event attributes stored as a string-to-string map."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from pitchlog.functions.json_values import (
    restore_decimal_notation,
    has_duplicate_keys,
    last_entry_wins,
    parse_flat_object,
    parse_strict_json,
)
from pitchlog.functions.reuse import bind, with_column_once
from pitchlog.functions.text import plain_number
from pitchlog.schemas import EVENT_COLUMNS, QUALIFIER_MAP

# Default for qualifiers that have no value.
FLAG_VALUE = "Yes"

# Maps each event column to the name of the qualifier that overrides it.
OVERRIDE_NAMES = {
    "player_id": "Player ID",
    "event_type": "Event Type",
    "event_value": "Event Value",
    "outcome": "Outcome",
    "minuto": "Minuto",
    "secondo": "Secondo",
    "team_id": "Team ID",
    "start_x": "Start X",
    "start_y": "Start Y",
    "end_x": "End X",
    "end_y": "End Y",
}


def unique_keys(names: Column) -> Column:
    """Make names unique, in order, by giving each duplicate the first unused suffix (``name_1``, ``name_2``, ...).

    Suffixes can collide with later names (A, A, A_1 become A, A_1, A_1_1), so this uses a fold rather
    than a count per name. Nearly all arrays have no duplicates and skip the fold.
    """

    def append_unique_key(acc: Column, name: Column) -> Column:
        candidates = F.transform(
            F.sequence(F.lit(1), F.size(acc)), lambda n: F.concat_ws("_", name, n)
        )
        first_unused = F.get(F.array_except(candidates, acc), 0)
        return F.array_append(
            acc, F.when(F.array_contains(acc, name), first_unused).otherwise(name)
        )

    def build_keys(raw_names: Column) -> Column:
        keys = F.aggregate(
            raw_names, F.array().cast("array<string>"), append_unique_key
        )
        return F.when(
            F.size(F.array_distinct(raw_names)) == F.size(raw_names), raw_names
        ).otherwise(keys)

    return bind(names, build_keys)


def override_value(qualifiers: Column, column: str) -> Column:
    """Return the qualifier that overrides an event column, cast to the column's type, or null if the cast fails."""
    raw_value = qualifiers[OVERRIDE_NAMES[column]]
    data_type = EVENT_COLUMNS[column]
    return raw_value if data_type == "string" else plain_number(raw_value, data_type)


def overridden(qualifiers: Column, column: str, original_value: Column) -> Column:
    """Return the qualifier override for an event column if present, otherwise ``original_value``."""
    has_override = F.map_contains_key(qualifiers, OVERRIDE_NAMES[column])
    return F.when(has_override, override_value(qualifiers, column)).otherwise(
        original_value
    )


def _drop_null_values(qualifiers: Column) -> Column:
    return F.map_filter(qualifiers, lambda _, value: F.isnotnull(value))


def with_qualifier_map(events: DataFrame, *search_terms: str) -> DataFrame:
    """Normalize ``qualifiers`` to a map, whether it is stored as a map or a JSON string.

    Nulls and strings that are not JSON objects become empty maps; keys with JSON null values are dropped.
    Callers that only need certain keys or values can pass them as ``search_terms`` to skip parsing strings
    that cannot contain any of them, even in escaped form.
    """
    if isinstance(events.schema["qualifiers"].dataType, MapType):
        return events
    text = F.col("qualifiers")
    flat_map = F.col("_flat")
    if search_terms:
        might_match = reduce(
            or_,
            (text.contains(f'"{term}"') for term in search_terms),
            text.contains("\\"),
        )
        events = events.withColumn("qualifiers", F.when(might_match, text))
    # Nearly all inputs are flat objects with distinct keys and no exponent, so they skip this fallback.
    entries = _drop_null_values(
        bind(parse_strict_json(text, QUALIFIER_MAP), last_entry_wins)
    )
    fallback_map = F.transform_values(
        entries, lambda _, value: restore_decimal_notation(value, text)
    )
    values = F.array_join(F.map_values(flat_map), " ")
    has_exponent = values.contains("E") & values.rlike("[0-9]E")
    parsed = F.when(~has_duplicate_keys(flat_map) & ~has_exponent, flat_map).when(
        F.isnotnull(text), fallback_map
    )
    return (
        events.withColumn("_flat", parse_flat_object(text))
        .withColumn(
            "qualifiers", F.coalesce(parsed, F.create_map().cast(QUALIFIER_MAP))
        )
        .drop("_flat")
    )


def filter_by_qualifiers(
    events: DataFrame, condition: Column, *search_terms: str
) -> DataFrame:
    """Filter events by a condition on their qualifier map, parsing the JSON only once."""
    return (
        with_column_once(with_qualifier_map(events, *search_terms), "_met", condition)
        .filter("_met")
        .drop("_met")
    )


def qualifier(key: str) -> Column:
    """Return the value for ``key`` in the ``qualifiers`` map, or null if it is missing."""
    return F.col("qualifiers")[key]


def has_key(key: str) -> Column:
    return F.map_contains_key("qualifiers", key)


def has_any_key(keys: Iterable[str]) -> Column:
    return reduce(or_, map(has_key, keys), F.lit(False))


def has_all_keys(keys: Iterable[str]) -> Column:
    return reduce(and_, map(has_key, keys), F.lit(True))


def contains_pairs(pairs: Mapping[str, str]) -> Column:
    return reduce(
        and_,
        (qualifier(key).eqNullSafe(value) for key, value in pairs.items()),
        F.lit(True),
    )


def qualifier_text() -> Column:
    """Serialize the ``qualifiers`` map as ``key=value`` pairs, sorted by key and delimited by ``|``."""
    entries = F.sort_array(F.map_entries("qualifiers"))
    pairs = F.transform(
        entries, lambda entry: F.concat_ws("=", entry["key"], entry["value"])
    )
    return F.array_join(pairs, "|").alias("qualifier_text")
