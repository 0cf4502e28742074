"""Validation rules for parseable match pages. A single invalid event rejects the whole page.

The checks read the intermediate columns added by ``match_pages.parse_pages``: ``page`` (the typed
payload), ``suspects`` (potentially invalid events in raw form), ``folded`` (each event's qualifier map)
and ``events`` (the output rows).
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlog.functions.football import exceeds_length_limits
from pitchlog.functions.json_values import is_no_number, list_length
from pitchlog.functions.qualifiers import OVERRIDE_NAMES
from pitchlog.functions.text import plain_number
from pitchlog.pages.page_events import (
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
    RAW_QUALIFIERS_SCHEMA,
    get_event_field,
    get_qualifier_names,
)

# Keys under matchCentreData that are required for a valid header.
HEADER_KEYS = (
    "startDate",
    "events",
    "playerIdNameDictionary",
    "home.teamId",
    "home.name",
    "away.teamId",
    "away.name",
)

# Qualifier names that would collide with the columns added to every event.
RESERVED_NAMES = ("matchId", "match_date", "player_name", "team_name")


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def is_missing_header_key() -> Column:
    return F.isnull("page.matchId") | _any(
        F.isnull(f"page.matchCentreData.{key}") for key in HEADER_KEYS
    )


def _is_missing_required_key(event: Column) -> Column:
    return _any(F.isnull(get_event_field(event, column)) for column in REQUIRED_COLUMNS)


def _numeric_values(event: Column) -> Column:
    return F.array(*(get_event_field(event, column) for column in NUMERIC_COLUMNS))


def is_doubtful(event: Column) -> Column:
    """Return true or null if a typed event may be invalid and needs to be validated in raw form.

    Typed parsing cannot distinguish a missing key from null, a list from a string, or the string "NaN" from a number.
    """
    qualifiers = event["qualifiers"]
    numbers = _numeric_values(event)
    return (
        _is_missing_required_key(event)
        | F.isnan((F.array_max(numbers) - F.array_min(numbers)) * 0)
        | F.exists(get_qualifier_names(qualifiers), F.isnull)
        | F.exists(
            qualifiers["value"],
            lambda value: F.isnotnull(value) & value.startswith("["),
        )
    )


def _qualifier_list(suspect: Column) -> Column:
    return F.try_variant_get(suspect["qualifiers"], "$", RAW_QUALIFIERS_SCHEMA)


def _has_invalid_qualifiers(suspect: Column) -> Column:
    return F.coalesce(
        F.exists(get_qualifier_names(_qualifier_list(suspect)), F.isnull),
        F.isnotnull(suspect["qualifiers"]),
    )


def _has_list_value(suspect: Column) -> Column:
    return F.exists(
        _qualifier_list(suspect)["value"], lambda value: list_length(value) >= 2
    )


def _has_reserved_name(qualifiers: Column) -> Column:
    return F.exists(F.map_keys(qualifiers), lambda key: key.isin(*RESERVED_NAMES))


def _has_invalid_override(qualifiers: Column) -> Column:
    numeric_keys = [OVERRIDE_NAMES[column] for column in NUMERIC_COLUMNS]
    return F.exists(
        F.map_keys(qualifiers),
        lambda key: key.isin(numeric_keys)
        & F.isnotnull(qualifiers[key])
        & F.isnull(plain_number(qualifiers[key])),
    )


def page_rejection_reason(*, for_wide_archive: bool) -> Column:
    """Return the first applicable rejection reason, or null. Wide archives also accept list values and long strings."""
    violations = [
        F.isnull("match_id"),
        F.exists(
            "suspects", lambda suspect: F.exists(_numeric_values(suspect), is_no_number)
        ),
        F.exists("folded", _has_invalid_override),
    ]
    if not for_wide_archive:
        violations.append(F.exists("events", exceeds_length_limits))
    checks = {
        "MISSING_KEY": is_missing_header_key(),
        "BAD_EVENT": F.exists("suspects", _is_missing_required_key),
        "BAD_QUALIFIER": F.exists("suspects", _has_invalid_qualifiers),
        "LIST_VALUE": (
            F.lit(False) if for_wide_archive else F.exists("suspects", _has_list_value)
        ),
        "EMPTY_EVENTS": F.size("folded") == 0,
        "RESERVED_NAME": F.exists("folded", _has_reserved_name),
        "BAD_DATE": F.isnull("match_date"),
        "BAD_PLAYER_ID": F.exists("suspects.playerId", is_no_number),
        "CONSTRAINT": _any(violations),
    }
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in checks.items())
    )
