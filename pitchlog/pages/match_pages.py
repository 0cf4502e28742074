"""Parse saved match pages. All transformations are row-local, so pages are never shuffled.

Each page is parsed once with a typed schema. It is re-parsed with the raw (variant) schema only if
the typed values suggest it may be invalid, and then only the suspect events are validated.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.functions import json_values
from pitchlog.functions.json_values import as_integer, as_text, as_whole_number
from pitchlog.functions.reuse import with_column_once, with_columns_once
from pitchlog.functions.text import leading_date
from pitchlog.operators.skew import prefilter_by_ids
from pitchlog.pages import page_events
from pitchlog.pages.faults import (
    is_doubtful,
    is_missing_header_key,
    page_rejection_reason,
)
from pitchlog.pages.payload import payload_match_id, parse_failure_reason, with_payload
from pitchlog.schemas import EVENT_COLUMNS

HEADER_COLUMNS = (
    "match_id",
    "match_date",
    "home_team_id",
    "home_name",
    "away_team_id",
    "away_name",
)


def _page_schema(event_schema: str) -> str:
    return f"""struct<matchId:variant, matchCentreData:struct<
        startDate:variant,
        home:struct<teamId:variant,name:variant>,
        away:struct<teamId:variant,name:variant>,
        playerIdNameDictionary:map<string,string>,
        events:array<{event_schema}>>>"""


def _events_column(page_column: str) -> Column:
    return F.col(f"{page_column}.matchCentreData.events")


def _header_columns() -> dict[str, Column]:
    """Return expressions for the header columns and ``players`` map of the parsed ``page`` column."""
    players = json_values.last_entry_wins(
        F.col("page.matchCentreData.playerIdNameDictionary")
    )
    header = {
        "match_id": as_integer(F.col("page.matchId")),
        "match_date": leading_date(as_text(F.col("page.matchCentreData.startDate"))),
        "players": F.transform_values(
            players, lambda _, name: json_values.try_cast_leaf(name, "string")
        ),
    }
    for side in ("home", "away"):
        header[f"{side}_team_id"] = as_whole_number(
            F.col(f"page.matchCentreData.{side}.teamId"), "bigint"
        )
        header[f"{side}_name"] = as_text(F.col(f"page.matchCentreData.{side}.name"))
    return header


def read_headers(pages: DataFrame) -> DataFrame:
    """Add the unvalidated header columns, ``players`` map and ``events`` count, dropping pages with no header."""
    page = json_values.parse_json_object(F.col("payload"), _page_schema("struct<>"))
    return (
        with_column_once(with_payload(pages), "page", page)
        .filter(~is_missing_header_key())
        .withColumns({**_header_columns(), "events": F.size(_events_column("page"))})
        .select(*pages.columns, *HEADER_COLUMNS, "events", "players")
    )


@cache
def _parsing_steps(for_wide_archive: bool) -> list[dict[str, Column]]:
    """Return the projections that derive ``events`` and ``reason`` from ``payload``, in dependency order."""
    payload = F.col("payload")
    typed_schema = _page_schema(page_events.TYPED_EVENT_SCHEMA)
    has_no_suspect_events = F.forall(
        "doubts", lambda is_suspect: ~is_suspect
    ).eqNullSafe(True)
    raw_page = json_values.parse_json_object(
        payload, _page_schema(page_events.RAW_EVENT_SCHEMA)
    )
    suspect_events = F.filter(
        _events_column("verbatim"),
        lambda _, index: ~F.get("doubts", index).eqNullSafe(False),
    )
    # A plain cast would truncate a fractional team id, turning it into another team's id.
    events_with_integer_team_ids = F.transform(
        _events_column("verbatim"),
        lambda event: event.withField(
            "teamId", as_whole_number(event["teamId"], "bigint")
        ),
    )
    fallback_page = F.col("verbatim").withField(
        "matchCentreData.events", events_with_integer_team_ids
    )
    fields = F.zip_with(_events_column("page"), "folded", page_events.event_fields)
    return [
        {"typed": json_values.parse_embedded_json(payload, typed_schema)},
        {"doubts": F.transform(_events_column("typed"), is_doubtful)},
        {"verbatim": F.when(~has_no_suspect_events, raw_page)},
        {
            "page": F.coalesce("typed", fallback_page.try_cast(typed_schema)),
            "suspects": suspect_events,
        },
        {
            **_header_columns(),
            "folded": F.transform(
                _events_column("page"), page_events.folded_qualifiers
            ),
        },
        {"events": F.transform(fields, page_events.named_event)},
        {
            "reason": F.coalesce(
                parse_failure_reason(F.col("page")),
                page_rejection_reason(for_wide_archive=for_wide_archive),
            )
        },
    ]


def parse_pages(pages: DataFrame, *, for_wide_archive: bool = False) -> DataFrame:
    """Parse and validate pages from the binary ``content`` column. Malformed pages never fail the job.

    Adds the header columns, ``reason`` (null for a valid page), ``events`` (an array of event table
    rows), ``players`` (a map of id string to name) and ``qualifier_names`` (an array per event).
    """
    input_pages = pages.drop(*HEADER_COLUMNS)
    parsed_pages = with_payload(input_pages)
    for step in _parsing_steps(for_wide_archive):
        parsed_pages = with_columns_once(parsed_pages, step)
    names = F.transform(
        _events_column("page")["qualifiers"],
        lambda entries: F.array_compact(page_events.get_qualifier_names(entries)),
    )
    return parsed_pages.select(
        *input_pages.columns,
        *HEADER_COLUMNS,
        "reason",
        "events",
        "players",
        names.alias("qualifier_names"),
    )


def filter_valid_pages(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.filter(F.isnull("reason"))


def filter_rejected_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the invalid pages in the quarantine table's schema."""
    return parsed_pages.filter(F.isnotnull("reason")).select(
        "file_path", "match_id", "reason", "content"
    )


def flatten_events(parsed_pages: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode valid pages into one row per event, keeping ``passthrough_columns``. ``event_seq`` is zero-based."""
    page_columns = ("match_id", "match_date", *passthrough_columns)
    return (
        filter_valid_pages(parsed_pages)
        .select(
            "file_path",
            *page_columns,
            F.posexplode_outer("events").alias("event_seq", "event"),
        )
        .select(
            "file_path",
            "event_seq",
            *page_columns,
            *(f"event.{name}" for name in (*EVENT_COLUMNS, "qualifiers")),
        )
    )


def prefilter_by_stored_matches(pages: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Prefilter pages to the matches in ``stored_rows`` before full parsing; see ``prefilter_by_ids``."""
    return prefilter_by_ids(
        with_column_once(pages, "match_id", payload_match_id()), stored_rows, "match_id"
    ).drop("match_id")
