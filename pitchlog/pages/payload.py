"""Extract the JSON payload embedded in a match page's script."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.functions.json_values import as_integer, parse_embedded_json
from pitchlog.functions.reuse import bind, with_column_once

# Matches the payload assignment. The capture ends at the next semicolon, even one inside a string,
# and includes that semicolon unless it follows a closing brace.
PAYLOAD_PATTERN = (
    r'require\.config\.params\["args"\][^\r\n]=[^\r\n]([^;]*(?:(?<=\})(?=;)|;))'
)

# Top-level keys, which are unquoted in the page source.
UNQUOTED_KEYS = (
    "matchId",
    "matchCentreData",
    "matchCentreEventTypeJson",
    "formationIdNameMappings",
)

# Failure reason for null content: the file was missing or could not be opened.
NOT_OPENED = "NOT_OPENED"


def decode_page_text(content: Column) -> Column:
    """Decode binary content as UTF-8, returning null if any of it is invalid."""
    return F.try_validate_utf8(content.cast("string"))


def extract_json_payload(html: Column) -> Column:
    """Extract a page's first payload and quote its top-level keys to make it JSON. Return null if there is none."""
    payload = bind(
        F.regexp_extract(html, PAYLOAD_PATTERN, 1),
        lambda extracted: F.when(extracted != "", extracted),
    )
    for key in UNQUOTED_KEYS:
        payload = F.replace(payload, F.lit(key), F.lit(f'"{key}"'))
    return payload


def with_payload(pages: DataFrame) -> DataFrame:
    """Add a ``payload`` column extracted from the binary ``content`` column."""
    return with_column_once(
        pages, "payload", extract_json_payload(decode_page_text(F.col("content")))
    )


def parse_failure_reason(parsed_payload: Column) -> Column:
    """Return the reason ``payload`` could not be extracted from ``content`` or parsed, or null on success."""
    is_valid_utf8 = F.is_valid_utf8(F.col("content").cast("string"))
    missing_payload_reason = (
        F.when(F.isnull("content"), NOT_OPENED)
        .when(is_valid_utf8, "NO_ARGS")
        .otherwise("BAD_UTF8")
    )
    return F.when(F.isnull("payload"), missing_payload_reason).when(
        F.isnull(parsed_payload), "BAD_JSON"
    )


def _parse_top_level(payload: Column) -> Column:
    """Validate the syntax of the whole payload, but extract only the match id."""
    return parse_embedded_json(payload, "struct<matchId:variant>")


@cache
def payload_match_id() -> Column:
    """Extract the integer match id from ``content`` if its payload parses, even if the page is otherwise invalid."""
    return bind(
        bind(
            extract_json_payload(decode_page_text(F.col("content"))), _parse_top_level
        )["matchId"],
        as_integer,
    )


def extract_payloads(pages: DataFrame) -> DataFrame:
    """Return each page's status, the length and hash of its repaired payload, and the payload if it parses.

    Line endings are normalised to LF because they are insignificant in JSON but would change the hash.
    """
    payload = F.col("payload")
    status = F.coalesce(
        parse_failure_reason(parse_embedded_json(payload, "struct<>")), F.lit("OK")
    )
    normalised_pages = with_column_once(
        with_payload(pages), "payload", F.regexp_replace(payload, r"\r\n?", "\n")
    )
    return with_column_once(normalised_pages, "status", status).select(
        "file_path",
        "status",
        F.length(payload).cast("bigint").alias("payload_chars"),
        F.sha2(payload, 256).alias("payload_sha256"),
        F.when(F.col("status") == "OK", payload).alias("payload"),
    )
