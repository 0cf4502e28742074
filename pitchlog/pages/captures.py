"""Identify match page snapshots, which may have been captured before the page finished loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.functions.json_values import as_integer, as_text, parse_json_object
from pitchlog.functions.reuse import with_column_once
from pitchlog.functions.text import staged_file_name
from pitchlog.pages.payload import extract_json_payload

# A snapshot contains this marker once the match data has loaded.
DATA_MARKER = "matchCentreData"

_IDENTITY_SCHEMA = """struct<matchId:variant,
    matchCentreData:struct<home:struct<name:variant>,away:struct<name:variant>>>"""


def has_match_data(html: Column) -> Column:
    return F.coalesce(html.contains(DATA_MARKER), F.lit(False))


def identify_captures(captures_df: DataFrame) -> DataFrame:
    """Replace each snapshot's ``html`` with a ``status``: NO_MARKER, NO_INFO or OK.

    The match ID, both team names and the staging ``file_name`` are populated only for OK rows.
    """
    html = F.col("html")
    match_id = as_integer(F.col("page.matchId"))
    home, away = (
        F.col(f"page.matchCentreData.{side}.name") for side in ("home", "away")
    )
    page = F.when(
        F.col("has_data"),
        parse_json_object(extract_json_payload(html), _IDENTITY_SCHEMA),
    )
    is_identified = F.isnotnull(match_id) & F.isnotnull(home) & F.isnotnull(away)
    identity_columns = {
        "match_id": match_id,
        "home_name": as_text(home),
        "away_name": as_text(away),
        "file_name": staged_file_name(match_id, F.col("title")),
    }
    return with_column_once(
        captures_df.withColumn("has_data", has_match_data(html)), "page", page
    ).select(
        *captures_df.drop("html").columns,
        F.when(is_identified, "OK")
        .when(F.col("has_data"), "NO_INFO")
        .otherwise("NO_MARKER")
        .alias("status"),
        *(
            F.when(is_identified, value).alias(name)
            for name, value in identity_columns.items()
        ),
    )
