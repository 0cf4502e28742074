"""Build the match header table, which results, standings and ratings use alongside the events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlog.events.headers import get_latest_headers
from pitchlog.operators.ordered import with_sorted_row_numbers
from pitchlog.pages.calendars import fixtures
from pitchlog.pages.inventory import filter_visible_pages
from pitchlog.pages.match_pages import parse_pages, filter_valid_pages
from pitchlog.schemas import INPUT_TABLES


def build_header_table(
    files_df: DataFrame, calendar_pages_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Build one new header per match, with an ID above those in ``existing_df`` so that it supersedes them.

    Each header comes from the match's latest visible page that passes ingest validation, with ties broken by
    the greatest path. Match pages do not include the competition, so it is taken from the latest calendar that
    lists the match, falling back to the match's existing header.
    """
    header = F.struct(
        F.col("match_date").alias("start_date"),
        *(
            f"{side}_{field}"
            for side in ("home", "away")
            for field in ("team_id", "name")
        ),
        F.map_entries("players").alias("players"),
    )
    latest_df = (
        filter_valid_pages(parse_pages(filter_visible_pages(files_df)))
        .groupBy("match_id")
        .agg(F.max_by(header, F.struct("modified_at", "file_path")).alias("header"))
        .select("match_id", "header.*")
    )
    latest_competition = F.max_by("competition_id", "calendar_id").alias("shown_in")
    headers_df = (
        latest_df.join(
            fixtures(calendar_pages_df).groupBy("match_id").agg(latest_competition),
            "match_id",
            "left",
        )
        .join(get_latest_headers(existing_df, "competition_id"), "match_id", "left")
        .withColumn("competition_id", F.coalesce("shown_in", "competition_id"))
    )
    max_id = existing_df.agg(F.zeroifnull(F.max("header_id"))).first()[0]
    numbered_df = with_sorted_row_numbers(headers_df, "line", ["match_id"]).withColumn(
        "header_id", max_id + F.col("line")
    )
    return numbered_df.select(
        *(
            F.col(name).cast(dtype)
            for name, dtype in INPUT_TABLES["match_headers"].items()
        )
    )
