"""Queries over the saved pages, calendars and captures in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.functions.qualifiers import qualifier_text
from pitchlog.pages import calendars, inventory
from pitchlog.pages.archive import PageArchive
from pitchlog.pages.captures import identify_captures
from pitchlog.pages.header_table import build_header_table
from pitchlog.pages.match_pages import (
    flatten_events,
    prefilter_by_stored_matches,
    parse_pages,
    read_headers,
    filter_rejected_pages,
)
from pitchlog.pages.payload import extract_payloads
from pitchlog.sources.scratch import scratch_path, write_table
from pitchlog.sources.tables import read_for_parsing, read_table


def _read_parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_pages(read_for_parsing(spark, data_dir, "match_files"))


def unique_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate visible files by file name, so that a page saved in two folders is loaded once."""
    return inventory.deduplicate_by_file_name(
        read_table(spark, data_dir, "match_files")
    )


def page_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parseable payloads so downstream jobs need no HTML, and return the status of every file."""
    payloads = extract_payloads(read_for_parsing(spark, data_dir, "match_files"))
    return write_table(payloads, scratch_path(spark, "payloads")).drop("payload")


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid pages with their content, and list them with their rejection reasons."""
    rejected_pages = filter_rejected_pages(_read_parsed_pages(spark, data_dir))
    return write_table(rejected_pages, scratch_path(spark, "quarantine")).drop(
        "content"
    )


def page_match_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match id, date and teams of every page that has a header, even if its events are invalid."""
    headers = read_headers(read_for_parsing(spark, data_dir, "match_files"))
    count_columns = {
        "events": F.col("events").cast("bigint"),
        "players": F.size("players").cast("bigint"),
    }
    return headers.withColumns(count_columns).drop("modified_at", "content")


def rebuild_match_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a match header table from the pages and calendars, and return it with player counts."""
    pages, calendar_pages = (
        read_for_parsing(spark, data_dir, name)
        for name in ("match_files", "calendar_pages")
    )
    existing_headers = read_table(spark, data_dir, "match_headers")
    headers = write_table(
        build_header_table(pages, calendar_pages, existing_headers),
        scratch_path(spark, "match-headers"),
    )
    return headers.withColumn("players", F.size("players"))


def page_player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single player directory from the player name maps of all valid pages."""
    return inventory.build_player_directory(_read_parsed_pages(spark, data_dir))


def flatten_match_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid pages to one row per event, with names resolved and qualifiers serialised as text."""
    events = flatten_events(_read_parsed_pages(spark, data_dir))
    return events.select("*", qualifier_text()).drop("qualifiers")


def unseen_qualifier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the qualifier names in saved pages, flagging those not yet in the event table."""
    stored_events = read_for_parsing(spark, data_dir, "match_events")
    return inventory.summarise_qualifier_usage(
        _read_parsed_pages(spark, data_dir), stored_events
    )


def compact_page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all files into an archive deduplicated by content, and return its summary."""
    archive = PageArchive(spark, scratch_path(spark, "page-archive"))
    archive.pack(read_table(spark, data_dir, "match_files"))
    return archive.summary()


def calendar_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fixtures and scores from every calendar page."""
    return calendars.fixtures(
        read_for_parsing(spark, data_dir, "calendar_pages").select(
            "calendar_id", "html"
        )
    )


def calendar_all_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each calendar page contains only unplayed matches."""
    pages = calendars.with_week_status(
        read_for_parsing(spark, data_dir, "calendar_pages")
    )
    return pages.select("calendar_id", "readable", "fixtures", "all_future")


def calendar_match_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links to played matches from every calendar page, in page order."""
    links = F.posexplode(calendars.extract_match_links(F.col("html"))).alias(
        "link_pos", "url"
    )
    return read_for_parsing(spark, data_dir, "calendar_pages").select(
        "calendar_id", links
    )


def calendar_week_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar week selected for each weekly run."""
    selected_weeks = calendars.choose_weeks(
        read_for_parsing(spark, data_dir, "calendar_pages").drop("captured_at")
    )
    return selected_weeks.select(
        "run_id", "calendar_id", "competition_id", "week_start", "stepped_back"
    )


def missing_match_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List played fixtures missing from the event table, so that missed weeks can be backfilled."""
    return calendars.find_missing_matches(
        read_for_parsing(spark, data_dir, "calendar_pages"),
        read_table(spark, data_dir, "match_events").select("match_id").distinct(),
        read_table(spark, data_dir, "match_files"),
    )


def captured_match_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match id and teams of every captured page, or the reason they could not be parsed."""
    captures = identify_captures(read_for_parsing(spark, data_dir, "page_captures"))
    return captures.select("capture_id", "status", "match_id", "home_name", "away_name")


def staged_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file name under which each identified capture would be staged."""
    captures = identify_captures(read_for_parsing(spark, data_dir, "page_captures"))
    return captures.filter(F.col("status") == "OK").select("capture_id", "file_name")
