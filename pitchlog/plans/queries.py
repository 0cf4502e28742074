"""Run each job end to end on the tables in a data directory, without modifying them.

The page folder, inbox and tables that a job needs are created in the shared scratch folder, and the
result is read back from the job's output.
"""

from contextlib import suppress
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.functions.football import is_type
from pitchlog.functions.qualifiers import qualifier_text, with_qualifier_map
from pitchlog.operators.periods import build_period_filters
from pitchlog.pages.inventory import filter_inbox_pages, filter_visible_pages
from pitchlog.plans import corrections, export, staging, weekly
from pitchlog.schemas import EVENT_COLUMNS
from pitchlog.sources.event_store import EventStore
from pitchlog.sources.inbox import Inbox
from pitchlog.sources.scratch import scratch_path
from pitchlog.sources.tables import read_for_parsing, read_table, table_path
from pitchlog.sources.versioned import VersionedTable
from pitchlog.sources.wide_archive import WideArchive

DATABASE_URL_SETTING = "spark.pitchlog.database.url"


def _create_event_store(spark: SparkSession, data_dir: str) -> EventStore:
    store = EventStore.create(spark, scratch_path(spark, "events"))
    store.attach_history(table_path(data_dir, "match_events"))
    return store


def _create_wide_archive(spark: SparkSession, data_dir: str) -> WideArchive:
    archive = WideArchive(spark, scratch_path(spark, "wide-archive"))
    archive.attach_history(table_path(data_dir, "wide_events"))
    return archive


def _inbox(spark: SparkSession, data_dir: str) -> Inbox:
    inbox = Inbox(spark, scratch_path(spark, "inbox"))
    inbox.add(filter_inbox_pages(read_for_parsing(spark, data_dir, "match_files")))
    return inbox


def _known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_events").select("match_id").distinct()


def _read_calendars_and_captures(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_for_parsing(spark, data_dir, "calendar_pages"), read_for_parsing(
        spark, data_dir, "page_captures"
    )


class _FailBeforeCommitStore(EventStore):
    """Event store that simulates a failure after events are written but before they are committed."""

    def append_numbered(self, events: DataFrame) -> None:
        super().append_numbered(events)
        raise InterruptedError("Stopped for the recovery drill")


def stage_new_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the pages of new matches and return the status of every link."""
    return staging.stage_pages(
        *_read_calendars_and_captures(spark, data_dir),
        _known_ids(spark, data_dir),
        _inbox(spark, data_dir)
    )


def weekly_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links found and the pages opened, failed, skipped and saved in each weekly run."""
    calendar_pages, captures = _read_calendars_and_captures(spark, data_dir)
    staged_pages = filter_inbox_pages(read_table(spark, data_dir, "match_files"))
    links = staging.classify_links(
        calendar_pages, captures, _known_ids(spark, data_dir), staged_pages
    )
    return staging.count_links_per_run(calendar_pages, links)


def weekly_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full weekly update and return the status of every inbox file."""
    inbox = _inbox(spark, data_dir)
    store = _create_event_store(spark, data_dir)
    return weekly.run_weekly_update(
        *_read_calendars_and_captures(spark, data_dir), inbox, store
    ).files


def drain_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove already loaded and invalid pages from a copy of the inbox, and return each page's disposition."""
    return weekly.drain(_inbox(spark, data_dir), _known_ids(spark, data_dir)).files


def upsert_event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries in two batches, replay the first, and return each event's latest version."""
    deliveries = read_table(spark, data_dir, "raw_events")
    table = VersionedTable(spark, scratch_path(spark, "current-events"))
    period_filters = build_period_filters(deliveries, "received_at", 2)
    for period_filter in [*period_filters, period_filters[0]]:
        corrections.merge_deliveries(table, deliveries.filter(period_filter))
    return corrections.current_events(table)


def export_team_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all events as JSON Lines partitioned by team, then read them back and return per-team totals."""
    location = scratch_path(spark, "export")
    events = read_table(spark, data_dir, "match_events")
    aliases = read_table(spark, data_dir, "team_aliases")
    export.export_by_team(events, aliases, location)
    return export.summarise_export(export.read_export(spark, location))
