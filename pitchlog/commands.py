"""Job entry points for schedulers. Each takes a SparkSession and the locations to operate on."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlog.catalog import get_all_queries
from pitchlog.events import qualifier_usage, wide
from pitchlog.events.browse import run_sql
from pitchlog.pages.archive import PageArchive
from pitchlog.pages.calendars import DEFAULT_SITE
from pitchlog.pages.header_table import build_header_table
from pitchlog.plans import corrections, repairs, staging, weekly
from pitchlog.plans.adoption import import_archive
from pitchlog.plans.export import export_by_team
from pitchlog.plans.history import migrate_archive, set_up_store
from pitchlog.plans.ingest import (
    ingest_folder,
    ingest_folder_to_database,
    ingest_folder_wide,
    retry_quarantine,
)
from pitchlog.plans.intake import IngestReport
from pitchlog.schemas import INPUT_TABLES, to_ddl, empty_dataframe
from pitchlog.sources.database import EventDatabase
from pitchlog.sources.event_store import EventStore
from pitchlog.sources.files import Folder
from pitchlog.sources.inbox import Inbox
from pitchlog.sources.page_folder import PageFolder
from pitchlog.sources.quarantine import quarantined_pages, quarantined_rows
from pitchlog.sources.tables import read_with_schema
from pitchlog.sources.versioned import VersionedTable
from pitchlog.sources.wide_archive import WideArchive
from pitchlog.streaming.calendars import (
    read_fixtures,
    read_verdicts,
    start_fixture_scores,
    start_link_statuses,
)
from pitchlog.streaming.deliveries import read_deliveries, start_distinct_deliveries
from pitchlog.streaming.momentum import read_set_aside, read_windows, start_momentum
from pitchlog.streaming.pages import start_inbox_watch, start_page_ingest
from pitchlog.streaming.runner import read_feed
from pitchlog.streaming.scoreboard import read_scoreboard, start_scoreboard

COMMANDS: dict[str, Callable] = {}

ARGUMENTS = {
    "aliases": "Parquet table of site_name and canonical_name",
    "archive": "location of the wide event archive",
    "calendars": "Parquet table or folder of captured calendar pages",
    "captures": "Parquet table or folder of captured match pages",
    "data": "folder that holds the input tables",
    "deliveries": "Parquet table or folder of delivered events",
    "earlier": "Parquet table of the match headers so far, above whose ids the new ones are numbered",
    "every": "interval between batches, such as '5 minutes'; without it, take what has arrived and stop",
    "foreign": "Parquet table with the columns matchId, Player ID and so on, and one for each qualifier",
    "history": "Parquet table of earlier events to start from",
    "inbox": "location of the staging inbox",
    "journal": "location for rejected pages and run reports",
    "name": "which query to run",
    "once_per_match": "load only one page of a new match that was saved under several names",
    "packed": "location that pack wrote to",
    "pages": "folder of saved match pages",
    "part": "what to read from the table",
    "properties": "JSON file of JDBC connection properties, such as user and password",
    "site": "what to put in front of links that start with a slash",
    "statement": "SQL text in which the events go by match_events",
    "store": "location of the event table",
    "table": "location of a table that a job maintains",
    "target": "location to write to",
    "url": "JDBC address of a PostgreSQL or Derby database",
}

CHOICES = {
    "name": get_all_queries(),
    "part": {
        "reports": VersionedTable.reports,
        "quarantine": quarantined_pages,
        "quarantined-rows": quarantined_rows,
        "current-events": corrections.current_events,
        "deliveries": read_deliveries,
        "scoreboard": read_scoreboard,
        "momentum": read_windows,
        "set-aside": read_set_aside,
        "fixtures": read_fixtures,
        "links": read_verdicts,
    },
}


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _get_store_stats(store: EventStore) -> dict[str, int]:
    totals = store.matches().agg(
        F.count("*").alias("matches"), F.zeroifnull(F.sum("events")).alias("events")
    )
    return {"version": store.version, **totals.first().asDict()}


def _read_calendars_and_captures(
    spark: SparkSession, calendars: str, captures: str
) -> tuple[DataFrame, DataFrame]:
    return read_with_schema(spark, calendars, "calendar_pages"), read_with_schema(
        spark, captures, "page_captures"
    )


@command
def create(
    spark: SparkSession, store: str, *, history: str | None = None
) -> dict[str, int]:
    """Create the event table if it does not exist, optionally seeding it with historical events."""
    if history:
        return _get_store_stats(
            set_up_store(spark, store, read_with_schema(spark, history, "match_events"))
        )
    return _get_store_stats(EventStore.create(spark, store))


@command
def ingest(
    spark: SparkSession, pages: str, store: str, *, once_per_match: bool = False
) -> IngestReport:
    """Append the new matches of a page folder to the event table."""
    return ingest_folder(spark, pages, store, once_per_match=once_per_match)


@command
def ingest_wide(
    spark: SparkSession, pages: str, archive: str, *, history: str | None = None
) -> IngestReport:
    """Append the new matches of a page folder to the wide archive, one column per qualifier."""
    wide_archive = WideArchive(spark, archive)
    if history and not wide_archive.version:
        wide_archive.attach_history(history)
    return ingest_folder_wide(spark, pages, archive)


@command
def adopt(spark: SparkSession, foreign: str, archive: str) -> dict[str, int]:
    """Import an external wide Parquet table, including all its qualifier columns, into the wide archive."""
    return import_archive(foreign, WideArchive(spark, archive))


@command
def ingest_database(
    spark: SparkSession,
    pages: str,
    url: str,
    journal: str,
    *,
    properties: str | None = None,
) -> IngestReport:
    """Insert the new matches of a page folder into a relational database."""
    jdbc_properties = (
        json.loads(Path(properties).read_text(encoding="utf-8")) if properties else None
    )
    return ingest_folder_to_database(
        spark, pages, EventDatabase(spark, url, properties=jdbc_properties), journal
    )


@command
def weekly_update(
    spark: SparkSession,
    calendars: str,
    captures: str,
    inbox: str,
    store: str,
    *,
    site: str = DEFAULT_SITE,
) -> dict[str, int]:
    """Select the week for each run, stage the pages of new matches, load them and clear the inbox."""
    tables = Inbox(spark, inbox), EventStore.create(spark, store)
    return weekly.run_weekly_update(
        *_read_calendars_and_captures(spark, calendars, captures), *tables, site
    ).report


@command
def stage(
    spark: SparkSession,
    calendars: str,
    captures: str,
    inbox: str,
    store: str,
    *,
    site: str = DEFAULT_SITE,
) -> dict[str, int]:
    """Stage the captured pages of new matches in the inbox without loading them."""
    known_ids = EventStore(spark, store).match_ids()
    links = staging.stage_pages(
        *_read_calendars_and_captures(spark, calendars, captures),
        known_ids,
        Inbox(spark, inbox),
        site,
    )
    return staging.count_links(links).first().asDict()


@command
def stage_folder(spark: SparkSession, pages: str, inbox: str) -> dict[str, int]:
    """Copy pages from a folder to the inbox for the next weekly update or load."""
    staging_inbox = Inbox(spark, inbox)
    staging.stage_folder(PageFolder(spark, pages), staging_inbox)
    return {"pages_waiting": staging_inbox.pages().count()}


@command
def load_inbox(spark: SparkSession, inbox: str, store: str) -> dict[str, int]:
    """Load all staged pages, then clear the inbox."""
    return weekly.load_inbox(
        Inbox.open(spark, inbox), EventStore.create(spark, store)
    ).report


@command
def drain(spark: SparkSession, inbox: str, store: str) -> dict[str, int]:
    """Remove already loaded and invalid pages from the inbox, keeping valid new ones."""
    return weekly.drain(
        Inbox.open(spark, inbox), EventStore(spark, store).match_ids()
    ).report


@command
def retry(spark: SparkSession, store: str) -> dict[str, int]:
    """Revalidate quarantined pages and load those that now pass."""
    return retry_quarantine(EventStore.open(spark, store))


@command
def migrate(spark: SparkSession, archive: str, store: str) -> dict[str, int]:
    """Append matches from the wide archive that are missing from the event table."""
    event_store = EventStore.create(spark, store)
    migrate_archive(WideArchive.open(spark, archive), event_store)
    return _get_store_stats(event_store)


@command
def refresh(spark: SparkSession, pages: str, store: str) -> dict[str, int]:
    """Overwrite stored matches with the data from their latest valid page."""
    event_store = EventStore.open(spark, store)
    repairs.refresh_matches(
        PageFolder(spark, pages).files(only_pages=True), event_store
    )
    return _get_store_stats(event_store)


@command
def remove_copies(spark: SparkSession, store: str) -> dict[str, int]:
    """Deduplicate events that were loaded more than once, keeping the first occurrence."""
    event_store = EventStore.open(spark, store)
    repairs.remove_copies_in_place(event_store)
    return _get_store_stats(event_store)


@command
def compact(spark: SparkSession, store: str) -> dict[str, int]:
    """Rewrite the event table sorted by match."""
    event_store = EventStore.open(spark, store)
    event_store.compact()
    return _get_store_stats(event_store)


@command
def unused(spark: SparkSession, table: str) -> dict[str, list[str]]:
    """List the folders a table no longer needs. They are safe to delete while no job is using the table."""
    return {"folders": VersionedTable.open(spark, table).unused_folders()}


@command
def headers(
    spark: SparkSession,
    pages: str,
    *,
    calendars: str | None = None,
    earlier: str | None = None,
) -> DataFrame:
    """Build the match header table from a page folder. Calendars are required to resolve competitions."""
    calendar_pages, existing_headers = (
        (
            read_with_schema(spark, location, name)
            if location
            else empty_dataframe(spark, to_ddl(INPUT_TABLES[name]))
        )
        for name, location in (
            ("calendar_pages", calendars),
            ("match_headers", earlier),
        )
    )
    return build_header_table(
        PageFolder(spark, pages).files(only_pages=True),
        calendar_pages,
        existing_headers,
    )


@command
def merge_deliveries(
    spark: SparkSession, deliveries: str, table: str
) -> dict[str, int]:
    """Merge a batch of deliveries into the table of current event versions."""
    target_table = VersionedTable(spark, table)
    corrections.merge_deliveries(
        target_table, read_with_schema(spark, deliveries, "raw_events")
    )
    return {"version": target_table.version}


@command
def export(
    spark: SparkSession, store: str, aliases: str, target: str
) -> dict[str, str]:
    """Export all events as JSON Lines, partitioned by team."""
    events = EventStore.open(spark, store).events()
    return {
        "folder": export_by_team(
            events, read_with_schema(spark, aliases, "team_aliases"), target
        )
    }


@command
def widen(spark: SparkSession, store: str) -> DataFrame:
    """Return events in wide format, with one string column per qualifier key in the data."""
    events = EventStore.open(spark, store).events()
    return wide.to_wide(events, wide.discover_columns(events))


@command
def promote(spark: SparkSession, store: str) -> DataFrame:
    """Return events with the most queried qualifiers as typed columns for efficient filtering."""
    return qualifier_usage.promote(EventStore.open(spark, store).events())


@command
def pack(spark: SparkSession, pages: str, target: str) -> DataFrame:
    """Pack a page folder into a few large files, deduplicating identical content."""
    page_archive = PageArchive(spark, target)
    page_archive.pack(PageFolder(spark, pages).files())
    return page_archive.summary()


@command
def unpack(spark: SparkSession, packed: str, target: str) -> dict[str, int]:
    """Restore packed pages, byte for byte, to a new folder."""
    if Folder(spark, target).exists():
        raise FileExistsError(f"{target} already exists")
    return {
        "files": PageFolder(spark, target).write(PageArchive(spark, packed).files())
    }


@command
def watch_pages(
    spark: SparkSession, pages: str, store: str, *, every: str | None = None
) -> StreamingQuery:
    """Load match pages into the event table as they arrive in a folder."""
    return start_page_ingest(
        PageFolder(spark, pages), EventStore.create(spark, store), every
    )


@command
def watch_inbox(
    spark: SparkSession, pages: str, store: str, *, every: str | None = None
) -> StreamingQuery:
    """Load pages as they arrive in a folder and move processed ones to its archive or quarantine."""
    return start_inbox_watch(
        PageFolder(spark, pages), EventStore.create(spark, store), every
    )


@command
def watch_deliveries(
    spark: SparkSession, deliveries: str, table: str, *, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and store deliveries as they arrive."""
    return start_distinct_deliveries(
        read_feed(spark, deliveries, "raw_events"), VersionedTable(spark, table), every
    )


@command
def watch_scoreboard(
    spark: SparkSession, deliveries: str, table: str, *, every: str | None = None
) -> StreamingQuery:
    """Update goal, shot and pass counts per match and team as deliveries arrive."""
    return start_scoreboard(
        read_feed(spark, deliveries, "raw_events"), VersionedTable(spark, table), every
    )


@command
def watch_momentum(
    spark: SparkSession, deliveries: str, table: str, *, every: str | None = None
) -> StreamingQuery:
    """Aggregate each team's attacking pressure over sliding windows as deliveries arrive."""
    return start_momentum(
        read_feed(spark, deliveries, "raw_events"), VersionedTable(spark, table), every
    )


@command
def watch_fixtures(
    spark: SparkSession, calendars: str, table: str, *, every: str | None = None
) -> StreamingQuery:
    """Track each fixture's latest score as calendar pages arrive."""
    return start_fixture_scores(
        read_feed(spark, calendars, "calendar_pages"),
        VersionedTable(spark, table),
        every,
    )


@command
def watch_links(
    spark: SparkSession,
    calendars: str,
    captures: str,
    table: str,
    *,
    every: str | None = None,
    site: str = DEFAULT_SITE,
) -> StreamingQuery:
    """Detect calendar links that yield no match data within ten minutes."""
    feeds = read_feed(spark, calendars, "calendar_pages"), read_feed(
        spark, captures, "page_captures"
    )
    return start_link_statuses(*feeds, VersionedTable(spark, table), every, site)


@command
def sql(spark: SparkSession, store: str, statement: str) -> DataFrame:
    """Run a SQL statement against the event table."""
    return run_sql(EventStore.open(spark, store).events(), statement)


@command
def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a predefined query against a data folder."""
    return CHOICES["name"][name](spark, data)


@command
def show(spark: SparkSession, part: str, table: str) -> DataFrame:
    """Read a job's output from a table."""
    return CHOICES["part"][part](VersionedTable.open(spark, table))
