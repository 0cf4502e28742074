"""Queries that replay each streaming job over a data folder's tables, with restarts, and return its final result."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.functions.football import is_type
from pitchlog.functions.text import file_name
from pitchlog.operators.ordered import with_sorted_row_numbers
from pitchlog.operators.periods import build_period_filters
from pitchlog.pages.inventory import filter_inbox_pages
from pitchlog.plans.staging import LINK_KEY, classify_links, get_saved_pages
from pitchlog.schemas import INBOX_FOLDER
from pitchlog.sources.event_store import EventStore
from pitchlog.sources.scratch import materialize, scratch_path
from pitchlog.sources.tables import read_for_parsing, read_table, table_path
from pitchlog.sources.versioned import VersionedTable
from pitchlog.streaming import calendars, deliveries, momentum, scoreboard
from pitchlog.streaming.pages import (
    ARCHIVE_FOLDER,
    QUARANTINE_FOLDER,
    start_inbox_watch,
    start_page_ingest,
)
from pitchlog.streaming.replay import ReplayFolder, replay_files, replay_tables

_SIMULATED_FAILURE_MESSAGE = "Stopped for the recovery drill"


def _read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def _create_event_store(spark: SparkSession, data_dir: str) -> EventStore:
    store = EventStore.create(spark, scratch_path(spark, "events"))
    store.attach_history(table_path(data_dir, "match_events"))
    return store


def stream_inbox_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest arriving pages into the event table, loading each new match once, and summarise the added matches."""
    store = _create_event_store(spark, data_dir)
    replay_files(
        read_table(spark, data_dir, "match_files"),
        lambda folder: start_page_ingest(folder, store),
    )
    new_events = store.newest().events(lineage=True).filter(F.col("id") > store.last_id)
    return new_events.groupBy("match_id", "file_path", "match_date").agg(
        F.count("*").alias("events"),
        F.count_if(is_type("Pass")).alias("passes"),
        F.count_distinct("player_name").alias("named_players"),
        F.sum(F.size("qualifiers")).alias("qualifier_entries"),
    )


def _build_inbox_arrivals(
    spark: SparkSession, data_dir: str, store: EventStore
) -> DataFrame:
    """Return the top-level inbox files and the pages saved by the weekly runs, timestamped in that order."""
    files = read_table(spark, data_dir, "match_files")
    base_name = file_name("file_path")
    calendar_pages, captures = (
        read_for_parsing(spark, data_dir, table)
        for table in ("calendar_pages", "page_captures")
    )
    links = with_sorted_row_numbers(
        classify_links(
            calendar_pages, captures, store.match_ids(), filter_inbox_pages(files)
        ),
        "turn",
        LINK_KEY,
    )
    inbox_files = files.filter(
        F.col("file_path") == F.concat(F.lit(f"{INBOX_FOLDER}/"), base_name)
    )
    arrivals = inbox_files.select(
        base_name.alias("file_path"), "content", F.lit(0).alias("turn")
    )
    modified_at = F.expr("TIMESTAMP_NTZ '1970-01-01' + turn * INTERVAL 1 SECOND")
    return materialize(
        arrivals.union(get_saved_pages(links, captures, "turn")).withColumn(
            "modified_at", modified_at
        )
    )


class _FailOnceFolder(ReplayFolder):
    """Fails on the first move, simulating a crash after events are committed but before their files are moved."""

    has_stopped = False

    def move(self, files: DataFrame) -> int:
        if self.has_stopped:
            return super().move(files)
        self.has_stopped = True
        raise InterruptedError(_SIMULATED_FAILURE_MESSAGE)


def stream_distinct_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate deliveries and report corrections, gaps and late arrivals per match."""
    table = VersionedTable(spark, scratch_path(spark, "deliveries"))
    feed = _read_tables(spark, data_dir, "raw_events")
    replay_tables(
        feed,
        "received_at",
        lambda stream: deliveries.start_distinct_deliveries(stream, table),
    )
    return deliveries.summarise_delivery_health(
        deliveries.read_deliveries(table.newest())
    )


def stream_live_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count goals, shots and passes per match and team, using the latest version of each event."""
    table = VersionedTable(spark, scratch_path(spark, "scoreboard"))
    feed = _read_tables(spark, data_dir, "raw_events")
    replay_tables(
        feed, "received_at", lambda stream: scoreboard.start_scoreboard(stream, table)
    )
    return scoreboard.read_scoreboard(table.newest())


def stream_match_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's attacking pressure in ten-minute windows that slide every five minutes."""
    table = VersionedTable(spark, scratch_path(spark, "momentum"))
    feed = _read_tables(spark, data_dir, "raw_events")
    replay_tables(
        feed, "received_at", lambda stream: momentum.start_momentum(stream, table)
    )
    return momentum.read_windows(table.newest())


def stream_link_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each calendar link's captures within ten minutes and whether any of them had data."""
    table = VersionedTable(spark, scratch_path(spark, "link-verdicts"))
    feeds = _read_tables(spark, data_dir, "calendar_pages", "page_captures")
    replay_tables(
        feeds,
        "captured_at",
        lambda pages, captures: calendars.start_link_statuses(pages, captures, table),
    )
    return calendars.read_verdicts(table.newest())


def stream_fixture_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fixture with its latest score from the stream of calendar pages."""
    table = VersionedTable(spark, scratch_path(spark, "fixtures"))
    feed = _read_tables(spark, data_dir, "calendar_pages")
    replay_tables(
        feed, "captured_at", lambda pages: calendars.start_fixture_scores(pages, table)
    )
    return calendars.read_fixtures(table.newest())
