"""Streaming jobs over captured calendar pages that track the latest fixture scores and links that return no data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlog.functions.instants import to_instant
from pitchlog.operators.reach import aggregate_forward_window
from pitchlog.pages.calendars import DEFAULT_SITE, fixtures, extract_match_links
from pitchlog.pages.captures import has_match_data
from pitchlog.sources.buckets import (
    AffectedBuckets,
    latest_value_aggregates,
    read_latest_records,
)
from pitchlog.sources.versioned import VersionedTable
from pitchlog.streaming.runner import cached, start_table_update_stream

CAPTURE_TIMEOUT_SECONDS = 600

_OBSERVATION_KEY = ["calendar_id", "tournament_pos", "fixture_pos"]
_OBSERVATION_COLUMNS = [*_OBSERVATION_KEY, "competition_id", "home_score", "away_score"]
_FIXTURE_SCHEMA = """match_id bigint, calendar_id bigint, tournament_pos int, fixture_pos int, competition_id bigint,
    home_score int, away_score int, first_scored_at timestamp_ntz"""
_LINK_STATUS_SCHEMA = "calendar_id bigint, url string, attempts bigint, capture_id bigint, timed_out boolean"


def _get_latest_observations(sightings: DataFrame) -> DataFrame:
    first_scored_at = F.min("first_scored_at").alias("first_scored_at")
    return sightings.groupBy("match_id").agg(
        *latest_value_aggregates(F.struct(*_OBSERVATION_KEY), _OBSERVATION_COLUMNS),
        first_scored_at,
    )


def _upsert_fixtures(table: VersionedTable, sightings: DataFrame) -> None:
    with cached(sightings):
        AffectedBuckets(table, sightings, "match_id").append(
            "fixtures", _get_latest_observations(sightings), _get_latest_observations
        )


def start_fixture_scores(
    pages_df: DataFrame, table: VersionedTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each fixture from its latest page and records when it first had both scores."""
    has_score = F.isnotnull("home_score") & F.isnotnull("away_score")
    observations_df = (
        fixtures(pages_df)
        .filter(F.isnotnull("match_id"))
        .select(
            "match_id",
            *_OBSERVATION_COLUMNS,
            F.when(has_score, F.col("captured_at")).alias("first_scored_at"),
        )
    )
    return start_table_update_stream(
        table, observations_df, _upsert_fixtures, "fixtures", trigger_interval
    )


def read_fixtures(table: VersionedTable) -> DataFrame:
    """Return every fixture with its latest score."""
    return _get_latest_observations(table.read("fixtures", _FIXTURE_SCHEMA)).drop(
        "tournament_pos", "fixture_pos"
    )


def _update_link_statuses(table: VersionedTable, news: DataFrame) -> None:
    with cached(news):
        buckets = AffectedBuckets(table, news, "run_id")
        buckets.append("visits", news)
    visits_df = buckets.read("visits", news)
    statuses_df = aggregate_forward_window(
        visits_df.filter(F.isnotnull("calendar_id")).select(
            "run_id", "url", "micros", "calendar_id"
        ),
        visits_df.filter(F.isnull("calendar_id")),
        ["run_id", "url"],
        time="micros",
        span=CAPTURE_TIMEOUT_SECONDS * 1_000_000,
        measures={"attempts": "sum", "capture_id": "min"},
        spread_by=["calendar_id"],
    )
    buckets.restate(
        "verdicts", statuses_df.withColumn("timed_out", F.isnull("capture_id"))
    )


def start_link_statuses(
    pages_df: DataFrame,
    captures_df: DataFrame,
    table: VersionedTable,
    trigger_interval: str | None = None,
    site: str = DEFAULT_SITE,
) -> StreamingQuery:
    """Start a stream that joins each calendar link to its captures in the same run within the next ten minutes.

    Links and captures are stored without their HTML, and each batch recomputes the statuses of the
    affected runs. Either stream can therefore lag behind the other by any amount. A link is marked
    as timed out until a matching capture with data arrives.
    """
    micros = F.unix_micros(to_instant(F.col("captured_at"))).alias("micros")
    links_df = pages_df.select(
        "run_id",
        micros,
        "calendar_id",
        F.explode(extract_match_links(F.col("html"), site)).alias("url"),
    )
    successful_capture_id = F.when(
        has_match_data(F.col("html")), F.col("capture_id")
    ).alias("capture_id")
    attempts_df = captures_df.select(
        "run_id", micros, "url", successful_capture_id, F.lit(1).alias("attempts")
    )
    return start_table_update_stream(
        table,
        links_df.unionByName(attempts_df, allowMissingColumns=True),
        _update_link_statuses,
        "verdicts",
        trigger_interval,
    )


def read_verdicts(table: VersionedTable) -> DataFrame:
    """Return every calendar link with its attempt count and timeout status."""
    return read_latest_records(
        table, "verdicts", f"run_id bigint, {_LINK_STATUS_SCHEMA}", "run_id"
    ).drop("run_id")
