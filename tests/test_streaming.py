"""Tests for restarts, batch replay and out-of-order data in the streaming jobs. All input is synthetic."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pitchlog.plans import corrections
from pitchlog.sources.files import Folder
from pitchlog.sources.tables import read_table
from pitchlog.streaming import calendars, deliveries, momentum, scoreboard
from pitchlog.streaming.replay import replay_tables
from pitchlog.streaming.runner import read_feed
from tests.support.compare import collect_sorted_column
from tests.support.made_up_pages import calendar, event, page, url
from tests.support.made_up_tables import START_TIME, create_input_df


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that appends rows to an input table's feed and returns the feed as a streaming DataFrame."""

    def append_to_feed(table_name: str, rows: list[dict]):
        location = str(tmp_path / table_name)
        create_input_df(spark, table_name, rows).write.parquet(location, mode="append")
        return read_feed(spark, location, table_name)

    return append_to_feed


@pytest.fixture
def crash_after_publishing(monkeypatch):
    """Provide a helper that runs a streaming query and fails it between the sink commit and the checkpoint commit."""
    original_publish = Folder.publish_text

    def publish_then_fail(*args):
        original_publish(*args)
        raise ConnectionError

    def run_until_crash(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="ConnectionError"
        ):
            patch.setattr(Folder, "publish_text", publish_then_fail)
            start_query().awaitTermination()

    return run_until_crash


def wait_until(condition, timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def make_delivery(delivery_id: int, minute: float, **overrides) -> dict:
    timestamp = START_TIME + timedelta(minutes=minute)
    defaults = {
        "match_id": 1,
        "event_seq": delivery_id,
        "team_id": 1,
        "occurred_at": timestamp,
        "received_at": timestamp,
    }
    return {"delivery_id": delivery_id, **defaults, **overrides}


def test_replay_inherits_session_config_without_modifying_it(spark, table):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    original_conf = session.conf.getAll
    time_zones = []

    def start_query(stream):
        time_zones.append(stream.sparkSession.conf.get("spark.sql.session.timeZone"))
        return deliveries.start_distinct_deliveries(stream, table)

    history = create_input_df(
        session, "raw_events", [make_delivery(1, 0), make_delivery(2, 5)]
    )
    replay_tables({"raw_events": history}, "received_at", start_query, periods=2)
    assert (time_zones, session.conf.getAll, table.newest().version) == (
        ["Asia/Tokyo"] * 2,
        original_conf,
        2,
    )


def test_deduplication_keeps_out_of_order_deliveries(table, arrive):
    newer = make_delivery(1, 10**6)
    older = make_delivery(2, 0)
    for rows in ([newer, newer], [older], [older, newer]):
        deliveries.start_distinct_deliveries(
            arrive("raw_events", rows), table
        ).awaitTermination()
    assert collect_sorted_column(
        deliveries.read_deliveries(table.newest()), "delivery_id"
    ) == [1, 2]


def test_momentum_handles_crash_future_timestamp_and_out_of_order_events(
    table, arrive, crash_after_publishing
):
    def start_query(*rows):
        return momentum.start_momentum(arrive("raw_events", list(rows)), table)

    future_dated = make_delivery(2, 0, occurred_at=START_TIME + timedelta(days=400))
    crash_after_publishing(
        lambda: start_query(
            make_delivery(1, 0), future_dated, make_delivery(3, 0, team_id=None)
        )
    )
    correction = make_delivery(4, 1, event_seq=1, x=80.0)
    start_query(make_delivery(7, 6000)).awaitTermination()
    start_query(
        correction, make_delivery(5, 1, event_seq=65), make_delivery(6, 1, event_seq=-1)
    ).awaitTermination()

    windows = {
        row.window_start: (row.events, row.attacking)
        for row in momentum.read_windows(table.newest()).collect()
    }
    assert (
        len(windows),
        windows[START_TIME],
        windows[START_TIME - timedelta(minutes=5)],
    ) == (6, (3, 1), (3, 1))
    assert collect_sorted_column(
        momentum.read_set_aside(table.newest()), "delivery_id"
    ) == [3]


def count_rows_written(table) -> int:
    parts = Path(table.location.removeprefix("file:")).rglob("*.parquet")
    return sum(pq.read_metadata(part).num_rows for part in parts)


@pytest.mark.parametrize("job", ["corrections", "scoreboard", "momentum"])
def test_new_delivery_writes_rows_only_for_affected_match(spark, table, arrive, job):
    def merge_and_count(rows: list[dict]) -> int:
        if job == "corrections":
            corrections.merge_deliveries(
                table, create_input_df(spark, "raw_events", rows)
            )
        else:
            start_query = (
                scoreboard.start_scoreboard
                if job == "scoreboard"
                else momentum.start_momentum
            )
            start_query(arrive("raw_events", rows), table).awaitTermination()
        return count_rows_written(table)

    initial_count = merge_and_count(
        [make_delivery(i, 0, match_id=i % 500) for i in range(2000)]
    )
    assert merge_and_count([make_delivery(2000, 0)]) - initial_count == 2


def test_new_capture_recomputes_statuses_only_for_affected_run(table, arrive):
    calendar_rows = [
        {
            "calendar_id": run,
            "run_id": run,
            "captured_at": START_TIME,
            "html": calendar(1, 2),
        }
        for run in range(200)
    ]
    capture = {
        "capture_id": 1,
        "run_id": 7,
        "url": url(1),
        "captured_at": START_TIME,
        "html": page().decode(),
    }
    row_counts = []
    for pages, captures in ((calendar_rows, []), ([], [capture])):
        feeds = arrive("calendar_pages", pages), arrive("page_captures", captures)
        calendars.start_link_statuses(*feeds, table).awaitTermination()
        row_counts.append(count_rows_written(table))
    assert row_counts == [800, 803]
    assert (
        collect_sorted_column(calendars.read_verdicts(table.newest()), "timed_out")
        == [False] + [True] * 399
    )
