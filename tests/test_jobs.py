"""Tests for batch job guarantees: reruns, failure recovery and quarantining. All pages are synthetic."""

import json
import os
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pitchlog.analytics.matches import results
from pitchlog.pages.header_table import build_header_table
from pitchlog.pages.inventory import filter_inbox_pages
from pitchlog.plans import export, staging, weekly
from pitchlog.sources.event_store import EventStore
from pitchlog.sources.inbox import Inbox
from pitchlog.sources.tables import read_table, table_path
from pitchlog.sources.wide_archive import WideArchive
from tests.support.compare import assert_rows, collect_sorted_column, collect_rows
from tests.support.made_up_pages import event, page, qualifier, save_files
from tests.support.made_up_tables import START_TIME, create_events_df, create_input_df


@pytest.fixture
def pages(tmp_path) -> str:
    two_events = [
        event(qualifier("Zone", "Back"), qualifier("zone", "é")),
        event(kind="Goal"),
    ]
    files = {
        "_inbox/b.html": page(1, two_events),
        "a.html": page(2),
        "z/a.html": page(3),
        "junk.html": b"junk",
    }
    return save_files(tmp_path / "pages", files)


@pytest.fixture
def inbox(spark, odd_dir, tmp_path) -> Inbox:
    page_inbox = Inbox(spark, str(tmp_path / "inbox"))
    page_inbox.add(filter_inbox_pages(read_table(spark, odd_dir, "match_files")))
    return page_inbox


@pytest.fixture
def captured(spark, odd_dir):
    return read_table(spark, odd_dir, "calendar_pages"), read_table(
        spark, odd_dir, "page_captures"
    )


def lose_connection(*_, **__):
    raise ConnectionError


def test_attach_history_never_silently_drops_columns(spark, tmp_path):
    df = create_input_df(spark, "wide_events", [{"match_id": 1}])
    archive = WideArchive(spark, str(tmp_path / "wide"))
    for name in ("q_extra", "Extra"):
        df.selectExpr("*", f"'v' AS {name}").write.parquet(str(tmp_path / name))
    archive.attach_history(str(tmp_path / "q_extra"))
    with pytest.raises(ValueError, match="Extra"):
        archive.attach_history(str(tmp_path / "Extra"))
    assert collect_sorted_column(archive.events(), "qualifiers") == [{"extra": "v"}]


def test_staging_preserves_content_and_never_overwrites(store, inbox, captured):
    existing_pages = dict(inbox.pages().collect())
    first_run, second_run = (
        collect_rows(
            staging.stage_pages(*captured, store.match_ids(), inbox).filter(
                "status = 'SAVED'"
            )
        )
        for _ in range(2)
    )
    html_by_capture = dict(captured[1].select("capture_id", "html").collect())
    assert first_run and not second_run
    saved_pages = {
        link["file_name"]: html_by_capture[link["capture_id"]].encode()
        for link in first_run
    }
    assert dict(inbox.pages().collect()) == saved_pages | existing_pages


def test_inbox_is_preserved_when_append_fails(store, inbox, monkeypatch):
    pending_pages = collect_rows(inbox.pages())
    monkeypatch.setattr(EventStore, "append_numbered", lose_connection)
    with pytest.raises(ConnectionError):
        weekly.load_inbox(inbox, store)
    assert_rows(inbox.newest().pages(), pending_pages)


def test_export_round_trips_and_overwrites_previous_export(
    spark, odd_dir, store, table
):
    store.attach_history(table_path(odd_dir, "match_events"))
    aliases = read_table(spark, odd_dir, "team_aliases")
    export.export_by_team(
        create_events_df(spark, [{"team_name": "Gone"}]), aliases, table.location
    )
    export_uri = export.export_by_team(
        store.events(), aliases, table.location, rows_per_file=20
    )
    export_dir = Path(export_uri.removeprefix("file:"))
    assert_rows(
        export.read_export(spark, table.location).drop("team"),
        collect_rows(store.events()),
    )
    raw_df = spark.read.schema("id bigint").json(
        table.location, recursiveFileLookup=True
    )
    assert collect_sorted_column(raw_df, "id") == collect_sorted_column(
        store.events(), "id"
    )
    for team_dir in export_dir.glob("folder=*"):
        records = [
            json.loads(line)
            for part in team_dir.glob("*.json")
            for line in part.read_bytes().splitlines()
        ]
        assert len({record["team"] for record in records}) == 1
        assert all(isinstance(record["qualifiers"], dict) for record in records)


def test_rebuilt_headers_skip_hidden_and_invalid_pages_and_supersede_old_headers(spark):
    swapped = {
        "home": {"teamId": 2, "name": "South"},
        "away": {"teamId": 1, "name": "North"},
    }
    files = {
        "a.html": page(1),
        ".b.html": page(1, **swapped),
        "c.html": page(1, [], **swapped),
    }
    rows = [
        {
            "file_path": path,
            "modified_at": START_TIME + timedelta(days=days),
            "content": content,
        }
        for days, (path, content) in enumerate(files.items())
    ]
    headers = create_input_df(
        spark,
        "match_headers",
        [{"header_id": 9, "match_id": 1, "home_team_id": 2, "away_team_id": 1}],
    )
    for _ in range(2):
        rebuilt = build_header_table(
            create_input_df(spark, "match_files", rows),
            create_input_df(spark, "calendar_pages", []),
            headers,
        )
        headers = headers.union(rebuilt)
    assert collect_sorted_column(headers, "header_id") == [9, 10, 11]
    goal_df = create_events_df(
        spark, [{"match_id": 1, "team_id": 1, "event_type": "Goal"}]
    )
    assert collect_sorted_column(results(goal_df, headers), "winner") == ["home"]
