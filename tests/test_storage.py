"""Tests for versioned tables, the event store, page directories and archives. All data is synthetic."""

import os
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pitchlog.events.browse import run_sql
from pitchlog.events.queries import known_match_ids
from pitchlog.pages.archive import PageArchive
from pitchlog.sources.event_store import EventStore
from pitchlog.sources.files import Folder
from pitchlog.sources.scratch import materialize
from pitchlog.sources.tables import read_table
from pitchlog.sources.versioned import VersionedTable
from tests.support.compare import assert_rows, collect_sorted_column, collect_rows
from tests.support.made_up_pages import save_files
from tests.support.made_up_tables import create_events_df


def numbers(table: VersionedTable) -> list[int]:
    return collect_sorted_column(table.newest().read("numbers", "id bigint"), "id")


def test_failed_transaction_rolls_back(spark, table):
    table.append("numbers", spark.range(2))
    with pytest.raises(KeyError), table.transaction():
        table.clear("numbers")
        table.append("numbers", spark.range(5, 9))
        table.state["mark"] = 1
        raise KeyError
    assert (
        numbers(table),
        table.state,
        table.version,
        len(table.unused_folders()),
    ) == ([0, 1], {}, 1, 1)


def test_commit_fails_after_concurrent_write(spark, table):
    with pytest.raises(FileExistsError), table.transaction():
        table.append("numbers", spark.range(1))
        table.newest().append("numbers", spark.range(7, 8))
    assert numbers(table) == [7]


def test_consolidate_compacts_rows_into_one_directory(spark, table):
    for number in range(3):
        table.append("numbers", spark.range(number, number + 1))
    table.consolidate()
    assert (
        numbers(table),
        len(table.locations("numbers")),
        len(table.unused_folders()),
    ) == ([0, 1, 2], 1, 3)


def test_rejects_missing_and_non_table_directories(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        EventStore.open(spark, str(tmp_path / "mistyped"))
    with pytest.raises(ValueError, match="not a versioned table"):
        EventStore.create(
            spark, save_files(tmp_path / "other", {"part-0.parquet": b""})
        )


def test_latest_version_is_resolved_without_directory_listing(table, monkeypatch):
    stale_table = table.newest()
    for number in range(37):
        with table.transaction():
            table.state["mark"] = number
    monkeypatch.delattr(Folder, "names")
    with stale_table.transaction():
        assert (stale_table.version, stale_table.state) == (37, {"mark": 36})


def test_replacing_and_compacting_never_reuse_an_id(spark, store):
    def make_events(*match_ids):
        return create_events_df(
            spark, [{"match_id": match_id} for match_id in match_ids]
        )

    store.copy_history(make_events(1, 1, 2))
    for _ in range(2):
        store.replace_matches(make_events(2, 2).drop("id", "qualifiers"))
    current_rows = collect_rows(store.events())
    assert sorted((row["id"], row["match_id"]) for row in current_rows) == [
        (1, 1),
        (2, 1),
        (6, 2),
        (7, 2),
    ]
    store.compact()
    assert_rows(store.events(), current_rows)
    store.compact(without=spark.range(7, 8))
    assert (sorted(map(tuple, store.matches().collect())), store.last_id) == (
        [(1, 2), (2, 1)],
        7,
    )


def test_files_are_range_partitioned_by_match_and_sorted_by_event_type(
    spark, data_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    EventStore.create(session, str(tmp_path)).copy_history(
        read_table(session, data_dir, "match_events")
    )
    parts = [
        pq.read_table(path).to_pydict()
        for path in sorted(tmp_path.glob("data/events-*/*.parquet"))
    ]
    assert len(parts) > 1
    assert all(
        max(part["match_id"]) <= min(next_part["match_id"])
        for part, next_part in pairwise(parts)
    )
    assert all(
        part["event_type"] == sorted(part["event_type"], key=lambda name: name or "")
        for part in parts
    )


def test_missing_store_is_empty_but_corrupt_store_raises(spark, tmp_path):
    assert known_match_ids(spark, str(tmp_path)).collect() == []
    # Write a deliberately corrupt Parquet file.
    (tmp_path / "wide_events.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception, match="wide_events"):
        known_match_ids(spark, str(tmp_path)).collect()


def test_run_sql_leaves_caller_temp_views_unchanged(spark):
    session = spark.newSession()
    session.range(3).createTempView("match_events")
    results = [
        run_sql(session.range(7), f"SELECT * FROM {name}", name=name)
        for name in ("match_events", "other")
    ]
    assert [df.count() for df in (*results, session.table("match_events"))] == [7, 7, 3]
    assert not session.catalog.tableExists("other")


def test_archived_pages_round_trip_byte_for_byte(spark, odd_dir, tmp_path):
    files = read_table(spark, odd_dir, "match_files")
    archive = PageArchive(spark, str(tmp_path / "packed"))
    archive.pack(files)
    assert_rows(archive.files(), collect_rows(files))
    assert archive.contents().count() < files.count()


def test_materialize_writes_to_checkpoint_directory(spark):
    output_file = materialize(spark.range(1)).inputFiles()[0]
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:").lstrip("/") in output_file
