"""Tests for the physical plan properties that determine whether a query scales to large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from pitchlog.catalog import get_all_queries
from pitchlog.pages.match_pages import flatten_events, parse_pages
from pitchlog.sources.tables import read_table, table_path

QUERIES = get_all_queries()


@pytest.fixture
def session(spark):
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    verbose_session.conf.set("spark.sql.debug.maxToStringFields", 1000)
    return verbose_session


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_pages_are_parsed_without_shuffle_or_python_udfs(session, data_dir, plan_of):
    plan = plan_of(
        flatten_events(parse_pages(read_table(session, data_dir, "match_files")))
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    # One parse with the typed schema, plus three fallbacks that run only for potentially malformed pages.
    assert plan.count("from_json(") == 4


def test_simple_filters_are_pushed_down_to_scan(session, data_dir, plan_of):
    plan = plan_of(QUERIES["accurate_short_passes"](session, data_dir))
    assert all(
        f"EqualTo({pair})" in plan
        for pair in ("event_type,Pass", "team_name,Brumavia", "outcome,Successful")
    )
    assert "start_x" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "accurate_short_passes",
        "qualifier_search",
        "qualifier_catalog",
        "team_match_stats",
    ],
)
def test_qualifier_parsing_is_not_duplicated_in_plan(session, data_dir, plan_of, name):
    # One from_json call for the fast path and one for the general fallback.
    assert plan_of(QUERIES[name](session, data_dir)).count("from_json(") == 2


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("unique_page_files", "content"),
        ("missing_match_backlog", "content"),
        ("pass_network", "qualifiers"),
    ],
)
def test_unused_large_columns_are_pruned(session, data_dir, plan_of, name, unread):
    assert unread not in plan_of(QUERIES[name](session, data_dir))


def test_event_store_reads_only_required_columns_and_files(data_dir, store, plan_of):
    store.attach_history(table_path(data_dir, "match_events"))
    assert "qualifiers" not in plan_of(store.events().select("team_id"))
    assert all("/matches-" in path for path in store.match_ids().inputFiles())


@pytest.mark.parametrize("name", ["latest_matches", "pass_preview"])
def test_top_n_queries_avoid_global_sort(session, data_dir, plan_of, name):
    assert "TakeOrderedAndProject" in plan_of(QUERIES[name](session, data_dir))


@pytest.mark.parametrize(
    "name",
    ["pass_network", "possession_chains", "game_state_splits", "shot_map_with_assists"],
)
def test_event_windows_are_partitioned_by_id_block(session, data_dir, plan_of, name):
    windows = re.findall(
        r"windowspecdefinition\(([^()]*?) id#\d+L ASC",
        plan_of(QUERIES[name](session, data_dir)),
    )
    assert windows
    assert all("_id_block" in partition_spec for partition_spec in windows)


@pytest.mark.parametrize("name", ["possession_chains", "game_state_splits"])
def test_event_sequence_queries_use_at_most_two_scans(session, data_dir, plan_of, name):
    assert plan_of(QUERIES[name](session, data_dir)).count("FileScan") <= 2


def test_preview_pushes_down_id_upper_bound(session, data_dir, plan_of):
    assert "LessThanOrEqual(id," in plan_of(QUERIES["pass_preview"](session, data_dir))


def test_top_scorers_applies_window_group_limit_before_shuffle(
    session, data_dir, plan_of
):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(QUERIES["season_top_scorers"](session, data_dir)),
    )
