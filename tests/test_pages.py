"""Tests for parsing individual pages and values against hand-written expected results. All input is synthetic."""

import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchlog.events.wide import assign_column_names
from pitchlog.functions.qualifiers import unique_keys, with_qualifier_map
from pitchlog.functions.text import plain_number, staged_file_name
from pitchlog.pages.match_pages import parse_pages
from tests.support.made_up_pages import PAGE_CASES, event, page, qualifier
from tests.support.page_rules import free_keys


def evaluate_expression(spark, data_type: str, values: list, expression) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression(F.col("value"))).collect()]


def collect_parsed_pages(spark, pages: dict[str, bytes], **options) -> dict:
    df = spark.createDataFrame(list(pages.items()), "file_path string, content binary")
    return {row.file_path: row for row in parse_pages(df, **options).collect()}


@pytest.fixture(scope="module")
def parsed(spark) -> dict:
    return collect_parsed_pages(
        spark, {name: content for name, (content, _) in PAGE_CASES.items()}
    )


@pytest.mark.parametrize("case", PAGE_CASES)
def test_page_has_expected_rejection_reason(parsed, case):
    assert parsed[case].reason == PAGE_CASES[case][1]


def test_parses_basic_page(parsed):
    basic_page = parsed["plain"]
    assert (basic_page.match_id, basic_page.match_date, basic_page.away_name) == (
        500,
        date(2025, 3, 9),
        "South",
    )
    assert basic_page.events[0].asDict() == {
        "player_id": 11.0,
        "player_name": "Åsa Test",
        "event_type": "Pass",
        "event_value": 101,
        "outcome": "Successful",
        "minuto": 3,
        "secondo": 7.0,
        "team_id": 1,
        "team_name": "Northé",
        "start_x": 10.5,
        "start_y": 20.0,
        "end_x": None,
        "end_y": None,
        "qualifiers": {},
    }


def test_overrides_are_applied_before_name_lookups(parsed):
    overridden = parsed["overrides"].events[1]
    assert (overridden.outcome, overridden.team_name, overridden.player_name) == (
        "Yes",
        "South",
        "Bo Sample",
    )
    assert (overridden.minuto, overridden.end_x, overridden.qualifiers) == (
        None,
        -3.25,
        {"Outcome_1": "again"},
    )


def test_nan_qualifier_is_dropped_after_key_assignment(parsed):
    assert parsed["NaN leaves"].events[1].qualifiers == {"A_1": "NaN"}


def test_duplicate_keys_keep_last_value(parsed):
    assert parsed["repeated event key"].events[0].minuto == 88
    assert parsed["repeated player key"].events[0].player_name == "Later Name"


def test_decimals_avoid_scientific_notation_and_fractional_team_id_is_null(parsed):
    qualifiers = parsed["extreme decimals"].events[1].qualifiers
    assert qualifiers == {
        "V": "0.0005",
        "V_1": "-12345678.5",
        "V_2": "20000000.0",
        "V_3": "6.0E-4",
    }
    fractional = parsed["fractional team and minute"].events[1]
    assert (fractional.team_id, fractional.team_name, fractional.minuto) == (
        None,
        None,
        None,
    )


def test_large_ids_do_not_lose_precision(spark):
    large_id = 2**62 + 1
    decoded = collect_parsed_pages(
        spark,
        {
            "a": page(
                large_id,
                [event(teamId=large_id)],
                home={"teamId": large_id, "name": "Big"},
            )
        },
    )["a"]
    assert (
        decoded.match_id,
        decoded.events[0].team_id,
        decoded.events[0].team_name,
    ) == (large_id, large_id, "Big")


def test_wide_archive_accepts_lists_and_long_strings(spark):
    content = page(
        events=[
            event(qualifier("A", ["1", 2]), qualifier("B", math.nan), kind="x" * 51)
        ]
    )
    decoded = collect_parsed_pages(spark, {"a": content}, for_wide_archive=True)["a"]
    assert (decoded.reason, decoded.events[0].qualifiers) == (None, {"A": '["1",2]'})


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["A", "A_1", "A_2", "A_1_1", "a", ""]), max_size=9),
        min_size=30,
        max_size=60,
    )
)
def test_unique_keys_uses_first_available_suffix(spark, name_lists):
    assert evaluate_expression(spark, "array<string>", name_lists, unique_keys) == list(
        map(free_keys, name_lists)
    )


@pytest.mark.parametrize("wanted", [(), ("k",)])
def test_stored_qualifier_json_is_parsed_strictly(spark, wanted):
    cases = {
        '{"k": "v", "K": ""}': {"k": "v", "K": ""},
        '{"k": 4, "b": false, "c": null, "d": [1, {"e": 2}]}': {
            "k": "4",
            "b": "false",
            "d": '[1,{"e":2}]',
        },
        '{"k": 0.0005, "b": 12345678.5, "c": "1.0E7"}': {
            "k": "0.0005",
            "b": "12345678.5",
            "c": "1.0E7",
        },
        '{"k": "first", "k": "last"}': {"k": "last"},
        '{"k": "first", "k": null}': {},
        '{"k": "null}"}': {"k": "null}"},
        ' {"\\u006b": "escaped"}\n': {"k": "escaped"},
        '{"k": "v"}}': {},
        '{"k": "v"}{"k": "w"}': {},
        '{"k": "v",}': {},
        '{"k": "v", "b": tru}': {},
        '{"k": "v", "b": "bad \\escape"}': {},
        '{"k": "v", "b": [1 2], "c": "w"}': {},
        '{"k": "v", "b": "cut}': {},
        '{"k": {"b": 1}': {},
        "{'k': 'v'}": {},
        '[{"k": "v"}]': {},
        None: {},
    }
    df = spark.createDataFrame([(text,) for text in cases], "qualifiers string")
    qualifier_maps = [
        row.qualifiers for row in with_qualifier_map(df, *wanted).collect()
    ]
    assert dict(zip(cases, qualifier_maps, strict=True)) == cases


def test_plain_number_accepts_only_decimal_notation(spark):
    texts = [
        "-12.50",
        "7.0",
        "3000000000",
        "1e3",
        "+1",
        "1.",
        ".5",
        " 1",
        "1\n",
        "٤",
        "",
    ]
    assert (
        evaluate_expression(spark, "string", texts, plain_number)
        == [-12.5, 7.0, 3e9] + [None] * 8
    )
    assert (
        evaluate_expression(
            spark, "string", texts, lambda text: plain_number(text, "int")
        )
        == [None, 7] + [None] * 9
    )


def test_staged_file_names_are_sanitized(spark):
    titles = {
        'a/b: "c"': "a - b - - c -",
        " x \x1fy ": "x y",
        "é" * 200: "é" * 180,
        None: "",
    }
    names = evaluate_expression(
        spark, "string", list(titles), lambda title: staged_file_name(F.lit(5), title)
    )
    assert names == [f"5 - {sanitized}.html" for sanitized in titles.values()]


def test_column_names_are_unique_and_stable():
    mapping = assign_column_names(
        ["zone", "Off Ball", "Off.Ball", "Zone"], {"Zone": "q_zone"}
    )
    assert mapping == {
        "Zone": "q_zone",
        "zone": "q_zone__2",
        "Off Ball": "q_off_ball",
        "Off.Ball": "q_off_ball__2",
    }
