"""End-to-end CLI tests, from ingesting synthetic pages to querying the results."""

import json

import pyarrow.parquet as pq
import pytest

from pitchlog.cli import build_parser, main
from pitchlog.commands import COMMANDS
from pitchlog.sources.tables import read_table, table_path
from tests.support.made_up_pages import event, page, qualifier, save_files


@pytest.fixture
def pitchlog(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout, parsed if it is a JSON report."""

    def run(*arguments):
        main([str(argument) for argument in arguments], spark)
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith("{") else stdout

    return run


@pytest.mark.parametrize("name", COMMANDS)
def test_command_help_includes_docstring(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert COMMANDS[name].__doc__ in capsys.readouterr().out


def test_missing_table_exits_with_error_message(pitchlog, tmp_path):
    with pytest.raises(SystemExit, match="There is no table"):
        pitchlog("sql", tmp_path / "mistyped", "SELECT 1")


def test_ingest_query_and_export_end_to_end(pitchlog, odd_dir, tmp_path):
    goal_page = page(1, [event(qualifier("BodyPart", "Head"), kind="Goal")])
    pages_dir = save_files(
        tmp_path / "pages", {"a.html": goal_page, "again.html": goal_page}
    )
    store_path = tmp_path / "event_store"
    assert pitchlog("create", store_path)["events"] == 0
    assert pitchlog("ingest", pages_dir, store_path)["new_events"] == 2
    assert pitchlog("remove-copies", store_path)["events"] == 1
    query_output = pitchlog(
        "sql",
        store_path,
        "SELECT player_name FROM match_events WHERE qualifiers['BodyPart'] = 'Head'",
    )
    assert "Åsa Test" in query_output
    assert "q_bodypart" in pitchlog("widen", store_path)
    assert "pass_length" in pitchlog("promote", store_path)

    save_files(tmp_path / "pages", {"revised.html": page(1, [event(kind="Goal")] * 3)})
    assert pitchlog("refresh", pages_dir, store_path)["events"] == 3
    assert pitchlog("compact", store_path)["events"] == 3
    assert pitchlog("unused", store_path)["folders"]
    pitchlog("headers", pages_dir, "--output", tmp_path / "match_headers.parquet")
    pitchlog("query", "match_results", tmp_path, "--output", tmp_path / "results")
    assert pq.read_table(tmp_path / "results")["home_goals"].to_pylist() == [3]
    assert "files -> 2" in pitchlog("show", "reports", store_path)
    assert (
        "/teams"
        in pitchlog(
            "export",
            store_path,
            table_path(odd_dir, "team_aliases"),
            tmp_path / "export",
        )["folder"]
    )
    assert "revised.html" in pitchlog("pack", pages_dir, tmp_path / "packed")
    assert pitchlog("unpack", tmp_path / "packed", tmp_path / "restored") == {
        "files": 3
    }
    assert (tmp_path / "restored" / "again.html").read_bytes() == goal_page


def test_ingest_watch_and_retry_share_one_table(pitchlog, tmp_path):
    pages_dir = save_files(
        tmp_path / "pages",
        {"a.html": page(1), "again.html": page(1), "junk.html": b"junk"},
    )
    assert (
        pitchlog("ingest", pages_dir, tmp_path / "events", "--once-per-match")[
            "new_matches"
        ]
        == 1
    )
    save_files(tmp_path / "pages", {"b.html": page(2)})
    pitchlog("watch-pages", pages_dir, tmp_path / "events")
    assert pitchlog("retry", tmp_path / "events")["errors"] == 1
    assert pitchlog("create", tmp_path / "events")["events"] == 2


def test_migrates_legacy_stores_and_merges_deliveries(pitchlog, odd_dir, tmp_path):
    pages_dir = save_files(tmp_path / "pages", {"a.html": page(77)})
    archive_path = tmp_path / "wide"
    store_path = tmp_path / "events"
    create_report = pitchlog(
        "create", store_path, "--history", table_path(odd_dir, "match_events")
    )
    assert pitchlog(
        "ingest-wide",
        pages_dir,
        archive_path,
        "--history",
        table_path(odd_dir, "wide_events"),
    )["known_matches"]
    assert (
        pitchlog("migrate", archive_path, store_path)["matches"]
        > create_report["matches"]
        > 0
    )
    assert pitchlog(
        "merge-deliveries", table_path(odd_dir, "raw_events"), tmp_path / "current"
    ) == {"version": 1}


def test_directory_can_be_staged_or_used_directly_as_inbox(pitchlog, tmp_path):
    pages_dir = save_files(
        tmp_path / "pages", {"a.html": page(1), "junk.html": b"junk"}
    )
    store_path = tmp_path / "events"
    assert [
        pitchlog("stage-folder", pages_dir, tmp_path / "inbox") for _ in range(2)
    ] == [{"pages_waiting": 2}] * 2
    assert pitchlog("load-inbox", tmp_path / "inbox", store_path) == {
        "files_cleared": 2
    }
    save_files(tmp_path / "pages", {"b.html": page(2)})
    pitchlog("watch-inbox", pages_dir, store_path)
    assert (
        pitchlog("create", store_path)["events"],
        list(tmp_path.glob("pages/*.html")),
    ) == (2, [])


def test_staging_and_loading_run_as_separate_steps(pitchlog, odd_dir, tmp_path):
    source_paths = [
        table_path(odd_dir, name) for name in ("calendar_pages", "page_captures")
    ]
    target_paths = tmp_path / "inbox", tmp_path / "event_store"
    pages_saved = pitchlog("stage", *source_paths, *target_paths)["pages_saved"]
    assert pitchlog("weekly-update", *source_paths, *target_paths)["files_cleared"] == 0
    assert (
        pitchlog("drain", *target_paths)["files_cleared"]
        + pitchlog("load-inbox", *target_paths)["files_cleared"]
        == pages_saved
        > 0
    )


@pytest.mark.parametrize(
    ("part", "feeds"),
    [
        ("deliveries", ["raw_events"]),
        ("scoreboard", ["raw_events"]),
        ("momentum", ["raw_events"]),
        ("fixtures", ["calendar_pages"]),
        ("links", ["calendar_pages", "page_captures"]),
    ],
)
def test_streams_process_available_data(
    spark, pitchlog, odd_dir, tmp_path, part, feeds
):
    for name in feeds:
        read_table(spark, odd_dir, name).write.parquet(str(tmp_path / name))
    pitchlog(f"watch-{part}", *(tmp_path / name for name in feeds), tmp_path / "table")
    assert "only showing top 2 rows" in pitchlog(
        "show", part, tmp_path / "table", "--rows", 2
    )
