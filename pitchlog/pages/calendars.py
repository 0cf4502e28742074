"""Extract fixtures and played-match links from captured calendar pages, and select the week to process."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlog.functions.json_values import (
    as_text,
    as_whole_number,
    is_missing_or_null,
    parse_json_object,
)
from pitchlog.functions.markup import (
    extract_anchors,
    extract_attribute,
    extract_script_body,
)
from pitchlog.functions.reuse import with_column_once
from pitchlog.pages.inventory import filter_visible_pages

DEFAULT_SITE = "https://scores.example"

# HTML markers that identify a calendar's fixtures script and its links to played matches.
FIXTURES_SCRIPT = {
    "data-hypernova-key": "tournamentfixtures",
    "type": "application/json",
}
LINK_ID_PREFIX = "scoresBtn-"
LINK_PATH = "/matches/"

_CALENDAR_SCHEMA = """struct<tournaments:array<struct<matches:array<struct<
    id:variant, homeTeamName:variant, awayTeamName:variant, homeScore:variant, awayScore:variant>>>>>"""
_COMMENT_WRAPPER = r"(?U)\A\s*+(?:<!--)?|-->\s*+\z|(?<!\s)\s++\z"


def _with_calendar(pages_df: DataFrame) -> DataFrame:
    """Add the parsed fixtures JSON as ``calendar``; null if it is missing or malformed."""
    json_text = F.regexp_replace(
        extract_script_body(F.col("html"), FIXTURES_SCRIPT), _COMMENT_WRAPPER, ""
    )
    return with_column_once(
        pages_df, "calendar", parse_json_object(json_text, _CALENDAR_SCHEMA)
    )


def fixtures(pages_df: DataFrame) -> DataFrame:
    """Return one row per page, tournament and fixture, keeping all page columns except ``html``."""
    page_columns = pages_df.drop("html").columns
    return (
        _with_calendar(pages_df)
        .select(
            *page_columns,
            F.posexplode("calendar.tournaments").alias("tournament_pos", "tournament"),
        )
        .select(
            *page_columns,
            "tournament_pos",
            F.posexplode("tournament.matches").alias("fixture_pos", "game"),
        )
        .select(
            *page_columns,
            "tournament_pos",
            "fixture_pos",
            as_whole_number(F.col("game.id"), "bigint").alias("match_id"),
            as_text(F.col("game.homeTeamName")).alias("home_name"),
            as_text(F.col("game.awayTeamName")).alias("away_name"),
            as_whole_number(F.col("game.homeScore"), "int").alias("home_score"),
            as_whole_number(F.col("game.awayScore"), "int").alias("away_score"),
        )
    )


def with_week_status(pages_df: DataFrame) -> DataFrame:
    """Add ``readable``, plus the first tournament's ``fixtures`` count and ``all_future`` flag (no scores yet)."""
    games = F.get("calendar.tournaments", 0)["matches"]
    fixture_count = F.zeroifnull(F.array_size(games))
    all_unplayed = F.forall(
        games,
        lambda game: is_missing_or_null(game["homeScore"])
        & is_missing_or_null(game["awayScore"]),
    )
    return _with_calendar(pages_df).select(
        *pages_df.columns,
        F.isnotnull("calendar").alias("readable"),
        fixture_count.alias("fixtures"),
        ((fixture_count > 0) & all_unplayed).alias("all_future"),
    )


def extract_match_links(html: Column, base_url: str = DEFAULT_SITE) -> Column:
    """Return the distinct absolute URLs of played matches, in order of first appearance."""
    anchors = F.filter(
        extract_anchors(html),
        lambda anchor: extract_attribute(anchor, "id").startswith(LINK_ID_PREFIX),
    )
    hrefs = F.transform(
        anchors,
        lambda anchor: F.replace(
            extract_attribute(anchor, "href"), F.lit("&amp;"), F.lit("&")
        ),
    )
    urls = F.transform(
        F.filter(hrefs, lambda href: href.contains(LINK_PATH)),
        lambda href: F.when(
            href.startswith("/"), F.concat(F.lit(base_url), href)
        ).otherwise(href),
    )
    return F.array_distinct(urls)


def choose_weeks(pages_df: DataFrame) -> DataFrame:
    """Select the page to process for each run, dropping ``html`` and adding a ``stepped_back`` flag.

    Selects the latest week, falling back to the previous one if no match in the latest has been played.
    If a week was captured more than once, the latest capture is used.
    """
    passthrough_columns = pages_df.drop("html", "run_id", "week_start").columns
    # Deduplicate to one row per run and calendar week, so the window below stays small.
    weeks_df = (
        with_week_status(pages_df)
        .groupBy("run_id", "week_start")
        .agg(
            F.max_by(F.struct(*passthrough_columns, "all_future"), "calendar_id").alias(
                "page"
            )
        )
        .select(
            "run_id", "page.all_future", F.struct("week_start", "page.*").alias("page")
        )
    )
    newest_first = Window.partitionBy("run_id").orderBy(F.desc("page.week_start"))
    use_previous_week = F.col("all_future") & F.isnotnull("earlier")
    return (
        weeks_df.withColumns(
            {
                "place": F.row_number().over(newest_first),
                "earlier": F.lead("page").over(newest_first),
            }
        )
        .filter(F.col("place") == 1)
        .select(
            "run_id",
            F.when(use_previous_week, F.col("earlier"))
            .otherwise(F.col("page"))
            .alias("chosen"),
            use_previous_week.alias("stepped_back"),
        )
        .select("run_id", "chosen.*", "stepped_back")
        .drop("all_future")
    )


def get_played_fixtures(pages_df: DataFrame) -> DataFrame:
    """Return the latest fixture with both scores per match; ``sightings`` counts the pages that show both scores."""
    fields = ("competition_id", "week_start", "home_score", "away_score")
    latest = F.max_by(
        F.struct(*fields), F.struct("calendar_id", "tournament_pos", "fixture_pos")
    )
    return (
        fixtures(pages_df)
        .dropna(subset=["match_id", "home_score", "away_score"])
        .groupBy("match_id")
        .agg(
            *(latest[name].alias(name) for name in fields),
            F.count_distinct("calendar_id").alias("sightings"),
        )
    )


def find_missing_matches(
    pages_df: DataFrame, known_ids_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Return played fixtures missing from the store, flagging those whose ID already prefixes a page file name."""
    played_df = get_played_fixtures(pages_df).drop("home_score", "away_score")
    file_ids_df = filter_visible_pages(files_df).select(
        F.regexp_extract("file_name", r"\A(-?[0-9]+) - ", 1).alias("named_for")
    )
    return (
        played_df.join(known_ids_df, "match_id", "left_anti")
        .join(
            file_ids_df.distinct(),
            F.col("match_id").cast("string") == F.col("named_for"),
            "left",
        )
        .select(*played_df.columns, F.isnotnull("named_for").alias("has_file"))
    )
