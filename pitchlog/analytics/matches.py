"""Match listings, results, league standings and team form."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.events.headers import get_latest_headers
from pitchlog.events.team_names import with_canonical_name
from pitchlog.functions.football import is_type, season
from pitchlog.operators.ordered import (
    with_running_aggregates,
    with_sorted_row_numbers,
    with_trailing_sum,
)

POINTS_FOR_WIN, POINTS_FOR_DRAW = 3, 1
FORM_MATCHES = 5

_SIDES = (("home", "away"), ("away", "home"))


def list_matches(
    events: DataFrame, headers: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return each stored match with its event and player counts and the canonical names of its header's teams."""
    match_stats = events.groupBy("match_id").agg(
        F.min("match_date").alias("match_date"),
        F.count("*").alias("events"),
        F.count_distinct("player_id").alias("players"),
    )
    matches = match_stats.join(
        get_latest_headers(headers, "competition_id", "home_name", "away_name"),
        "match_id",
        "left",
    )
    for side in ("home", "away"):
        matches = with_canonical_name(matches, aliases, f"{side}_name", f"{side}_team")
    return matches.select(
        "match_id",
        "match_date",
        "competition_id",
        "home_team",
        "away_team",
        "events",
        "players",
    )


def results(
    events: DataFrame, headers: DataFrame, **extra_conditions: Column
) -> DataFrame:
    """Compute the score and winner of each match whose header has two distinct teams.

    An own goal is recorded under the conceding team and credited to its opponent. Each entry in
    ``extra_conditions`` adds ``home_`` and ``away_`` columns counting that side's matching events.
    """
    conditions = {
        "scored": is_type("Goal"),
        "own_goals": is_type("OwnGoal"),
        **extra_conditions,
    }
    # Pre-aggregate events to one row per match and team before joining the headers.
    team_counts = events.groupBy("match_id", "team_id").agg(
        F.min("match_date").alias("match_date"),
        *(F.count_if(cond).alias(name) for name, cond in conditions.items()),
    )
    fixtures = get_latest_headers(
        headers, "competition_id", "home_team_id", "away_team_id"
    )

    def sum_for_side(side: str, name: str) -> Column:
        return F.sum(
            F.when(F.col("team_id") == F.col(f"{side}_team_id"), F.col(name)).otherwise(
                0
            )
        )

    goal_diff = F.col("home_goals") - F.col("away_goals")
    extra_aggs = {
        f"{side}_{name}": sum_for_side(side, name)
        for name in extra_conditions
        for side, _ in _SIDES
    }
    return (
        team_counts.join(
            fixtures.filter(F.col("home_team_id") != F.col("away_team_id")), "match_id"
        )
        .groupBy(*fixtures.columns)
        .agg(
            F.min("match_date").alias("match_date"),
            *(
                (sum_for_side(side, "scored") + sum_for_side(other, "own_goals")).alias(
                    f"{side}_goals"
                )
                for side, other in _SIDES
            ),
            *(expr.alias(name) for name, expr in extra_aggs.items()),
        )
        .select(
            "match_id",
            "competition_id",
            "match_date",
            "home_team_id",
            "away_team_id",
            "home_goals",
            "away_goals",
            F.when(goal_diff > 0, "home")
            .when(goal_diff < 0, "away")
            .otherwise("draw")
            .alias("winner"),
            *extra_aggs,
        )
    )


def unpivot_team_matches(match_results: DataFrame) -> DataFrame:
    """Unpivot results to one row per match and team, dropping matches with no date.

    Each pair of ``home_`` and ``away_`` counts becomes a pair of ``_for`` and ``_against`` columns.
    """
    measures = [
        name.removeprefix("home_")
        for name in match_results.columns
        if name.startswith("home_")
    ]
    measures.remove("team_id")
    team_structs = (
        F.struct(
            F.col(f"{side}_team_id").alias("team_id"),
            F.col(f"{other}_team_id").alias("opponent_id"),
            F.lit(side == "home").alias("at_home"),
            *(F.col(f"{side}_{name}").alias(f"{name}_for") for name in measures),
            *(F.col(f"{other}_{name}").alias(f"{name}_against") for name in measures),
        )
        for side, other in _SIDES
    )
    goal_diff = F.col("goals_for") - F.col("goals_against")
    return (
        match_results.filter(F.isnotnull("match_date"))
        .select(
            "match_id",
            "competition_id",
            "match_date",
            "winner",
            F.inline(F.array(*team_structs)),
        )
        .withColumn(
            "points",
            F.when(goal_diff > 0, POINTS_FOR_WIN)
            .when(goal_diff == 0, POINTS_FOR_DRAW)
            .otherwise(0),
        )
    )


def _record_aggregates() -> list[Column]:
    """Return win/draw/loss and goal aggregate expressions for the output of ``unpivot_team_matches``."""
    points = F.col("points")
    return [
        F.count("*").alias("played"),
        F.count_if(points == POINTS_FOR_WIN).alias("won"),
        F.count_if(points == POINTS_FOR_DRAW).alias("drawn"),
        F.count_if(points == 0).alias("lost"),
        *(F.sum(name).alias(name) for name in ("goals_for", "goals_against")),
    ]


def compute_head_to_head_records(match_results: DataFrame) -> DataFrame:
    """Compute each team's record and latest match date against each opponent, ignoring matches with no date."""
    by_opponent = unpivot_team_matches(match_results).groupBy("team_id", "opponent_id")
    return by_opponent.agg(*_record_aggregates(), F.max("match_date").alias("last_met"))


def compute_standings(match_results: DataFrame) -> DataFrame:
    """Rank teams per competition and season by points, goal difference, goals scored, then team id."""
    league_keys = ["competition_id", "season"]
    points = F.col("points")
    records = (
        unpivot_team_matches(match_results.filter(F.isnotnull("competition_id")))
        .groupBy("competition_id", season(), "team_id")
        .agg(*_record_aggregates(), F.sum(points).alias("points"))
    )
    sort_order = [
        points.desc(),
        (F.col("goals_for") - F.col("goals_against")).desc(),
        F.desc("goals_for"),
        "team_id",
    ]
    numbered = with_sorted_row_numbers(records, "line", [*league_keys, *sort_order])
    ranked = with_running_aggregates(
        numbered, league_keys, serial="line", totals={"ahead": F.lit(1)}
    )
    rank = (F.col("ahead") + 1).cast("int").alias("place")
    return ranked.select(
        *league_keys, "team_id", rank, *records.drop(*league_keys, "team_id").columns
    )


def compute_rolling_form(match_results: DataFrame) -> DataFrame:
    """Compute points, points from the previous five matches, rest days and unbeaten run per team and match."""
    team_matches = unpivot_team_matches(match_results).select(
        "team_id", "match_id", "match_date", "points"
    )
    numbered = with_sorted_row_numbers(
        team_matches, "line", ["team_id", "match_date", "match_id"]
    )
    row_number = F.col("line")
    is_loss = F.col("points") == 0
    history = with_running_aggregates(
        numbered,
        ["team_id"],
        serial="line",
        totals={"played_before": F.lit(1)},
        latest={
            "previous_date": F.col("match_date"),
            "last_loss": F.when(is_loss, row_number),
        },
    )
    unbeaten_run = F.coalesce(
        row_number - F.col("last_loss"), F.col("played_before") + 1
    )
    form = with_trailing_sum(
        history,
        ["team_id"],
        serial="line",
        value="points",
        length=FORM_MATCHES,
        name="form_points",
    )
    return form.select(
        *team_matches.columns,
        "form_points",
        F.datediff("match_date", "previous_date").alias("rest_days"),
        F.when(is_loss, 0).otherwise(unbeaten_run).alias("unbeaten_run"),
    )
