"""Team statistics: match summaries, pressing, game states, pass lengths and heatmaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlog.functions.football import (
    BALL_ACTIONS,
    SHOTS,
    grid_index,
    is_completed_pass,
    is_successful,
    is_type,
    on_pitch,
    season,
)
from pitchlog.functions.qualifiers import has_key, qualifier, with_qualifier_map
from pitchlog.functions.text import plain_number
from pitchlog.operators.ordered import with_prior_lead

HEATMAP_SIZE = 10
LENGTH_QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY of the team's pass count.
_QUANTILE_ACCURACY = 2000


def _filter_team_events(events: DataFrame) -> DataFrame:
    return events.filter(F.isnotnull("team_id"))


def _with_match_total(team_stats: DataFrame, column: str) -> DataFrame:
    """Add ``match_total``, the sum of ``column`` across the teams in each match.

    The input has one row per match and team, so window partitions stay small however many events a match has.
    """
    return team_stats.withColumn(
        "match_total", F.sum(column).over(Window.partitionBy("match_id"))
    )


def compute_team_match_stats(events: DataFrame) -> DataFrame:
    """Compute passing, shooting, corner, foul and card statistics per team and match."""
    conditions = {
        "passes": is_type("Pass"),
        "completed": is_completed_pass(),
        "corners": is_type("Pass") & has_key("Corner"),
        "shots": is_type(*SHOTS),
        "on_target": is_type("Goal") | (is_type("Shot") & has_key("ShotOnTarget")),
        "goals": is_type("Goal"),
        "fouls": is_type("Foul"),
        "cards": is_type("Card"),
    }
    team_stats = (
        with_qualifier_map(_filter_team_events(events), "Corner", "ShotOnTarget")
        .groupBy("match_id", "team_id")
        .agg(*(F.count_if(cond).alias(name) for name, cond in conditions.items()))
    )
    return _with_match_total(team_stats, "passes").select(
        "match_id",
        "team_id",
        "passes",
        "completed",
        "corners",
        F.try_divide("completed", "passes").alias("pass_accuracy"),
        F.try_divide("passes", "match_total").alias("pass_share"),
        "shots",
        "on_target",
        "goals",
        "fouls",
        "cards",
    )


def compute_ppda(events: DataFrame) -> DataFrame:
    """Compute opponent passes per defensive action (PPDA) in the pressing team's attacking 60% of the pitch."""
    x = F.col("start_x")
    team_stats = (
        _filter_team_events(events)
        .groupBy("match_id", "team_id")
        .agg(
            F.count_if(is_type("Pass") & x.between(0, 60)).alias("build_up_passes"),
            F.count_if(
                is_type("Tackle", "Interception", "Foul") & x.between(40, 100)
            ).alias("defensive_actions"),
        )
    )
    opponent_passes = F.col("match_total") - F.col("build_up_passes")
    return _with_match_total(team_stats, "build_up_passes").select(
        "match_id",
        "team_id",
        opponent_passes.alias("opponent_passes"),
        "defensive_actions",
        F.try_divide(opponent_passes, "defensive_actions").alias("passes_per_action"),
    )


def aggregate_by_game_state(events: DataFrame) -> DataFrame:
    """Aggregate team totals by game state (leading, level, trailing). A goal counts under the state before it."""
    score_delta = F.when(is_type("Goal"), 1).when(is_type("OwnGoal"), -1)
    team_events = _filter_team_events(events).select(
        "match_id", "team_id", "id", "event_type"
    )
    team_events = with_prior_lead(
        team_events, ["match_id"], "lead", side="team_id", points=score_delta
    )
    lead = F.col("lead")
    game_state = (
        F.when(lead > 0, "leading").when(lead < 0, "trailing").otherwise("level")
    )
    return team_events.groupBy("team_id", game_state.alias("game_state")).agg(
        F.count("*").alias("events"),
        F.count_if(is_type("Pass")).alias("passes"),
        F.count_if(is_type(*SHOTS)).alias("shots"),
        F.count_if(is_type("Goal")).alias("goals"),
        F.count_distinct("match_id").alias("matches"),
    )


def compute_heatmaps(events: DataFrame) -> DataFrame:
    """Compute the count and share of actions starting in each pitch grid cell, per season and team."""
    cell_cols = [
        grid_index(f"start_{axis}", HEATMAP_SIZE).alias(f"cell_{axis}") for axis in "xy"
    ]
    cell_counts = (
        _filter_team_events(events)
        .filter(is_type(*BALL_ACTIONS) & F.isnotnull("match_date") & on_pitch())
        .groupBy(season(), "team_id", *cell_cols)
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_successful()).alias("successful"),
        )
    )
    # Each window partition holds a single grid, so it has at most 100 rows.
    return cell_counts.withColumn(
        "share",
        F.col("events") / F.sum("events").over(Window.partitionBy("season", "team_id")),
    )


def estimate_pass_length_quantiles(events: DataFrame) -> DataFrame:
    """Count each team's passes with a recorded length and compute approximate length quantiles in metres."""
    passes = with_qualifier_map(_filter_team_events(events).filter(is_type("Pass")))
    quantiles = F.percentile_approx(
        "length", list(LENGTH_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        passes.select("team_id", plain_number(qualifier("Length")).alias("length"))
        .groupBy("team_id")
        .agg(
            F.count("length").alias("passes"),
            *(quantiles[i].alias(name) for i, name in enumerate(LENGTH_QUANTILES)),
        )
        .filter(F.col("passes") > 0)
    )
