"""Forecast home win, draw or away win from both teams' performance before the match date."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlog.analytics.matches import results, unpivot_team_matches
from pitchlog.functions.football import SHOTS, is_completed_pass, is_type
from pitchlog.models.logistic import (
    FIRST_TEST_DATE,
    ScoringResult,
    is_test,
    fit_outcome_probabilities,
)
from pitchlog.operators.skew import salted_join
from pitchlog.sources.scratch import materialize

OUTCOMES = ("home", "draw", "away")
STRENGTH_FEATURES = ("goal_margin", "shot_margin", "pass_accuracy")

# Pseudo-counts that shrink the features of teams with little history towards the average.
_PRIOR_GOALS = 20
_PRIOR_SHOTS = 60
_PRIOR_PASSES = 300
_AVERAGE_PASS_ACCURACY = 0.8
# The ridge penalty acts as a prior of this many matches in which strength had no effect.
_PRIOR_MATCHES = 20


def _compute_daily_strengths(team_matches: DataFrame) -> DataFrame:
    """Compute strength features per team and match date from earlier dates only; zero if there is no history."""
    count_cols = (
        "goals_for",
        "goals_against",
        "shots_for",
        "shots_against",
        "passes_for",
        "completed_for",
    )
    daily_totals = team_matches.groupBy("team_id", "match_date").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    # With one row per day, the number of calendar days bounds the size of each window partition.
    history_window = (
        Window.partitionBy("team_id")
        .orderBy("match_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {
        name: F.zeroifnull(F.sum(name).over(history_window)) for name in count_cols
    }

    def smoothed_margin(metric: str, prior: int) -> Column:
        total_for = running_totals[f"{metric}_for"]
        total_against = running_totals[f"{metric}_against"]
        return (total_for - total_against) / (total_for + total_against + prior)

    completions_above_average = (
        running_totals["completed_for"]
        - _AVERAGE_PASS_ACCURACY * running_totals["passes_for"]
    )
    return daily_totals.select(
        "team_id",
        "match_date",
        smoothed_margin("goals", _PRIOR_GOALS).alias("goal_margin"),
        smoothed_margin("shots", _PRIOR_SHOTS).alias("shot_margin"),
        (
            completions_above_average / (running_totals["passes_for"] + _PRIOR_PASSES)
        ).alias("pass_accuracy"),
    )


def _build_examples(
    events: DataFrame, headers: DataFrame, first_test_date: date
) -> DataFrame:
    """Build one example per dated match result, with home minus away strengths as features."""
    match_stats = results(
        events,
        headers,
        shots=is_type(*SHOTS),
        passes=is_type("Pass"),
        completed=is_completed_pass(),
    )
    team_matches = materialize(unpivot_team_matches(match_stats))
    sign = F.when(F.col("at_home"), 1).otherwise(-1)
    return (
        salted_join(
            team_matches,
            _compute_daily_strengths(team_matches),
            ["team_id", "match_date"],
            spread_by=["match_id"],
        )
        .groupBy("match_id", "winner", is_test(first_test_date))
        .agg(*(F.sum(sign * F.col(name)).alias(name) for name in STRENGTH_FEATURES))
    )


def forecast_outcomes(
    events: DataFrame, headers: DataFrame, first_test_date: date = FIRST_TEST_DATE
) -> ScoringResult:
    """Predict outcome probabilities for matches on or after ``first_test_date``, training on earlier matches.

    If an outcome is missing from the training data, each probability is 1/3.
    """
    examples = materialize(
        _build_examples(events, headers, first_test_date)
    ).withColumn("count", F.lit(1))
    probabilities, evaluation = fit_outcome_probabilities(
        examples, "winner", OUTCOMES, STRENGTH_FEATURES, prior_examples=_PRIOR_MATCHES
    )
    probability_cols = (
        prob.alias(f"p_{outcome}")
        for outcome, prob in zip(OUTCOMES, probabilities, strict=True)
    )
    return ScoringResult(
        examples.filter("is_test").select("match_id", "winner", *probability_cols),
        evaluation,
    )
