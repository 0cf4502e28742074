"""Expected goals (xG) and pass completion probability models."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.functions.football import (
    METRES_PER_X,
    METRES_PER_Y,
    SHOTS,
    is_successful,
    is_type,
    distance_to_goal,
    on_pitch,
    season,
)
from pitchlog.functions.qualifiers import contains_pairs, has_key, with_qualifier_map
from pitchlog.models.logistic import (
    FIRST_TEST_DATE,
    ScoringResult,
    count_examples,
    is_test,
    fit_outcome_probabilities,
    quantize,
)

GOAL_WIDTH_METRES = 7.32
SPECIAL_PASS_TYPES = ("Chipped", "Cross", "Through")

_CONTEXT_COLUMNS = ("id", "match_id", "match_date", "team_id", "player_id", "is_test")


def _score(
    attempts: DataFrame, label_col: str, features: Mapping[str, Column], output_col: str
) -> ScoringResult:
    examples = attempts.withColumns(
        {name: value.cast("double") for name, value in features.items()}
    )
    counts = count_examples(examples, label_col, list(features))
    (_, probability), evaluation = fit_outcome_probabilities(
        counts, label_col, (False, True), list(features)
    )
    return ScoringResult(
        examples.select(*_CONTEXT_COLUMNS, label_col, probability.alias(output_col)),
        evaluation,
    )


def expected_goals(
    events: DataFrame, first_test_date: date = FIRST_TEST_DATE
) -> ScoringResult:
    """Predict ``xg`` for each on-pitch shot with a match date, from its location, body part and penalty flag."""
    x, y = (quantize(F.col(f"start_{axis}"), 0.5) for axis in "xy")
    distance = distance_to_goal(x, y)
    goal_angle = F.atan2(
        GOAL_WIDTH_METRES * METRES_PER_X * (100 - x),
        distance**2 - (GOAL_WIDTH_METRES / 2) ** 2,
    )
    features = {
        "distance": distance,
        "goal_angle": goal_angle,
        "header": contains_pairs({"BodyPart": "Head"}),
        "penalty": has_key("Penalty"),
    }
    shots = with_qualifier_map(
        events.filter(is_type(*SHOTS) & F.isnotnull("match_date") & on_pitch())
    )
    labelled_df = shots.select(
        "*", is_test(first_test_date), is_type("Goal").alias("is_goal")
    )
    return _score(labelled_df, "is_goal", features, "xg")


def pass_completion(
    events: DataFrame, first_test_date: date = FIRST_TEST_DATE
) -> ScoringResult:
    """Predict completion probability (``chance``) from endpoints and type for each dated pass with a known outcome."""
    forward_distance = METRES_PER_X * (F.col("end_x") - F.col("start_x"))
    length = quantize(
        F.hypot(forward_distance, METRES_PER_Y * (F.col("end_y") - F.col("start_y"))), 2
    )
    features = {
        "length": length,
        "log_length": F.log1p(length),
        "forward": quantize(forward_distance, 5),
        "target_depth": quantize(F.col("end_x"), 5),
        "target_width": quantize(F.abs(F.col("end_y") - 50), 10),
        **{
            pass_type.lower(): contains_pairs({"PassType": pass_type})
            for pass_type in SPECIAL_PASS_TYPES
        },
    }
    is_eligible = (
        is_type("Pass")
        & F.col("outcome").isin("Successful", "Unsuccessful")
        & F.isnotnull("match_date")
    )
    passes = with_qualifier_map(
        events.filter(is_eligible & on_pitch("start") & on_pitch("end")),
        *SPECIAL_PASS_TYPES,
    )
    labelled_df = passes.select(
        "*", is_test(first_test_date), is_successful().alias("completed")
    )
    return _score(labelled_df, "completed", features, "chance")


def compare_actual_to_expected(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compare actual and expected successes by season and player.

    ``z_score`` is the surplus in standard deviations, so that a few lucky attempts do not top the ranking.
    """
    surplus = F.count_if(label_col) - F.sum(probability_col)
    return (
        predictions.filter(F.isnotnull("player_id"))
        .groupBy(season(), "player_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(label_col).alias("successes"),
            F.sum(probability_col).alias("expected"),
            surplus.alias("surplus"),
            (
                surplus
                / F.sqrt(F.sum(F.col(probability_col) * (1 - F.col(probability_col))))
            ).alias("z_score"),
        )
    )
