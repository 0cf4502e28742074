"""Action values (VAEP): how each action changes the short-term probabilities of scoring and conceding.

This follows Decroos, Bransen, Van Haaren and Davis, "Actions Speak Louder than Goals" (KDD 2019). A
model scores the game state after each action. The pre-action state is the state after the previous action,
with the probabilities swapped if the other team acted. A tackle is thus credited with the threat it removed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.functions.football import (
    BALL_ACTIONS,
    DEFENSIVE_ACTIONS,
    clock,
    is_successful,
    is_type,
    distance_to_goal,
    on_pitch,
    season,
)
from pitchlog.models.logistic import (
    FIRST_TEST_DATE,
    ScoringResult,
    count_examples,
    is_test,
    fit_outcome_probabilities,
    quantize,
)
from pitchlog.operators.ordered import with_running_aggregates

# Look-ahead window for goal labels, and the maximum age of an action used as the previous state.
HORIZON_SECONDS = 20
ACTION_OUTCOMES = ("scores", "concedes", "neither")

_CONTEXT_COLUMNS = (
    "id",
    "match_id",
    "match_date",
    "team_id",
    "player_id",
    "event_type",
)


def _build_game_states(events: DataFrame) -> DataFrame:
    """Return timed team events with the resulting ball position and ``kept`` (possession) and ``valued`` flags."""
    has_pass_end = is_type("Pass") & on_pitch("end")
    ball_coords = {
        axis: F.when(has_pass_end, F.col(f"end_{axis}")).otherwise(
            F.col(f"start_{axis}")
        )
        for axis in "xy"
    }
    return events.dropna(subset=["team_id", "minuto"]).select(
        *_CONTEXT_COLUMNS,
        clock().alias("clock"),
        *(quantize(coord, 2).alias(axis) for axis, coord in ball_coords.items()),
        (is_successful() & ~is_type("Shot"))
        .eqNullSafe(True)
        .cast("double")
        .alias("kept"),
        (is_type(*BALL_ACTIONS) & on_pitch() & F.isnotnull("match_date")).alias(
            "valued"
        ),
    )


def _feature_columns() -> dict[str, Column]:
    x = F.col("x")
    y = F.col("y")
    kept_possession = F.col("kept")
    near_goal = F.exp(-distance_to_goal(x, y) / 20)
    return {
        "depth": x / 100,
        "width": F.abs(y - 50) / 50,
        "near_goal": near_goal,
        "near_own_goal": F.exp(-distance_to_goal(100 - x, y) / 20),
        "kept": kept_possession,
        "kept_depth": kept_possession * x / 100,
        "kept_near_goal": kept_possession * near_goal,
        "shot": is_type("Shot").cast("double"),
        "duel": is_type("TakeOn", "Aerial").cast("double"),
        "defensive": is_type(*DEFENSIVE_ACTIONS).cast("double"),
        "clearance": is_type("Clearance").cast("double"),
    }


def _with_outcome_label(states: DataFrame) -> DataFrame:
    """Return the valued non-goal states, labelled in ``sequel`` with their team's outcome within the horizon."""
    is_goal = is_type("Goal", "OwnGoal")
    goal = F.when(
        is_goal, F.struct("team_id", "clock", is_type("OwnGoal").alias("own"))
    )
    # Order by negated id so that the running aggregate finds the next goal instead of the previous one.
    actions = states.filter(F.col("valued") | is_goal).withColumn(
        "countdown", -F.col("id")
    )
    in_horizon = (F.col("next_goal.clock") - F.col("clock")).between(0, HORIZON_SECONDS)
    team_scores = (F.col("next_goal.team_id") == F.col("team_id")) != F.col(
        "next_goal.own"
    )
    return (
        with_running_aggregates(
            actions, ["match_id"], serial="countdown", latest={"next_goal": goal}
        )
        .filter(~is_goal)
        .withColumn(
            "sequel",
            F.when(in_horizon & team_scores, "scores")
            .when(in_horizon, "concedes")
            .otherwise("neither"),
        )
    )


def _compute_probability_deltas(states: DataFrame) -> DataFrame:
    """Compute each action's change in the ``scoring`` and ``conceding`` probabilities from the previous state."""
    # A goal resets the game state: its clock is null, so the next action does not inherit its probabilities.
    post_state = F.struct(
        "team_id",
        F.when(~is_type("Goal"), F.col("clock")).alias("clock"),
        "scoring",
        "conceding",
    )
    in_horizon = (F.col("clock") - F.col("before.clock")).between(0, HORIZON_SECONDS)
    same_team = F.col("before.team_id") == F.col("team_id")

    def get_previous_probability(team_field: str, opponent_field: str) -> Column:
        probability = F.when(same_team, F.col(f"before.{team_field}")).otherwise(
            F.col(f"before.{opponent_field}")
        )
        return F.when(in_horizon, probability).otherwise(0.0)

    return with_running_aggregates(
        states, ["match_id"], latest={"before": post_state}
    ).select(
        *_CONTEXT_COLUMNS,
        (F.col("scoring") - get_previous_probability("scoring", "conceding")).alias(
            "offensive_value"
        ),
        (get_previous_probability("conceding", "scoring") - F.col("conceding")).alias(
            "defensive_value"
        ),
    )


def value_actions(
    events: DataFrame, first_test_date: date = FIRST_TEST_DATE
) -> ScoringResult:
    """Compute ``offensive_value`` and ``defensive_value`` for each on-ball action with a match date and time."""
    states = _build_game_states(events)
    features = _feature_columns()
    examples = (
        _with_outcome_label(states)
        .withColumns(features)
        .select("*", is_test(first_test_date))
    )
    counts = count_examples(examples, "sequel", list(features))
    (p_score, p_concede, _), evaluation = fit_outcome_probabilities(
        counts, "sequel", ACTION_OUTCOMES, list(features)
    )
    probabilities = {
        "scoring": F.when(is_type("Goal"), 1.0).otherwise(p_score),
        "conceding": F.when(is_type("Goal"), 0.0).otherwise(p_concede),
    }
    return ScoringResult(
        _compute_probability_deltas(
            states.filter("valued").withColumns(features).withColumns(probabilities)
        ),
        evaluation,
    )


def rate_players(action_values: DataFrame) -> DataFrame:
    """Aggregate action counts and values by season and player."""
    total_value = F.col("offensive_value") + F.col("defensive_value")
    return (
        action_values.filter(F.isnotnull("player_id"))
        .groupBy(season(), "player_id")
        .agg(
            F.count("*").alias("actions"),
            F.sum("offensive_value").alias("offensive_value"),
            F.sum("defensive_value").alias("defensive_value"),
            F.sum(total_value).alias("total_value"),
            (100 * F.avg(total_value)).alias("value_per_100_actions"),
        )
    )
