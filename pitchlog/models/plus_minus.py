"""Adjusted plus-minus: each player's effect on the goal margin, controlling for team-mates and opponents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlog.operators.least_squares import fit_ridge
from pitchlog.operators.skew import salted_join
from pitchlog.sources.scratch import materialize

FULL_MATCH_MINUTES = 90
RIDGE_PENALTY = 10.0
TOLERANCE = 2e-4


def compute_plus_minus(
    match_results: DataFrame, player_minutes: DataFrame
) -> DataFrame:
    """Compute each player's ``rating`` in goals per full match, and the global home advantage (``home_edge``).

    A match's goal margin is modelled as home advantage plus the home players' ratings minus the away players' ratings,
    each weighted by the fraction of the match played. Ratings are shrunk towards 0 by a ridge penalty.
    """
    results = materialize(match_results)
    team_id = F.col("team_id")
    sign = F.when(team_id == F.col("home_team_id"), 1).when(
        team_id == F.col("away_team_id"), -1
    )
    design_matrix = materialize(
        salted_join(
            materialize(player_minutes.filter("minutes_played > 0")),
            results,
            ["match_id"],
            spread_by=["player_id"],
        )
        .withColumn(
            "value",
            sign
            * F.least("minutes_played", F.lit(FULL_MATCH_MINUTES))
            / FULL_MATCH_MINUTES,
        )
        .select(
            F.col("match_id").alias("example"),
            F.col("player_id").alias("feature"),
            "value",
            "minutes_played",
        )
        .dropna()
    )
    margins = results.selectExpr(
        "match_id AS example", "home_goals - away_goals AS target"
    )
    ratings, home_advantage = fit_ridge(
        design_matrix, margins, penalty=RIDGE_PENALTY, tolerance=TOLERANCE
    )
    player_totals = design_matrix.groupBy("feature").agg(
        F.count_distinct("example"), F.sum("minutes_played")
    )
    player_ratings = player_totals.join(ratings, "feature").toDF(
        "player_id", "matches", "total_minutes", "rating"
    )
    return player_ratings.withColumn("home_edge", F.lit(float(home_advantage)))
