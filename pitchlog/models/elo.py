"""Elo ratings, updated once a month.

Each month depends on the previous month's ratings for all teams. Match results are first aggregated to one row per
month, team and opponent. Each month is then joined with the current ratings and materialized to the shared folder.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.analytics.matches import unpivot_team_matches
from pitchlog.operators.skew import SaltedRows
from pitchlog.sources.scratch import materialize

INITIAL_RATING = 1500.0
K_FACTOR = 32
RATING_SCALE = 400


def expected_score(team_rating: Column, opponent_rating: Column) -> Column:
    return 1 / (1 + 10.0 ** ((opponent_rating - team_rating) / RATING_SCALE))


def _update_ratings_for_month(
    ratings: DataFrame, pairings: DataFrame, salted_by_team: SaltedRows
) -> DataFrame:
    """Update all ratings for one month. ``month_start`` and ``matches`` are null for teams that did not play."""
    previous_ratings = ratings.select("team_id", "rating")
    with_team_rating = (
        salted_by_team.over(pairings)
        .join(previous_ratings)
        .withColumnsRenamed({"team_id": "own_id", "rating": "own"})
    )
    with_both_ratings = salted_by_team.over(
        with_team_rating.withColumnRenamed("opponent_id", "team_id")
    ).join(previous_ratings)
    score_residual = F.col("score") - F.col("matches") * expected_score(
        F.col("own"), F.col("rating")
    )
    rating_delta = F.zeroifnull(K_FACTOR * F.sum("surprise") / F.sum("matches"))
    return (
        with_both_ratings.select(
            F.col("own_id").alias("team_id"),
            "month_start",
            "matches",
            score_residual.alias("surprise"),
        )
        .unionByName(previous_ratings, allowMissingColumns=True)
        .groupBy("team_id")
        .agg(F.max("month_start"), F.sum("matches"), F.max("rating") + rating_delta)
        .toDF(*ratings.columns)
    )


def compute_monthly_ratings(match_results: DataFrame) -> DataFrame:
    """Compute each team's rating at the end of every month in which it played.

    All matches in a month use the ratings from the start of that month. Each rating then changes by ``K_FACTOR``
    times the mean of actual minus expected score.
    """
    score = (F.signum(F.col("goals_for") - F.col("goals_against")) + 1) / 2
    pairings = materialize(
        unpivot_team_matches(match_results)
        .groupBy(
            F.trunc("match_date", "month").alias("month_start"),
            "team_id",
            "opponent_id",
        )
        .agg(F.count("*").alias("matches"), F.sum(score).alias("score"))
        .withColumn("pairing", F.xxhash64("team_id", "opponent_id"))
        .orderBy("month_start", "pairing")
    )
    # Pairings are symmetric, so team_id and opponent_id have the same hot keys.
    max_monthly_counts = (
        pairings.groupBy("team_id", "month_start")
        .count()
        .groupBy("team_id")
        .agg(F.max("count").alias("count"))
    )
    salted_by_team = SaltedRows(
        pairings, ["team_id"], spread_by=["pairing"], counts=max_monthly_counts
    )

    initial_exprs = (
        "NULL::DATE AS month_start",
        "NULL::BIGINT AS matches",
        f"{INITIAL_RATING}D AS rating",
    )
    snapshots = [materialize(pairings.selectExpr("team_id", *initial_exprs).distinct())]
    for (month,) in sorted(pairings.select("month_start").distinct().collect()):
        snapshots.append(
            materialize(
                _update_ratings_for_month(
                    snapshots[-1],
                    pairings.filter(F.col("month_start") == month),
                    salted_by_team,
                )
            )
        )
    return reduce(DataFrame.union, snapshots).filter(F.isnotnull("matches"))
