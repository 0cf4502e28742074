"""Reconcile the event table with the fixture calendars to detect missing matches and score mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_weekly_coverage(
    played_fixtures: DataFrame, stored_ids: DataFrame
) -> DataFrame:
    """Count ``played`` and ``stored`` fixtures and compute the coverage ratio per competition and calendar week."""
    stored_flags = stored_ids.select("match_id", F.lit(True).alias("known"))
    return (
        played_fixtures.join(stored_flags, "match_id", "left")
        .groupBy("competition_id", "week_start")
        .agg(F.count("*").alias("played"), F.count("known").alias("stored"))
        .withColumn("coverage", F.col("stored") / F.col("played"))
    )


def check_scores(played_fixtures: DataFrame, match_results: DataFrame) -> DataFrame:
    """Compare the score derived from each stored match's goal events with its published score.

    The ``verdict`` is AGREES, SWAPPED (home and away appear reversed), DOUBLED (e.g. a duplicate load),
    GOALS_MISSING (e.g. a truncated event list) or DIFFERS.
    """
    home = F.col("home_goals")
    away = F.col("away_goals")
    published_home, published_away = (
        F.col(f"{side}_score").cast("bigint") for side in ("home", "away")
    )
    verdict = (
        F.when((home == published_home) & (away == published_away), "AGREES")
        .when((home == published_away) & (away == published_home), "SWAPPED")
        .when((home == 2 * published_home) & (away == 2 * published_away), "DOUBLED")
        .when((home <= published_home) & (away <= published_away), "GOALS_MISSING")
        .otherwise("DIFFERS")
    )
    return played_fixtures.join(match_results, "match_id").select(
        "match_id",
        "home_score",
        "away_score",
        "home_goals",
        "away_goals",
        verdict.alias("verdict"),
    )
