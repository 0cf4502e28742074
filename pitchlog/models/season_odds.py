"""Project final league tables from mid-season by Monte Carlo simulation of the remaining matches.

Points are simulated per team. Both teams in a pairing use the same seed, so their simulated results are consistent.
Teams are then ranked per league and simulation batch (``lot``), so no task holds the matches of a whole league.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlog.analytics.matches import (
    POINTS_FOR_DRAW,
    POINTS_FOR_WIN,
    unpivot_team_matches,
)
from pitchlog.functions.football import season
from pitchlog.models.elo import INITIAL_RATING, expected_score
from pitchlog.operators.skew import salted_join
from pitchlog.sources.scratch import materialize
from pitchlog.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

TIE_PROBABILITY = 0.25
# With 20,000 simulations, the standard error of a probability is at most 0.0035.
LOTS, DRAWS_PER_LOT = 8, 2500

_LEAGUE_KEY = ["competition_id", "season"]
_TEAM_KEY = [*_LEAGUE_KEY, "team_id"]
_TEAM_SCHEMA = "competition_id bigint, season int, team_id bigint"


def _simulate_points(pairings: pa.Table) -> pa.Table:
    """Simulate one team's final points, returning one row per simulation batch."""
    points = np.full(LOTS * DRAWS_PER_LOT, pc.sum(pairings["points_so_far"]).as_py())
    for pairing in pairings.filter(pc.greater(pairings["open"], 0)).to_pylist():
        probabilities = [
            pairing["home_win"],
            TIE_PROBABILITY,
            1 - TIE_PROBABILITY - pairing["home_win"],
        ]
        outcomes = np.random.default_rng(pairing["seed"] % 2**64).multinomial(
            pairing["open"], probabilities, len(points)
        )
        points += (
            POINTS_FOR_WIN * outcomes[:, 0 if pairing["at_home"] else 2]
            + POINTS_FOR_DRAW * outcomes[:, 1]
        )
    batches = (
        pairings.select(_TEAM_KEY)
        .take([0] * LOTS)
        .append_column("lot", pa.array(range(LOTS)))
    )
    return batches.append_column("points", pa.array(np.split(points, LOTS)))


def _count_final_positions(teams: pa.Table) -> pa.Table:
    """Count how often each team finishes in each league position in one batch. Ties are broken randomly."""
    teams = teams.sort_by("team_id")
    points = pc.list_flatten(teams["points"]).to_numpy().reshape(teams.num_rows, -1)
    ranking = np.argsort(
        -points - np.random.default_rng(teams["lot"][0].as_py()).random(points.shape),
        axis=0,
    )
    flat_indices, counts = np.unique(
        ranking * teams.num_rows + np.arange(teams.num_rows)[:, None],
        return_counts=True,
    )
    team_indices, positions = np.divmod(flat_indices, teams.num_rows)
    return (
        teams.select(_TEAM_KEY)
        .take(team_indices)
        .append_column("place", [positions + 1])
        .append_column("draws", [counts])
    )


def _with_midseason_rating(
    pairings: DataFrame, ratings: DataFrame, team_col: str, rating_col: str
) -> DataFrame:
    """Add ``rating_col``, the latest rating of the team in ``team_col`` before 1 January of the season."""
    team_seasons = pairings.select("team_id", "season").distinct()
    prior_ratings = team_seasons.join(ratings, "team_id").filter(
        F.year("month_start") <= F.col("season")
    )
    latest_ratings = (
        prior_ratings.groupBy("team_id", "season")
        .agg(F.max_by("rating", "month_start"))
        .toDF(team_col, "season", rating_col)
    )
    return salted_join(
        pairings, latest_ratings, [team_col, "season"], "left", spread_by=["seed"]
    ).fillna({rating_col: INITIAL_RATING})


def simulate_finish_odds(match_results: DataFrame, ratings: DataFrame) -> DataFrame:
    """Estimate each team's probability (``chance``) of each final ``place`` per competition and season.

    Matches before 1 January keep their result. Later matches are tied with ``TIE_PROBABILITY``, and the remaining
    probability is split between the teams by their monthly Elo ``ratings`` as of that date. ``expected_points`` is
    exact, not simulated.
    """
    is_remaining = F.year("match_date") > F.col("season")
    at_home = F.col("at_home")
    earned_points = F.when(is_remaining, 0).otherwise(F.col("points"))
    home_away_ids = F.when(at_home, F.array("team_id", "opponent_id")).otherwise(
        F.array("opponent_id", "team_id")
    )
    pairings = materialize(
        unpivot_team_matches(match_results.filter(F.isnotnull("competition_id")))
        .withColumn("season", season())
        .groupBy(*_TEAM_KEY, "opponent_id", "at_home")
        .agg(
            F.count_if(is_remaining).alias("open"),
            F.sum(earned_points).alias("points_so_far"),
        )
        .withColumn("seed", F.xxhash64(*_LEAGUE_KEY, home_away_ids))
    )
    ratings = materialize(ratings)
    for team_col, rating_col in (("team_id", "own"), ("opponent_id", "opposing")):
        pairings = materialize(
            _with_midseason_rating(pairings, ratings, team_col, rating_col)
        )
    team_rating = F.col("own")
    opponent_rating = F.col("opposing")
    win_prob = (1 - TIE_PROBABILITY) * expected_score(team_rating, opponent_rating)
    loss_prob = (1 - TIE_PROBABILITY) * expected_score(opponent_rating, team_rating)

    expected_points = F.col("points_so_far") + F.col("open") * (
        POINTS_FOR_WIN * win_prob + POINTS_FOR_DRAW * TIE_PROBABILITY
    )
    teams = pairings.groupBy(*_TEAM_KEY).agg(
        F.sum("points_so_far"), F.sum(expected_points)
    )
    teams = materialize(teams.toDF(*_TEAM_KEY, "points_so_far", "expected_points"))
    team_positions = salted_join(
        teams, teams.groupBy(*_LEAGUE_KEY).count(), _LEAGUE_KEY, spread_by=["team_id"]
    ).withColumn("place", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))))
    position_probs = (
        pairings.withColumn("home_win", F.when(at_home, win_prob).otherwise(loss_prob))
        .groupBy(*_TEAM_KEY)
        .applyInArrow(
            _simulate_points, f"{_TEAM_SCHEMA}, lot bigint, points array<bigint>"
        )
        .groupBy(*_LEAGUE_KEY, "lot")
        .applyInArrow(
            _count_final_positions, f"{_TEAM_SCHEMA}, place bigint, draws bigint"
        )
        .groupBy(*_TEAM_KEY, "place")
        .agg((F.sum("draws") / (LOTS * DRAWS_PER_LOT)).alias("chance"))
    )
    odds = team_positions.join(position_probs, [*_TEAM_KEY, "place"], "left").fillna(
        {"chance": 0.0}
    )
    return odds.select(
        *_TEAM_KEY, "place", "points_so_far", "expected_points", "chance"
    )
