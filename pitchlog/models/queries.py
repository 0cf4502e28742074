"""Rating and model queries over the tables in a data directory. Trained models report their test loss."""

from pyspark.sql import DataFrame, SparkSession

from pitchlog.analytics.queries import match_results, pass_network, player_minutes
from pitchlog.models import (
    action_values,
    chances,
    elo,
    forecast,
    networks,
    plus_minus,
    scouting,
    season_odds,
    threat,
)
from pitchlog.sources.tables import read_table


def expected_threat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that possession in each pitch cell leads to a goal."""
    return threat.fit_threat_grid(read_table(spark, data_dir, "match_events")).table(
        spark
    )


def player_threat_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected threat gained and lost through completed passes, per player and season."""
    events = read_table(spark, data_dir, "match_events")
    return threat.compute_threat_added(events, threat.fit_threat_grid(events))


def pass_network_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's weighted PageRank in their team's passing network."""
    return networks.compute_passing_centrality(pass_network(spark, data_dir))


def club_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the team ids that belong to the same club across name and id changes."""
    events = read_table(spark, data_dir, "match_events")
    aliases = read_table(spark, data_dir, "team_aliases")
    return networks.resolve_club_identities(events, aliases)


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly Elo ratings for all teams across competitions."""
    return elo.compute_monthly_ratings(match_results(spark, data_dir))


def season_finish_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's expected points and final position probabilities as of 1 January of each season."""
    return season_odds.simulate_finish_odds(
        match_results(spark, data_dir), team_elo_ratings(spark, data_dir)
    )


def player_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's effect on the goal margin, adjusted for team-mates, opponents and home advantage."""
    return plus_minus.compute_plus_minus(
        match_results(spark, data_dir), player_minutes(spark, data_dir)
    )


def expected_goals_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shot with its predicted goal probability."""
    shots = chances.expected_goals(read_table(spark, data_dir, "match_events")).rows
    return shots.select("id", "is_test", "is_goal", "xg")


def pass_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pass with its predicted completion probability."""
    passes = chances.pass_completion(read_table(spark, data_dir, "match_events")).rows
    return passes.select("id", "is_test", "completed", "chance")


def finishing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected goals per player and season."""
    shots = chances.expected_goals(read_table(spark, data_dir, "match_events")).rows
    return chances.compare_actual_to_expected(shots, "is_goal", "xg")


def passing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual pass completions with those expected given pass difficulty, per player and season."""
    passes = chances.pass_completion(read_table(spark, data_dir, "match_events")).rows
    return chances.compare_actual_to_expected(passes, "completed", "chance")


def match_outcome_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home win, draw and away win probabilities for matches in the test seasons."""
    events = read_table(spark, data_dir, "match_events")
    headers = read_table(spark, data_dir, "match_headers")
    return forecast.forecast_outcomes(events, headers).rows


def action_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate players per season by how their actions change the probabilities of scoring and conceding."""
    scoring_result = action_values.value_actions(
        read_table(spark, data_dir, "match_events")
    )
    return action_values.rate_players(scoring_result.rows)


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each player, return the five players with the most similar action locations."""
    return scouting.find_similar_players(read_table(spark, data_dir, "match_events"))


def player_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into six roles by position and playing style."""
    return scouting.cluster_player_roles(read_table(spark, data_dir, "match_events"))
