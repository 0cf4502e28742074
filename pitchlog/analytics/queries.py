"""Football analytics queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pitchlog.analytics import coverage, matches, players, sequences, teams, totals
from pitchlog.pages.calendars import get_played_fixtures
from pitchlog.sources.scratch import scratch_path, write_table
from pitchlog.sources.tables import read_for_parsing, read_table


def match_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored matches with the canonical names of their actual home and away teams."""
    return matches.list_matches(
        read_table(spark, data_dir, "match_events"),
        read_table(spark, data_dir, "match_headers"),
        read_table(spark, data_dir, "team_aliases"),
    )


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match scores from goal events, crediting own goals to the opponent."""
    return matches.results(
        read_table(spark, data_dir, "match_events"),
        read_table(spark, data_dir, "match_headers"),
    )


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute league standings per competition and season."""
    return matches.compute_standings(match_results(spark, data_dir))


def team_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling form, rest days and unbeaten run per team and match."""
    return matches.compute_rolling_form(match_results(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's record against every opponent it has played."""
    return matches.compute_head_to_head_records(match_results(spark, data_dir))


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of played fixtures present in the event table, per competition and week."""
    stored_ids = (
        read_table(spark, data_dir, "match_events").select("match_id").distinct()
    )
    return coverage.compute_weekly_coverage(
        get_played_fixtures(read_for_parsing(spark, data_dir, "calendar_pages")),
        stored_ids,
    )


def published_score_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored match's goal events with the score published in the calendar."""
    played_fixtures = get_played_fixtures(
        read_for_parsing(spark, data_dir, "calendar_pages")
    )
    return coverage.check_scores(played_fixtures, match_results(spark, data_dir))


def team_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per team and match."""
    return teams.compute_team_match_stats(read_table(spark, data_dir, "match_events"))


def pressing_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opponent passes per defensive action (PPDA) for each team and match."""
    return teams.compute_ppda(read_table(spark, data_dir, "match_events"))


def game_state_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate team statistics by game state: leading, level or trailing."""
    return teams.aggregate_by_game_state(read_table(spark, data_dir, "match_events"))


def pitch_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions per team and season on a 10x10 pitch grid."""
    return teams.compute_heatmaps(read_table(spark, data_dir, "match_events"))


def approx_pass_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate pass length quantiles per team."""
    return teams.estimate_pass_length_quantiles(
        read_for_parsing(spark, data_dir, "match_events")
    )


def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's passing, shooting and ball-winning statistics per season and team."""
    return players.compute_season_totals(read_table(spark, data_dir, "match_events"))


def season_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten scorers per competition and season, including ties."""
    events = read_table(spark, data_dir, "match_events")
    headers = read_table(spark, data_dir, "match_headers")
    return players.get_top_scorers(events, headers)


def player_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minutes played and passes per 90 minutes for each player and match."""
    return players.minutes_played(read_table(spark, data_dir, "match_events"))


def player_club_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each player's club history as date ranges for point-in-time team lookups."""
    return players.build_club_history(read_table(spark, data_dir, "match_events"))


def pass_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each team's passing network per season."""
    return sequences.count_passes_between_players(
        read_table(spark, data_dir, "match_events")
    )


def possession_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each match into possession chains of consecutive actions by one team."""
    return sequences.chains(read_table(spark, data_dir, "match_events"))


def frequent_attack_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent move sequences from possession chains and count how often each leads to a shot."""
    return sequences.mine_attack_patterns(read_table(spark, data_dir, "match_events"))


def shot_map_with_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shot with its distance, body part and assisting pass."""
    return sequences.get_shots_with_assists(read_table(spark, data_dir, "match_events"))


def set_piece_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each team's corners, free kicks and throw-ins lead to a shot or a goal."""
    return sequences.compute_set_piece_conversion(
        read_table(spark, data_dir, "match_events")
    )


def event_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of event totals over season, team and event type."""
    return totals.build_totals_cube(read_table(spark, data_dir, "match_events"))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an HLL sketch per event type and season, then estimate distinct players from the stored sketches."""
    sketches = totals.player_sketches(read_table(spark, data_dir, "match_events"))
    return totals.estimate_distinct_players(
        write_table(sketches, scratch_path(spark, "player-sketches"))
    )
