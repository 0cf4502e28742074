"""Player statistics: season totals, top scorers, minutes played and club histories."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlog.events.headers import get_latest_headers
from pitchlog.functions.football import (
    SHOTS,
    is_completed_pass,
    is_successful,
    is_type,
    season,
)
from pitchlog.functions.qualifiers import has_key, qualifier, with_qualifier_map

BALL_WINNING_ACTIONS = ("Tackle", "Interception", "BallRecovery")


def _in_penalty_area(prefix: str) -> Column:
    return (F.col(f"{prefix}_x") >= 83) & F.col(f"{prefix}_y").between(21, 79)


def compute_season_totals(events: DataFrame) -> DataFrame:
    """Aggregate passing, shooting and ball-winning stats per season, team and player, using the latest player name."""
    starts_outside_box = (
        F.isnotnull("start_x") & F.isnotnull("start_y") & ~_in_penalty_area("start")
    )
    conditions = {
        "passes": is_type("Pass"),
        "completed": is_completed_pass(),
        "box_entries": is_completed_pass()
        & starts_outside_box
        & _in_penalty_area("end"),
        "shots": is_type(*SHOTS),
        "goals": is_type("Goal"),
        "balls_won": is_type(*BALL_WINNING_ACTIONS) & is_successful(),
    }
    player_keys = ["season", "team_id", "player_id"]
    # Grouping by player_name keeps the aggregates over all events numeric, so Spark can use hash aggregation.
    appearances = (
        events.dropna(subset=["match_date", "team_id", "player_id"])
        .groupBy(season(), "team_id", "player_id", "match_id", "player_name")
        .agg(
            F.max("id").alias("last_id"),
            *(F.count_if(cond).alias(name) for name, cond in conditions.items()),
        )
    )
    sum_exprs = {name: F.sum(name).alias(name) for name in conditions}
    return appearances.groupBy(*player_keys).agg(
        F.max_by(
            "player_name", F.when(F.isnotnull("player_name"), F.col("last_id"))
        ).alias("player_name"),
        F.count_distinct("match_id").alias("matches"),
        sum_exprs.pop("passes"),
        sum_exprs.pop("completed"),
        F.try_divide(F.sum("completed"), F.sum("passes")).alias("pass_accuracy"),
        *sum_exprs.values(),
    )


def get_top_scorers(
    events: DataFrame, headers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` scorers per competition and season. Tied players share a rank and are all included."""
    league_keys = ["competition_id", "season"]
    goals = events.filter(
        is_type("Goal") & F.isnotnull("player_id") & F.isnotnull("match_date")
    )
    competitions = get_latest_headers(headers, "competition_id").filter(
        F.isnotnull("competition_id")
    )
    scorers = (
        with_qualifier_map(goals, "Penalty")
        .groupBy("match_id", season(), "player_id")
        .agg(
            F.count("*").alias("goals"),
            F.count_if(has_key("Penalty")).alias("penalties"),
        )
        .join(competitions, "match_id")
        .groupBy(*league_keys, "player_id")
        .agg(F.sum("goals").alias("goals"), F.sum("penalties").alias("penalties"))
    )
    # Spark applies the rank limit in each task before the shuffle, so even a large league shuffles only its top rows.
    rank = F.rank().over(Window.partitionBy(*league_keys).orderBy(F.desc("goals")))
    return scorers.withColumn("place", rank).filter(F.col("place") <= top_n)


def minutes_played(events: DataFrame) -> DataFrame:
    """Compute minutes played and passes per 90 for each player and match, accounting for substitutions and red cards."""
    minute = F.col("minuto")
    leaves_pitch = is_type("SubstitutionOff") | (
        is_type("Card") & (qualifier("CardType") == "Red")
    )
    appearances = (
        with_qualifier_map(events.dropna(subset=["team_id", "player_id"]), "CardType")
        .groupBy("match_id", "team_id", "player_id")
        .agg(
            F.zeroifnull(F.min(F.when(is_type("SubstitutionOn"), minute))).alias(
                "on_minute"
            ),
            F.min(F.when(leaves_pitch, minute)).alias("left_minute"),
            F.count_if(is_type("Pass")).alias("passes"),
        )
    )
    final_minutes = events.groupBy("match_id").agg(F.max(minute).alias("final_minute"))
    off_minute = F.coalesce("left_minute", "final_minute")
    minutes_on_pitch = F.when(
        F.isnotnull(off_minute), F.greatest(off_minute - F.col("on_minute"), F.lit(0))
    )
    return appearances.join(final_minutes, "match_id").select(
        "match_id",
        "team_id",
        "player_id",
        "on_minute",
        off_minute.alias("off_minute"),
        minutes_on_pitch.alias("minutes_played"),
        "passes",
        F.try_divide(90 * F.col("passes"), minutes_on_pitch).alias("passes_per_90"),
    )


def build_club_history(events: DataFrame) -> DataFrame:
    """Build each player's club history as SCD Type 2 rows from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    On each date, a player is assigned to the team with the most of their events. Ties go to the lowest team id.
    """
    daily_teams = (
        events.dropna(subset=["player_id", "team_id", "match_date"])
        .groupBy("player_id", "match_date", "team_id")
        .count()
        .groupBy("player_id", "match_date")
        .agg(F.min(F.struct(-F.col("count"), "team_id"))["team_id"].alias("team_id"))
    )
    # With one row per player and date, window partition size is bounded by the number of dates.
    player_window = Window.partitionBy("player_id").orderBy("match_date")
    spells = (
        daily_teams.withColumn(
            "joined", ~F.col("team_id").eqNullSafe(F.lag("team_id").over(player_window))
        )
        .withColumn("spell_no", F.count_if("joined").over(player_window).cast("int"))
        .groupBy("player_id", "spell_no", "team_id")
        .agg(F.min("match_date").alias("valid_from"), F.count("*").alias("match_days"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("player_id").orderBy("spell_no")
    )
    return spells.select(
        "player_id",
        "spell_no",
        "team_id",
        "valid_from",
        valid_to.alias("valid_to"),
        "match_days",
    )
