"""Statistics over event sequences. Events within a match are ordered by ``id``."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.functions.football import (
    BALL_ACTIONS,
    SHOTS,
    clock,
    grid_index,
    is_completed_pass,
    is_type,
    distance_to_goal,
    season,
)
from pitchlog.functions.qualifiers import (
    has_any_key,
    has_key,
    qualifier,
    filter_by_qualifiers,
    with_qualifier_map,
)
from pitchlog.operators.ordered import with_running_aggregates, with_run_ids
from pitchlog.operators.reach import aggregate_forward_window
from pitchlog.operators.subsequences import find_frequent_subsequences
from pitchlog.sources.scratch import materialize, materialize_with_metrics

# Minimum support: a pattern must occur in at least MIN_CHAINS chains and in at least 1 / RAREST_ONE_IN of all chains.
MIN_CHAINS, RAREST_ONE_IN = 10, 500
PITCH_ZONES = 5
MOVE_TYPES = sorted(set(BALL_ACTIONS) - set(SHOTS))
# Moves are encoded as indexes into this list, which are much smaller than the labels and sort in the same order.
MOVES = [
    f"{event_type}@{zone}" for event_type in MOVE_TYPES for zone in range(PITCH_ZONES)
]

ASSIST_WINDOW_SECONDS = 15
SET_PIECE_WINDOW_SECONDS = 20
# In priority order: a pass with several of these qualifiers is classified by the first one listed.
SET_PIECE_KINDS = ("Corner", "FreeKick", "ThrowIn")


def count_passes_between_players(events: DataFrame) -> DataFrame:
    """Count completed passes per season, team, passer and receiver (the team-mate in the next event)."""
    tagged_events = events.withColumn("season", F.when(is_completed_pass(), season()))
    is_reception = (
        F.isnotnull("previous.season")
        & (F.col("previous.team_id") == F.col("team_id"))
        & (F.col("previous.player_id") != F.col("player_id"))
    )
    return (
        with_running_aggregates(
            tagged_events,
            ["match_id"],
            latest={"previous": F.struct("season", "team_id", "player_id")},
        )
        .filter(is_reception)
        .groupBy(
            F.col("previous.season").alias("season"),
            "team_id",
            F.col("previous.player_id").alias("passer_id"),
            F.col("player_id").alias("receiver_id"),
        )
        .agg(
            F.count("*").alias("passes"), F.count_distinct("match_id").alias("matches")
        )
    )


def assign_possession_chains(events: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ball actions with a ``chain_no`` for each run of consecutive actions by one team. A shot ends its chain.

    ``extra_cols`` are evaluated before the shuffle. The result includes the block columns from ``with_run_ids``.
    """
    actions = events.filter(is_type(*BALL_ACTIONS) & F.isnotnull("team_id")).select(
        "match_id",
        "id",
        "team_id",
        "event_type",
        "start_x",
        clock().alias("clock"),
        *extra_cols,
    )
    team = F.col("team_id")
    continuing_team = F.when(~is_type(*SHOTS), team)
    return with_run_ids(
        actions,
        ["match_id"],
        "chain_no",
        asks=team,
        offers=continuing_team,
        with_blocks=True,
    )


def chains(events: DataFrame) -> DataFrame:
    """Return one summary row per chain from ``assign_possession_chains``."""
    # Encode the event type as an array index, since aggregating a string would force a sort-based aggregation.
    action_types = F.lit(list(BALL_ACTIONS))
    last_type = F.element_at(
        action_types,
        F.max_by(F.array_position(action_types, F.col("event_type")), "id").cast("int"),
    )
    return (
        assign_possession_chains(events)
        .groupBy("match_id", F.col("chain_no").cast("int").alias("chain_no"), "team_id")
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count("*").alias("events"),
            F.count_if(is_type("Pass")).alias("passes"),
            last_type.alias("last_type"),
            (F.max("clock") - F.min("clock")).alias("duration_s"),
            F.max("start_x").alias("max_x"),
        )
    )


def _build_move_sequences(events: DataFrame) -> DataFrame:
    """Return each chain's ordered moves as ``items``, with its shot and goal counts (each 0 or 1)."""
    is_move = ~is_type(*SHOTS) & F.col("start_x").between(0, 100)
    move_index = (
        F.array_position(F.lit(MOVE_TYPES), F.col("event_type")) - 1
    ) * PITCH_ZONES + grid_index("start_x", PITCH_ZONES)
    actions = assign_possession_chains(
        events,
        F.when(is_move, move_index.cast("tinyint")).alias("move"),
        is_type(*SHOTS).alias("is_shot"),
        is_type("Goal").alias("is_goal"),
    )
    segments = materialize(
        actions.groupBy("match_id", "_id_block", "chain_no", "_is_split").agg(
            F.sort_array(
                F.collect_list(F.when(F.isnotnull("move"), F.struct("id", "move")))
            )["move"].alias("items"),
            F.count_if("is_shot").alias("with_shot"),
            F.count_if("is_goal").alias("with_goal"),
        )
    )
    # Only chains that cross a block boundary need a second shuffle.
    merged_chains = (
        segments.filter("_is_split")
        .groupBy("match_id", "chain_no")
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("_id_block", "items")))["items"]
            ).alias("items"),
            F.sum("with_shot").alias("with_shot"),
            F.sum("with_goal").alias("with_goal"),
        )
    )
    output_cols = ["items", "with_shot", "with_goal"]
    return (
        segments.filter(~F.col("_is_split"))
        .select(output_cols)
        .union(merged_chains.select(output_cols))
    )


def mine_attack_patterns(events: DataFrame) -> DataFrame:
    """Mine frequent subsequences of two or more moves and count the matching chains that end in a shot or goal.

    A move is a non-shot action labelled with its starting zone (one fifth of the pitch length), e.g. ``Pass@3``.
    """
    sequences = (
        _build_move_sequences(events)
        .groupBy("items")
        .agg(
            F.count("*").alias("chains"),
            F.sum("with_shot").alias("with_shot"),
            F.sum("with_goal").alias("with_goal"),
        )
    )
    sequences, (total_chains,) = materialize_with_metrics(
        sequences, F.zeroifnull(F.sum("chains"))
    )
    patterns = find_frequent_subsequences(
        sequences, "chains", max(MIN_CHAINS, math.ceil(total_chains / RAREST_ONE_IN))
    )
    move_labels = F.transform(
        "pattern", lambda move_index: F.get(F.lit(MOVES), move_index)
    )
    pattern_cols = F.array_join(move_labels, ">").alias("pattern_text"), F.size(
        "pattern"
    ).alias("moves")
    return patterns.select(*pattern_cols, "chains", "with_shot", "with_goal").filter(
        F.col("moves") >= 2
    )


def get_shots_with_assists(events: DataFrame) -> DataFrame:
    """Return each shot with its distance, body part and assist.

    The assist is the team's last completed pass, if a team-mate played it at most 15 seconds earlier.
    """
    is_shot = is_type(*SHOTS)
    shot_details = F.struct(
        is_type("Goal").alias("is_goal"),
        distance_to_goal(F.col("start_x"), F.col("start_y")).alias("distance_m"),
        qualifier("BodyPart").alias("body_part"),
    )
    actions = with_qualifier_map(
        events.filter(is_shot | (is_completed_pass() & F.isnotnull("team_id"))),
        "BodyPart",
    )
    actions = actions.withColumns(
        {"clock": clock(), "is_shot": is_shot, "shot": F.when(is_shot, shot_details)}
    )
    last_pass = F.when(~F.col("is_shot"), F.struct("id", "player_id", "clock"))
    seconds_since_pass = F.col("clock") - F.col("pass.clock")
    is_assisted = (
        F.col("pass.player_id") != F.col("player_id")
    ) & seconds_since_pass.between(0, ASSIST_WINDOW_SECONDS)
    return (
        with_running_aggregates(
            actions, ["match_id", "team_id"], latest={"pass": last_pass}
        )
        .filter("is_shot")
        .select(
            "id",
            "match_id",
            "player_id",
            "shot.*",
            F.when(is_assisted, F.col("pass.id")).alias("assist_id"),
            F.when(is_assisted, F.col("pass.player_id")).alias("assist_player_id"),
        )
    )


def compute_set_piece_conversion(events: DataFrame) -> DataFrame:
    """Count set pieces per team and kind, and how many were followed by a shot or a goal within 20 seconds."""
    join_keys = ["match_id", "team_id"]
    team_events = events.filter(F.isnotnull("team_id")).withColumn("clock", clock())
    kind = F.coalesce(*(F.when(has_key(key), key) for key in SET_PIECE_KINDS)).alias(
        "kind"
    )
    passes = filter_by_qualifiers(
        team_events.filter(is_type("Pass")),
        has_any_key(SET_PIECE_KINDS),
        *SET_PIECE_KINDS,
    )
    set_pieces = materialize(passes.select(*join_keys, "clock", "id", kind))
    shot_id_cols = {
        "last_shot": F.col("id"),
        "last_goal": F.when(is_type("Goal"), F.col("id")),
    }
    shots = team_events.filter(is_type(*SHOTS)).withColumns(shot_id_cols)
    outcomes = aggregate_forward_window(
        set_pieces,
        shots,
        join_keys,
        time="clock",
        span=SET_PIECE_WINDOW_SECONDS,
        measures=dict.fromkeys(shot_id_cols, "max"),
        spread_by=["id"],
    )
    return outcomes.groupBy("team_id", "kind").agg(
        F.count("*").alias("taken"),
        F.count_if(F.col("last_shot") > F.col("id")).alias("with_shot"),
        F.count_if(F.col("last_goal") > F.col("id")).alias("with_goal"),
    )
