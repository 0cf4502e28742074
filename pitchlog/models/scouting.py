"""Player role clustering and similarity search based on position and playing style."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlog.functions.football import (
    BALL_ACTIONS,
    DEFENSIVE_ACTIONS,
    SHOTS,
    grid_cell,
    is_type,
    on_pitch,
)
from pitchlog.operators.neighbours import nearest_neighbours
from pitchlog.sources.scratch import materialize

# Minimum sample size for a meaningful player profile.
MIN_ACTIONS = 20
PROFILE_GRID_SIZE = 5
NUM_ROLES = 6


def _filter_actions(events: DataFrame, *event_types: str) -> DataFrame:
    return events.filter(is_type(*event_types) & F.isnotnull("player_id") & on_pitch())


def find_similar_players(events: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find each player's nearest neighbours by cosine similarity of action counts on a 5 by 5 grid."""
    cell_counts = (
        F.count_if(F.col("cell") == cell) for cell in range(PROFILE_GRID_SIZE**2)
    )
    profiles = (
        _filter_actions(events, *BALL_ACTIONS)
        .withColumn("cell", grid_cell("start", PROFILE_GRID_SIZE))
        .groupBy(F.col("player_id").alias("id"))
        .agg(
            F.count("*").alias("actions"),
            F.array(*cell_counts).cast("array<double>").alias("vector"),
        )
        .filter(F.col("actions") >= MIN_ACTIONS)
    )
    return nearest_neighbours(profiles, num_neighbours).select(
        F.col("id").alias("player_id"),
        "place",
        F.col("neighbour").alias("neighbour_id"),
        "similarity",
    )


def cluster_player_roles(events: DataFrame) -> DataFrame:
    """Cluster players by mean position, shot share and defensive share, each standardised."""
    features = {
        "mean_x": F.col("start_x"),
        "mean_y": F.col("start_y"),
        "shot_share": is_type(*SHOTS).cast("double"),
        "defence_share": is_type(*DEFENSIVE_ACTIONS).cast("double"),
    }
    players = materialize(
        _filter_actions(events, "Pass", "TakeOn", *SHOTS, *DEFENSIVE_ACTIONS)
        .groupBy("player_id")
        .agg(
            F.count("*").alias("actions"),
            *(F.avg(value).alias(name) for name, value in features.items())
        )
        .filter(F.col("actions") >= MIN_ACTIONS)
        .drop("actions")
    )
    num_players, *feature_stats = players.agg(
        F.count("*"), *(F.struct(F.avg(name), F.stddev_pop(name)) for name in features)
    ).first()
    if not num_players:
        return players.withColumn("role_no", F.lit(0))
    standardised = (
        (F.col(name) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for name, (mean, stddev) in zip(features, feature_stats, strict=True)
    )
    features_df = players.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    # Unlike the block solver, the row solver handles fewer distinct players than clusters.
    model = KMeans(
        k=NUM_ROLES, predictionCol="role_no", solver="row", maxIter=40, tol=0.02, seed=1
    ).fit(features_df)
    return model.transform(features_df).drop("features")
