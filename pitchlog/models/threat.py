"""Expected threat (xT): the probability that possession in a pitch cell leads to a goal."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.functions.football import (
    SHOTS,
    grid_cell,
    is_completed_pass,
    is_type,
    on_pitch,
    season,
)

GRID_SIZE = 10
ITERATIONS = 30
_NUM_CELLS = GRID_SIZE**2


@dataclass(frozen=True)
class ThreatGrid:
    """Action counts, goal counts and expected threat per cell, indexed by x * GRID_SIZE + y."""

    actions: np.ndarray
    goals: np.ndarray
    threat: np.ndarray

    def table(self, spark: SparkSession) -> DataFrame:
        cell_x, cell_y = np.divmod(np.arange(_NUM_CELLS, dtype=np.int32), GRID_SIZE)
        return spark.createDataFrame(
            pa.table({"cell_x": cell_x, "cell_y": cell_y, **vars(self)})
        )

    def at(self, point: str) -> Column:
        """Look up the expected threat at an event's ``start`` or ``end`` point."""
        return F.get(F.lit(self.threat), grid_cell(point, GRID_SIZE))


def fit_threat_grid(events: DataFrame) -> ThreatGrid:
    """Count ball transitions between cells, then compute expected threat by value iteration.

    Spark aggregates the events to one row per pair of cells, so at most 10,100 rows are collected to the driver.
    """
    counts = (
        events.filter(is_type("Pass", *SHOTS) & on_pitch())
        .groupBy(
            grid_cell("start", GRID_SIZE),
            F.when(is_completed_pass(), grid_cell("end", GRID_SIZE)),
        )
        .agg(F.count("*"), F.count_if(is_type("Goal")))
    )
    actions, goals = np.zeros((2, _NUM_CELLS), dtype=np.int64)
    transitions = np.zeros((_NUM_CELLS, _NUM_CELLS))
    for start_cell, end_cell, num_actions, num_goals in counts.collect():
        actions[start_cell] += num_actions
        goals[start_cell] += num_goals
        if end_cell is not None:
            transitions[start_cell, end_cell] = num_actions
    threat = np.zeros(_NUM_CELLS)
    for _ in range(ITERATIONS):
        threat = (goals + transitions @ threat) / np.maximum(actions, 1)
    return ThreatGrid(actions, goals, threat)


def compute_threat_added(events: DataFrame, grid: ThreatGrid) -> DataFrame:
    """Sum the expected threat gained and lost through completed passes, per season and player."""
    passes = events.filter(is_completed_pass() & on_pitch("start") & on_pitch("end"))
    threat_delta, zero = F.col("change"), F.lit(0.0)
    return (
        passes.dropna(subset=["player_id", "match_date"])
        .withColumn("change", grid.at("end") - grid.at("start"))
        .groupBy(season(), "player_id")
        .agg(
            F.count("*").alias("passes"),
            F.sum(F.greatest(threat_delta, zero)).alias("threat_gained"),
            F.sum(F.greatest(zero - threat_delta, zero)).alias("threat_lost"),
        )
    )
