"""Football-specific column expressions for the event table.

Coordinates range from 0 to 100, and every team attacks the goal at (100, 50).
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlog.schemas import LENGTH_LIMITS

SHOTS = ("Shot", "Goal")
DEFENSIVE_ACTIONS = ("Tackle", "Interception", "Clearance", "BallRecovery", "Save")
BALL_ACTIONS = ("Pass", "TakeOn", *SHOTS, *DEFENSIVE_ACTIONS, "Aerial")

# Scale factors for a pitch of 105 by 68 metres.
METRES_PER_X = 1.05
METRES_PER_Y = 0.68


def is_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def is_successful() -> Column:
    return F.col("outcome") == "Successful"


def is_completed_pass() -> Column:
    return is_type("Pass") & is_successful()


def season() -> Column:
    """Return the start year of the match's season. Seasons start on 1 July."""
    return F.year(F.add_months("match_date", -6)).alias("season")


def clock() -> Column:
    """Return seconds since kick-off. A null second counts as 0; a null minute yields null."""
    return F.col("minuto") * 60.0 + F.coalesce("secondo", F.lit(0.0))


def on_pitch(point: str = "start") -> Column:
    """Check whether the event's ``start`` or ``end`` point is within the pitch bounds."""
    return F.col(f"{point}_x").between(0, 100) & F.col(f"{point}_y").between(0, 100)


def grid_index(coordinate: str, size: int) -> Column:
    """Assign a pitch coordinate to one of ``size`` equal-width bins; 100 falls in the last bin."""
    return F.least(F.floor(F.col(coordinate) / (100 / size)), F.lit(size - 1)).cast(
        "int"
    )


def grid_cell(point: str, size: int) -> Column:
    """Return a point's cell index (x * size + y) on a ``size`` by ``size`` grid, or null if off the pitch."""
    return F.when(
        on_pitch(point),
        grid_index(f"{point}_x", size) * size + grid_index(f"{point}_y", size),
    )


def distance_to_goal(x: Column, y: Column) -> Column:
    return F.hypot(METRES_PER_X * (100 - x), METRES_PER_Y * (50 - y))


def player_key(player_id: Column) -> Column:
    """Convert a player id to its name dictionary key: an integer string, truncated towards zero."""
    return player_id.try_cast("bigint").cast("string")


def exceeds_length_limits(event: Column) -> Column:
    """Check whether any string field in an event struct exceeds the event table's length limits."""
    too_long = reduce(
        or_,
        (F.length(event[column]) > limit for column, limit in LENGTH_LIMITS.items()),
    )
    return F.coalesce(too_long, F.lit(False))
