"""Name suggestions for players missing from a page's name dictionary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def suggest_names(events: DataFrame) -> DataFrame:
    """Suggest the most frequent name for each player id that has events with a null name.

    Ties resolve to the name that sorts first; ids with no known name get null. ``support`` is the
    suggested name's share of the player's named events.
    """
    count = F.col("count")
    is_named = F.isnotnull("player_name")
    named_count = F.when(is_named, count)
    return (
        events.filter(F.isnotnull("player_id"))
        .groupBy("player_id", "player_name")
        .count()
        .groupBy("player_id")
        .agg(
            F.sum(F.when(~is_named, count)).alias("unnamed_events"),
            F.min(F.when(is_named, F.struct(-count, "player_name")))[
                "player_name"
            ].alias("suggested_name"),
            (F.max(named_count) / F.sum(named_count)).alias("support"),
        )
        .filter(F.isnotnull("unnamed_events"))
    )
