"""Data quality checks for stored matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlog.functions.football import clock, is_type, on_pitch
from pitchlog.operators.ordered import with_running_aggregates


def audit_matches(events: DataFrame) -> DataFrame:
    """Count missing names, invalid coordinates, clock errors, and distinct teams and dates per match."""
    defect_conditions = {
        "unnamed_players": F.isnotnull("player_id") & F.isnull("player_name"),
        "unnamed_teams": F.isnull("team_name"),
        "off_pitch": ~F.coalesce(on_pitch(), F.lit(False)),
        "passes_without_end": is_type("Pass") & (F.isnull("end_x") | F.isnull("end_y")),
        "no_clock": F.isnull("minuto"),
    }
    team_date_counts = events.groupBy("match_id", "team_id", "match_date").agg(
        F.count("*").alias("events"),
        *(F.count_if(cond).alias(name) for name, cond in defect_conditions.items()),
    )
    # Only the ordering check compares adjacent rows, and it needs just three narrow columns.
    event_times = events.filter(F.isnotnull("minuto")).select(
        "match_id", "id", clock().alias("clock")
    )
    out_of_order_events = (
        with_running_aggregates(
            event_times, ["match_id"], latest={"clock_before": F.col("clock")}
        )
        .filter(F.col("clock") < F.col("clock_before"))
        .select("match_id", F.lit(1).alias("clock_steps_back"))
    )
    return (
        team_date_counts.unionByName(out_of_order_events, allowMissingColumns=True)
        .groupBy("match_id")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("events", *defect_conditions, "clock_steps_back")
            ),
            F.count_distinct("team_id").alias("teams"),
            F.count_distinct("match_date").alias("dates"),
        )
    )
