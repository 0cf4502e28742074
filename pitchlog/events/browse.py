"""Ad hoc queries on the event table: SQL statements, filters and previews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlog.functions.football import is_completed_pass, is_type
from pitchlog.functions.qualifiers import qualifier, filter_by_qualifiers
from pitchlog.sources.reports import report

LATEST_MATCHES_SQL = """
SELECT row_number() OVER (ORDER BY match_date DESC NULLS FIRST, match_id) AS place, *
FROM (
    SELECT match_id, match_date, min(team_name) AS first_team, max(team_name) AS last_team
    FROM (SELECT match_id, match_date, team_name, count(*) AS events FROM {events} GROUP BY ALL)
    GROUP BY match_id, match_date
    ORDER BY match_date DESC NULLS FIRST, match_id
    LIMIT :matches
)
"""


def run_sql(
    events: DataFrame, sql: str, *, name: str = "match_events", **parameters
) -> DataFrame:
    """Run SQL with the events registered as temp view ``name``, binding ``parameters`` to ``:markers``.

    The view exists only for this statement. An existing temp view with the same name is restored afterwards.
    """
    spark = events.sparkSession
    view_exists = (
        spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
    )
    previous_view = spark.table(name) if view_exists else None
    events.createOrReplaceTempView(name)
    try:
        return spark.sql(sql, args=parameters)
    finally:
        if previous_view is None:
            spark.catalog.dropTempView(name)
        else:
            previous_view.createOrReplaceTempView(name)


def get_latest_matches(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest matches, null dates first, each with its minimum and maximum team name."""
    return events.sparkSession.sql(
        LATEST_MATCHES_SQL, args={"matches": limit}, events=events
    )


def get_completed_passes(
    events: DataFrame, team_name: str, pass_length: str
) -> DataFrame:
    """Return a team's completed passes in one length category. Column filters run before qualifier parsing."""
    passes = events.filter(is_completed_pass() & (F.col("team_name") == team_name))
    return filter_by_qualifiers(passes, qualifier("PassLength") == pass_length)


def preview(events: DataFrame, event_type: str, limit: int = 1000) -> DataFrame:
    """Return the first events of a type by id, with all columns, and report the result's shape.

    A two-column scan finds the maximum id to return. Parquet statistics then let the full read
    skip row groups that contain only higher ids.
    """
    filtered_events = events.filter(is_type(event_type))
    row_count, max_id = (
        filtered_events.select("id")
        .orderBy("id")
        .limit(limit)
        .agg(F.count("*"), F.max("id"))
        .first()
    )
    report(
        events.sparkSession,
        f"preview of {event_type}",
        {"rows": row_count, "columns": len(events.columns)},
    )
    return (
        filtered_events.filter(F.col("id") <= F.lit(max_id)).orderBy("id").limit(limit)
    )
