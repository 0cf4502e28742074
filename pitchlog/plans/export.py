"""Export all events as JSON Lines, partitioned by team."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.events.team_names import with_canonical_name
from pitchlog.functions.qualifiers import with_qualifier_map
from pitchlog.operators.skew import SaltedRows
from pitchlog.schemas import EVENT_TABLE, to_ddl, empty_dataframe
from pitchlog.sources.files import Folder

UNKNOWN_TEAM = "unknown"
TEAMS_FOLDER = "teams"
REPLACED_FOLDER = "_replaced"


def _folder_name(team: Column) -> Column:
    """Build a readable, filesystem-safe folder name, with a hash suffix to avoid collisions between team names."""
    slug = F.substring(F.regexp_replace(team, "[^A-Za-z0-9]+", "-"), 1, 60)
    return F.concat_ws("-", slug, F.substring(F.sha1(team), 1, 20))


def export_by_team(
    events: DataFrame, aliases: DataFrame, location: str, rows_per_file: int = 250_000
) -> str:
    """Export events partitioned by canonical team name and return the root path of the partitions.

    Each record has the exact team name in ``team``. Once fully written, the export replaces any previous
    export at this location. The previous export moves to ``REPLACED_FOLDER``, which readers skip because
    of its leading underscore and which is safe to delete.
    """
    team = F.coalesce(F.nullif(F.col("team"), F.lit("")), F.lit(UNKNOWN_TEAM))
    events_with_team = with_canonical_name(
        events, aliases, "team_name", "team"
    ).withColumn("team", team)
    # The shuffle itself splits a skewed team across as many tasks as needed, so the events are not counted first.
    empty_counts = empty_dataframe(events.sparkSession, "team string, count bigint")
    partitioned_events = SaltedRows(
        events_with_team, ["team"], ["id"], counts=empty_counts
    ).partitioned()
    output_df = with_qualifier_map(
        partitioned_events.withColumn("folder", _folder_name(F.col("team")))
    )
    target = Folder(events.sparkSession, location)
    staging_dir = f"_draft-{uuid.uuid4().hex}"
    writer = output_df.write.partitionBy("folder").option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.json(f"{target.location}/{staging_dir}", ignoreNullFields=False)
    if target.exists(TEAMS_FOLDER):
        target.rename(TEAMS_FOLDER, f"{REPLACED_FOLDER}/{uuid.uuid4().hex}")
    target.rename(staging_dir, TEAMS_FOLDER)
    return f"{target.location}/{TEAMS_FOLDER}"


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read the events exported to ``location``."""
    reader = spark.read.schema(
        to_ddl({**EVENT_TABLE, "team": "string", "folder": "string"})
    )
    return reader.json(f"{location}/{TEAMS_FOLDER}", mode="FAILFAST").drop("folder")


def summarise_export(events: DataFrame) -> DataFrame:
    """Compute per-team reconciliation totals to verify that rows and qualifiers were exported intact."""
    return events.groupBy("team").agg(
        F.count("*").alias("events"),
        F.count_distinct("match_id").alias("matches"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum(F.size("qualifiers")).alias("qualifier_entries"),
        F.sum(F.length(F.array_join(F.map_values("qualifiers"), ""))).alias(
            "value_chars"
        ),
    )
