"""Canonical team name lookup. The alias table is maintained manually and stays at a few hundred rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ALIASES = 100_000


def _join_aliases(df: DataFrame, aliases: DataFrame, name_col: str) -> DataFrame:
    """Add ``canonical_name`` by exact match on ``name_col``. Aliases are not resolved transitively."""
    if aliases.count() <= MAX_BROADCAST_ALIASES:
        aliases = F.broadcast(aliases)
    return df.join(aliases, F.col(name_col) == F.col("site_name"), "left").drop(
        "site_name"
    )


def with_canonical_name(
    df: DataFrame, aliases: DataFrame, name_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the canonical form of ``name_col``, falling back to the original name."""
    joined_df = _join_aliases(df, aliases, name_col)
    return joined_df.withColumn(
        output_col, F.coalesce("canonical_name", name_col)
    ).drop("canonical_name")


def build_alias_report(events: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each stored team name with its canonical name, ``mapped`` flag, and event and match counts."""
    name_counts = (
        events.filter(F.isnotnull("team_name"))
        .groupBy("team_name")
        .agg(
            F.count("*").alias("events"), F.count_distinct("match_id").alias("matches")
        )
    )
    return _join_aliases(name_counts, aliases, "team_name").select(
        "team_name",
        F.coalesce("canonical_name", "team_name").alias("canonical_name"),
        F.isnotnull("canonical_name").alias("mapped"),
        "events",
        "matches",
    )
