"""Inventory of the file names, players and qualifier names in a collection of pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.events.qualifier_usage import get_distinct_keys
from pitchlog.functions.text import file_name, is_visible_page
from pitchlog.pages.match_pages import filter_valid_pages
from pitchlog.schemas import INBOX_FOLDER


def filter_visible_pages(files_df: DataFrame) -> DataFrame:
    """Keep only visible page files and add their ``file_name``."""
    return files_df.filter(is_visible_page(F.col("file_path"))).withColumn(
        "file_name", file_name("file_path")
    )


def filter_inbox_pages(files_df: DataFrame) -> DataFrame:
    """Keep only pages located directly in the top-level ``_inbox`` folder."""
    return filter_visible_pages(files_df).filter(
        F.col("file_path") == F.concat(F.lit(f"{INBOX_FOLDER}/"), "file_name")
    )


def deduplicate_by_file_name(files_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the smallest path per page file name, with that file's ``extra_columns`` and the number of ``copies``."""
    extra_aggs = (
        F.min_by(column, "file_path").alias(column) for column in extra_columns
    )
    by_file_name = filter_visible_pages(files_df).groupBy("file_name")
    return by_file_name.agg(
        F.min("file_path").alias("file_path"), *extra_aggs, F.count("*").alias("copies")
    )


def build_player_directory(parsed_df: DataFrame) -> DataFrame:
    """Return one row per player listed on a valid page, using the name from their latest match."""
    players_df = (
        filter_valid_pages(parsed_df)
        .select(
            "match_id",
            "match_date",
            F.explode_outer("players").alias("player_key", "player_name"),
        )
        .filter(F.isnotnull("player_name"))
    )
    date_desc_name_asc = F.struct(-F.unix_date("match_date"), "player_name")
    return players_df.groupBy("player_key").agg(
        F.min(date_desc_name_asc)["player_name"].alias("player_name"),
        F.count_distinct("player_name").alias("spellings"),
        F.count_distinct("match_id").alias("matches"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
    )


def summarise_qualifier_usage(
    parsed_df: DataFrame, stored_events_df: DataFrame
) -> DataFrame:
    """Return usage counts per qualifier name across valid pages, flagging names absent from the stored events."""

    def build_counts(name: Column, file_count: int, entry_count: Column) -> Column:
        return F.struct(
            name.alias("qualifier_name"),
            F.lit(file_count).alias("files"),
            entry_count.alias("entries"),
        )

    def count_event_qualifiers(names: Column) -> Column:
        return F.transform(
            F.array_distinct(names),
            lambda name: build_counts(
                name, 0, F.size(names) - F.size(F.array_remove(names, name))
            ),
        )

    # Counting within each page leaves a single aggregation by name, which is combined map-side before the shuffle.
    per_event = F.flatten(F.transform("names", count_event_qualifiers))
    per_file = F.transform(
        F.array_distinct(F.flatten("names")),
        lambda name: build_counts(name, 1, F.lit(0)),
    )
    usage_df = (
        filter_valid_pages(parsed_df)
        .select(F.array_compact("qualifier_names").alias("names"))
        .select(F.inline(F.concat(per_event, per_file)))
        .groupBy("qualifier_name")
        .agg(
            F.sum("files").alias("files"),
            F.sum("entries").alias("occurrences"),
            F.max("entries").cast("bigint").alias("max_per_event"),
        )
    )
    return usage_df.join(
        get_distinct_keys(stored_events_df),
        F.col("qualifier_name") == F.col("qualifier_key"),
        "left",
    ).select(*usage_df.columns, F.isnull("qualifier_key").alias("unseen"))
