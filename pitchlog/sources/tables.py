"""Readers for the input tables, stored as one Parquet file or folder per table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pitchlog.schemas import INPUT_TABLES, to_ddl, empty_dataframe
from pitchlog.sources.event_store import EventStore
from pitchlog.sources.files import Folder

# A data directory may contain the live event table under this name instead of a copy of its events.
STORE_FOLDER = "event_store"


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read Parquet data using the declared schema of an input table."""
    return spark.read.schema(to_ddl(INPUT_TABLES[table_name])).parquet(location)


def _is_in_store(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    return table_name == "match_events" and Folder(spark, data_dir).exists(STORE_FOLDER)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from a data directory."""
    if _is_in_store(spark, data_dir, table_name):
        return EventStore.open(spark, f"{data_dir}/{STORE_FOLDER}").events()
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_optional_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table, returning an empty DataFrame if it does not exist. Other errors propagate."""
    if Folder(spark, table_path(data_dir, table_name)).exists() or _is_in_store(
        spark, data_dir, table_name
    ):
        return read_table(spark, data_dir, table_name)
    return empty_dataframe(spark, to_ddl(INPUT_TABLES[table_name]))


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table that is expensive to parse, with at least one partition per core.

    Pages and JSON compress so well that a small table is a single split, so it is repartitioned by
    its first column. A table that already has a split per core is not shuffled.
    """
    df = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, df.columns[0])
    )
