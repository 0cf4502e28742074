"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pitchlog.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_app_folders: dict[tuple[str, str], str] = {}


def _get_or_create_app_folder(spark: SparkSession, parent: str) -> str:
    """Return this application's folder under ``parent``, creating it on first use."""
    key = (spark.sparkContext.applicationId, parent)
    if key not in _app_folders:
        _app_folders[key] = Folder(spark, parent).temporary_subfolder("pitchlog")
    return _app_folders[key]


def _resolve_shared_folder(spark: SparkSession) -> str:
    """Return the configured shared folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = _get_or_create_app_folder(spark, f"file:{tempfile.gettempdir()}")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder."""
    return _get_or_create_app_folder(spark, _resolve_shared_folder(spark))


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. It is deleted when the application exits."""
    return f"{application_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def write_table(rows: DataFrame, location: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the location already exists."""
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table for reuse.

    Unlike a checkpoint, the table supports column pruning, and Spark knows its actual size when
    deciding whether to broadcast it.
    """
    return write_table(rows, scratch_path(rows.sparkSession, "rows"))


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, tuple]:
    """Materialize a DataFrame and compute global aggregates during the write, without an extra pass."""
    observation = Observation()
    df = materialize(
        rows.observe(
            observation,
            *(expr.alias(f"total_{i}") for i, expr in enumerate(aggregates)),
        )
    )
    metrics = observation.get
    return df, tuple(metrics[f"total_{i}"] for i in range(len(aggregates)))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that its partitioning and row order are stable."""
    _resolve_shared_folder(rows.sparkSession)
    return rows.checkpoint()
