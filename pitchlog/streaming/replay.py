"""Replay historical data through a streaming job, for backfills or testing.

The history is split into periods and written to the source, oldest first. After each period the job starts,
processes the available data and stops, so every later period is a restart from the checkpoint.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pitchlog.operators.periods import build_period_filters
from pitchlog.sources.page_folder import PageFolder
from pitchlog.sources.scratch import scratch_path
from pitchlog.streaming.runner import read_feed

REPLAY_PERIODS = 3


def replay_tables(
    tables: Mapping[str, DataFrame],
    time_column: str,
    start_query: Callable[..., StreamingQuery],
    periods: int = REPLAY_PERIODS,
) -> None:
    """Replay input tables, keyed by name, in ``time_column`` order. ``start_query`` receives one stream per table."""
    timestamps = reduce(
        DataFrame.union, (df.select(time_column) for df in tables.values())
    )
    spark = timestamps.sparkSession
    feed_paths = {name: scratch_path(spark, f"{name}-feed") for name in tables}
    for period_filter in build_period_filters(timestamps, time_column, periods):
        for name, df in tables.items():
            df.filter(period_filter).write.parquet(feed_paths[name], mode="append")
        start_query(
            *(read_feed(spark, feed_paths[name], name) for name in tables)
        ).awaitTermination()


class ReplayFolder(PageFolder):
    """A temporary landing folder for replaying stored ``files`` under their original paths.

    Not every file system supports setting modification times, so listings use the stored ``modified_at``.
    """

    def __init__(self, files: DataFrame):
        super().__init__(
            files.sparkSession, scratch_path(files.sparkSession, "landing")
        )
        self._times = files.select("file_path", "modified_at")

    def list_files(self, *, recursive: bool = True) -> DataFrame:
        return (
            super()
            .list_files(recursive=recursive)
            .drop("modified_at")
            .join(self._times, "file_path", "left")
        )


def replay_files(
    files: DataFrame,
    start_query: Callable[[PageFolder], StreamingQuery],
    periods: int = REPLAY_PERIODS,
) -> None:
    """Replay stored files into a watched folder in ``modified_at`` order."""
    folder = ReplayFolder(files)
    for period_filter in build_period_filters(files, "modified_at", periods):
        folder.write(files.filter(period_filter))
        start_query(folder).awaitTermination()
