"""Read a feed and apply each of its micro-batches to a versioned table exactly once."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitchlog.schemas import INPUT_TABLES, to_ddl
from pitchlog.sources.versioned import PROGRESS_FOLDER, VersionedTable


def read_feed(
    spark: SparkSession,
    location: str,
    table_name: str,
    max_bytes_per_batch: int | None = 64 << 30,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the declared schema of an input table."""
    rate_limit_options = (
        {"maxBytesPerTrigger": max_bytes_per_batch} if max_bytes_per_batch else {}
    )
    return (
        spark.readStream.schema(to_ddl(INPUT_TABLES[table_name]))
        .options(**rate_limit_options)
        .parquet(location)
    )


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for jobs that poll for their own input."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


def start_table_update_stream[Table: VersionedTable](
    table: Table,
    stream: DataFrame,
    apply_batch: Callable[[Table, DataFrame], None],
    checkpoint_name: str,
    every: str | None,
    afterwards: Callable[[Table], None] = lambda table: None,
) -> StreamingQuery:
    """Start a stream that commits one table version for each batch that changes the table.

    The version also records the batch ID, so a committed batch that Spark retries after a crash is
    skipped. The checkpoint is stored in the table's folder. ``every`` is the trigger interval; without
    one the stream processes the available data and stops. ``afterwards`` is a post-commit hook, which
    runs again if the batch is retried.
    """
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_table = type(table)(batch_df.sparkSession, table.location)
        last_batch_key = f"last_batch:{query_id.result()}"
        if batch_id > current_table.state.get(last_batch_key, -1):
            with current_table.transaction():
                apply_batch(current_table, batch_df)
                if current_table.has_changes:
                    current_table.state[last_batch_key] = batch_id
        afterwards(current_table)

    query = (
        stream.writeStream.trigger(
            **({"processingTime": every} if every else {"availableNow": True})
        )
        .outputMode("update")
        .option(
            "checkpointLocation",
            f"{table.location}/{PROGRESS_FOLDER}/{checkpoint_name}",
        )
        .foreachBatch(process_batch)
        .start()
    )
    query_id.set_result(str(query.id))
    return query


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
