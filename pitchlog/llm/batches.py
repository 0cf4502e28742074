"""Apply vectorized functions to a text column in Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pitchlog.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 1 << 20


class WorkerSingleton[T]:
    """An object built lazily from broadcast arguments, once per Python worker, and cached across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def _split_batch(batch: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``chunk_bytes`` of text, excluding the first row. Rows count as at least 256 bytes."""
    sizes = np.maximum(pc.binary_length(batch["text"]).to_numpy(), 256)
    offsets = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_bytes, prepend=-1))
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*offsets, batch.num_rows])
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.StringArray], Mapping[str, Sequence]],
    schema: str,
    *,
    keep: Sequence[Column | str],
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to a text column, returning each row's ``keep`` columns followed by the outputs in ``schema``.

    Null text is treated as empty and invalid UTF-8 as U+FFFD. Texts are never split, and no other columns are read.
    """
    input_df = df.select(
        *keep, F.make_valid_utf8(F.coalesce(text, F.lit(""))).alias("text")
    )
    result_schema = StructType.fromDDL(schema)
    arrow_types = {field.name: to_arrow_type(field.dataType) for field in result_schema}

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in _split_batch(batch, chunk_bytes)
        ):
            result = func(chunk["text"].cast(pa.string()))
            passthrough = {name: chunk[name] for name in chunk.schema.names[:-1]}
            yield pa.record_batch(
                passthrough
                | {
                    name: pa.array(result[name], dtype)
                    for name, dtype in arrow_types.items()
                }
            )
            # Workers are reused across tasks, and Arrow would otherwise retain their peak memory indefinitely.
            pa.default_memory_pool().release_unused()

    return input_df.mapInArrow(
        process_batches,
        StructType([*input_df.schema.fields[:-1], *result_schema.fields]),
    )


def to_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into ``num_rows`` lists by row index. ``row_indices`` must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
