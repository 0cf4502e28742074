"""Salted joins and shuffles that mitigate data skew by spreading hot keys across many tasks."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Salt buckets are much smaller than a task, so a few of them hashing to the same task is harmless.
ROWS_PER_PIECE = 20_000
# Any key outside this many most frequent keys has under 1/10,000 of the rows and needs no salting.
MAX_HOT_KEYS = 10_000
MAX_PIECES = 4096
MAX_BROADCAST_IDS = 2_000_000
CACHED_ROWS_PER_TASK = 1_000_000


def _join_key(name: str, kind: str) -> Column:
    """Cast floating-point keys to string, as Spark reshuffles for every join on them. Adding 0 normalizes -0 to 0."""
    return (
        (F.col(name) + 0.0).cast("string")
        if kind in ("float", "double")
        else F.col(name)
    )


class SaltedRows:
    """The large side of a lookup join, scanned once to detect hot keys.

    Rows with a hot key are assigned to salt buckets by a hash of ``spread_by``, and only the lookup rows
    for hot keys are replicated to each bucket. Null is treated as a key, since outer joins send all nulls
    to one task. If there are no hot keys, a plain join is used. Pass ``counts`` with a precomputed ``count``
    per key to skip the scan. Passing the total row count as ``size`` also skips it if the rows fit in one bucket.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str],
        *,
        rows_per_piece: int | None = None,
        counts: DataFrame | None = None,
        size: int | None = None,
    ):
        rows_per_piece = rows_per_piece or ROWS_PER_PIECE
        counts = rows.groupBy(*keys).count() if counts is None else counts
        self._rows = rows
        self._keys = list(keys)
        self._spread_by = list(spread_by)
        if size is not None and size <= rows_per_piece:
            counts = counts.limit(0)
        num_buckets = F.least(
            F.ceil(F.col("count") / rows_per_piece), F.lit(MAX_PIECES)
        ).cast("int")
        self._hot_keys = (
            counts.filter(F.col("count") > rows_per_piece)
            .orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS)
            .select(F.xxhash64(*keys).alias("_key_hash"), num_buckets.alias("_pieces"))
            .groupBy("_key_hash")
            .agg(F.max("_pieces").alias("_pieces"))
            .toArrow()
        )

    def over(self, rows: DataFrame) -> Self:
        """Return a copy that wraps ``rows`` and reuses the hot keys, so a loop need not detect them again."""
        salted = copy(self)
        salted._rows = rows
        return salted

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join to ``lookup_df`` on the keys. Supports ``inner``, ``left``, ``left_semi`` and ``left_anti``."""
        if self._hot_keys.num_rows == 0:
            return self._rows.join(lookup_df, self._keys, how)
        return (
            self._dealt()
            .join(self._copied(self._typed(lookup_df)), [*self._keys, "_salt"], how)
            .drop("_salt")
        )

    @contextmanager
    def repeated_join(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield an inner join function for loops whose lookup side changes on every iteration.

        By default, Spark would collect one side to the driver and broadcast it on every iteration. Instead, the large
        side is salted, partitioned and sorted once and cached until the context exits; only the lookup side is shuffled.
        """
        is_salted = self._hot_keys.num_rows > 0
        df, keys = (
            (self._dealt(), [*self._keys, "_salt"])
            if is_salted
            else (self._rows, self._keys)
        )
        join_keys = {f"_on_{key}": _join_key(key, dict(df.dtypes)[key]) for key in keys}
        row_count = self._rows.count()
        cores = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            1,
            min(cores, math.ceil(row_count / ROWS_PER_PIECE)),
            math.ceil(row_count / CACHED_ROWS_PER_TASK),
        )
        cached_df = (
            df.withColumns(join_keys)
            .drop("_salt")
            .repartition(num_tasks, *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )

        def join(lookup_df: DataFrame) -> DataFrame:
            cast_df = self._typed(lookup_df)
            right_df = (
                (self._copied(cast_df) if is_salted else cast_df)
                .withColumns(join_keys)
                .drop(*keys)
                .repartition(num_tasks, *join_keys)
            )
            return cached_df.join(right_df.hint("merge"), list(join_keys)).drop(
                *join_keys
            )

        try:
            # Spark only uses a cache's partitioning and sort order once it is materialized.
            cached_df.count()
            yield join
        finally:
            cached_df.unpersist()

    def partitioned(self) -> DataFrame:
        """Repartition the rows by key, spreading each hot key across several partitions.

        Spark splits oversized shuffle partitions at runtime, so ``counts`` need not list any hot keys for this method.
        """
        if self._hot_keys.num_rows == 0:
            return self._rows.hint("rebalance", *self._keys)
        return self._dealt().hint("rebalance", *self._keys, "_salt").drop("_salt")

    def _dealt(self) -> DataFrame:
        salt = F.pmod(F.hash(*self._spread_by), F.col("_pieces"))
        return self._with_pieces(self._rows).withColumn("_salt", salt).drop("_pieces")

    def _typed(self, lookup_df: DataFrame) -> DataFrame:
        return lookup_df.withColumns(
            {
                key: F.col(key).cast(self._rows.schema[key].dataType)
                for key in self._keys
            }
        )

    def _copied(self, lookup_df: DataFrame) -> DataFrame:
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        return (
            self._with_pieces(lookup_df).withColumn("_salt", all_salts).drop("_pieces")
        )

    def _with_pieces(self, side: DataFrame) -> DataFrame:
        hot_keys_df = F.broadcast(side.sparkSession.createDataFrame(self._hot_keys))
        return (
            side.withColumn("_key_hash", F.xxhash64(*self._keys))
            .join(hot_keys_df, "_key_hash", "left")
            .fillna({"_pieces": 1})
            .drop("_key_hash")
        )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join keys, to ``lookup_df``, which is assumed not to be."""
    return SaltedRows(rows, keys, spread_by).join(lookup_df, how)


def prefilter_by_ids(
    rows: DataFrame, lookup_df: DataFrame, id_column: str
) -> DataFrame:
    """Drop rows whose integer ID is not in ``lookup_df``, to reduce the size of a later shuffle.

    The filter applies only if there are few enough IDs to broadcast. Otherwise all rows are returned, and the
    downstream join must drop the unmatched ones.
    """
    ids_df = lookup_df.select(id_column).distinct()
    return (
        rows.join(F.broadcast(ids_df), id_column, "left_semi")
        if ids_df.count() <= MAX_BROADCAST_IDS
        else rows
    )
