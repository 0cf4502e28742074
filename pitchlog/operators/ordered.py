"""Running aggregates and row numbers that avoid sorting a whole group in a single task.

A window partitioned by match or team sends all of that group's rows to one task. These operators
split each group into blocks of consecutive sequence numbers, apply the window within each block,
and carry a one-row summary of each block forward to the following blocks.
"""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitchlog.sources.scratch import checkpoint

# A block spans 2 ** BLOCK_BITS sequence numbers, so it holds at most that many rows.
BLOCK_BITS = 16

# Per the Spark docs, ``monotonically_increasing_id`` uses this many low bits for the row index within a partition.
_ROW_INDEX_BITS = 33


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *,
    serial: str = "id",
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows of each group, ordered by the unique integer ``serial``.

    Each entry in ``totals`` adds a column with the sum over the preceding rows, or 0 if there are none.
    Each entry in ``latest`` adds a column with the last preceding non-null value; wrap the value in a
    struct to get the previous row's value even when it is null. Keys must not be null.

    The block number column is kept in the result so that a second call can reuse the partitioning.
    """
    totals, latest = totals or {}, latest or {}
    block_column = f"_{serial}_block"
    if block_column not in df.columns:
        df = df.withColumn(block_column, F.shiftright(serial, BLOCK_BITS))
    block_keys = [*keys, block_column]
    blocked_df = df.withColumns({**totals, **latest})

    def build_running_aggs(
        partition_by: Sequence[str], order_by: str
    ) -> dict[str, Column]:
        preceding = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            **{name: F.sum(name).over(preceding) for name in totals},
            **{name: F.last(name, ignorenulls=True).over(preceding) for name in latest},
        }

    block_summaries_df = blocked_df.groupBy(*block_keys).agg(
        *(F.sum(name).alias(name) for name in totals),
        *(
            F.max_by(name, F.when(F.isnotnull(name), F.col(serial))).alias(name)
            for name in latest
        ),
    )
    carries = {
        f"_carry_{name}": value
        for name, value in build_running_aggs(keys, block_column).items()
    }
    # Most groups fit in a single block and have nothing to carry forward.
    carry_df = (
        block_summaries_df.withColumns(carries)
        .select(*block_keys, *carries)
        .dropna("all", subset=list(carries))
    )

    return (
        blocked_df.withColumns(build_running_aggs(block_keys, serial))
        .join(carry_df, block_keys, "left")
        .select(
            *df.columns,
            *(
                (F.zeroifnull(name) + F.zeroifnull(f"_carry_{name}")).alias(name)
                for name in totals
            ),
            *(F.coalesce(name, f"_carry_{name}").alias(name) for name in latest),
        )
    )


def with_run_ids(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    *,
    asks: Column,
    offers: Column,
    with_blocks: bool = False,
) -> DataFrame:
    """Assign 1-based IDs to runs of consecutive rows in each group, ordered by the unique integer ``id``.

    A row continues a run if its ``asks`` value equals the previous row's ``offers`` value. Nulls never match.

    ``with_blocks`` adds each row's ``_id_block``, and ``_is_split`` to flag runs that may span multiple blocks.
    The result is partitioned by keys and block, so all other runs can be aggregated without a shuffle.
    """
    block_keys = [*keys, "_id_block"]
    by_id = Window.partitionBy(*block_keys).orderBy("id")
    by_block = Window.partitionBy(*keys).orderBy("_id_block")

    def continues_run(window: WindowSpec) -> Column:
        return (
            (F.col("_asks") == F.lag("_offers").over(window))
            .eqNullSafe(True)
            .cast("int")
        )

    numbered_df = (
        df.withColumns(
            {
                "_id_block": F.shiftright("id", BLOCK_BITS),
                "_asks": asks,
                "_offers": offers,
            }
        )
        .withColumn(name, 1 - continues_run(by_id))
        .withColumn(name, F.sum(name).over(by_id))
    )
    boundary_aggs = F.min_by("_asks", "id").alias("_asks"), F.max_by(
        "_offers", "id"
    ).alias("_offers")
    carry_df = (
        numbered_df.groupBy(*block_keys)
        .agg(F.max(name).alias("_runs"), *boundary_aggs)
        .withColumn("_enters", continues_run(by_block))
        .withColumn("_leaves", F.lead("_enters", default=0).over(by_block))
        .withColumn(
            "_carry",
            F.sum(F.col("_runs") - F.col("_enters")).over(by_block) - F.col("_runs"),
        )
        .filter(
            (F.col("_carry") != 0) | (F.col("_enters") == 1) | (F.col("_leaves") == 1)
        )
        .select(*block_keys, "_runs", "_enters", "_leaves", "_carry")
    )
    run_id = F.col(name)
    spans_blocks = (run_id == 1) & (F.col("_enters") == 1) | (
        run_id == F.col("_runs")
    ) & (F.col("_leaves") == 1)
    # Null keys never match in the carry join, so their run IDs restart in every block.
    is_split = reduce(or_, map(F.isnull, keys), spans_blocks.eqNullSafe(True)).alias(
        "_is_split"
    )
    new_columns = [
        (run_id + F.zeroifnull("_carry")).alias(name),
        *(["_id_block", is_split] if with_blocks else []),
    ]
    return numbered_df.join(carry_df, block_keys, "left").select(
        *df.columns, *new_columns
    )


def with_prior_lead(
    df: DataFrame, keys: Sequence[str], name: str, *, side: str, points: Column
) -> DataFrame:
    """Add the ``points`` of each row's ``side`` minus all other sides', over its group's preceding rows by ``id``."""
    block_keys = [*keys, "_id_block"]

    def compute_lead(partition_by: Sequence[str], order_by: str) -> Column:
        def sum_prior_points(*group_keys: str) -> Column:
            window = (
                Window.partitionBy(*group_keys)
                .orderBy(order_by)
                .rangeBetween(Window.unboundedPreceding, -1)
            )
            return F.zeroifnull(F.sum("_points").over(window))

        return 2 * sum_prior_points(*partition_by, side) - sum_prior_points(
            *partition_by
        )

    blocked_df = df.withColumns(
        {"_id_block": F.shiftright("id", BLOCK_BITS), "_points": points}
    )
    carry_df = (
        blocked_df.groupBy(*block_keys, side)
        .agg(F.sum("_points").alias("_points"))
        .withColumn("_lead", compute_lead(keys, "_id_block"))
        .filter(F.col("_lead") != 0)
        .groupBy(*block_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(side, "_lead"))).alias("_leads")
        )
    )
    lead_df = (
        blocked_df.repartition(*block_keys)
        .withColumn(name, compute_lead(block_keys, "id"))
        .join(carry_df, block_keys, "left")
    )
    return lead_df.select(
        *df.columns,
        (F.col(name) + F.zeroifnull(F.try_element_at("_leads", side))).alias(name),
    )


def with_trailing_sum(
    df: DataFrame,
    keys: Sequence[str],
    *,
    serial: str,
    value: str,
    length: int,
    name: str,
) -> DataFrame:
    """Add the sum of ``value`` over up to ``length`` preceding rows in each group.

    ``serial`` must number each group's rows without gaps. Rows are replicated to the later blocks that need them.
    """
    source_block = F.shiftright(serial, BLOCK_BITS)
    target_blocks = F.sequence(
        source_block, F.shiftright(F.col(serial) + length, BLOCK_BITS)
    )
    trailing_window = (
        Window.partitionBy(*keys, "_block").orderBy(serial).rowsBetween(-length, -1)
    )
    return (
        df.withColumn("_block", F.explode(target_blocks))
        .withColumn(name, F.zeroifnull(F.sum(value).over(trailing_window)))
        .filter(F.col("_block") == source_block)
        .drop("_block")
    )


def _partition_offset(df: DataFrame, agg_expr: Column, start: int) -> Column:
    """Return ``start`` plus ``agg_expr`` summed over preceding partitions. Collects only one value per partition."""
    totals = dict(df.groupBy(F.spark_partition_id()).agg(agg_expr).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=start,
    )
    return F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"),
        F.spark_partition_id(),
    )


def with_row_numbers(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add consecutive row numbers in the current row order, without shuffling the rows.

    ``df`` is evaluated twice, so it must derive from a checkpoint through row-wise transformations only.
    """
    offset = _partition_offset(df, F.count("*"), start)
    return df.withColumn(
        name, offset + F.monotonically_increasing_id() % (1 << _ROW_INDEX_BITS)
    )


def with_sorted_row_numbers(
    df: DataFrame, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add 1-based global row numbers in a total order, using a range-partitioned sort."""
    return with_row_numbers(checkpoint(df.orderBy(*order_by)), name)


def with_exclusive_prefix_sum(
    df: DataFrame, value: str, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the sum of the integer ``value`` over all preceding rows in a total order, using a range-partitioned sort."""
    sorted_df = checkpoint(df.orderBy(*order_by))
    positions = {
        "_start": _partition_offset(sorted_df, F.sum(value), 0),
        "_place": F.monotonically_increasing_id(),
    }
    partition_window = Window.partitionBy(
        F.shiftright("_place", _ROW_INDEX_BITS)
    ).orderBy("_place")
    prefix_sum = F.col("_start") + F.sum(value).over(partition_window) - F.col(value)
    return sorted_df.withColumns(positions).select(*df.columns, prefix_sum.alias(name))
