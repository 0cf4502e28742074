"""Aggregates over a forward-looking time window, without an all-pairs range join."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlog.operators.skew import salted_join
from pitchlog.sources.scratch import materialize

# Each time slot is aggregated in this many blocks, so that a skewed slot is spread across many tasks.
BLOCKS_PER_SLOT = 4096

# For each aggregation type: the aggregate function, and the function that merges two partial aggregates.
_AGGREGATORS = {
    "sum": (F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def aggregate_forward_window(
    origins_df: DataFrame,
    targets_df: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    span: int,
    measures: Mapping[str, str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add the ``sum``, ``min`` or ``max`` of target columns over each origin row's forward window.

    The window covers targets with the same keys whose numeric ``time`` is 0 to ``span`` later, inclusive.
    Time is bucketed into slots of length ``span``. A window consists of the rest of its own slot and the
    next slot up to the same offset, so two running aggregates over each slot's distinct times are enough.
    """
    time_keys = [*keys, time]

    def build_entry(shift: int, side: str) -> Column:
        values = (
            (F.col(name) if suffix == side else F.lit(None)).alias(f"{name}_{suffix}")
            for name in measures
            for suffix in ("own", "next")
        )
        return F.struct((F.col(time) - shift).alias(time), *values)

    # Emit each target twice: at its own time, and one span earlier for origins in the previous slot.
    entries_df = targets_df.select(
        *keys, F.inline(F.array(build_entry(0, "own"), build_entry(span, "next")))
    )
    entries_df = entries_df.unionByName(
        origins_df.select(*time_keys), allowMissingColumns=True
    )

    specs = [
        (f"{name}_{side}", _AGGREGATORS[kind], side)
        for name, kind in measures.items()
        for side in ("own", "next")
    ]
    aggs = [agg(column).alias(column) for column, (agg, _), _ in specs]

    def build_running_aggs(
        partition_by: Sequence[str], order_by: str, frame_end: int
    ) -> list[Column]:
        """Build running aggregates up to ``frame_end``: descending for the current slot, ascending for the next."""
        window = Window.partitionBy(*partition_by).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        windows = {
            "own": window.orderBy(F.desc(order_by)),
            "next": window.orderBy(order_by),
        }
        return [
            agg(column).over(windows[side]).alias(f"{column}_by_{order_by}")
            for column, (agg, _), side in specs
        ]

    offset = F.pmod(time, F.lit(span))
    slot_keys = [*keys, "slot"]
    block_keys = [*keys, "slot", "block"]
    buckets = {
        "slot": F.col(time) - offset,
        "block": F.floor(offset * BLOCKS_PER_SLOT / span),
    }
    by_time_df = materialize(
        entries_df.filter(F.isnotnull(time)).groupBy(*time_keys).agg(*aggs)
    ).withColumns(buckets)
    carry_df = (
        by_time_df.groupBy(*block_keys)
        .agg(*aggs)
        .select(*block_keys, *build_running_aggs(slot_keys, "block", -1))
    )
    merged_aggs = (
        reduce(
            _AGGREGATORS[kind][1],
            (
                f"{name}_{side}_by_{by}"
                for side in ("own", "next")
                for by in (time, "block")
            ),
        )
        for name, kind in measures.items()
    )
    joined_df = by_time_df.select(
        *block_keys, time, *build_running_aggs(block_keys, time, Window.currentRow)
    ).join(carry_df, block_keys)
    aggregated_df = joined_df.select(*time_keys, *merged_aggs).toDF(
        *time_keys, *measures
    )
    return salted_join(
        origins_df, aggregated_df, time_keys, "left", spread_by=spread_by
    )
