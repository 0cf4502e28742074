"""Bin packing of document pieces into as few training sequences as possible.

Planning needs only the histogram of piece lengths. The plan numbers the slots for each length, the pieces of each
length are numbered across the cluster, and each piece is assigned to the slot with the same number.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlog.llm.cutting_stock import Plan, plan_bins
from pitchlog.llm.pieces import SEQUENCE_TOKENS
from pitchlog.sources.scratch import materialize

# Pieces of the same length are salted into parts for numbering, with about this many parts per shuffle partition.
_PARTS_PER_PARTITION = 16


def _create_broadcast_df(
    spark: SparkSession, rows: Sequence[tuple[int, ...]], *names: str
) -> DataFrame:
    """Create a broadcast DataFrame. The row count depends only on the capacity and the number of partitions."""
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return F.broadcast(
        spark.createDataFrame(pa.table(list(columns), names=list(names)))
    )


def _build_slot_ranges(spark: SparkSession, plan: Plan) -> DataFrame:
    """Return one row per packing pattern and piece length, with the range of slots it provides for that length."""
    slot_ranges = []
    next_slot = Counter()
    next_sequence = 0
    for pattern, n_bins in sorted(plan.items(), reverse=True):
        offset = 0
        for length, count in pattern:
            slot_ranges.append(
                (
                    length,
                    next_slot[length],
                    next_slot[length] + n_bins * count,
                    count,
                    next_sequence,
                    offset,
                )
            )
            next_slot[length] += n_bins * count
            offset += length * count
        next_sequence += n_bins
    return _create_broadcast_df(
        spark,
        slot_ranges,
        "length",
        "first_seat",
        "end_seat",
        "times",
        "first_sequence",
        "first_offset",
    )


def _assign_slots_by_length(pieces: DataFrame, counts: np.ndarray) -> DataFrame:
    """Add ``seat``, a zero-based slot index per length. Frequent lengths are salted to spread them across tasks."""
    spark = pieces.sparkSession
    # Allocate parts by each length's share of rows or of tokens, whichever is larger, as rows may carry their tokens.
    shares = np.maximum(
        *(
            sizes / max(sizes.sum(), 1)
            for sizes in (counts, counts * np.arange(len(counts)))
        )
    )
    target_parts = (
        shares
        * _PARTS_PER_PARTITION
        * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    part_counts = _create_broadcast_df(
        spark, list(enumerate(target_parts.astype(int) + 1)), "length", "parts"
    )
    salted = pieces.join(part_counts, "length").withColumn(
        "part", F.pmod("draw", "parts")
    )
    part_offsets, next_slot = [], Counter()
    for length, part, size in sorted(
        salted.groupBy("length", "part").count().collect()
    ):
        part_offsets.append((length, part, next_slot[length]))
        next_slot[length] += size
    index_in_part = (
        F.row_number().over(Window.partitionBy("length", "part").orderBy("draw")) - 1
    )
    with_offsets = salted.join(
        _create_broadcast_df(spark, part_offsets, "length", "part", "part_start"),
        ["length", "part"],
    )
    return with_offsets.withColumn("seat", F.col("part_start") + index_in_part)


def pack(pieces: DataFrame, *, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and the row's ``offset`` within that sequence.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Pieces of equal length are
    assigned by row hash, so the result is deterministic. Duplicate rows each get their own slot, existing
    ``sequence_id`` and ``offset`` columns are replaced, and empty input returns no rows. Raises ``ValueError`` if a
    length is null or outside 1 to ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row = F.struct("*")
    length = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(0)
        .cast("bigint")
    )
    pieces = materialize(
        pieces.select(
            length.alias("length"), F.xxhash64(row).alias("draw"), row.alias("row")
        )
    )
    counts = np.zeros(capacity + 1, np.int64)
    for value, count in pieces.groupBy("length").count().collect():
        counts[value] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}")

    slot_ranges = _build_slot_ranges(pieces.sparkSession, plan_bins(counts))
    index_in_range = F.col("seat") - F.col("first_seat")
    return (
        _assign_slots_by_length(pieces, counts)
        .join(slot_ranges, "length")
        .filter((index_in_range >= 0) & (F.col("seat") < F.col("end_seat")))
        .select(
            "row.*",
            (F.col("first_sequence") + F.expr("(seat - first_seat) div times")).alias(
                "sequence_id"
            ),
            (
                F.col("first_offset")
                + index_in_range % F.col("times") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with the concatenated ``ids`` and start ``offsets`` of its pieces."""
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )
