"""Frequent subsequence mining by extending prefixes one item at a time (PrefixSpan; Pei et al., ICDE 2001)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlog.operators.skew import SaltedRows
from pitchlog.sources.scratch import materialize, materialize_with_metrics


def find_frequent_subsequences(
    sequences_df: DataFrame, support_col: str, min_support: int
) -> DataFrame:
    """Return every ``pattern`` (an ordered subsequence, gaps allowed) with total support of at least ``min_support``.

    ``sequences_df`` has an ``items`` array and count columns, including ``support_col``. Each count is summed
    over the sequences that contain the pattern. Pattern length is unbounded.
    """
    count_columns = sequences_df.drop("items").columns
    sums = [F.sum(name).alias(name) for name in count_columns]
    suffix = F.slice(
        "items",
        F.array_position("items", F.col("item")).cast("int") + 1,
        F.size("items"),
    )
    # Projected database: each sequence's suffix after a pattern's first occurrence. Identical suffixes are aggregated.
    projected_df = sequences_df.withColumn("pattern", F.slice("items", 1, 0))
    results = []
    while True:
        extended_df = projected_df.withColumn(
            "item", F.explode(F.array_distinct("items"))
        ).select(
            F.array_append("pattern", F.col("item")).alias("pattern"),
            suffix.alias("items"),
            *count_columns
        )
        patterns_df = extended_df.groupBy("pattern").agg(
            *sums, F.count("*").alias("count")
        )
        frequent_df, (num_frequent,) = materialize_with_metrics(
            patterns_df.filter(F.col(support_col) >= min_support), F.count("*")
        )
        results.append(frequent_df.drop("count"))
        if not num_frequent:
            return reduce(DataFrame.union, results)
        # Patterns are counted first so that only suffixes that can extend a frequent pattern are shuffled.
        salted_suffixes = SaltedRows(
            extended_df.filter(F.size("items") > 0),
            ["pattern"],
            ["items"],
            counts=frequent_df,
        )
        pruned_df = salted_suffixes.join(frequent_df.select("pattern"), "left_semi")
        projected_df = materialize(pruned_df.groupBy("pattern", "items").agg(*sums))
