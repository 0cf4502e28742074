"""Split a table's history into consecutive time periods for incremental loading or replay."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_period_filters(
    df: DataFrame, time_col: str, num_periods: int
) -> list[Column]:
    """Return filters that select ``num_periods`` periods with roughly equal row counts, oldest first.

    Every row with a non-null time falls in exactly one period, and rows with equal times share a period.
    """
    quantiles = [i / num_periods for i in range(1, num_periods)]
    cutoffs = (
        df.agg(
            F.percentile_approx(time_col, quantiles, 100).cast("array<string>")
        ).first()[0]
        if quantiles
        else []
    )
    after_cutoffs = [
        F.col(time_col) > F.lit(cutoff).cast(df.schema[time_col].dataType)
        for cutoff in cutoffs or []
    ]
    return [
        after_start & ~after_end
        for after_start, after_end in pairwise(
            [F.lit(True), *after_cutoffs, F.lit(False)]
        )
    ]
