"""Helpers for reusing an expensive expression without re-evaluating it."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often ``func`` references it."""
    return F.get(F.transform(F.array(expr), func), 0)


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that downstream filters and lambdas reuse instead of recomputing.

    Catalyst inlines a projected expression into the filters and lambdas that reference it. A single-element
    ``explode`` prevents that for this column; filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_columns_once(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add multiple new columns, each evaluated once. See ``with_column_once``."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in exprs.items())))
        ),
    )
