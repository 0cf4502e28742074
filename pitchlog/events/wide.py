"""Wide event format, with one string column per qualifier key."""

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlog.events.qualifier_usage import get_distinct_keys
from pitchlog.functions.qualifiers import with_qualifier_map
from pitchlog.schemas import ORIGINAL_WIDE_KEYS

ORIGINAL_COLUMNS = {key: f"q_{key.lower()}" for key in ORIGINAL_WIDE_KEYS}


def assign_column_names(
    keys: Iterable[str], existing_columns: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Extend a mapping from keys to column names, preserving existing assignments.

    Column names are lowercased and punctuation is replaced with underscores. Keys that collide, such
    as Zone and zone, are disambiguated with a numeric suffix: ``q_zone`` and ``q_zone__2``.
    """
    columns = dict(existing_columns or {})
    used_names = set(columns.values())
    for key in (key for key in keys if key not in columns):
        base_name = "q_" + re.sub(r"[^a-z0-9_]+", "_", key.lower())
        candidates = (
            base_name if suffix == 1 else f"{base_name}__{suffix}"
            for suffix in count(1)
        )
        columns[key] = next(name for name in candidates if name not in used_names)
        used_names.add(columns[key])
    return columns


def discover_columns(
    events: DataFrame, existing_columns: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return a column name for every key in ``existing_columns`` or in the events."""
    return assign_column_names(
        sorted(key for (key,) in get_distinct_keys(events).collect()), existing_columns
    )


def _sql_string_literal(text: str) -> str:
    """Hex-encode a string as a SQL literal that is safe for any characters and session escape settings."""
    return f"string(X'{text.encode().hex()}')"


def to_wide(events: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace ``qualifiers`` with the given columns. Unlike a pivot, this needs no shuffle."""
    select_exprs = (
        f"try_element_at(qualifiers, {_sql_string_literal(key)}) AS {name}"
        for key, name in columns.items()
    )
    return with_qualifier_map(events).selectExpr(
        *events.drop("qualifiers").columns, *select_exprs
    )


def to_long(wide_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Collapse the given columns into a ``qualifiers`` map without nulls, and cast ``match_date`` to a date."""
    keys = F.expr(
        f"array({', '.join(map(_sql_string_literal, columns))})::ARRAY<STRING>"
    ).alias("key")
    values = F.expr(f"array({', '.join(columns.values())})::ARRAY<STRING>").alias(
        "cell"
    )
    qualifiers = F.map_from_entries(
        F.filter(F.arrays_zip(keys, values), lambda entry: F.isnotnull(entry["cell"]))
    )
    value_columns = set(columns.values())
    long_df = wide_df.select(
        *(name for name in wide_df.columns if name not in value_columns),
        qualifiers.alias("qualifiers"),
    )
    return long_df.withColumn("match_date", F.col("match_date").cast("date"))


def union_stores(
    long_df: DataFrame,
    wide_df: DataFrame,
    wide_columns: Mapping[str, str],
    keys: Sequence[str],
) -> DataFrame:
    """Union both stores with one column per given key and a ``store`` column identifying the source."""
    all_columns = assign_column_names(keys, wide_columns)
    output_columns = {key: all_columns[key] for key in keys}
    drop_columns = set(wide_columns.values()) - set(output_columns.values())
    long_rows = to_wide(long_df, output_columns).select(
        F.lit("long").alias("store"), "*"
    )
    wide_rows = wide_df.drop(*drop_columns).withColumns(
        {"store": F.lit("wide"), "match_date": F.col("match_date").cast("date")}
    )
    return long_rows.unionByName(wide_rows, allowMissingColumns=True)


def get_match_presence(long_df: DataFrame, wide_df: DataFrame) -> DataFrame:
    """Return every match id in either store, with ``in_long`` and ``in_wide`` flags."""
    is_long = F.col("is_long")
    return (
        long_df.select("match_id", F.lit(True).alias("is_long"))
        .union(wide_df.select("match_id", F.lit(False)))
        .filter(F.isnotnull("match_id"))
        .groupBy("match_id")
        .agg(F.bool_or(is_long).alias("in_long"), F.bool_or(~is_long).alias("in_wide"))
    )
