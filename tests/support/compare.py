"""Compare query results with expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pitchlog.schemas import INPUT_TABLES


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_column(df: DataFrame, column: str) -> list:
    return sorted(value for (value,) in df.select(column).collect())


def _sort_key(row: Mapping) -> list[str]:
    non_float_values = [
        repr(row[name]) for name in sorted(row) if not isinstance(row[name], float)
    ]
    columns_ids_first = sorted(row, key=lambda name: (not name.endswith("id"), name))
    float_values = [
        row[name] + 0.0 for name in columns_ids_first if isinstance(row[name], float)
    ]
    return non_float_values + [f"{value:.6f}" for value in float_values]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_rows(result: DataFrame | list[dict], expected: Iterable[Mapping]) -> None:
    """Assert that rows match one to one in column names, types and values, ignoring order and float rounding error."""
    actual_rows = sorted(
        collect_rows(result) if isinstance(result, DataFrame) else result, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} instead of {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"\n{actual_row}\ninstead of\n{expected_row}"
