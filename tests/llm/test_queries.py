"""Test queries that can be expressed in SQL against their reference SQL."""

import duckdb
import pytest

from pitchlog.llm import queries
from pitchlog.llm.__main__ import main
from pitchlog.plain_sql import load_sql
from tests.support.compare import assert_rows


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "near_duplicate_documents"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(load_sql("llm", name))
        expected = [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
    assert_rows(getattr(queries, name)(spark, data_dir), expected)


def test_cli_writes_query_result(spark, data_dir, tmp_path):
    main(["document_licenses", data_dir, str(tmp_path / "found")], spark)
    output_df, input_df = (
        spark.read.parquet(path)
        for path in (str(tmp_path / "found"), f"{data_dir}/documents.parquet")
    )
    assert output_df.count() == input_df.count()
