"""Assertion helpers that compare query results, ignoring row order."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from fieldlake.sources.tables import SCHEMAS, table_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    actual = _sort_rows(actual_df.collect())
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection.execute(sql)


def assert_matches_sql(
    actual_df: DataFrame, data_dir: str, sql: str, may_be_empty: bool = False
) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    cursor = run_sql(data_dir, sql)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower()))
        for name, duckdb_type, *_ in cursor.description
    ]
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"found {actual_df.dtypes}, expected {expected_dtypes}"
    expected = cursor.fetchall()
    assert expected or may_be_empty, "the tables give this query nothing to return"
    assert_rows_equal(actual_df, expected)
