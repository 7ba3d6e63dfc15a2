"""Helpers for comparing job output with DuckDB reference results computed from the same input tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from muster.sources.schemas import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
    return connection


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates and ignoring order. Doubles are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with create_duckdb_connection(data_dir) as connection:
        cursor = connection.execute(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES.get(str(data_type), str(data_type).lower()))
            for name, data_type, *_ in cursor.description
        ]
        assert (
            result_df.dtypes == expected_dtypes
        ), f"found {result_df.dtypes}, expected {expected_dtypes}"
        assert_same_rows(result_df.collect(), cursor.fetchall())


def collect_sorted_rows(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting dates to strings so that tests can compare against literals."""
    rows = (table.select(*columns) if columns else table).collect()
    normalized_rows = [
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in rows
    ]
    return sorted(
        normalized_rows, key=lambda row: [(value is not None, value) for value in row]
    )
