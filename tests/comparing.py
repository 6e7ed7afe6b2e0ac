"""Helpers for comparing Spark results with DuckDB results or with each other, ignoring row order."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def rows_of(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries. Arrow preserves wall-clock timestamps regardless of time zone."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        result.explain()
    return output.getvalue()


def index_by_key(result: DataFrame, *keys: str) -> dict:
    """Index rows by one column or a tuple of columns, asserting that the key is unique."""
    rows = rows_of(result)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def sql_rows(connection: duckdb.DuckDBPyConnection, query: str) -> list[dict]:
    return rows_of(connection.sql(query).to_arrow_table())


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-9,
) -> None:
    actual, expected = (
        sorted(rows if isinstance(rows, list) else rows_of(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            _is_close(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"\n{actual_row}\n!=\n{expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> tuple:
    """Build a sort key with exact values first, so floating-point rounding differences do not reorder rows."""
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    return exact_values, [
        value
        for value in row.values()
        if isinstance(value, float) and not math.isnan(value)
    ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return type(actual) is type(expected) and actual == expected
