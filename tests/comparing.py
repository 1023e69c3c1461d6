"""Helpers for comparing Spark results with expected rows."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from delayline import schemas


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in a dataset directory."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        path = Path(data_dir, f"{name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(name)
    return connection


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC regardless of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(
    actual: DataFrame | list[tuple], expected, ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicates, within floating-point tolerance."""
    actual_rows = (
        collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    )
    expected_rows = [tuple(map(_normalize_value, row)) for row in expected]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:10]}"
    if not ordered:
        float_indices = {
            i for row in actual_rows for i, v in enumerate(row) if isinstance(v, float)
        }

        def sort_key(row: tuple) -> tuple:
            exact = [
                repr(value) for i, value in enumerate(row) if i not in float_indices
            ]
            floats = [row[i] for i in sorted(float_indices)]
            return exact, [
                (v is None, v != v, round(v, 6) if v and v == v else 0) for v in floats
            ]

        actual_rows, expected_rows = sorted(actual_rows, key=sort_key), sorted(
            expected_rows, key=sort_key
        )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_matches_sql(
    result: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that the result has the same columns and rows as ``sql`` run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = pa.table(connection.sql(sql))
    assert result.columns == expected.column_names
    assert_rows(result, collect_rows(expected), ordered)
