"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.sources.tables import TABLE_SCHEMAS


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps as naive UTC datetimes."""
    return sort_rows(
        arrow_to_tuples((df.select(*columns) if columns else df).toArrow())
    )


def collect_values(df: DataFrame, column: str) -> list:
    """Collect the values of one column as a sorted list."""
    return [value for (value,) in collect_rows(df, column)]


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to tuples, preserving row order."""
    return list(
        zip(*(column.to_pylist() for column in _strip_timezones(table).columns))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows ascending with nulls last, matching the library's tie-breaking order."""
    return sorted(rows, key=nulls_last)


def nulls_last(row: Iterable) -> tuple:
    """Return a sort key that orders nulls last."""
    return tuple((True, 0) if value is None else (False, value) for value in row)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect(config={"threads": 2})
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run `sql` in DuckDB against the tables in `data_dir` and return the sorted rows."""
    with connect_duckdb(data_dir) as connection:
        return sort_rows(arrow_to_tuples(connection.sql(sql).to_arrow_table()))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same columns, types and rows as the DuckDB result for `sql`."""
    with connect_duckdb(data_dir) as connection:
        expected = _strip_timezones(connection.sql(sql).to_arrow_table())
    actual = _strip_timezones(df.toArrow())
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_close(
        sort_rows(arrow_to_tuples(actual)), sort_rows(arrow_to_tuples(expected))
    )


def assert_close(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal, comparing floats with a relative tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if not all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ):
            assert actual_row == expected_row


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))
