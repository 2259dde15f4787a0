"""Helpers for order-independent comparison of job output with expected rows."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from scorewire.sources.archive import TABLES
from scorewire.specification import DECODED_CTES


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return value


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with UTC timestamps regardless of the system or session time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [_normalize_value(row) for row in table.to_pylist()]


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the result has exactly the expected rows, including duplicates, in any order."""
    actual_rows = sorted(collect_rows(result), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(row) and all(
            map(_values_match, actual_row, row)
        ), f"{actual_row} is not {row}"
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:3],
        expected_rows[len(actual_rows) :][:3],
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables of an archive."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(table.path(data_dir))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def query_decoded(data_dir: str, sql: str) -> list[tuple]:
    """Run a SQL query against the decoded CTEs of an archive and return its rows."""
    return collect_rows(run_sql(data_dir, f"WITH {DECODED_CTES} {sql}"))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows."""
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} is not {expected_field}"
    assert_rows(actual, collect_rows(expected))
