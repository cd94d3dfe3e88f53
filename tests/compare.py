"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from tidymill.tables import SCHEMAS

_SQL_TYPES = {
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP",
}

Rows = DataFrame | Iterable[Sequence[object]]


def collect_rows(table: Rows) -> list[tuple]:
    return [
        tuple(row)
        for row in (table.collect() if isinstance(table, DataFrame) else table)
    ]


def assert_rows(actual: Rows, expected: Rows, ordered: bool = False) -> None:
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def sql_rows(query: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        columns = [(name, _SQL_TYPES[data_type]) for name, data_type in df.dtypes]
        assert columns == list(
            zip(expected.columns, map(str, expected.types))
        ), f"{columns} != {expected.description}"
        assert_rows(df, expected.fetchall())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-numeric values, then by rounded numbers, so floating-point error cannot change the order."""
    numbers = [
        float(f"{value:.9e}")
        for value in row
        if isinstance(value, (int, float)) and value == value
    ]
    non_numeric = [
        repr(value) if not isinstance(value, (int, float)) or value != value else ""
        for value in row
    ]
    return (
        non_numeric,
        [round(number, 6) for number in numbers],
        [value for value in row if isinstance(value, int)],
    )
