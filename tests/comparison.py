"""Helpers for comparing a DataFrame with the result of a SQL query over the same input tables."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(query: str, input_dir: str) -> list[dict]:
    """Run a query in DuckDB and return its rows, registering each Parquet table in ``input_dir`` as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, converting timestamps to naive UTC datetimes."""

    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [
        {name: to_naive_utc(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    rows = sorted(collect_rows(df.select(*columns)), key=_sort_key)
    return [
        tuple(row.values()) if len(columns) > 1 else next(iter(row.values()))
        for row in rows
    ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because their values depend on summation order.
    """
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} instead of {expected_row}"


def _values_match(actual, expected) -> bool:
    if type(actual) is not type(expected):
        return False
    return (
        math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
        if isinstance(actual, float)
        else actual == expected
    )


def _sort_key(row: dict) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row.values()
    ]
