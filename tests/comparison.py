"""Compare Spark results with DuckDB's over the same tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from firmario.register import SCHEMAS


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_query(data_dir: str, sql: str) -> list[tuple]:
    return database(data_dir).sql(sql).fetchall()


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        # Scale slightly so that short binary fractions do not fall exactly on a rounding boundary.
        return float(f"{value * 1.000000123:.8g}")
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def _count_rows(rows: DataFrame | Iterable) -> Counter:
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared to eight significant digits."""
    actual_counts = _count_rows(actual)
    expected_counts = _count_rows(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (unexpected[:3], missing[:3]) == (
        [],
        [],
    ), f"{len(unexpected)} unexpected, {len(missing)} missing"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = database(data_dir).sql(sql)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
