"""Helpers for comparing query results against independent reference SQL run in DuckDB."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import duckdb
import pytest

from paycanon.functions.times import to_utc


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [
            {
                name: to_utc(value) if isinstance(value, datetime) else value
                for name, value in zip(column_names, row)
            }
            for row in result.fetchall()
        ]


def assert_same_rows(
    actual: list[dict], expected: list[dict], in_order: bool = False
) -> None:
    """Assert that the rows match, ignoring order unless ``in_order`` is set. Only floats are compared with a tolerance."""
    assert len(actual) == len(expected)
    if not in_order:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _sort_key(row: dict) -> list:
    return [
        (value is None, float(f"{value:.6g}") if isinstance(value, float) else value)
        for value in row.values()
    ]
