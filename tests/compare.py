"""Helpers for comparing Spark results with DuckDB query results and plain Python rows."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from threadtone.schemas import TABLE_SCHEMAS


def collect_dicts(df: DataFrame, *columns: str) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to timezone-aware UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [_normalize_timestamp(row) for row in table.to_pylist()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df, *columns)), key=_sort_key
    )


def run_sql(query: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows as dictionaries."""
    with duckdb.connect() as conn:
        conn.execute("set timezone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"create view {name} as select * from read_parquet('{files}')"
                )
        return [
            _normalize_timestamp(row)
            for row in conn.sql(query).to_arrow_table().to_pylist()
        ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a 1e-9 relative tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if actual:
        assert list(actual[0]) == list(expected[0])
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_key), sorted(expected, key=_row_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"\n{actual_row}\ninstead of\n{expected_row}"


def _normalize_timestamp(value):
    if isinstance(value, dict):
        return {
            name: _normalize_timestamp(field_value)
            for name, field_value in value.items()
        }
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(values) -> list:
    return [
        (value is not None, repr(value) if isinstance(value, dict | list) else value)
        for value in values
    ]


def _row_key(row: dict) -> str:
    return repr(
        [value for value in row.values() if not isinstance(value, float | list)]
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[name], wanted[name]) for name in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return type(got) is type(wanted) and got == wanted
