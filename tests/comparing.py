"""Helpers for comparing Spark results with DuckDB results and expected rows computed in Python."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with naive UTC timestamps regardless of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        (tuple(map(_normalize_value, row)) for row in zip(*column_values, strict=True)),
        key=_row_sort_key,
    )


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows, ignoring order and small floating-point differences."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sorted(expected, key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_approx_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert_rows(actual, collect_sorted_rows(expected))


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan, or the final plan if an action has already run."""
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _row_sort_key(row: tuple) -> list:
    def normalize_float(value):
        if isinstance(value, float):
            return math.inf if math.isnan(value) else float(f"{value:.5g}")
        return value

    exact_keys = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    return [
        exact_keys,
        [normalize_float(value) for value in row if isinstance(value, float)],
    ]


def _approx_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=3e-7, abs_tol=1e-10) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
