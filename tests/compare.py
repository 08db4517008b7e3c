"""Helpers for comparing Spark results with DuckDB and with each other."""

import csv
import math
from collections import Counter
from pathlib import Path

import duckdb

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def same_value(left, right):
    """Check equality, using a 1e-9 tolerance for floats and treating NaNs as equal."""
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, ignoring order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(same_value, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [str(dtype).lower() for dtype in expected.types]
        expected_dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, types)
        ]
        assert (
            df.dtypes == expected_dtypes
        ), f"got {df.dtypes}, expected {expected_dtypes}"
        assert_same_rows(df.collect(), expected.fetchall())


def csv_rows(export_dir):
    """Read the rows of a CSV export as dictionaries using Python's ``csv`` module."""
    rows = []
    for path in sorted(Path(export_dir).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def collect_gold_rows(store):
    """Collect the rows of each gold table into a Counter, skipping CSV exports."""
    tables = [name for name in store.tables("gold") if not name.endswith("_csv")]
    return {name: Counter(store.read(name).collect()) for name in tables}


def fetch_rows(data_dir, sql):
    """Run a DuckDB query against ``data_dir`` and return the rows as dictionaries."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
