"""Compare a DataFrame with a DuckDB result by column names, types and rows, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

INPUTS = (
    "raw_orders",
    "drop_files",
    "drop_lines",
    "stored_customers",
    "stored_products",
    "stored_facts",
    "stored_fact_names",
)
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUTS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_rows(rows: list) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        floats_last = sorted(enumerate(row), key=lambda item: item[0] in float_indices)
        return [
            (value is not None, round(value, 5) if isinstance(value, float) else value)
            for _, value in floats_last
        ]

    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-7)
    return left == right


def assert_same_rows(actual: list, expected: list) -> None:
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(df.collect(), expected.fetchall())


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default all), sorted nulls first. One column gives a flat list."""
    rows = _sort_rows((df.select(*columns) if columns else df).collect())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_df_rows_equal(df: DataFrame, *expected: dict) -> None:
    """Assert that ``df`` has exactly these rows, in any order, as dicts keyed by column name."""
    assert_same_rows(
        df.collect(), [[row[name] for name in df.columns] for row in expected]
    )
