"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a query in DuckDB against the tables in `data_dir` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def rows_of(df: DataFrame) -> Counter:
    """Collect a DataFrame into a multiset of tuples."""
    return Counter(_to_hashable(row) for row in df.collect())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, column order, types and rows match DuckDB; return the row count."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, types))
        expected_rows = sorted(map(_split_floats, relation.fetchall()), key=repr)
    actual_rows = sorted(map(_split_floats, df.collect()), key=repr)
    actual = Counter(row for row, _ in actual_rows)
    expected = Counter(row for row, _ in expected_rows)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == (
        [],
        [],
    ), "(unexpected, missing)"
    for (_, actual_floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        if actual_floats != expected_floats:
            assert actual_floats == pytest.approx(expected_floats, rel=1e-12)
    return len(actual_rows)


def _to_hashable(row: tuple) -> tuple:
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def _split_floats(row: tuple) -> tuple[tuple, list[float]]:
    exact_values = tuple(
        "float" if isinstance(value, float) else value for value in _to_hashable(row)
    )
    return exact_values, [value for value in row if isinstance(value, float)]
