"""Helpers for comparing Spark results with expected rows, ignoring order and floating-point noise."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so DuckDB must not use them to optimize queries.
    connection.sql("SET disabled_optimizers = 'statistics_propagation'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dicts keyed by column name."""
    return df.toArrow().to_pylist()


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, collect_tuples(data) if isinstance(data, DataFrame) else data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame matches a DuckDB query's column names, types and rows."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual, expected.fetchall())


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, (int, float)):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-11, abs_tol=1e-8)
    return got == want


def _sort_key(row: tuple) -> list[str]:
    def format_value(value) -> str:
        if isinstance(value, float):
            return f"{value + 0.0:.6g}"
        return str(value.timestamp()) if isinstance(value, datetime) else repr(value)

    return [format_value(value) for value in row]
