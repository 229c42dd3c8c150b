"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from skyledger.schemas import TABLE_SCHEMAS

SPARK_TYPE_NAMES = {
    "blob": "binary",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "varchar": "string",
}


def open_tables(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return connection


def run_sql(folder: str, statement: str) -> list[tuple]:
    return open_tables(folder).sql(statement).fetchall()


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value + 0.0:.6g}" if isinstance(value, float) else value for value in row]
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates. Either side may be a DataFrame."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            rows_match = len(actual_row) == len(expected_row) and all(
                map(_values_equal, actual_row, expected_row)
            )
            assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _spark_type_name(duckdb_type) -> str:
    name = str(duckdb_type).lower()
    if name.endswith("[]"):
        return f"array<{_spark_type_name(name[:-2])}>"
    return SPARK_TYPE_NAMES.get(name, name)


def assert_matches_sql(actual_df: DataFrame, folder: str, statement: str) -> int:
    """Assert that the schema and rows match the DuckDB query result, and return the row count."""
    expected = open_tables(folder).sql(statement)
    expected_dtypes = list(zip(expected.columns, map(_spark_type_name, expected.types)))
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"found {actual_df.dtypes}, expected {expected_dtypes}"
    expected_rows = expected.fetchall()
    assert_same_rows(actual_df, expected_rows)
    return len(expected_rows)
