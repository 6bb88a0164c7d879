"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the tables in a snapshot folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples sorted by their non-float values, so rounding errors cannot affect the order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(
        rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def column_values(df: DataFrame, column_name: str) -> list:
    """Return the sorted values of a column."""
    return sorted(row[0] for row in df.select(column_name).collect())


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    assert len(actual) == len(
        expected
    ), f"rows on one side only: {list(set(actual) ^ set(expected))[:5]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_equal(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that `result` has the same column names, column order, types and rows as the SQL query."""
    actual = result.toArrow()
    expected = run_sql(sql, folder)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(to_sorted_tuples(actual), to_sorted_tuples(expected))


def _values_equal(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance)
    return actual == expected
