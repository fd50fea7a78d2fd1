"""Compare a Spark result with the result of a DuckDB SQL query over the same data directory."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for every Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str | Path, abs_tol: float = 1e-9
) -> None:
    """Assert that `df` matches the query's columns and rows, ignoring row order and floating-point rounding."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        assert df.columns == relation.columns
        expected = relation.fetchall()
    actual = list(
        zip(*[column.to_pylist() for column in df.toArrow().columns], strict=True)
    )
    assert_same_rows(actual, expected, abs_tol)


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], abs_tol: float = 1e-9
) -> None:
    """Assert that both lists contain the same rows, ignoring order."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order), strict=False
    ):
        assert actual_row == expected_row or all(
            _is_close(a, b, abs_tol)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def _order(row: tuple) -> tuple:
    non_float_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        non_float_values,
        [value for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _is_close(actual: object, expected: object, abs_tol: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=abs_tol)
    return actual == expected
