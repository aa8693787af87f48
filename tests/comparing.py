"""Helpers for comparing Spark results against DuckDB reference queries."""

import math
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wardlens.sources.schema import EXTRACTS

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def _sort_key(row: tuple) -> list:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [repr(non_float_keys), [value for value in row if isinstance(value, float)]]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], *, ordered: bool = False
) -> None:
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for index, (actual_row, expected_row) in enumerate(zip(actual, expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"row {index}: {actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each extract in ``folder``."""
    connection = duckdb.connect()
    for name in EXTRACTS:
        path = Path(folder) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_matches_statement(
    result_df: DataFrame, statement: str, folder: str | Path
) -> None:
    """Assert that column names, types and rows match the query's, including row order if it has a final ORDER BY."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(statement)
        spark_types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert (
            result_df.dtypes == expected_dtypes
        ), f"{result_df.dtypes} instead of {expected_dtypes}"
        ordered = (
            re.search(r"^ORDER BY .*\n(LIMIT .*\n)?\Z", statement, re.MULTILINE)
            is not None
        )
        assert_same_rows(collect_rows(result_df), expected.fetchall(), ordered=ordered)
