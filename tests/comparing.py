"""Helpers for order-insensitive row comparison and for checking results against reference SQL."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fleetjolt.queries.plain_sql import load_statement
from fleetjolt.sources.warehouse import TABLES


def _sort_key(row: Sequence) -> list[str]:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values + [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicate counts, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        differences = [
            (index, a, b)
            for index, (a, b) in enumerate(zip(actual_row, expected_row, strict=True))
            if not _values_match(a, b)
        ]
        assert not differences, f"{differences} in the row starting {actual_row[:4]}"


def run_duckdb_query(folder: Path | str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the folder's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_reference_sql(
    result_df: DataFrame, folder: Path | str, query_name: str
) -> None:
    """Assert that the result has the same columns and rows as the named reference SQL query."""
    expected_columns, expected_rows = run_duckdb_query(
        folder, load_statement(query_name)
    )
    assert (
        result_df.columns == expected_columns
    ), f"{result_df.columns} instead of {expected_columns}"
    assert_same_rows(result_df.collect(), expected_rows)
