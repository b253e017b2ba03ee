"""Helpers for comparing a job's result with its reference SQL query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_in_duckdb(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run `query` against the Parquet tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in deterministic order, nulls first."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float values first, then by floats, which may differ by rounding error."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (False, None) if isinstance(value, float) else (value is not None, value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, counting duplicates. Floats use a relative tolerance of 1e-9."""
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, column order and rows as the result of `query`."""
    columns, expected = run_in_duckdb(query, data_dir)
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(found) is type(wanted) and found == wanted
