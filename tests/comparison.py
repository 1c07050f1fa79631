"""Helpers for comparing Spark results with DuckDB queries or expected rows."""

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from offblock import statements

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(folder: str):
    """Open a DuckDB connection with each input table in ``folder`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def fetch_duckdb_rows(folder: str, sql: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may include the library's statements by name."""
    with connect(folder) as connection:
        return connection.sql(statements.expand_includes(sql)).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Unlike ``explain``, this prints nothing, so it is thread-safe."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_partitions(df: DataFrame) -> int:
    """Return the number of warehouse table partitions that the plan scans."""
    return int(re.search(r"InMemoryFileIndex\((\d+) paths\)", get_physical_plan(df))[1])


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_order
    )
    expected_rows = sorted(expected, key=_order)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, folder: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    with connect(folder) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types, strict=True))
        assert (
            actual.dtypes == expected_dtypes
        ), f"{actual.dtypes} is not {expected_dtypes}"
        assert_same_rows(actual, expected.fetchall())


def _order(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [
        float(f"{value:.6e}") for value in row if isinstance(value, float)
    ]
    return exact_values, [value is None for value in row], rounded_floats


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-9)
    return one == other
