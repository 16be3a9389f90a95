"""Helpers for comparing a Spark result against a reference SQL query."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from obole.sources.tables import SCHEMAS

SPARK_TYPES = {"varchar": "string", "integer": "int"}


def run_sql(statement: str, data_dir: str):
    """Run a statement in DuckDB, with the input tables of ``data_dir`` as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection.sql(statement)


def assert_matches_sql(actual_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point error."""
    expected = run_sql(statement, data_dir)
    types = [str(dtype).lower() for dtype in expected.types]
    assert actual_df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, types)
    ]
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: list, expected: list) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(map(_values_match, got, wanted)), f"{got} instead of {wanted}"


def _sort_key(row: tuple) -> list[str]:
    return [
        repr(round(value, 4) + 0.0 if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
