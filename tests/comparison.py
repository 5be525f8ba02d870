"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same data folder."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type


def run_sql(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in Path(folder).glob("*.parquet"):
            files = f"{table}/*.parquet" if table.is_dir() else table
            connection.sql(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, using floating-point values only as tiebreakers."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    values = [
        table[name].to_pylist(maps_as_pydicts="strict")
        for name in columns or table.column_names
    ]
    return sorted(zip(*values), key=_sort_key)


def _sort_key(row: tuple) -> list:
    comparable = [value for value in row if not isinstance(value, dict)]
    comparable.sort(key=lambda value: isinstance(value, float))
    return [
        (type(value).__name__, 0 if value is None else value) for value in comparable
    ]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    """Assert that the DataFrame has the same column names, column types and rows as the query result."""
    expected = run_sql(folder, query)
    expected_dtypes = [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(collect_sorted_rows(df), collect_sorted_rows(expected))
