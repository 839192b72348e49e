"""Helpers for comparing Spark results with DuckDB reference queries and expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from threading import Lock

import duckdb
from pyspark.sql import DataFrame

from rxledger.sources.schemas import SCHEMAS

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}

_EXPLAIN_LOCK = Lock()


def database(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``source_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Only floats are compared with a tolerance."""

    def sort_key(row: tuple) -> tuple:
        strings_and_nulls = [
            repr(value) for value in row if isinstance(value, str) or value is None
        ]
        other_values = [
            value
            for value in row
            if not isinstance(value, (str, float)) and value is not None
        ]
        doubles = [value for value in row if isinstance(value, float)]
        return (
            [value is None for value in row],
            strings_and_nulls,
            other_values,
            doubles,
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12)
        return left == right

    actual, expected = sorted(map(tuple, actual), key=sort_key), sorted(
        map(tuple, expected), key=sort_key
    )
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not all(map(values_match, actual_row, expected_row))
    ]
    assert mismatches[:3] == []
    assert [len(row) for row in actual] == [len(row) for row in expected]


def get_column_types(relation: duckdb.DuckDBPyRelation) -> list[tuple[str, str]]:
    """Return the name and Spark type name of each column."""
    duckdb_types = [str(dtype).lower() for dtype in relation.types]
    return [
        (name, SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(relation.columns, duckdb_types)
    ]


def assert_same_result(df: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that the column names, types and rows match."""
    assert df.dtypes == get_column_types(expected)
    assert_same_rows(df.collect(), expected.fetchall())


def assert_matches_sql(df: DataFrame, query: str, source_dir: str) -> None:
    """Assert that ``df`` matches the result of running ``query`` in DuckDB on the tables in ``source_dir``."""
    with database(source_dir) as connection:
        assert_same_result(df, connection.sql(query))


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect one or more columns into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. After execution, only the final adaptive plan is returned."""
    with _EXPLAIN_LOCK, redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue().split("== Initial Plan ==")[0]
