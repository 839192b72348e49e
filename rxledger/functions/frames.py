"""Helpers for common DataFrame transformations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(column: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + column.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, given as SQL expressions.

    An expression may reference a column added before it. References to a replaced column resolve to its old value.
    """
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in columns.items()}
    )


def select_columns(
    rows: DataFrame, /, *passthrough_cols: str, **columns: str
) -> DataFrame:
    """Select ``passthrough_cols``, followed by named SQL expressions."""
    return rows.selectExpr(
        *passthrough_cols,
        *(f"{expression} AS {name}" for name, expression in columns.items()),
    )


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **agg_exprs: str
) -> DataFrame:
    """Group by ``keys`` and compute named SQL aggregates."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{expression} AS {name}") for name, expression in agg_exprs.items())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return rows.filter(
        " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)
    )


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the row with the highest ``sequence_col`` for each key. Tied rows must be exact duplicates.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_cols = [
        column for column in rows.columns if column not in (*keys, sequence_col)
    ]
    latest_exprs = {
        column: f"max_by({column}, {sequence_col})" for column in value_cols
    }
    return aggregate_by(
        rows, keys, **latest_exprs, **{sequence_col: f"max({sequence_col})"}
    ).select(*rows.columns)
