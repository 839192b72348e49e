"""Spark SQL expression helpers for date arithmetic on month-start columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

GRAINS = ("month", "quarter", "year")


def date_literal(value: date) -> str:
    """Format a Python date as a SQL literal."""
    return f"DATE'{value.isoformat()}'"


def add_months(month: date, num_months: int) -> date:
    """Return the first day of the month ``num_months`` away, clamped to Python's supported date range."""
    years, months = divmod(
        min(max(12 * month.year + month.month - 1 + num_months, 12), 12 * 9999 + 11), 12
    )
    return date(years, months + 1, 1)


def month_index(date_expr: str) -> str:
    """Convert a date to a sequential month number, so consecutive months differ by one across year boundaries."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"


def month_diff(start: str, end: str) -> str:
    """Count the calendar months from ``start`` to ``end``. The result is negative if ``end`` is earlier."""
    return f"({month_index(end)} - {month_index(start)})"


def in_months(column: str, months: Iterable[date | None]) -> str:
    """Build a null-safe predicate for whether ``column`` is in ``months``. None matches null dates."""
    conditions = [
        f"{column} <=> {date_literal(month) if month else 'NULL'}" for month in months
    ]
    return f"({' OR '.join(conditions) or 'false'})"


def get_distinct_months(df: DataFrame, column: str) -> list[date | None]:
    """Collect the distinct months in a column, including None. The calendar bounds the result size."""
    return [month for (month,) in df.select(column).distinct().collect()]


def period_start(date_expr: str, grain: str) -> str:
    """Truncate a date to the first day of its month, quarter or year."""
    if grain not in GRAINS:
        raise ValueError(
            f"Figures are monthly, so the grain must be one of {GRAINS}, not {grain!r}"
        )
    return f"trunc({date_expr}, '{grain}')"


def explode_grains(
    monthly_df: DataFrame, month_col: str, grains: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per grain, replacing ``month_col`` with ``grain`` and ``period_start``."""
    period_structs = ", ".join(
        f"('{grain}', {period_start(month_col, grain)})"
        for grain in dict.fromkeys(grains)
    )
    return monthly_df.selectExpr(
        f"inline(array({period_structs})) AS (grain, period_start)", "*"
    ).drop(month_col)
