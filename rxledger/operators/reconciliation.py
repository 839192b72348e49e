"""Reconciliation of governed net revenue against the general ledger (GL) for Finance sign-off."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from rxledger.functions.exact import exceeds_fraction, cast_money
from rxledger.functions.frames import (
    with_columns,
    filter_not_null,
    select_columns,
    aggregate_by,
)
from rxledger.functions.joins import lookup_join, sum_by_key
from rxledger.operators.revenue import get_deduction_columns
from rxledger.sources.schemas import BRAND_COUNTRY_MONTH_KEYS, BRAND_COUNTRY_KEYS

# Maximum allowed difference between governed and GL net revenue, as a fraction of the GL amount.
DEFAULT_TOLERANCE = Decimal("0.02")

VARIANCE_EXPR = "try_divide(double(abs(governed_net_revenue - gl_net_revenue)), double(gl_net_revenue))"


def build_break_condition(tolerance: Decimal | float = DEFAULT_TOLERANCE) -> str:
    """Build a SQL predicate for positive GL net revenue whose variance is strictly greater than ``tolerance``."""
    exceeds_tolerance = exceeds_fraction(
        "abs(governed_net_revenue - gl_net_revenue)", "gl_net_revenue", tolerance
    )
    return f"gl_net_revenue > 0 AND {exceeds_tolerance}"


def aggregate_governed_revenue(fact: DataFrame, *extra_columns: str) -> DataFrame:
    """Sum net revenue (as ``governed_net_revenue``) and any ``extra_columns`` by brand, country and month."""
    extra_aggs = {column: f"sum({column})" for column in extra_columns}
    return aggregate_by(
        fact,
        BRAND_COUNTRY_MONTH_KEYS,
        governed_net_revenue="sum(net_revenue)",
        **extra_aggs,
    )


def find_breaks(
    fact: DataFrame, gl: DataFrame, tolerance: Decimal | float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return GL rows outside tolerance of their governed total. ``variance_pct`` is a fraction: 0.05 means 5%.

    Only positive GL amounts with a matching governed total are compared; :func:`find_exceptions` covers the rest.
    """
    breaks_df = _join_and_filter_breaks(aggregate_governed_revenue(fact), gl, tolerance)
    return select_columns(
        breaks_df,
        *BRAND_COUNTRY_MONTH_KEYS,
        "governed_net_revenue",
        "gl_net_revenue",
        variance_pct=VARIANCE_EXPR,
    )


def find_exceptions(
    fact: DataFrame, gl: DataFrame, tolerance: Decimal | float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return every unreconciled brand-country-month, including unmatched keys, duplicate GL rows and null amounts."""
    keys = [*BRAND_COUNTRY_KEYS, "month"]
    totals_df = sum_by_key(
        keys,
        select_columns(
            fact,
            *BRAND_COUNTRY_KEYS,
            month="sale_month",
            governed_net_revenue="net_revenue",
            fact_rows="1",
            gl_rows="0",
        ),
        select_columns(
            gl,
            *BRAND_COUNTRY_KEYS,
            "gl_net_revenue",
            month="gl_month",
            fact_rows="0",
            gl_rows="1",
        ),
    )
    classified_df = select_columns(
        filter_not_null(totals_df, *keys),
        *keys,
        "governed_net_revenue",
        gl_net_revenue=cast_money("gl_net_revenue"),
        gl_rows="gl_rows",
        difference="governed_net_revenue - gl_net_revenue",
        status=f"""CASE
            WHEN gl_rows = 0 THEN 'missing_in_gl'
            WHEN fact_rows = 0 THEN 'missing_in_fact'
            WHEN gl_rows > 1 THEN 'repeated_gl'
            WHEN difference IS NULL THEN 'no_amount'
            WHEN {exceeds_fraction("abs(difference)", "abs(gl_net_revenue)", tolerance)} THEN 'break'
        END""",
    )
    return filter_not_null(classified_df, "status")


def explain_breaks(
    fact: DataFrame, gl: DataFrame, tolerance: Decimal | float = DEFAULT_TOLERANCE
) -> DataFrame:
    """For each break, identify the single deduction whose omission from the GL would explain the gap."""
    deduction_columns = get_deduction_columns(fact)
    breaks_df = _join_and_filter_breaks(
        aggregate_governed_revenue(fact, *deduction_columns.values()), gl, tolerance
    )
    candidate_structs = ", ".join(
        f"(abs(gap - {column}) AS distance, {index} AS place, '{name}' AS cause, gap - {column} AS residual)"
        for index, (name, column) in enumerate(deduction_columns.items())
    )
    closest_match_df = with_columns(
        breaks_df,
        gap="gl_net_revenue - governed_net_revenue",
        closest=f"least({candidate_structs})",
        too_far=exceeds_fraction("closest.distance", "gl_net_revenue", tolerance),
    )
    return select_columns(
        closest_match_df,
        *BRAND_COUNTRY_MONTH_KEYS,
        "gl_net_revenue",
        "gap",
        likely_cause="IF(too_far, 'unexplained', closest.cause)",
        residual="IF(too_far, gap, closest.residual)",
    )


def to_gl_schema(fact: DataFrame) -> DataFrame:
    """Sum governed gross and net revenue by brand, country and month, using the GL column names."""
    totals_df = aggregate_by(
        fact,
        BRAND_COUNTRY_MONTH_KEYS,
        gl_gross_revenue=cast_money("sum(gross_revenue)"),
        gl_net_revenue="sum(net_revenue)",
    )
    return totals_df.withColumnRenamed("sale_month", "gl_month")


def _join_and_filter_breaks(
    governed_df: DataFrame, gl: DataFrame, tolerance: Decimal | float
) -> DataFrame:
    gl_revenue_df = select_columns(
        gl, *BRAND_COUNTRY_KEYS, "gl_net_revenue", sale_month="gl_month"
    )
    return lookup_join(
        gl_revenue_df, governed_df, BRAND_COUNTRY_MONTH_KEYS, "inner"
    ).filter(build_break_condition(tolerance))
