"""Forecast pharmacy demand from sell-through.

Log demand is modelled as a level, a linear trend and yearly seasonality. One or two years of data for
a single country is too little to estimate these, but a brand's growth and seasonality are similar across
countries. Each country therefore has its own level, while trend and seasonality are pooled per brand.
The fit needs only sums of cross products, which Spark aggregates, so no time series is ever collected.
"""

from __future__ import annotations

from datetime import date
from itertools import combinations, combinations_with_replacement, permutations

from pyspark.sql import DataFrame

from rxledger.functions.exact import deterministic_sum
from rxledger.functions.frames import (
    with_columns,
    filter_not_null,
    select_columns,
    aggregate_by,
)
from rxledger.functions.joins import lookup_join
from rxledger.functions.periods import date_literal, month_diff
from rxledger.functions.scratch import materialise
from rxledger.sources.schemas import BRAND_COUNTRY_KEYS

# SQL templates that take the month offset from the first forecast month. The keys must stay in sorted order.
REGRESSORS = {
    "trend": "{} / 12",
    "wave_a": "sin({} * pi() / 6)",
    "wave_b": "cos({} * pi() / 6)",
}
# Shrinks the coefficients of a brand with little history towards a flat forecast.
RIDGE_PENALTY = 0.5

_CROSS_PRODUCTS = [
    *combinations_with_replacement(REGRESSORS, 2),
    *((term, "level") for term in REGRESSORS),
]


def forecast_demand(
    sellthrough: DataFrame, start: date, horizon: int = 3, min_history: int = 12
) -> DataFrame:
    """Forecast ``horizon`` months from ``start`` for each brand and country with at least ``min_history`` prior months.

    The model is fitted only on months before ``start``. For evaluation, the output also includes the
    mean of those months as a baseline, and the actual units where available.
    """
    series_stats = materialise(_aggregate_series_stats(sellthrough, start, horizon))
    fitted = lookup_join(
        series_stats.filter(f"history >= {min_history:d}"),
        _solve_brand_coefficients(series_stats),
        ["brand_id"],
    )
    forecast_steps = fitted.selectExpr(
        "*", "posexplode(actuals) AS (step, actual_units)"
    )
    adjustment_expr = " + ".join(
        f"{term}_weight * ({template.format('step')} - {term}_mean)"
        for term, template in REGRESSORS.items()
    )
    return select_columns(
        forecast_steps,
        *BRAND_COUNTRY_KEYS,
        month=f"add_months({date_literal(start)}, step)",
        baseline_units="baseline_units",
        actual_units="actual_units",
        # Cap at the log of the largest unit count that the ledger can store.
        forecast_units=f"greatest(expm1(least(coalesce(level_mean + {adjustment_expr}, 0), 43)), 0)",
    )


def _aggregate_series_stats(
    sellthrough: DataFrame, start: date, horizon: int
) -> DataFrame:
    """Compute the regressor means and centred sums of cross products for each series."""
    valid_rows = filter_not_null(
        sellthrough, *BRAND_COUNTRY_KEYS, "month", "units_sold_to_pharmacy"
    )
    monthly = aggregate_by(
        valid_rows, [*BRAND_COUNTRY_KEYS, "month"], units="sum(units_sold_to_pharmacy)"
    )
    # Months with non-positive units are stock-outs or corrections. Exclude them, as they would dominate a log-scale fit.
    observations = with_columns(
        monthly,
        step=month_diff(date_literal(start), "month"),
        fitted_step="IF(step < 0 AND units > 0, step, NULL)",
        level="IF(fitted_step IS NULL, NULL, log1p(units))",
        **{
            term: template.format("fitted_step")
            for term, template in REGRESSORS.items()
        },
    )
    sums = aggregate_by(
        observations,
        BRAND_COUNTRY_KEYS,
        history="count_if(step < 0)",
        baseline_units="avg(units) FILTER (WHERE step < 0)",
        actuals=f"array({', '.join(f'max(units) FILTER (WHERE step = {step})' for step in range(horizon))})",
        points="count(level)",
        **{
            f"{name}_mean": f"try_divide({deterministic_sum(name)}, count(level))"
            for name in (*REGRESSORS, "level")
        },
        **{f"{a}_{b}": deterministic_sum(f"{a} * {b}") for a, b in _CROSS_PRODUCTS},
    )
    return with_columns(
        sums,
        **{
            f"{a}_{b}": f"{a}_{b} - points * {a}_mean * {b}_mean"
            for a, b in _CROSS_PRODUCTS
        },
    )


def _solve_brand_coefficients(series_stats: DataFrame) -> DataFrame:
    """Solve each brand's three normal equations by Cramer's rule. The ridge penalty keeps the system non-singular."""
    pooled = aggregate_by(
        series_stats,
        ["brand_id"],
        **{
            f"{a}_{b}": f"{deterministic_sum(f'{a}_{b}')} + {RIDGE_PENALTY if a == b else 0}"
            for a, b in _CROSS_PRODUCTS
        },
    )

    def determinant(replaced_column: str | None = None) -> str:
        def matrix_entry(row: str, column: str) -> str:
            return (
                f"{row}_level"
                if column == replaced_column
                else "_".join(sorted([row, column]))
            )

        def signed_product(columns: tuple[str, ...]) -> str:
            inversions = sum(
                first > second for first, second in combinations(columns, 2)
            )
            return " * ".join(
                [str((-1) ** inversions), *map(matrix_entry, REGRESSORS, columns)]
            )

        return " + ".join(map(signed_product, permutations(REGRESSORS)))

    coefficients = {
        f"{term}_weight": f"try_divide({determinant(term)}, {determinant()})"
        for term in REGRESSORS
    }
    return select_columns(pooled, "brand_id", **coefficients)
