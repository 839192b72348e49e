"""Time series, growth and brand rankings for governed metrics.

Rows are aggregated by month before any window function runs, so the calendar bounds the rows per task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.exact import (
    cast_money,
    cast_money_or_zero,
    percent,
    exact_divide,
)
from rxledger.functions.frames import (
    with_columns,
    filter_not_null,
    select_columns,
    aggregate_by,
)
from rxledger.functions.periods import date_literal, month_index, period_start
from rxledger.functions.windows import ROWS_THROUGH_CURRENT, over, rank_descending
from rxledger.operators.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    with_country_attributes,
)
from rxledger.operators.revenue import get_deduction_columns
from rxledger.sources.schemas import BRAND_COUNTRY_MONTH_KEYS, BRAND_COUNTRY_KEYS


def _build_month_lag_expr(
    column: str, partition_keys: tuple[str, ...], months: int
) -> str:
    """Return SQL for ``column`` lagged by exactly ``months`` calendar months, or null if that month is missing."""
    frame = f"RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING"
    return f"max({column}) {over(partition_keys, month_index('sale_month'), frame)}"


def build_revenue_time_series(
    fact: DataFrame, start_date: date = CALENDAR_START, end_date: date = CALENDAR_END
) -> DataFrame:
    """Return monthly net revenue per brand and country, with year-to-date and trailing totals.

    A month is included if its first day falls within the date range. Months without sales are filled
    with 0, so trend lines have no gaps and a trailing total always covers the same length of time.
    """
    first_month = f"date_add(last_day(date_sub({date_literal(start_date)}, 1)), 1)"
    months = f"sequence({first_month}, greatest({first_month}, {date_literal(end_date)}), INTERVAL 1 MONTH)"
    in_range_df = filter_not_null(fact, *BRAND_COUNTRY_KEYS).filter(
        f"sale_month BETWEEN {date_literal(start_date)} AND {date_literal(end_date)}"
    )
    monthly_df = aggregate_by(
        in_range_df, BRAND_COUNTRY_MONTH_KEYS, net="sum(net_revenue)"
    )
    series_df = aggregate_by(
        monthly_df,
        BRAND_COUNTRY_KEYS,
        net_by_month="map_from_entries(collect_list((sale_month, net)))",
    )

    dense_df = series_df.selectExpr(
        *BRAND_COUNTRY_KEYS, "net_by_month", f"explode({months}) AS month"
    )
    dense_df = select_columns(
        dense_df,
        *BRAND_COUNTRY_KEYS,
        "month",
        net_revenue=cast_money_or_zero("net_by_month[month]"),
    )
    cumulative_df = with_columns(
        dense_df,
        so_far=f"sum(net_revenue) {over(BRAND_COUNTRY_KEYS, 'month', ROWS_THROUGH_CURRENT)}",
    )

    def build_trailing_sum_expr(window_months: int) -> str:
        return cast_money(
            f"so_far - lag(so_far, {window_months}, 0) {over(BRAND_COUNTRY_KEYS, 'month')}"
        )

    return select_columns(
        cumulative_df,
        *dense_df.columns,
        year_to_date=f"sum(net_revenue) {over([*BRAND_COUNTRY_KEYS, 'year(month)'], 'month', ROWS_THROUGH_CURRENT)}",
        trailing_3_months=build_trailing_sum_expr(3),
        trailing_12_months=build_trailing_sum_expr(12),
    )


def compute_period_growth(fact: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year net revenue growth per brand.

    Growth is relative to the absolute prior value, so recovering from a loss counts as growth.
    """
    keys = ["brand_id", "sale_month"]
    lagged_df = with_columns(
        aggregate_by(
            filter_not_null(fact, *keys), keys, net_revenue="sum(net_revenue)"
        ),
        prior_month_net=_build_month_lag_expr("net_revenue", ("brand_id",), 1),
        prior_year_net=_build_month_lag_expr("net_revenue", ("brand_id",), 12),
    )
    return with_columns(
        lagged_df,
        month_growth_pct=percent(
            "net_revenue - prior_month_net", "abs(prior_month_net)", 1
        ),
        year_growth_pct=percent(
            "net_revenue - prior_year_net", "abs(prior_year_net)", 1
        ),
    )


def find_opposite_unit_trends(fact: DataFrame) -> DataFrame:
    """Return the months in which shipments rose while sell-through fell (stock build-up), or vice versa."""
    monthly_df = aggregate_by(
        filter_not_null(fact, *BRAND_COUNTRY_MONTH_KEYS),
        BRAND_COUNTRY_MONTH_KEYS,
        shipped="sum(units_sold)",
        sold_on="sum(units_sellthrough)",
    )
    changes_df = select_columns(
        monthly_df,
        *BRAND_COUNTRY_MONTH_KEYS,
        ship_in_change=f"shipped - {_build_month_lag_expr('shipped', BRAND_COUNTRY_KEYS, 1)}",
        sellthrough_change=f"sold_on - {_build_month_lag_expr('sold_on', BRAND_COUNTRY_KEYS, 1)}",
    )
    diverging_df = changes_df.filter(
        "sign(ship_in_change) * sign(sellthrough_change) < 0"
    )
    return with_columns(
        diverging_df, signal="IF(ship_in_change > 0, 'stock_build', 'stock_drawdown')"
    )


def build_revenue_waterfall(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Build a gross-to-net waterfall per region and quarter, with the running balance after each deduction."""
    deduction_columns = get_deduction_columns(fact)
    sum_exprs = {
        column: f"sum({column})"
        for column in ("gross_revenue", *deduction_columns.values())
    }
    invoiced_df = with_columns(
        filter_not_null(fact, "gross_revenue"),
        quarter_start=period_start("sale_month", "quarter"),
    )
    country_totals_df = aggregate_by(
        invoiced_df, ["country_id", "quarter_start"], **sum_exprs
    )
    keys = ["region", "quarter_start"]
    region_totals_df = aggregate_by(
        with_country_attributes(country_totals_df, countries), keys, **sum_exprs
    )

    amount_exprs = {
        "gross": "gross_revenue",
        **{name: f"-{column}" for name, column in deduction_columns.items()},
    }
    stack_args = ", ".join(
        f"{step_no}, '{name}', {cast_money(sql)}"
        for step_no, (name, sql) in enumerate(amount_exprs.items(), 1)
    )
    unpivoted_df = region_totals_df.selectExpr(
        "*", f"stack({len(amount_exprs)}, {stack_args}) AS (step_no, step, amount)"
    )
    return select_columns(
        unpivoted_df,
        *keys,
        "step_no",
        "step",
        "amount",
        remaining=f"sum(amount) {over(keys, 'step_no', ROWS_THROUGH_CURRENT)}",
        pct_of_gross=percent("amount", "gross_revenue", 2),
    )


def build_revenue_bridge(fact: DataFrame) -> DataFrame:
    """Decompose each brand's year-over-year change in monthly net revenue into effects, exact to the cent.

    Current and prior-year values match :func:`compute_period_growth`, and the six effects sum to their
    difference, treating null as 0. A country with paid units in both months contributes a volume effect
    (the change in units at the prior year's gross price), a price effect (the remaining change in gross
    revenue) and a deduction effect. Any other country counts as a market entry, a market exit or "other".
    Months in which a brand no longer has sales are included, up to the latest sale month of any brand.
    """
    valid_df = filter_not_null(fact, "brand_id", "sale_month")
    invoiced_units = "IF(gross_revenue IS NULL, NULL, units_sold)"
    measure_exprs = {
        "sales": "1",
        "units": invoiced_units,
        "gross": "gross_revenue",
        "net": "net_revenue",
    }
    exploded_df = valid_df.selectExpr("*", "explode(array(0, 12)) AS months_ago")
    yoy_df = aggregate_by(
        with_columns(exploded_df, sale_month="add_months(sale_month, months_ago)"),
        BRAND_COUNTRY_MONTH_KEYS,
        **{
            name: f"sum({sql}) FILTER (WHERE months_ago = 0)"
            for name, sql in measure_exprs.items()
        },
        **{
            f"{name}_then": f"sum({sql}) FILTER (WHERE months_ago = 12)"
            for name, sql in measure_exprs.items()
        },
    )
    yoy_df = with_columns(
        yoy_df.filter(
            F.col("sale_month") <= valid_df.selectExpr("max(sale_month)").scalar()
        ),
        change="coalesce(net, 0) - coalesce(net_then, 0)",
        cause="""CASE
            WHEN sales_then IS NULL THEN 'entered'
            WHEN sales IS NULL THEN 'left'
            WHEN units > 0 AND units_then > 0 THEN 'traded'
            ELSE 'other'
        END""",
    )

    def build_effect_expr(cause: str, amount: str = "change") -> str:
        return cast_money_or_zero(f"sum({amount}) FILTER (WHERE cause = '{cause}')")

    return aggregate_by(
        yoy_df,
        ["brand_id", "sale_month"],
        prior_year_net="sum(net_then)",
        volume_effect=build_effect_expr(
            "traded", exact_divide("gross_then * (units - units_then)", "units_then", 2)
        ),
        price_effect=f"{build_effect_expr('traded', 'gross - gross_then')} - volume_effect",
        deduction_effect=build_effect_expr("traded", "change - gross + gross_then"),
        entered_effect=build_effect_expr("entered"),
        left_effect=build_effect_expr("left"),
        other_effect=build_effect_expr("other"),
        net_revenue="sum(net)",
    )


def rank_brands(fact: DataFrame) -> DataFrame:
    """Rank brands by gross and by net revenue within each country and year, and compute the rank shift.

    The number of brands per country is unbounded, so each ranking is computed in buckets.
    """
    partition_keys = ["country_id", "year_start"]
    totals_df = aggregate_by(
        with_columns(
            filter_not_null(fact, *BRAND_COUNTRY_MONTH_KEYS, "gross_revenue"),
            year_start=period_start("sale_month", "year"),
        ),
        [*partition_keys, "brand_id"],
        gross=cast_money("sum(gross_revenue)"),
        net=cast_money("sum(net_revenue)"),
    )
    unpivoted_df = totals_df.selectExpr(
        *partition_keys,
        "brand_id",
        "stack(2, false, gross, true, net) AS (is_net, revenue)",
    )
    ranked_df = aggregate_by(
        rank_descending(
            unpivoted_df, [*partition_keys, "is_net"], "revenue", "brand_id"
        ),
        [*partition_keys, "brand_id"],
        revenue_gross="max(revenue) FILTER (WHERE NOT is_net)",
        net_revenue="max(revenue) FILTER (WHERE is_net)",
        gross_rank="max(rank) FILTER (WHERE NOT is_net)",
        net_rank="max(rank) FILTER (WHERE is_net)",
    )
    return with_columns(ranked_df, rank_shift="gross_rank - net_rank")
