"""Distributor inventory, derived from shipments and sell-through."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rxledger.functions.frames import (
    with_columns,
    filter_not_null,
    select_columns,
    aggregate_by,
)
from rxledger.functions.periods import month_diff
from rxledger.functions.windows import ROWS_THROUGH_CURRENT, over
from rxledger.sources.schemas import BRAND_COUNTRY_KEYS


def aggregate_monthly_movements(sellthrough: DataFrame) -> DataFrame:
    """Sum units shipped, sold and reported in stock per brand, country and month."""
    return aggregate_by(
        filter_not_null(sellthrough, *BRAND_COUNTRY_KEYS, "month"),
        [*BRAND_COUNTRY_KEYS, "month"],
        units_shipped="coalesce(sum(units_shipped_to_distributor), 0)",
        units_sold="coalesce(sum(units_sold_to_pharmacy), 0)",
        reported_units="sum(units_in_distributor_inventory)",
    )


def roll_forward_inventory(sellthrough: DataFrame) -> DataFrame:
    """Roll inventory forward monthly from a zero opening balance and compare it with distributor-reported stock."""
    closing_units_expr = f"sum(units_shipped - units_sold) {over(BRAND_COUNTRY_KEYS, 'month', ROWS_THROUGH_CURRENT)}"
    return with_columns(
        aggregate_monthly_movements(sellthrough), closing_units=closing_units_expr
    ).selectExpr(
        *BRAND_COUNTRY_KEYS,
        "month",
        "closing_units - units_shipped + units_sold AS opening_units",
        "units_shipped",
        "units_sold",
        "closing_units",
        "reported_units",
        "reported_units - closing_units AS unexplained_units",
    )


def compute_fifo_stock_ageing(sellthrough: DataFrame) -> DataFrame:
    """Compute the remaining units and age of each monthly shipment, assuming first-in, first-out (FIFO) sales.

    No per-lot tracking is needed. Sales exceeding the stock on hand are written off, and their total
    equals the largest deficit in the running balance. All other sales consume lots in order, so a
    lot's remainder is its portion of cumulative shipments that those sales have not consumed.
    """
    lots_df = with_columns(
        aggregate_monthly_movements(sellthrough),
        shipped="greatest(units_shipped, 0)",
        sold="greatest(units_sold, 0)",
    )
    running_totals_df = with_columns(
        lots_df,
        shipped_so_far=f"sum(shipped) {over(BRAND_COUNTRY_KEYS, 'month', ROWS_THROUGH_CURRENT)}",
        balance=f"sum(shipped - sold) {over(BRAND_COUNTRY_KEYS, 'month', ROWS_THROUGH_CURRENT)}",
    )
    consumption_df = with_columns(
        running_totals_df,
        used_up=f"sum(sold) {over(BRAND_COUNTRY_KEYS)} + least(min(balance) {over(BRAND_COUNTRY_KEYS)}, 0)",
        last_month=f"max(month) {over(BRAND_COUNTRY_KEYS)}",
    )
    ageing_df = select_columns(
        consumption_df,
        *BRAND_COUNTRY_KEYS,
        shipped_month="month",
        units_left="least(shipped, shipped_so_far - used_up)",
        age_months=month_diff("month", "last_month"),
    )
    return ageing_df.filter("units_left > 0")
