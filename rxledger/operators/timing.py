"""Timing analysis for late-arriving chargebacks, returns and rebates, which can lag their sale by months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.exact import cast_money, cast_money_or_zero, percent
from rxledger.functions.frames import (
    with_columns,
    filter_not_null,
    select_columns,
    union_by_name,
    aggregate_by,
)
from rxledger.functions.joins import lookup_join, sum_by_key
from rxledger.functions.periods import date_literal, month_diff
from rxledger.functions.windows import ROWS_THROUGH_CURRENT, over
from rxledger.sources.schemas import BRAND_COUNTRY_MONTH_KEYS, BRAND_COUNTRY_KEYS


def aggregate_returns_by_sale(returns: DataFrame) -> DataFrame:
    """Sum returned value and units by sale ID, attributing them to the original sale month."""
    return aggregate_by(
        returns,
        ["sale_id"],
        total_return_value=cast_money("sum(return_value)"),
        total_return_units="sum(return_units)",
    )


def aggregate_returns_by_return_month(returns: DataFrame) -> DataFrame:
    """Sum returned value by brand, country and return month."""
    return aggregate_by(
        returns,
        [*BRAND_COUNTRY_KEYS, "return_month"],
        return_value_received=cast_money("sum(return_value)"),
    )


def aggregate_chargebacks_by_receipt_month(receipts: DataFrame) -> DataFrame:
    """Sum chargeback claims by brand, country and receipt month."""
    return aggregate_by(
        receipts,
        [*BRAND_COUNTRY_KEYS, "receipt_month"],
        chargeback_cash=cast_money("sum(chargeback_actual)"),
    )


def compute_chargeback_true_up(accruals: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compare each sale's accrued chargeback with its claims to date. The variance is null until a claim arrives."""
    accrued_df = aggregate_by(
        filter_not_null(accruals, "sale_id"),
        ["sale_id"],
        chargeback_accrued=cast_money("sum(chargeback_accrued)"),
    )
    claimed_df = aggregate_by(
        receipts,
        ["sale_id"],
        chargeback_actual=cast_money("sum(chargeback_actual)"),
        receipt_count="count(*)",
    )
    return with_columns(
        accrued_df.join(claimed_df, "sale_id", "left"),
        receipt_count="coalesce(receipt_count, 0)",
        variance_vs_accrual="chargeback_actual - chargeback_accrued",
    )


def chargeback_liability(accruals: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute the monthly running balance owed to distributors (accruals less claims) per brand and country."""
    keys = [*BRAND_COUNTRY_KEYS, "month"]
    movements_df = sum_by_key(
        keys,
        select_columns(
            accruals,
            *BRAND_COUNTRY_KEYS,
            month="sale_month",
            accrued="chargeback_accrued",
        ),
        select_columns(
            receipts,
            *BRAND_COUNTRY_KEYS,
            month="receipt_month",
            received="chargeback_actual",
        ),
    )
    movements_df = with_columns(
        filter_not_null(movements_df, *keys),
        accrued=cast_money_or_zero("accrued"),
        received=cast_money_or_zero("received"),
    )
    balances_df = with_columns(
        movements_df,
        closing_balance=f"sum(accrued - received) {over(BRAND_COUNTRY_KEYS, 'month', ROWS_THROUGH_CURRENT)}",
    )
    opening_balance_expr = "closing_balance - accrued + received AS opening_balance"
    return balances_df.selectExpr(
        *keys, opening_balance_expr, "accrued", "received", "closing_balance"
    )


def union_late_arrivals(receipts: DataFrame, returns: DataFrame) -> DataFrame:
    """Union chargeback claims and returns, tagged by ``kind``, with their ``arrival_month`` and ``amount``."""
    common_columns = (*BRAND_COUNTRY_KEYS, "original_sale_month")
    return union_by_name(
        [
            select_columns(
                receipts,
                *common_columns,
                kind="'chargeback'",
                arrival_month="receipt_month",
                amount="chargeback_actual",
            ),
            select_columns(
                returns,
                *common_columns,
                kind="'return'",
                arrival_month="return_month",
                amount="return_value",
            ),
        ]
    )


def build_lag_triangle(arrivals: DataFrame) -> DataFrame:
    """Compute cumulative :func:`union_late_arrivals` amounts by lag in months, per kind, country and sale month."""
    cohort_keys = ["kind", "country_id", "original_sale_month"]
    keys = [*cohort_keys, "arrival_month"]
    monthly_df = aggregate_by(
        filter_not_null(arrivals, *keys, "amount"),
        keys,
        entries="count(*)",
        amount=cast_money("sum(amount)"),
    )
    cumulative_df = select_columns(
        monthly_df,
        *cohort_keys,
        lag_months=month_diff("original_sale_month", "arrival_month"),
        entries="entries",
        amount="amount",
        cumulative_amount=f"sum(amount) {over(cohort_keys, 'arrival_month', ROWS_THROUGH_CURRENT)}",
        final_amount=f"sum(amount) {over(cohort_keys)}",
    )
    return with_columns(
        cumulative_df, cumulative_pct=percent("cumulative_amount", "final_amount", 2)
    ).drop("final_amount")


def build_timing_basis_bridge(arrivals: DataFrame, sales: DataFrame) -> DataFrame:
    """Reconcile each month's :func:`union_late_arrivals` total to the total in the divergence report.

    The report joins arrivals to sales on brand, country and month, so it drops arrivals with no
    matching sale and duplicates those that match several.
    """
    arrival_totals_df = aggregate_by(
        arrivals, ["kind", *BRAND_COUNTRY_KEYS, "arrival_month"], amount="sum(amount)"
    )
    sale_counts_df = aggregate_by(
        sales, BRAND_COUNTRY_MONTH_KEYS, sale_rows="count(*)"
    ).withColumnRenamed("sale_month", "arrival_month")
    return aggregate_by(
        arrival_totals_df.join(
            sale_counts_df, [*BRAND_COUNTRY_KEYS, "arrival_month"], "left"
        ),
        ["kind", "arrival_month"],
        ledger_amount=cast_money_or_zero("sum(amount)"),
        unmatched_amount=cast_money_or_zero(
            "sum(amount) FILTER (WHERE sale_rows IS NULL)"
        ),
        repeated_amount=cast_money_or_zero(
            "sum(amount * (sale_rows - 1)) FILTER (WHERE sale_rows > 1)"
        ),
        report_amount="ledger_amount - unmatched_amount + repeated_amount",
    )


def find_restatements(sales: DataFrame, deductions: DataFrame) -> DataFrame:
    """Return net revenue before and after each restatement of a closed brand-country-month by late rebates or returns.

    ``deductions`` is the output of :func:`rxledger.operators.revenue.union_deduction_ledgers`. Accruals and
    undated entries are treated as known at month close.
    """
    normalised_df = with_columns(
        deductions, booked_in="IF(deduction = 'chargeback', NULL, booked_in)"
    )
    # Pre-aggregate by sale ID and booking month so that join fan-out is bounded by the number of months.
    bookings_df = aggregate_by(
        normalised_df, ["sale_id", "booked_in"], amount="sum(amount)"
    )
    valid_sales_df = filter_not_null(sales, *BRAND_COUNTRY_MONTH_KEYS, "gross_revenue")
    sale_counts_df = aggregate_by(
        valid_sales_df, ["sale_id", *BRAND_COUNTRY_MONTH_KEYS], copies="count(*)"
    )
    movements_df = sum_by_key(
        [*BRAND_COUNTRY_MONTH_KEYS, "restated_in"],
        valid_sales_df.select(*BRAND_COUNTRY_MONTH_KEYS, "gross_revenue"),
        select_columns(
            lookup_join(sale_counts_df, bookings_df, ["sale_id"], "inner"),
            *BRAND_COUNTRY_MONTH_KEYS,
            restated_in="IF(booked_in > sale_month, booked_in, NULL)",
            deducted="amount * copies",
        ),
    )
    movements_df = with_columns(
        movements_df, late_deductions=cast_money_or_zero("deducted")
    )
    running_window = over(
        BRAND_COUNTRY_MONTH_KEYS, "restated_in NULLS FIRST", ROWS_THROUGH_CURRENT
    )
    balances_df = with_columns(
        movements_df,
        net_after=f"sum(coalesce(gross_revenue, 0) - late_deductions) {running_window}",
    )
    return filter_not_null(balances_df, "restated_in").selectExpr(
        *BRAND_COUNTRY_MONTH_KEYS,
        "restated_in",
        "net_after + late_deductions AS net_before",
        "late_deductions",
        "net_after",
    )


def returns_reserve(returns: DataFrame, as_of: date) -> DataFrame:
    """Project ultimate returns per country and sale month by the chain-ladder method, using data up to ``as_of``.

    Age-to-age development factors are estimated from older sale months. Each month's returns to date
    are then multiplied by the product of its remaining factors.
    """
    as_of_month = date_literal(as_of.replace(day=1))
    observed_df = filter_not_null(returns, "country_id", "return_value").filter(
        f"return_month BETWEEN original_sale_month AND {as_of_month}"
    )
    triangle_df = aggregate_by(
        observed_df,
        ["country_id", "original_sale_month", "return_month"],
        amount="sum(return_value)",
    )
    triangle_df = with_columns(
        triangle_df,
        arrived_at=month_diff("original_sale_month", "return_month"),
        age_now=month_diff("original_sale_month", as_of_month),
    )
    age_totals_df = aggregate_by(
        with_columns(triangle_df, age="explode(sequence(0, age_now))"),
        ["country_id", "age"],
        known_value=cast_money("sum(amount) FILTER (WHERE age_now = age)"),
        at_this_age="sum(amount) FILTER (WHERE age_now > age AND arrived_at <= age)",
        at_next_age="sum(amount) FILTER (WHERE age_now > age AND arrived_at <= age + 1)",
    )
    age_to_age_factor = F.expr(
        "coalesce(try_divide(double(at_next_age), double(at_this_age)), 1)"
    )
    remaining_ages_window = Window.partitionBy("country_id").orderBy(F.desc("age"))
    factors_df = age_totals_df.withColumn(
        "development_factor", F.product(age_to_age_factor).over(remaining_ages_window)
    )
    return filter_not_null(factors_df, "known_value").selectExpr(
        "country_id",
        f"add_months({as_of_month}, -age) AS original_sale_month",
        "known_value",
        "development_factor",
        "double(known_value) * development_factor AS ultimate_value",
    )
