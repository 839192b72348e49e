"""Data quality audits of the raw ledgers, for issues that distort reports without failing the fact table's tests."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame

from rxledger.functions.exact import exceeds_fraction, cast_money, cast_money_or_zero
from rxledger.functions.frames import (
    with_columns,
    filter_not_null,
    select_columns,
    union_by_name,
    aggregate_by,
)
from rxledger.functions.joins import lookup_join
from rxledger.operators.market import (
    SUB_CLASS_MARKET_KEYS,
    aggregate_sub_class_totals,
    with_market_size,
)
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.schemas import (
    BRAND_COUNTRY_MONTH_KEYS,
    ENTRY_COLUMNS,
    BRAND_COUNTRY_KEYS,
)

MONEY_LEDGERS = (
    "raw_rebates_govt",
    "raw_rebates_commercial",
    "raw_chargebacks_accrual",
    "raw_chargebacks_actual",
    "raw_returns",
)
SALE_LINKED_LEDGERS = (*MONEY_LEDGERS, "raw_distributor_sellthrough")

# Relative tolerance between a booked rebate and its expected amount (gross revenue times the nominal rate).
REBATE_BANDS = {"govt": Decimal("0.08"), "commercial": Decimal("0.12")}


def find_multi_sale_cells(sales: DataFrame) -> DataFrame:
    """Find brand-country-month cells with multiple sales, where each sale repeats the cell's full market and cash totals."""
    row_counts = aggregate_by(
        filter_not_null(sales, *BRAND_COUNTRY_MONTH_KEYS),
        sales.columns,
        copies="count(*)",
    )
    cells = aggregate_by(
        row_counts,
        BRAND_COUNTRY_MONTH_KEYS,
        sale_rows="sum(copies)",
        sale_ids="count(DISTINCT sale_id)",
        distinct_rows="count(*)",
        gross_revenue=cast_money("sum(gross_revenue * copies)"),
    )
    return cells.filter("sale_rows > 1")


def find_duplicate_entries(ledgers: Ledgers) -> DataFrame:
    """Find duplicate entry ids in each money ledger, with the amount by which exact duplicates overstate its total."""

    def count_row_copies(ledger: str) -> DataFrame:
        df = ledgers[ledger]
        columns = ENTRY_COLUMNS[ledger]
        row_counts = aggregate_by(df, df.columns, copies="count(*)")
        surplus_expr = f"IF(copies > 1, {columns.amount} * (copies - 1), NULL)"
        return select_columns(
            row_counts,
            "copies",
            ledger=f"'{ledger}'",
            entry_id=columns.entry_id,
            surplus=surplus_expr,
        )

    entries = aggregate_by(
        union_by_name(map(count_row_copies, MONEY_LEDGERS)),
        ["ledger", "entry_id"],
        n_records="sum(copies)",
        versions="count(*)",
        overstated_amount=cast_money_or_zero("sum(surplus)"),
    )
    return entries.filter("n_records > 1")


def find_mismatched_entries(ledgers: Ledgers) -> DataFrame:
    """Find ledger entries that reference no known sale, differ from their sale in brand or country, or predate it.

    The first join filters out entries that match a sale. Only the remainder is joined again to classify the mismatch.
    """
    entries = union_by_name(
        select_columns(
            ledgers[ledger],
            "sale_id",
            *BRAND_COUNTRY_KEYS,
            ledger=f"'{ledger}'",
            entry_id=ENTRY_COLUMNS[ledger].entry_id,
            booked_in=ENTRY_COLUMNS[ledger].month,
        )
        for ledger in SALE_LINKED_LEDGERS
    )
    sales_by_key = aggregate_by(
        ledgers.sales,
        ["sale_id", *BRAND_COUNTRY_KEYS],
        same_place="true",
        first_sold_there="min(sale_month)",
    )
    candidates = lookup_join(
        entries, sales_by_key, ["sale_id", *BRAND_COUNTRY_KEYS]
    ).filter("(booked_in >= first_sold_there) IS NOT TRUE")

    sales_by_id = aggregate_by(
        ledgers.sales, ["sale_id"], is_known="true", first_sold="min(sale_month)"
    )
    classified = select_columns(
        lookup_join(candidates, sales_by_id, ["sale_id"], like=entries),
        "ledger",
        "entry_id",
        "sale_id",
        fault="""CASE
            WHEN sale_id IS NULL THEN 'no_sale_id'
            WHEN is_known IS NULL THEN 'unknown_sale'
            WHEN same_place IS NULL THEN 'wrong_cell'
            WHEN booked_in < first_sold THEN 'before_sale'
        END""",
    )
    return filter_not_null(classified, "fault")


def find_out_of_band_rebates(
    ledgers: Ledgers, bands: Mapping[str, Decimal] = REBATE_BANDS
) -> DataFrame:
    """Find sales whose booked rebates deviate from gross revenue times the nominal rate by more than the tolerance band."""
    agg_exprs, check_exprs = {}, []
    for rebate_type, band in bands.items():
        amount_col = f"{rebate_type}_rebate_amount"
        rate_col = f"{rebate_type}_rebate_pct_applied"
        agg_exprs |= {
            amount_col: f"coalesce(sum({amount_col}), 0)",
            rate_col: f"max({rate_col})",
        }
        expected_expr = f"gross_revenue * {rate_col}"
        check_exprs.append(
            f"('{rebate_type}' AS rebate_type, {rate_col} AS nominal_rate, {cast_money(expected_expr)} AS expected_amount,"
            f" {cast_money(amount_col)} AS booked_amount,"
            f" {exceeds_fraction(f'abs({amount_col} - {expected_expr})', f'abs({expected_expr})', band)} AS is_off)"
        )
    rebates = aggregate_by(
        union_by_name(ledgers[f"raw_rebates_{rebate_type}"] for rebate_type in bands),
        ["sale_id"],
        **agg_exprs,
    )
    sales = lookup_join(
        ledgers.sales.filter("gross_revenue > 0"), rebates, ["sale_id"], "inner"
    )
    out_of_band = sales.selectExpr(
        "sale_id", "gross_revenue", f"inline(array({', '.join(check_exprs)}))"
    ).filter("is_off")
    return out_of_band.select(
        "sale_id",
        "rebate_type",
        "gross_revenue",
        "nominal_rate",
        "expected_amount",
        "booked_amount",
    )


def diagnose_market_share_gaps(sales: DataFrame, market: DataFrame) -> DataFrame:
    """Return sales with a missing or invalid market share, and the cause. ``sales`` must include the brand's class columns."""
    classified = with_columns(
        with_market_size(
            sales, aggregate_sub_class_totals(market), SUB_CLASS_MARKET_KEYS
        ),
        market_units="coalesce(sub_class_units, 0)",
        cause="""CASE
            WHEN therapeutic_class IS NULL THEN 'unknown_brand'
            WHEN sub_class_units IS NULL THEN 'no_market'
            WHEN sub_class_units = 0 THEN 'zero_market'
            WHEN units_sold IS NULL THEN 'no_units'
            WHEN units_sold > sub_class_units THEN 'exceeds_market'
        END""",
    )
    return filter_not_null(classified, "cause").select(
        "sale_id", *BRAND_COUNTRY_MONTH_KEYS, "units_sold", "market_units", "cause"
    )
