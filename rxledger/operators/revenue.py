"""The governed fact table: the canonical definition of net revenue, units and market share.

* Net revenue is gross revenue less government rebates, commercial rebates, accrued chargebacks and
  returns, and may be negative. Each deduction is attributed to its sale, regardless of booking date.
* Units sold are paid units shipped. Free samples and distributor sell-through units are reported
  separately. Sell-through defaults to paid units until the distributor reports it.
* Market share is measured against the brand's sub-class, including generics.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from rxledger.functions.exact import cast_money, cast_money_or_zero, percent
from rxledger.functions.frames import with_columns, select_columns, union_by_name
from rxledger.functions.joins import (
    KeySample,
    join_totals,
    lookup_join,
    bloom_prefilter,
)
from rxledger.operators.dimensions import BRAND_COLUMNS, get_brand_attributes
from rxledger.operators.market import SHARE_COLUMNS, with_market_share
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.schemas import (
    BRAND_COUNTRY_MONTH_KEYS,
    ENTRY_COLUMNS,
    SALE_ATTRIBUTE_COLUMNS,
)


class Deduction(NamedTuple):
    """A gross-to-net deduction type: its name in reports, source ledger and fact column."""

    name: str
    ledger: str
    column: str


DEDUCTIONS = (
    Deduction("govt_rebate", "raw_rebates_govt", "govt_rebate_amount"),
    Deduction(
        "commercial_rebate", "raw_rebates_commercial", "commercial_rebate_amount"
    ),
    Deduction("chargeback", "raw_chargebacks_accrual", "chargeback_accrued"),
    Deduction("returns", "raw_returns", "returns_on_booking_month"),
)
DEDUCTION_COLUMNS = tuple(deduction.column for deduction in DEDUCTIONS)
MONEY_COLUMNS = ("gross_revenue", *DEDUCTION_COLUMNS, "total_deductions", "net_revenue")

FACT_TABLE = "fct_brand_revenue"
SALE_KEY_COLUMNS = ("sale_id", *BRAND_COUNTRY_MONTH_KEYS)
FACT_COLUMNS = (
    *SALE_KEY_COLUMNS,
    "units_sold",
    "free_sample_units",
    "units_sellthrough",
    "gross_revenue",
    "net_price_per_unit",
    *DEDUCTION_COLUMNS,
    "return_units",
    "net_revenue",
    "total_deductions",
    *BRAND_COLUMNS,
    *SHARE_COLUMNS,
    "net_revenue_margin_pct",
)

NET_REVENUE_EXPR = cast_money("gross_revenue - total_deductions")
NET_MARGIN_EXPR = percent("net_revenue", "gross_revenue", 2)

# Expressions that convert per-sale ledger totals to fact columns, and the columns derived from them.
_DEDUCTION_EXPRS = {
    **{
        column: cast_money_or_zero(column)
        for column in (*DEDUCTION_COLUMNS, "total_deductions")
    },
    "return_units": "coalesce(return_units, 0)",
}
_SELLTHROUGH_EXPRS = {"units_sellthrough": "coalesce(units_sellthrough, units_sold)"}
_NET_REVENUE_EXPRS = {
    "net_revenue": NET_REVENUE_EXPR,
    "net_revenue_margin_pct": NET_MARGIN_EXPR,
}


def build_revenue_fact(
    ledgers: Ledgers,
    columns: Iterable[str] = FACT_COLUMNS,
    where: Column | str | None = None,
    sample: KeySample | None = None,
) -> DataFrame:
    """Build the fact table, or a subset of its ``columns``, with exactly one row per sales ledger row.

    Only the required ledgers are read, and those keyed by sale share one aggregation and one join.
    ``where`` filters sales on the sale or brand attributes in ``columns``; entries for excluded sales are
    dropped before the shuffle. Without a ``sample`` of the sales, each join detects its own hot keys.
    """
    requested_columns = dict.fromkeys(columns).keys()
    column_renames = {
        "paid_units_shipped": "units_sold",
        "free_sample_units_shipped": "free_sample_units",
    }
    sales = ledgers.sales.withColumnsRenamed(column_renames)
    if requested_columns & {*BRAND_COLUMNS, *SHARE_COLUMNS}:
        sales = lookup_join(
            sales, get_brand_attributes(ledgers.brands), ["brand_id"], like=sample
        )
    if where is not None:
        sales = sales.filter(where)
    fact = (
        with_market_share(sales, ledgers.market, sample)
        if requested_columns & SHARE_COLUMNS
        else sales
    )

    entry_dfs, expr_groups = [], []
    if requested_columns & {*_DEDUCTION_EXPRS, *_NET_REVENUE_EXPRS}:
        entry_dfs += [
            _project_deduction_columns(ledgers, deduction) for deduction in DEDUCTIONS
        ]
        expr_groups += [_DEDUCTION_EXPRS, _NET_REVENUE_EXPRS]
    if requested_columns & _SELLTHROUGH_EXPRS:
        entry_dfs += [
            select_columns(
                ledgers.sellthrough,
                "sale_id",
                units_sellthrough="units_sold_to_pharmacy",
            )
        ]
        expr_groups += [_SELLTHROUGH_EXPRS]
    if entry_dfs:
        entry_dfs = (
            entry_dfs
            if where is None
            else [bloom_prefilter(union_by_name(entry_dfs), sales, ["sale_id"])]
        )
        fact = join_totals(
            fact,
            ["sale_id"],
            *entry_dfs,
            like=sample or ledgers.sales,
            spread_by=SALE_ATTRIBUTE_COLUMNS,
        )
    for exprs in expr_groups:
        fact = with_columns(fact, **exprs)
    return fact.selectExpr(*requested_columns)


def get_extra_rebate_columns(fact: DataFrame) -> dict[str, str]:
    """Return the fact columns for extra rebate types added to the warehouse, keyed by their names in reports."""
    extra_columns = [
        column
        for column in fact.columns
        if column.endswith("_rebate_amount") and column not in FACT_COLUMNS
    ]
    return {column.removesuffix("_amount"): column for column in extra_columns}


def get_deduction_columns(fact: DataFrame) -> dict[str, str]:
    """Return the fact columns that sum to total deductions, keyed by their names in reports."""
    return {name: column for name, _, column in DEDUCTIONS} | get_extra_rebate_columns(
        fact
    )


def compute_gross_to_net(ledgers: Ledgers) -> DataFrame:
    """Compute only the key and monetary columns of the fact table."""
    return build_revenue_fact(ledgers, (*SALE_KEY_COLUMNS, *MONEY_COLUMNS))


def union_deduction_ledgers(ledgers: Ledgers) -> DataFrame:
    """Union the four deduction ledgers into the columns ``sale_id, deduction, booked_in, amount``."""
    return union_by_name(
        select_columns(
            ledgers[ledger],
            "sale_id",
            deduction=f"'{name}'",
            booked_in=ENTRY_COLUMNS[ledger].month,
            amount=ENTRY_COLUMNS[ledger].amount,
        )
        for name, ledger, _ in DEDUCTIONS
    )


def value_at_standard_price(
    sales: DataFrame, returns: DataFrame, brands: DataFrame
) -> DataFrame:
    """Value paid and returned units at the brand's standard price and compare with the booked amount."""
    columns = ("source", "entry_id", "brand_id", "units", "booked_amount")
    sale_entries_df = sales.selectExpr(
        "'sale'", "sale_id", "brand_id", "paid_units_shipped", "gross_revenue"
    )
    return_entries_df = returns.selectExpr(
        "'return'", "return_id", "brand_id", "return_units", "return_value"
    )
    entries_df = union_by_name(
        [sale_entries_df.toDF(*columns), return_entries_df.toDF(*columns)]
    )
    return select_columns(
        lookup_join(entries_df, brands.select("brand_id", "net_price"), ["brand_id"]),
        "source",
        "entry_id",
        "brand_id",
        "units",
        "net_price",
        valued_amount=cast_money("units * net_price"),
        booked_amount="booked_amount",
        difference="booked_amount - valued_amount",
    )


def _project_deduction_columns(ledgers: Ledgers, deduction: Deduction) -> DataFrame:
    # Aggregate the total separately so a job that needs only net revenue shuffles one amount column instead of four.
    amount_exprs = dict.fromkeys(
        [deduction.column, "total_deductions"], ENTRY_COLUMNS[deduction.ledger].amount
    )
    unit_columns = ["return_units"] if deduction.name == "returns" else []
    return select_columns(
        ledgers[deduction.ledger], "sale_id", *unit_columns, **amount_exprs
    )
