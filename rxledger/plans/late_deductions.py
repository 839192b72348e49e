"""Update stored net revenue incrementally, without rereading the source ledgers of earlier loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.exact import cast_money, cast_money_or_zero
from rxledger.functions.frames import (
    with_columns,
    filter_not_null,
    select_columns,
    union_by_name,
    aggregate_by,
)
from rxledger.functions.joins import lookup_join, bloom_prefilter
from rxledger.operators.revenue import NET_REVENUE_EXPR, union_deduction_ledgers
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.schemas import BRAND_COUNTRY_MONTH_KEYS
from rxledger.sources.tables import Warehouse
from rxledger.sources.upserts import upsert_by_key

_SALE_COLUMNS = ("sale_id", *BRAND_COUNTRY_MONTH_KEYS, "gross_revenue")


def merge_load(warehouse: Warehouse, load_id: int, ledgers: Ledgers) -> DataFrame:
    """Merge one load of sales and deductions into ``fct_net_revenue`` and return the updated table.

    New sales receive all deductions recorded so far, since a deduction can arrive before its sale.
    Existing sales are restated with this load's deductions. Historical rows are filtered to the load's
    sale IDs during the scan, so shuffle size stays roughly constant as history grows, and only affected
    files are rewritten. The load ID is committed together with the data, so each load is applied exactly once.
    """
    table = warehouse.table("facts", "fct_net_revenue")
    applied_load_ids = table.state().notes.get("loads", [])
    if load_id in applied_load_ids:
        return table.read()

    load_ids = [*applied_load_ids, load_id]
    deductions_df = _record_deductions(warehouse, load_id, ledgers)
    known_deductions_df = bloom_prefilter(
        deductions_df.filter(F.col("load").isin(load_ids)), ledgers.sales, ["sale_id"]
    )
    new_sales_df = select_columns(
        ledgers.sales,
        *_SALE_COLUMNS,
        total_deductions=cast_money("0"),
        last_load=f"{load_id:d}",
    )
    inserts_df = _apply_deductions(
        new_sales_df,
        aggregate_by(
            known_deductions_df, ["sale_id"], amount="sum(amount)", load="max(load)"
        ),
    )
    if not applied_load_ids:
        return table.replace(inserts_df, "sale_month", loads=load_ids)

    new_deductions_df = deductions_df.filter(f"load = {load_id:d}")

    def merge_sales(existing_df: DataFrame) -> DataFrame:
        return union_by_name(
            [_apply_deductions(existing_df, new_deductions_df), inserts_df]
        ).hint("rebalance", "sale_month")

    upsert_by_key(table, new_deductions_df, ["sale_id"], merge_sales, loads=load_ids)
    return table.read()


def _record_deductions(
    warehouse: Warehouse, load_id: int, ledgers: Ledgers
) -> DataFrame:
    """Store the load's deduction total per sale ID, even for unknown sales, and return the totals of all loads."""
    table = warehouse.table("intake", "deductions_by_load")
    recorded_load_ids = table.state().notes.get("loads", [])
    if load_id not in recorded_load_ids:
        entries_df = filter_not_null(union_deduction_ledgers(ledgers), "sale_id")
        totals_df = aggregate_by(
            entries_df,
            ["sale_id"],
            amount=cast_money_or_zero("sum(amount)"),
            load=f"{load_id:d}",
        )
        table.append(totals_df, loads=[*recorded_load_ids, load_id])
    return table.read()


def _apply_deductions(sales_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    adjusted_df = with_columns(
        lookup_join(sales_df, totals_df, ["sale_id"]),
        total_deductions="total_deductions + coalesce(amount, 0)",
        last_load="greatest(last_load, load)",
    )
    return select_columns(
        adjusted_df,
        *_SALE_COLUMNS,
        "total_deductions",
        net_revenue=NET_REVENUE_EXPR,
        last_load="last_load",
    )
