"""Data quality checks for the governed fact table and audits of its source ledgers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rxledger.functions.frames import union_by_name
from rxledger.operators import audits, checks
from rxledger.operators.checks import Check
from rxledger.operators.revenue import SALE_KEY_COLUMNS, build_revenue_fact
from rxledger.plans.build import (
    FACT_TABLE,
    build_warehouse_fact,
    get_model_table,
    publish_model,
)
from rxledger.plans.quality import WAREHOUSE_CHECKS, run_checks
from rxledger.queries import inputs
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.tables import Warehouse


def check_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    declared: Sequence[Check] = checks.FACT_CHECKS,
) -> DataFrame:
    """Run the ``declared`` checks (the twelve fact checks by default) on the fact table, publishing it first if missing."""
    ledgers = Ledgers.in_folder(spark, source)
    warehouse = Warehouse(spark, target)
    table = get_model_table(warehouse, FACT_TABLE)
    fact_df = (
        table.read()
        if table.exists()
        else publish_model(
            warehouse, FACT_TABLE, build_warehouse_fact(ledgers, warehouse)
        )
    )
    reference_ledgers = ledgers.replacing(
        finance_gl=inputs.load_general_ledger(spark, source, target)
    )
    return checks.run_fact_tests(fact_df, reference_ledgers, declared)


def run_declared_checks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    declared: Sequence[Check] = WAREHOUSE_CHECKS,
) -> DataFrame:
    """Run the ``declared`` checks on published tables and views, store the failures, and return each check's status."""
    return run_checks(inputs.ensure_warehouse_built(spark, source, target), declared)


def check_unique(
    spark: SparkSession, source: str, column: str = "sale_id"
) -> DataFrame:
    """List duplicate values of a fact column. Rows that share a sale id are each charged all of that id's deductions."""
    return checks.find_duplicate_values(
        build_revenue_fact(Ledgers.in_folder(spark, source), [column]), column
    )


def check_not_null(
    spark: SparkSession,
    source: str,
    columns: Sequence[str] = checks.REQUIRED_FACT_COLUMNS,
) -> DataFrame:
    """List each null in the required fact columns, with the key of the affected sale."""
    fact_df = build_revenue_fact(
        Ledgers.in_folder(spark, source), [*SALE_KEY_COLUMNS, *columns]
    )
    return checks.find_null_values(fact_df, columns, SALE_KEY_COLUMNS)


def check_accepted_values(spark: SparkSession, source: str) -> DataFrame:
    """List the fact table's brand and country ids that are missing from the lookup tables."""
    ledgers = Ledgers.in_folder(spark, source)
    lookups = {"brand_id": ledgers.brands, "country_id": ledgers.countries}
    return union_by_name(
        checks.find_unaccepted_values(ledgers.sales, column, lookup_df)
        for column, lookup_df in lookups.items()
    )


def check_cell_grain(spark: SparkSession, source: str) -> DataFrame:
    """List brand, country and month keys with multiple sales, which violate the grain that the reports expect."""
    return audits.find_multi_sale_cells(Ledgers.in_folder(spark, source).sales)


def check_repeated_entries(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate deduction ids, with the excess amount caused by exact duplicates."""
    return audits.find_duplicate_entries(Ledgers.in_folder(spark, source))


def check_ledger_references(spark: SparkSession, source: str) -> DataFrame:
    """List ledger entries that are orphaned or inconsistent with the sale they reference."""
    return audits.find_mismatched_entries(Ledgers.in_folder(spark, source))


def check_rebate_rates(spark: SparkSession, source: str) -> DataFrame:
    """List sales whose rebates fall outside the expected range around the nominal rate."""
    return audits.find_out_of_band_rebates(Ledgers.in_folder(spark, source))


def check_market_coverage(spark: SparkSession, source: str) -> DataFrame:
    """List sales with a missing or implausible market share, with the cause for each."""
    ledgers = Ledgers.in_folder(spark, source)
    sales_df = build_revenue_fact(
        ledgers, [*SALE_KEY_COLUMNS, "therapeutic_class", "sub_class", "units_sold"]
    )
    return audits.diagnose_market_share_gaps(sales_df, ledgers.market)
