"""Jobs that publish the full warehouse or a single table and return the result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rxledger.functions.frames import union_by_name
from rxledger.operators import dimensions
from rxledger.operators.divergence import build_divergence_report, select_join_keys
from rxledger.operators.reports import build_governed_report, sort_for_display
from rxledger.plans import daily, general_ledger, migration
from rxledger.plans.build import (
    FACT_TABLE,
    build,
    build_warehouse_fact,
    get_or_build_fact,
    get_model_table,
    publish_model,
)
from rxledger.plans.catalog import summarize_warehouse, publish_data_dictionary
from rxledger.plans.sales_intake import load_sales
from rxledger.queries import inputs
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.tables import Warehouse

# Known rebate types and payer categories in the typed rebate ledger.
REBATE_TYPES = ("govt", "commercial", "copay", "outcomes", "listing_fee")
PAYER_CATEGORIES = (
    "private insurer",
    "public plan",
    "hospital group",
    "employer fund",
    "établissement mutuel",
)


def build_warehouse(
    spark: SparkSession, source: str, target: str | None = None, resume: bool = False
) -> DataFrame:
    """Publish all views and tables (only missing ones with ``resume``) and return a summary with their sizes."""
    warehouse = Warehouse(spark, target)
    build(Ledgers.in_folder(spark, source), warehouse, resume)
    return summarize_warehouse(warehouse)


def describe_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the data dictionary: object descriptions and each column's type, completeness and metric."""
    return publish_data_dictionary(inputs.ensure_warehouse_built(spark, source, target))


def daily_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the general ledger feed, rebuild and test the warehouse, and record an alert per failing test."""
    return daily.run_daily_refresh(
        Ledgers.in_folder(spark, source), Warehouse(spark, target)
    )


def seed_finance_gl(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the general ledger unmodified, for the data tests to reconcile against."""
    return general_ledger.seed_ledger(
        Warehouse(spark, target), Ledgers.in_folder(spark, source).gl
    )


def dim_brands(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the brand dimension: name, classes and molecule for each brand with sales."""
    ledgers = Ledgers.in_folder(spark, source)
    return publish_model(
        Warehouse(spark, target),
        "dim_brands",
        dimensions.build_brand_dimension(ledgers.sales, ledgers.brands),
    )


def dim_countries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the country dimension: name, currency and region for each country with sales."""
    ledgers = Ledgers.in_folder(spark, source)
    countries_df = dimensions.build_country_dimension(ledgers.sales, ledgers.countries)
    return publish_model(Warehouse(spark, target), "dim_countries", countries_df)


def dim_market_class(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the market dimension, flagging each row with the market definitions that include it."""
    market_df = dimensions.build_market_dimension(
        Ledgers.in_folder(spark, source).market
    )
    return publish_model(Warehouse(spark, target), "dim_market_class", market_df)


def time_spine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish a daily calendar spanning all months with sales, or the default range if no sale has a date."""
    sales_df = Ledgers.in_folder(spark, source).sales
    start_date, end_date = sales_df.selectExpr(
        "min(sale_month)", "last_day(max(sale_month))"
    ).first()
    calendar_df = dimensions.time_spine(
        spark,
        start_date or dimensions.CALENDAR_START,
        end_date or dimensions.CALENDAR_END,
    )
    return publish_model(Warehouse(spark, target), "time_spine", calendar_df)


def fct_brand_revenue(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the governed fact table: deductions, net revenue, units, margin and market share per sale."""
    warehouse = Warehouse(spark, target)
    return publish_model(
        warehouse,
        FACT_TABLE,
        build_warehouse_fact(Ledgers.in_folder(spark, source), warehouse),
    )


def rpt_governed_revenue(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the report shared by all reporting tools and return it sorted by month, brand and country."""
    ledgers = Ledgers.in_folder(spark, source)
    warehouse = Warehouse(spark, target)
    report_df = build_governed_report(
        get_or_build_fact(ledgers, warehouse), ledgers.countries
    )
    return sort_for_display(
        publish_model(warehouse, "rpt_governed_revenue", report_df),
        "sale_month",
        "brand_id",
        "country_id",
    )


def rpt_metric_divergence(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish per-sale metrics under the alternative definitions, with the difference in each of five scenarios."""
    ledgers = Ledgers.in_folder(spark, source)
    warehouse = Warehouse(spark, target)
    fact_df = get_or_build_fact(ledgers, warehouse)
    join_keys_df = (
        None
        if get_model_table(warehouse, FACT_TABLE).exists()
        else select_join_keys(ledgers)
    )
    report_df = build_divergence_report(
        fact_df, ledgers.receipts, ledgers.returns, ledgers.market, join_keys_df
    )
    return publish_model(warehouse, "rpt_metric_divergence", report_df)


def quarantine_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split sales into accepted and quarantined tables and return their union, with a reason per quarantined row."""
    return union_by_name(
        load_sales(Ledgers.in_folder(spark, source), Warehouse(spark, target))
    )


def take_in_typed_rebates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    types: Sequence[str] = REBATE_TYPES,
    payer_categories: Sequence[str] = PAYER_CATEGORIES,
) -> DataFrame:
    """Publish the fact table with typed rebates also deducted, adding a column per rebate type and payer category."""
    ledgers = Ledgers.in_folder(spark, source)
    return migration.take_in_typed_rebates(
        ledgers, Warehouse(spark, target), types, payer_categories
    )
