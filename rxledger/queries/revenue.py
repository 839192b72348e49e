"""Queries for individual components of the governed fact table and for market share denominators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators import market, revenue
from rxledger.operators.revenue import SALE_KEY_COLUMNS, build_revenue_fact
from rxledger.sources.ledgers import Ledgers


def gross_to_net(spark: SparkSession, source: str) -> DataFrame:
    """Compute each sale's gross revenue, four deductions and net revenue, exact to the cent."""
    return revenue.compute_gross_to_net(Ledgers.in_folder(spark, source))


def net_margin(spark: SparkSession, source: str) -> DataFrame:
    """Compute each sale's net revenue as a percentage of its gross revenue."""
    columns = [
        *SALE_KEY_COLUMNS,
        "gross_revenue",
        "net_revenue",
        "net_revenue_margin_pct",
    ]
    return build_revenue_fact(Ledgers.in_folder(spark, source), columns)


def governed_units(spark: SparkSession, source: str) -> DataFrame:
    """Return each sale's paid, free sample and sell-through units as separate columns."""
    columns = [
        *SALE_KEY_COLUMNS,
        "units_sold",
        "free_sample_units",
        "units_sellthrough",
    ]
    return build_revenue_fact(Ledgers.in_folder(spark, source), columns)


def market_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute each sale's share of its sub-class market, with and without generics."""
    return build_revenue_fact(
        Ledgers.in_folder(spark, source),
        [*SALE_KEY_COLUMNS, "units_sold", *market.SHARE_COLUMNS],
    )


def market_sub_class_totals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate total and branded-only market units by sub-class, country and month."""
    return market.aggregate_sub_class_totals(Ledgers.in_folder(spark, source).market)


def market_class_totals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate total and branded-only market units by therapeutic class, country and month."""
    return market.aggregate_class_totals(Ledgers.in_folder(spark, source).market)


def market_denominators(spark: SparkSession, source: str) -> DataFrame:
    """Return the four possible market share denominators side by side."""
    return market.compute_share_denominators(Ledgers.in_folder(spark, source).market)


def portfolio_market_penetration(spark: SparkSession, source: str) -> DataFrame:
    """Compute the brand portfolio's combined share of each therapeutic class per country and quarter."""
    ledgers = Ledgers.in_folder(spark, source)
    return market.compute_portfolio_penetration(
        ledgers.sales, ledgers.brands, ledgers.market
    )


def value_units(spark: SparkSession, source: str) -> DataFrame:
    """Compute the variance between the booked amount of each sale and return and its value at the brand's standard price."""
    ledgers = Ledgers.in_folder(spark, source)
    return revenue.value_at_standard_price(
        ledgers.sales, ledgers.returns, ledgers.brands
    )
