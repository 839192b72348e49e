"""Row-level staging views over the ledgers, and control totals for reconciling a load with its source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators.staging import (
    STAGING_VIEWS,
    compute_control_totals,
    publish_view,
)
from rxledger.sources.ledgers import Ledgers


def scan_ledger(
    spark: SparkSession, source: str, name: str = "raw_market_units"
) -> DataFrame:
    """Read an input table unmodified after validating its schema. Defaults to the table that has no staging view."""
    return Ledgers.in_folder(spark, source)[name]


def stg_sales(spark: SparkSession, source: str) -> DataFrame:
    """Publish the staging view for sales, including the sum of paid and free sample units."""
    return publish_view(Ledgers.in_folder(spark, source), "stg_sales")


def stg_rebates_govt(spark: SparkSession, source: str) -> DataFrame:
    """Publish the staging view for rebates owed to government payers."""
    return publish_view(Ledgers.in_folder(spark, source), "stg_rebates_govt")


def stg_rebates_commercial(spark: SparkSession, source: str) -> DataFrame:
    """Publish the staging view for rebates owed to commercial payers."""
    return publish_view(Ledgers.in_folder(spark, source), "stg_rebates_commercial")


def stg_chargebacks_accrual(spark: SparkSession, source: str) -> DataFrame:
    """Publish the staging view for chargebacks accrued at the time of sale."""
    return publish_view(Ledgers.in_folder(spark, source), "stg_chargebacks_accrual")


def stg_chargebacks_actual(spark: SparkSession, source: str) -> DataFrame:
    """Publish the staging view for chargebacks claimed by distributors."""
    return publish_view(Ledgers.in_folder(spark, source), "stg_chargebacks_actual")


def stg_returns(spark: SparkSession, source: str) -> DataFrame:
    """Publish the staging view for returns, including the sale month and return month."""
    return publish_view(Ledgers.in_folder(spark, source), "stg_returns")


def stg_sellthrough(spark: SparkSession, source: str) -> DataFrame:
    """Publish the staging view for distributor reports, including the sell-through rate."""
    return publish_view(Ledgers.in_folder(spark, source), "stg_sellthrough")


def staging_control_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly row counts and totals for all seven staging views, for reconciliation with the source systems."""
    ledgers = Ledgers.in_folder(spark, source)
    return compute_control_totals(
        {view: publish_view(ledgers, view) for view in STAGING_VIEWS}
    )
