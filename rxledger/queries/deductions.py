"""Chargeback and return timing queries: arrival lags, outstanding liabilities and restatements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators import claims, timing
from rxledger.operators.dimensions import CALENDAR_END
from rxledger.operators.revenue import union_deduction_ledgers
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.tables import Warehouse


def returns_by_booking_month(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate returns by sale id, including unmatched ids. This is the governed allocation method."""
    return timing.aggregate_returns_by_sale(Ledgers.in_folder(spark, source).returns)


def returns_by_return_month(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate returns by brand, country and return month, including months with no sales."""
    return timing.aggregate_returns_by_return_month(
        Ledgers.in_folder(spark, source).returns
    )


def chargebacks_by_receipt_month(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate chargeback claims by brand, country and receipt month, including months with no sales."""
    return timing.aggregate_chargebacks_by_receipt_month(
        Ledgers.in_folder(spark, source).receipts
    )


def chargeback_true_up(spark: SparkSession, source: str) -> DataFrame:
    """Compute the difference between claimed and accrued chargebacks for each sale."""
    ledgers = Ledgers.in_folder(spark, source)
    return timing.compute_chargeback_true_up(ledgers.accruals, ledgers.receipts)


def chargeback_liability(spark: SparkSession, source: str) -> DataFrame:
    """Compute the monthly running balance of accrued but unclaimed chargebacks per brand and country."""
    ledgers = Ledgers.in_folder(spark, source)
    return timing.chargeback_liability(ledgers.accruals, ledgers.receipts)


def deduction_lag_triangle(spark: SparkSession, source: str) -> DataFrame:
    """Build a lag triangle of cumulative claims and returns by sale month and months since sale."""
    ledgers = Ledgers.in_folder(spark, source)
    return timing.build_lag_triangle(
        timing.union_late_arrivals(ledgers.receipts, ledgers.returns)
    )


def timing_basis_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the divergence report's monthly cash and return totals with the ledger totals."""
    ledgers = Ledgers.in_folder(spark, source)
    return timing.build_timing_basis_bridge(
        timing.union_late_arrivals(ledgers.receipts, ledgers.returns), ledgers.sales
    )


def revenue_restatements(spark: SparkSession, source: str) -> DataFrame:
    """List net revenue restatements of closed months caused by late-arriving rebates and returns."""
    ledgers = Ledgers.in_folder(spark, source)
    return timing.find_restatements(ledgers.sales, union_deduction_ledgers(ledgers))


def returns_reserve(
    spark: SparkSession, source: str, as_of: date = CALENDAR_END
) -> DataFrame:
    """Project ultimate returns for each sale month to estimate the reserve booked at period close."""
    return timing.returns_reserve(Ledgers.in_folder(spark, source).returns, as_of)


def approx_claimed_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish monthly sketches of sales with claims, and estimate distinct counts per month, quarter and year."""
    sketches_df = claims.build_monthly_claim_sketches(
        Ledgers.in_folder(spark, source).receipts
    )
    return claims.claimed_sales(
        Warehouse(spark, target).table("metrics", "claim_sketches").replace(sketches_df)
    )


def approx_heavy_claim_markets(spark: SparkSession, source: str) -> DataFrame:
    """Find heavy-hitter brand and country pairs, which account for at least 0.5% of chargeback receipts."""
    return claims.find_heavy_hitter_markets(Ledgers.in_folder(spark, source).receipts)
