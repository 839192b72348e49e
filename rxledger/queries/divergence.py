"""Queries for the five metric divergence scenarios, individually and across scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators import divergence
from rxledger.operators.divergence import SCENARIOS
from rxledger.operators.revenue import SALE_KEY_COLUMNS, compute_gross_to_net
from rxledger.sources.ledgers import Ledgers


def divergence_rebate_netting(spark: SparkSession, source: str) -> DataFrame:
    """Return each sale's unrounded revenue under four teams' deduction rules."""
    return _compute_unrounded_scenario(spark, source, "rebate_netting")


def divergence_chargeback_timing(spark: SparkSession, source: str) -> DataFrame:
    """Return each sale's unrounded revenue with accrual-basis and cash-basis chargebacks."""
    return _compute_unrounded_scenario(spark, source, "chargeback_timing")


def divergence_sellthrough(spark: SparkSession, source: str) -> DataFrame:
    """Return each sale's ship-in and sell-through units, including brands missing from the lookup table."""
    return _compute_unrounded_scenario(spark, source, "sellthrough_vs_shipin")


def divergence_returns_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Return each sale's unrounded net revenue with returns allocated by sale month and by return month."""
    return _compute_unrounded_scenario(spark, source, "returns_allocation")


def divergence_market_denominator(spark: SparkSession, source: str) -> DataFrame:
    """Return each sale's share under three market definitions, including brands missing from the lookup table."""
    return _compute_unrounded_scenario(spark, source, "market_share_denominator")


def divergence_rebate_timing(spark: SparkSession, source: str) -> DataFrame:
    """Compute the gap per brand, country and month that results from deducting rebates in the month they are booked."""
    ledgers = Ledgers.in_folder(spark, source)
    return divergence.compare_rebate_timing(
        compute_gross_to_net(ledgers), ledgers.govt_rebates, ledgers.commercial_rebates
    )


def divergence_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Report which gaps net out per brand and year, and which persist in the annual totals."""
    return divergence.compute_yearly_gap_persistence(
        divergence.compute_all_scenarios(Ledgers.in_folder(spark, source))
    )


def top_divergent_sales(spark: SparkSession, source: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` sales by divergence for each scenario and country."""
    return divergence.get_top_divergent_sales(
        divergence.compute_all_scenarios(Ledgers.in_folder(spark, source)), count
    )


def approx_divergence_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate gap quantiles per scenario and country, since a mean does not separate typical gaps from extreme ones."""
    return divergence.estimate_gap_quantiles(
        divergence.compute_all_scenarios(Ledgers.in_folder(spark, source))
    )


def _compute_unrounded_scenario(
    spark: SparkSession, source: str, scenario: str
) -> DataFrame:
    metric_columns, gap_column = SCENARIOS[scenario]
    return divergence.compute_scenario(
        Ledgers.in_folder(spark, source), scenario
    ).select(*SALE_KEY_COLUMNS, *metric_columns, gap_column)
