"""Statistical queries over the ledgers: outlier detection, effect estimation, clustering and prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxledger.models import (
    demand,
    margin_effects,
    rebate_outliers,
    sale_outcomes,
    segments,
)
from rxledger.operators.revenue import compute_gross_to_net
from rxledger.sources.ledgers import Ledgers

# Start dates of the last half-year and last quarter in the reporting calendar.
LAST_HALF_YEAR_START = date(2025, 7, 1)
LAST_QUARTER_START = date(2025, 10, 1)


def clip_rebate_outliers(spark: SparkSession, source: str) -> DataFrame:
    """List government rebates whose rate is an outlier for the brand, including those masked by larger outliers."""
    return rebate_outliers.clip_govt_rebates(
        compute_gross_to_net(Ledgers.in_folder(spark, source))
    )


def margin_brand_country_effects(spark: SparkSession, source: str) -> DataFrame:
    """Compare the actual margin per brand and country with the margin fitted from brand and country effects."""
    ledgers = Ledgers.in_folder(spark, source)
    return margin_effects.fit_margins(
        compute_gross_to_net(ledgers), ledgers.brands, ledgers.countries
    )


def cluster_deduction_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Cluster brands into four segments by their four deduction rates."""
    ledgers = Ledgers.in_folder(spark, source)
    return segments.segment_brands(
        segments.deduction_profiles(compute_gross_to_net(ledgers), ledgers.brands)
    )


def forecast_sellthrough(
    spark: SparkSession, source: str, start: date = LAST_QUARTER_START
) -> DataFrame:
    """Forecast three months of pharmacy demand per brand and country, using the history before ``start``."""
    return demand.forecast_demand(Ledgers.in_folder(spark, source).sellthrough, start)


def learn_chargeback_accrual(
    spark: SparkSession, source: str, cutoff: date = LAST_HALF_YEAR_START
) -> DataFrame:
    """Predict a chargeback accrual for each sale on or after ``cutoff``, training on the claims for earlier sales."""
    return sale_outcomes.predict_chargebacks(Ledgers.in_folder(spark, source), cutoff)


def predict_return_risk(
    spark: SparkSession, source: str, cutoff: date = LAST_HALF_YEAR_START
) -> DataFrame:
    """Predict the return probability of each sale on or after ``cutoff``, training on earlier sales."""
    return sale_outcomes.predict_returns(Ledgers.in_folder(spark, source), cutoff)
