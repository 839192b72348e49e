"""Queries on channel inventory held by distributors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators import inventory, trends
from rxledger.operators.revenue import build_revenue_fact
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.schemas import BRAND_COUNTRY_MONTH_KEYS


def inventory_rollforward(spark: SparkSession, source: str) -> DataFrame:
    """Roll distributor inventory forward by month and compare it with the reported stock counts."""
    return inventory.roll_forward_inventory(
        Ledgers.in_folder(spark, source).sellthrough
    )


def distributor_stock_ageing(spark: SparkSession, source: str) -> DataFrame:
    """Compute FIFO ageing of remaining distributor stock, since older stock is more likely to be returned."""
    return inventory.compute_fifo_stock_ageing(
        Ledgers.in_folder(spark, source).sellthrough
    )


def opposite_unit_trends(spark: SparkSession, source: str) -> DataFrame:
    """List the months in which shipments and pharmacy demand move in opposite directions."""
    fact_df = build_revenue_fact(
        Ledgers.in_folder(spark, source),
        [*BRAND_COUNTRY_MONTH_KEYS, "units_sold", "units_sellthrough"],
    )
    return trends.find_opposite_unit_trends(fact_df)
