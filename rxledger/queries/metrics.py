"""Predefined queries for the named metrics, and the trends and rankings derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from rxledger.functions.periods import GRAINS
from rxledger.operators import metrics as named
from rxledger.operators import trends
from rxledger.operators.dimensions import CALENDAR_END, CALENDAR_START
from rxledger.queries import inputs
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.schemas import BRAND_COUNTRY_MONTH_KEYS

ADDITIVE_METRICS = tuple(
    name
    for name, metric in named.METRICS.items()
    if isinstance(metric, named.SumMetric)
)
BY_BRAND_AND_MONTH = ("brand_id", "sale_month")
# The three largest markets, over a date range that starts and ends mid-quarter.
EXAMPLE_FILTER = "country_id IN ('XA', 'XB', 'XC') AND sale_month BETWEEN DATE'2024-11-01' AND DATE'2025-08-01'"


def query_metrics(
    spark: SparkSession,
    source: str,
    metrics: Sequence[str] = ADDITIVE_METRICS,
    by: Sequence[str] = ("sale_month", "therapeutic_class", "country_id"),
    grain: str | Sequence[str] | None = None,
    where: Column | str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Aggregate named metrics by the given dimensions, with an optional dimension filter.

    If ``by`` includes ``sale_month`` and ``grain`` is omitted, results are returned at every time grain.
    """
    if grain is None:
        grain = GRAINS if named.TIME_DIMENSION in by else "month"
    columns = named.get_required_fact_columns(
        metrics, by if where is None else named.DIMENSIONS
    )
    return named.query_metrics(
        inputs.load_fact(spark, source, target, columns, where), metrics, by, grain
    )


def metric_revenue_gross(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = BY_BRAND_AND_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Sum gross (invoiced) revenue."""
    return query_metrics(spark, source, ["revenue_gross"], by, "month", target=target)


def metric_net_revenue(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = BY_BRAND_AND_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Sum governed net revenue."""
    return query_metrics(spark, source, ["net_revenue"], by, "month", target=target)


def metric_total_deductions(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = BY_BRAND_AND_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Sum rebates, accrued chargebacks and returns."""
    return query_metrics(
        spark, source, ["total_deductions"], by, "month", target=target
    )


def metric_units_sold(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = BY_BRAND_AND_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Sum the paid units shipped."""
    return query_metrics(spark, source, ["units_sold"], by, "month", target=target)


def metric_market_denominator_units(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = BY_BRAND_AND_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Sum sub-class market units, counting the market once per sale."""
    return query_metrics(
        spark, source, ["market_denominator_units"], by, "month", target=target
    )


def metric_return_units(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = BY_BRAND_AND_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Sum returned units, attributed to the original sale month."""
    return query_metrics(spark, source, ["return_units"], by, "month", target=target)


def metric_free_sample_units(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = BY_BRAND_AND_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Sum free sample units."""
    return query_metrics(
        spark, source, ["free_sample_units"], by, "month", target=target
    )


def metric_market_share_pct(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute quarterly market share per brand and country, weighting each month by its market size."""
    metrics = ["units_sold", "market_denominator_units", "market_share_pct"]
    shares_df = query_metrics(
        spark,
        source,
        metrics,
        ["brand_id", "country_id", "sale_month"],
        "quarter",
        target=target,
    )
    return shares_df.withColumnRenamed("period_start", "quarter_start")


def metric_net_revenue_per_unit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute net revenue per paid unit by brand and year."""
    metrics = ["net_revenue", "units_sold", "net_revenue_per_unit"]
    prices_df = query_metrics(
        spark, source, metrics, BY_BRAND_AND_MONTH, "year", target=target
    )
    return prices_df.withColumnRenamed("period_start", "year_start")


def metrics_by_sale(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Aggregate revenue and unit metrics by sale id."""
    metrics = ["net_revenue", "total_deductions", "units_sold", "return_units"]
    return query_metrics(spark, source, metrics, ["sale"], target=target)


def metrics_filtered(
    spark: SparkSession,
    source: str,
    where: Column | str = EXAMPLE_FILTER,
    target: str | None = None,
) -> DataFrame:
    """Aggregate quarterly revenue and free samples by brand name and sub-class for sales matching ``where``."""
    metrics = ["revenue_gross", "net_revenue", "free_sample_units"]
    totals_df = query_metrics(
        spark,
        source,
        metrics,
        ["brand_name", "sub_class", "sale_month"],
        "quarter",
        where,
        target,
    )
    return totals_df.withColumnRenamed("period_start", "quarter_start")


def metrics_rollup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Roll up revenue, units and margin with subtotals at every level of the product and geography hierarchies."""
    ledgers = Ledgers.in_folder(spark, source)
    metrics = ["revenue_gross", "net_revenue", "units_sold", "margin_pct"]
    fact_df = inputs.load_fact(
        spark,
        source,
        target,
        named.get_required_fact_columns(metrics, ["brand_id", "country_id"]),
    )
    return named.rollup(fact_df, ledgers.brands, ledgers.countries, metrics)


def metrics_on_time_spine(
    spark: SparkSession,
    source: str,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
    target: str | None = None,
) -> DataFrame:
    """Return net revenue for every calendar month, with year-to-date and trailing totals for trend lines."""
    return trends.build_revenue_time_series(
        inputs.load_fact(spark, source, target), first_day, last_day
    )


def metrics_period_growth(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute month-over-month and year-over-year net revenue growth per brand."""
    return trends.compute_period_growth(inputs.load_fact(spark, source, target))


def gross_to_net_waterfall(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the steps of a gross-to-net waterfall chart per region and quarter."""
    return trends.build_revenue_waterfall(
        inputs.load_fact(spark, source, target),
        Ledgers.in_folder(spark, source).countries,
    )


def net_revenue_bridge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Decompose each brand's annual net revenue change into volume, price, deduction and market entry/exit effects."""
    columns = [*BRAND_COUNTRY_MONTH_KEYS, "units_sold", "gross_revenue", "net_revenue"]
    return trends.build_revenue_bridge(inputs.load_fact(spark, source, target, columns))


def brand_rank_by_definition(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rank brands by gross and by net revenue within each country and year, to show how deductions affect rank."""
    return trends.rank_brands(inputs.load_fact(spark, source, target))
