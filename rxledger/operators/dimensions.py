"""Reporting dimensions: brands, countries, market definitions and the calendar."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxledger.functions.frames import with_columns
from rxledger.functions.periods import date_literal

# Date range of the reporting calendar (inclusive).
CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2025, 12, 31)

BRAND_COLUMNS = ("brand_name", "therapeutic_class", "sub_class")


def build_brand_dimension(sales: DataFrame, brands: DataFrame) -> DataFrame:
    """Return each brand ID in ``sales`` with its attributes. Unmatched IDs are kept, with nulls, so they can be detected."""
    attributes_df = brands.select("brand_id", *BRAND_COLUMNS, "molecule")
    return sales.select("brand_id").distinct().join(attributes_df, "brand_id", "left")


def build_country_dimension(sales: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each country ID in ``sales`` with its attributes. Unmatched IDs are kept with null attributes."""
    return sales.select("country_id").distinct().join(countries, "country_id", "left")


def build_market_dimension(market: DataFrame) -> DataFrame:
    """Flag each market volume row with the market definitions that include it."""
    return with_columns(
        market,
        included_in_total_class="true",
        included_in_branded_class="is_branded",
        molecule_sub_class="sub_class",
    )


def time_spine(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Generate one ``date_day`` row per day from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The calendar cannot end on {end_date}, before it starts on {start_date}"
        )
    day_offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return day_offsets_df.selectExpr(
        f"date_add({date_literal(start_date)}, int(id)) AS date_day"
    )


def get_brand_attributes(brands: DataFrame) -> DataFrame:
    """Select the ID, name, class and sub-class of each brand in the lookup table."""
    return brands.select("brand_id", *BRAND_COLUMNS)


def with_brand_attributes(df: DataFrame, brands: DataFrame) -> DataFrame:
    """Left join :func:`get_brand_attributes` onto ``df``, which should be aggregated enough to avoid skew on brand.

    The brand lookup grows with the business, so broadcasting is left to Spark's auto-broadcast threshold.
    """
    return df.join(get_brand_attributes(brands), "brand_id", "left")


def with_country_attributes(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the country name and region, null if unmatched. The lookup is small enough for Spark to auto-broadcast."""
    return df.join(
        countries.select("country_id", "country_name", "region"), "country_id", "left"
    )
