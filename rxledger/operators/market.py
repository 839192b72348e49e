"""Market size and market share under the alternative market definitions.

"Branded only" exists at two levels. The governed fact table divides by the branded units of the
*sub-class*, while the divergence report divides by those of the whole *class*.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rxledger.functions.exact import percent
from rxledger.functions.frames import (
    with_columns,
    filter_not_null,
    select_columns,
    aggregate_by,
)
from rxledger.functions.joins import (
    SkewSource,
    join_aggregates,
    aggregate_with_key_hash,
    lookup_join,
)
from rxledger.functions.periods import period_start
from rxledger.operators.dimensions import with_brand_attributes
from rxledger.sources.schemas import SALE_ATTRIBUTE_COLUMNS

SUB_CLASS_MARKET_KEYS = ("therapeutic_class", "sub_class", "country_id", "month")
CLASS_MARKET_KEYS = ("therapeutic_class", "country_id", "month")

# Expressions for the fact table's market columns. ``units`` is the segment's [total, branded] array.
SHARE_COLUMNS = {
    "sub_class_total_units": "coalesce(units[0], 0)",
    "branded_only_total_units": "coalesce(units[1], 0)",
    "market_share_pct_sub_class": percent("units_sold", "units[0]", 2),
    "market_share_pct_branded_only": percent("units_sold", "units[1]", 2),
}

_SEGMENT_EXPR = "'=' || sub_class"
_SEGMENT_MARKET_KEYS = (*CLASS_MARKET_KEYS, "segment")
_TOTAL_UNITS_EXPR = "coalesce(sum(total_units), 0)"
_BRANDED_UNITS_EXPR = "coalesce(sum(IF(is_branded, total_units, 0)), 0)"
_CLASS_UNIT_AGGS = {
    "total_class_units": _TOTAL_UNITS_EXPR,
    "branded_class_units": _BRANDED_UNITS_EXPR,
}


def aggregate_sub_class_totals(market: DataFrame) -> DataFrame:
    """Sum total and branded units per sub-class, country and month."""
    valid_df = filter_not_null(market, *SUB_CLASS_MARKET_KEYS)
    return aggregate_by(
        valid_df,
        SUB_CLASS_MARKET_KEYS,
        sub_class_units=_TOTAL_UNITS_EXPR,
        branded_sub_class_units=_BRANDED_UNITS_EXPR,
    )


def aggregate_class_totals(market: DataFrame) -> DataFrame:
    """Sum total and branded units per class, country and month, including rows with a null sub-class."""
    return aggregate_by(
        filter_not_null(market, *CLASS_MARKET_KEYS),
        CLASS_MARKET_KEYS,
        **_CLASS_UNIT_AGGS,
    )


def _aggregate_segment_totals(market: DataFrame) -> DataFrame:
    """Sum total and branded ``units`` per sub-class, treating null sub-classes as a separate segment.

    A job that needs both levels scans and shuffles the market panel once, as Spark reuses identical subplans.
    They stay identical because the segment is never null and both sums are packed into one array column.
    """
    segmented_df = with_columns(
        filter_not_null(market, *CLASS_MARKET_KEYS),
        segment=f"concat_ws('', {_SEGMENT_EXPR})",
    )
    return aggregate_with_key_hash(
        segmented_df,
        _SEGMENT_MARKET_KEYS,
        units=f"array({_TOTAL_UNITS_EXPR}, {_BRANDED_UNITS_EXPR})",
    )


def compute_share_denominators(market: DataFrame) -> DataFrame:
    """Compute all four market share denominators for each sub-class market."""
    return (
        aggregate_sub_class_totals(market)
        .join(aggregate_class_totals(market), list(CLASS_MARKET_KEYS))
        .select(
            *SUB_CLASS_MARKET_KEYS,
            "sub_class_units",
            "branded_sub_class_units",
            "total_class_units",
            "branded_class_units",
        )
    )


def with_market_size(
    sales: DataFrame,
    totals: DataFrame,
    market_keys: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the totals for each sale's market, or null if the market panel has no matching row."""
    return lookup_join(
        sales,
        _rename_month_to_sale_month(totals),
        _to_sale_join_keys(market_keys),
        like=like,
    )


def with_class_size(
    sales: DataFrame, market: DataFrame, like: SkewSource = None, roll_up: bool = False
) -> DataFrame:
    """Add the class totals (see :func:`aggregate_class_totals`) for each sale's market, or null if unmatched.

    If the job also runs :func:`with_market_share`, set ``roll_up`` to reuse its totals instead of rescanning the panel.
    """
    if roll_up:
        agg_exprs = {
            "total_class_units": "sum(units[0])",
            "branded_class_units": "sum(units[1])",
        }
        totals = aggregate_with_key_hash(
            _aggregate_segment_totals(market), CLASS_MARKET_KEYS, **agg_exprs
        )
    else:
        totals = aggregate_with_key_hash(
            filter_not_null(market, *CLASS_MARKET_KEYS),
            CLASS_MARKET_KEYS,
            **_CLASS_UNIT_AGGS,
        )
    return join_aggregates(
        sales,
        _rename_month_to_sale_month(totals),
        _to_sale_join_keys(CLASS_MARKET_KEYS),
        like,
        spread_by=SALE_ATTRIBUTE_COLUMNS,
    )


def with_market_share(
    sales: DataFrame, market: DataFrame, like: SkewSource = None
) -> DataFrame:
    """Add the governed market share (paid units over total sub-class units) and its branded-only variant.

    The market panel is independent of the sales ledger, so a share can exceed 100%.
    """
    totals = _rename_month_to_sale_month(_aggregate_segment_totals(market))
    joined_df = join_aggregates(
        with_segment(sales),
        totals,
        _to_sale_join_keys(_SEGMENT_MARKET_KEYS),
        like,
        spread_by=SALE_ATTRIBUTE_COLUMNS,
    )
    return with_columns(joined_df, **SHARE_COLUMNS).drop("segment", "units")


def with_segment(sales: DataFrame) -> DataFrame:
    """Add the ``segment`` join key that matches a sale to its sub-class totals."""
    return with_columns(sales, segment=_SEGMENT_EXPR)


def get_market_join_keys() -> list[list[str]]:
    """Return the join keys of :func:`with_market_share` and :func:`with_class_size`. :func:`with_segment` adds ``segment``."""
    return [
        _to_sale_join_keys(_SEGMENT_MARKET_KEYS),
        _to_sale_join_keys(CLASS_MARKET_KEYS),
    ]


def compute_portfolio_penetration(
    sales: DataFrame, brands: DataFrame, market: DataFrame
) -> DataFrame:
    """Compute the paid units of all portfolio brands as a share of their class, per country and quarter.

    Both sides are aggregated before the join, so a market with several portfolio brands is not double-counted.
    """
    keys = ["therapeutic_class", "country_id", "quarter_start"]
    market_totals_df = aggregate_by(
        with_columns(
            filter_not_null(market, *CLASS_MARKET_KEYS),
            quarter_start=period_start("month", "quarter"),
        ),
        keys,
        market_units=_TOTAL_UNITS_EXPR,
    )
    brand_totals_df = aggregate_by(
        with_columns(sales, quarter_start=period_start("sale_month", "quarter")),
        ["brand_id", "country_id", "quarter_start"],
        units="sum(paid_units_shipped)",
    )
    portfolio_totals_df = aggregate_by(
        with_brand_attributes(brand_totals_df, brands),
        keys,
        brands="count(*)",
        units="sum(units)",
    )
    return select_columns(
        market_totals_df.join(portfolio_totals_df, keys, "left"),
        *keys,
        brand_count="coalesce(brands, 0)",
        units_sold="coalesce(units, 0)",
        market_units="market_units",
        penetration_pct=percent("coalesce(units, 0)", "market_units", 2),
    )


def _rename_month_to_sale_month(totals: DataFrame) -> DataFrame:
    return totals.withColumnRenamed("month", "sale_month")


def _to_sale_join_keys(market_keys: Sequence[str]) -> list[str]:
    return ["sale_month" if key == "month" else key for key in market_keys]
