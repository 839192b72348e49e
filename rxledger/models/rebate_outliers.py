"""Detect rebate data entry errors with iterative sigma clipping.

One large error can inflate a brand's standard deviation enough to mask smaller ones, so outliers are
removed and the statistics recomputed until no outliers remain.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from rxledger.functions.frames import (
    with_columns,
    filter_not_null,
    select_columns,
    union_by_name,
    aggregate_by,
)
from rxledger.functions.joins import lookup_join
from rxledger.functions.scratch import materialise
from rxledger.sources.schemas import BRAND_COUNTRY_MONTH_KEYS

CLIP_SIGMAS = 3.0
# Prevents floating-point error from flagging outliers when all of a brand's rates are equal.
CLIP_TOLERANCE = 1e-9


def clip_govt_rebates(fact: DataFrame) -> DataFrame:
    """Return sales whose government rebate rate is an outlier for their brand, with the iteration that removed them.

    Each iteration is an aggregation and a join over all brands at once, so no brand has to fit in one task.
    Brands with no outliers have converged and are dropped, so each iteration processes fewer rows than the last.
    """
    rebated_sales = filter_not_null(fact, "brand_id").filter(
        "gross_revenue > 0 AND govt_rebate_amount != 0"
    )
    rates = materialise(
        select_columns(
            rebated_sales,
            "sale_id",
            *BRAND_COUNTRY_MONTH_KEYS,
            rebate_rate="double(govt_rebate_amount) / double(gross_revenue)",
        )
    )
    remaining, outlier_dfs = rates, []
    for iteration in count(1):
        brand_stats = aggregate_by(
            remaining,
            ["brand_id"],
            mean="avg(rebate_rate)",
            reach=f"{CLIP_SIGMAS} * stddev_pop(rebate_rate) + {CLIP_TOLERANCE}",
            furthest="greatest(max(rebate_rate) - avg(rebate_rate), avg(rebate_rate) - min(rebate_rate))",
        )
        unconverged = lookup_join(
            remaining,
            brand_stats.filter("furthest > reach"),
            ["brand_id"],
            "inner",
            like=rates,
        )
        flagged = materialise(
            select_columns(
                unconverged,
                *rates.columns,
                is_outlier="abs(rebate_rate - mean) > reach",
            )
        )
        outlier_dfs.append(
            with_columns(
                flagged.filter("is_outlier").drop("is_outlier"),
                removed_in_round=str(iteration),
            )
        )
        if flagged.isEmpty():
            return union_by_name(outlier_dfs)
        remaining = flagged.filter("NOT is_outlier").drop("is_outlier")
