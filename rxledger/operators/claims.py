"""Fixed-size sketches over chargeback receipts, by far the largest ledger."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from rxledger.functions.exact import exceeds_fraction
from rxledger.functions.frames import (
    with_columns,
    filter_not_null,
    select_columns,
    aggregate_by,
)
from rxledger.functions.periods import GRAINS, explode_grains
from rxledger.sources.schemas import BRAND_COUNTRY_KEYS

# 2**14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14


def build_monthly_claim_sketches(receipts: DataFrame) -> DataFrame:
    """Count receipts and build a HyperLogLog sketch of their distinct sale IDs, per country and month."""
    keys = ["country_id", "receipt_month"]
    # Hash the IDs first because the sketch would skip empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(sale_id), {SKETCH_PRECISION})"
    return aggregate_by(
        filter_not_null(receipts, "sale_id", *keys),
        keys,
        receipts="count(*)",
        sales_sketch=sketch_expr,
    )


def claimed_sales(sketches: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Estimate distinct claimed sales per period and country by merging sketches from :func:`build_monthly_claim_sketches`."""
    return aggregate_by(
        explode_grains(sketches, "receipt_month", grains),
        ["grain", "period_start", "country_id"],
        receipts="sum(receipts)",
        claimed_sales="hll_sketch_estimate(hll_union_agg(sales_sketch))",
    )


def find_heavy_hitter_markets(
    receipts: DataFrame, min_share: Decimal | float = Decimal("0.005")
) -> DataFrame:
    """Return the brand-country pairs with at least ``min_share`` of all receipts. ``min_share`` must be 0.0002 or more.

    The first scan builds a frequent-items sketch of at most ``2 / min_share`` candidates, guaranteed to
    include every such pair. The second scan counts each candidate and groups all other pairs into one
    bucket. The counts are therefore exact, and shuffle size does not grow with the number of pairs.
    """
    pairs_df = with_columns(
        filter_not_null(receipts, *BRAND_COUNTRY_KEYS),
        pair=f"xxhash64({', '.join(BRAND_COUNTRY_KEYS)})",
    )
    (candidates,) = pairs_df.freqItems(["pair"], float(min_share) / 2).first()
    is_candidate = (
        f"pair IN ({', '.join(f'{pair_hash}L' for pair_hash in candidates) or 'NULL'})"
    )
    candidate_keys_df = select_columns(
        pairs_df,
        **{key: f"IF({is_candidate}, {key}, NULL)" for key in BRAND_COUNTRY_KEYS},
    )
    counts_df = aggregate_by(
        aggregate_by(
            candidate_keys_df, BRAND_COUNTRY_KEYS, estimated_receipts="count(*)"
        ),
        [],
        counted="collect_list(struct(brand_id, country_id, estimated_receipts))",
        total_receipts="sum(estimated_receipts)",
    )
    is_heavy_hitter = exceeds_fraction(
        "estimated_receipts", "total_receipts", min_share, or_equals=True
    )
    return filter_not_null(
        counts_df.selectExpr("inline(counted)", "total_receipts"), *BRAND_COUNTRY_KEYS
    ).filter(is_heavy_hitter)
