"""Decompose net margin into brand and country fixed effects.

The model is weighted least squares with one effect per brand and one per country. Given the country
effects, a brand's optimal effect is its weighted mean residual. Substituting that leaves one
equation per country with sales, regardless of the number of brands. Spark aggregates those equations,
and the driver solves them for an exact fit without iterating.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rxledger.functions.frames import with_columns, select_columns, aggregate_by
from rxledger.functions.scratch import materialise
from rxledger.functions.windows import over
from rxledger.sources.schemas import BRAND_COUNTRY_KEYS


def fit_margins(fact: DataFrame, brands: DataFrame, countries: DataFrame) -> DataFrame:
    """Return actual and fitted margins per brand and country, restricted to ``brands`` and ``countries``."""
    margins = aggregate_by(
        fact.filter("gross_revenue > 0"),
        BRAND_COUNTRY_KEYS,
        sale_rows="count(*)",
        margin_pct="double(sum(net_revenue)) * 100 / double(sum(gross_revenue))",
    )
    matched_margins = margins.join(countries, "country_id", "left_semi").join(
        brands, "brand_id", "left_semi"
    )
    # Window partitions are small: each brand now has at most one row per known country.
    brand_window = over(["brand_id"])
    weighted_margins = with_columns(
        matched_margins, share=f"sale_rows / sum(sale_rows) {brand_window}"
    )
    weighted_margins = materialise(
        with_columns(
            weighted_margins, brand_margin=f"sum(share * margin_pct) {brand_window}"
        )
    )
    return select_columns(
        weighted_margins.join(_fit_country_effects(weighted_margins), "country_id"),
        *BRAND_COUNTRY_KEYS,
        "sale_rows",
        "margin_pct",
        expected_margin_pct=f"brand_margin + effect - sum(share * effect) {brand_window}",
    )


def _fit_country_effects(weighted_margins: DataFrame) -> DataFrame:
    """Solve for each country's fixed ``effect``.

    A country's ``excess`` is the weighted sum of its margins' deviations from their brand means. It must equal
    the sum of its effect minus each other country's effect, weighted by the ``link`` from their shared brands.
    """
    other_countries = select_columns(
        weighted_margins, "brand_id", other="country_id", other_share="share"
    )
    terms = aggregate_by(
        weighted_margins.join(other_countries, "brand_id"),
        ["country_id", "other"],
        link="sum(sale_rows * other_share)",
        excess="sum(sale_rows * (margin_pct - brand_margin))",
    ).toArrow()
    country_ids = pc.unique(terms["country_id"]).sort()
    rows, columns = (
        pc.index_in(terms[name], country_ids).to_numpy()
        for name in ("country_id", "other")
    )
    links, excess = np.zeros((2, len(country_ids), len(country_ids)))
    links[rows, columns], excess[rows, columns] = terms["link"], terms["excess"]

    # Only differences between connected countries are identifiable, so any least-squares solution gives the same fit.
    np.fill_diagonal(links, 0)
    effects = np.linalg.lstsq(
        np.diag(links.sum(axis=1)) - links, excess.diagonal(), rcond=1e-13
    )[0]
    return weighted_margins.sparkSession.createDataFrame(
        pa.table({"country_id": country_ids, "effect": effects})
    )
