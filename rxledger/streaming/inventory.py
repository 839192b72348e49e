"""Live table of distributor inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rxledger.functions.frames import (
    with_columns,
    filter_not_null,
    select_columns,
    aggregate_by,
)
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.schemas import BRAND_COUNTRY_KEYS
from rxledger.streaming.live_table import LiveTable


class InventoryPosition(LiveTable):
    """Stock per brand and country, with months of cover at the latest month's sales rate.

    Each sell-through record is a partial position, and merging positions for a brand and country is
    associative and commutative, so the stream needs no state beyond the stored table.
    """

    name = "inventory_position"
    keys = BRAND_COUNTRY_KEYS

    def changes(self, streams: Ledgers) -> DataFrame:
        return select_columns(
            filter_not_null(streams.sellthrough, *BRAND_COUNTRY_KEYS, "month"),
            *BRAND_COUNTRY_KEYS,
            latest_month="month",
            stock_units="coalesce(units_shipped_to_distributor, 0) - coalesce(units_sold_to_pharmacy, 0)",
            latest_units_sold="coalesce(units_sold_to_pharmacy, 0)",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(self.merge(batch_df), batch_id)

    def merge(self, positions_df: DataFrame) -> DataFrame:
        monthly_df = aggregate_by(
            positions_df,
            [*BRAND_COUNTRY_KEYS, "latest_month"],
            stock="sum(stock_units)",
            sold="sum(latest_units_sold)",
        )
        return aggregate_by(
            monthly_df,
            BRAND_COUNTRY_KEYS,
            latest_month="max(latest_month)",
            stock_units="sum(stock)",
            latest_units_sold="max_by(sold, latest_month)",
        )

    def read(self) -> DataFrame:
        months_of_cover_expr = (
            "IF(latest_units_sold > 0, stock_units / latest_units_sold, NULL)"
        )
        return with_columns(super().read(), months_of_cover=months_of_cover_expr)
