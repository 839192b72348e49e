"""Streaming net revenue aggregation and reconciliation against the general ledger."""

from __future__ import annotations

from decimal import Decimal
from functools import cached_property, partial

from pyspark.sql import DataFrame

from rxledger.functions.concurrency import run_concurrently
from rxledger.functions.exact import cast_money, cast_money_or_zero
from rxledger.functions.frames import (
    with_columns,
    filter_not_null,
    get_latest_records,
    select_columns,
    union_by_name,
    aggregate_by,
)
from rxledger.functions.joins import bloom_prefilter
from rxledger.functions.periods import get_distinct_months
from rxledger.functions.scratch import materialise
from rxledger.operators.gl_changes import get_latest_changes
from rxledger.operators.reconciliation import (
    DEFAULT_TOLERANCE,
    VARIANCE_EXPR,
    aggregate_governed_revenue,
    build_break_condition,
)
from rxledger.operators.revenue import NET_REVENUE_EXPR, union_deduction_ledgers
from rxledger.sources.gl_records import (
    GL_KEY_COLUMNS,
    get_invalid_changes,
    parse_changes,
    get_valid_changes,
)
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.tables import Table, Warehouse
from rxledger.sources.upserts import upsert
from rxledger.streaming.live_table import LiveTable, write_batch_idempotently


class NetRevenue(LiveTable):
    """Gross revenue, deductions and net revenue per sale ID, regardless of the order in which entries arrive.

    The five ledgers are unioned into a single streaming aggregation. This keeps one state row per
    sale ID, whereas a stream-stream join would have to retain every entry.
    """

    name = "net_revenue"
    keys = ("sale_id",)

    def changes(self, streams: Ledgers) -> DataFrame:
        sales_df = select_columns(
            streams.sales, "sale_id", "gross_revenue", is_sale="true"
        )
        totals_df = aggregate_by(
            filter_not_null(
                union_by_name([sales_df, union_deduction_ledgers(streams)]), "sale_id"
            ),
            ["sale_id"],
            sale_rows="count(is_sale)",
            gross_revenue=cast_money("sum(gross_revenue)"),
            total_deductions=cast_money_or_zero("sum(amount)"),
        )
        return with_columns(totals_df, net_revenue=NET_REVENUE_EXPR)

    def store(self, df: DataFrame, batch: int) -> None:
        super().store(with_columns(df, batch=f"{batch}L"), batch)

    def merge(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, ["sale_id"], "batch")

    def read(self) -> DataFrame:
        return super().read().drop("batch")


class OpenBreaks(LiveTable):
    """General ledger (GL) keys whose latest change does not reconcile with the governed fact table.

    Closed breaks are retained so that a late-arriving older change cannot reopen them. Each key is
    reconciled against the fact table that the query was using when the key's latest change arrived.
    """

    name = "gl_breaks"
    keys = GL_KEY_COLUMNS

    def __init__(
        self,
        warehouse: Warehouse,
        fact: DataFrame,
        tolerance: Decimal | float = DEFAULT_TOLERANCE,
    ):
        super().__init__(warehouse)
        self.quarantine = warehouse.table("quarantine", "live_gl_changes")
        self._fact = fact
        self._tolerance = tolerance

    @cached_property
    def _governed(self) -> Table:
        """Governed revenue per GL key, partitioned by month so that a batch reads only the months it affects."""
        governed_table = Warehouse(self.warehouse.spark).table(
            "scratch", "governed_cells"
        )
        governed_table.replace(
            aggregate_governed_revenue(self._fact).withColumnRenamed(
                "sale_month", "gl_month"
            ),
            "gl_month",
        )
        return governed_table

    def changes(self, streams: Ledgers) -> DataFrame:
        return parse_changes(streams.gl_feed)

    def store(self, df: DataFrame, batch: int) -> None:
        df = materialise(df)
        changes_df = get_valid_changes(df)
        governed_df = self._governed.read(
            self._governed.month_folders(get_distinct_months(changes_df, "gl_month"))
        )
        reconciled_df = select_columns(
            get_latest_changes(changes_df).join(
                bloom_prefilter(governed_df, changes_df, GL_KEY_COLUMNS),
                list(GL_KEY_COLUMNS),
                "left",
            ),
            *GL_KEY_COLUMNS,
            change_id="last_change_id",
            governed_net_revenue="governed_net_revenue",
            gl_net_revenue="gl_net_revenue",
            is_open=f"coalesce(NOT is_deleted AND {build_break_condition(self._tolerance)}, false)",
        )
        upsert_distinct = partial(
            upsert, keys=["change_id"], merge=lambda combined_df: combined_df.distinct()
        )
        run_concurrently(
            df.sparkSession,
            partial(super().store, reconciled_df, batch),
            lambda: write_batch_idempotently(
                self.quarantine,
                get_invalid_changes(df).distinct(),
                batch,
                upsert_distinct,
            ),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, GL_KEY_COLUMNS, "change_id")

    def read(self) -> DataFrame:
        return with_columns(
            super().read().filter("is_open").drop("is_open"), variance_pct=VARIANCE_EXPR
        )
