"""Live tables built from the stream of chargeback receipts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from rxledger.functions.concurrency import run_concurrently
from rxledger.functions.exact import cast_money
from rxledger.functions.frames import (
    with_columns,
    filter_not_null,
    union_by_name,
    aggregate_by,
)
from rxledger.functions.joins import lookup_join, pair_up, bloom_prefilter
from rxledger.functions.periods import add_months
from rxledger.functions.scratch import materialise
from rxledger.operators.dimensions import with_brand_attributes, with_country_attributes
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.schemas import BRAND_COUNTRY_KEYS
from rxledger.sources.tables import Table, Warehouse
from rxledger.streaming.live_table import LiveTable, write_batch_idempotently

# Distributors usually claim within this many months of a sale.
CLAIM_WINDOW_MONTHS = 2
_CLAIM_LAG_MONTHS = range(CLAIM_WINDOW_MONTHS + 1)
_CLAIM_JOIN_KEYS = ("sale_id", "receipt_month")
_ACCRUAL_COLUMNS = ("accrual_id", "sale_id", "sale_month", "chargeback_accrued")
_RECEIPT_COLUMNS = ("receipt_id", "sale_id", "receipt_month", "chargeback_actual")


class DistinctReceipts(LiveTable):
    """Receipts deduplicated on all columns, within and across micro-batches."""

    name = "receipts"

    def changes(self, streams: Ledgers) -> DataFrame:
        # dropDuplicates would send all duplicates of a row to one task, whereas partial aggregation combines them
        # before the shuffle. The timestamp is constant within a micro-batch, so min equals max only for new rows.
        columns = streams.receipts.columns
        timestamped_df = with_columns(streams.receipts, seen_at="current_timestamp()")
        return (
            aggregate_by(timestamped_df, columns, is_new="min(seen_at) = max(seen_at)")
            .filter("is_new")
            .select(*columns)
        )


class CashChargebacks(LiveTable):
    """Receipt count, total and maximum amount per therapeutic class, region and receipt month."""

    name = "cash_chargebacks"
    keys = ("therapeutic_class", "region", "receipt_month")

    def __init__(self, warehouse: Warehouse, brands: DataFrame, countries: DataFrame):
        super().__init__(warehouse)
        self._brands = brands
        self._countries = countries

    def changes(self, streams: Ledgers) -> DataFrame:
        return streams.receipts.select(
            *BRAND_COUNTRY_KEYS, "receipt_month", "chargeback_actual"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate so that a brand with most of the receipts does not skew the lookup joins.
        subtotals_df = aggregate_by(
            batch_df,
            [*BRAND_COUNTRY_KEYS, "receipt_month"],
            receipts="count(*)",
            chargeback_cash="sum(chargeback_actual)",
            largest_receipt="max(chargeback_actual)",
        )
        super().store(
            self.merge(
                with_country_attributes(
                    with_brand_attributes(subtotals_df, self._brands), self._countries
                )
            ),
            batch_id,
        )

    def merge(self, subtotals_df: DataFrame) -> DataFrame:
        return aggregate_by(
            subtotals_df,
            self.keys,
            receipts="sum(receipts)",
            chargeback_cash=cast_money("sum(chargeback_cash)"),
            largest_receipt="max(largest_receipt)",
        )


class MatchedChargebacks(LiveTable):
    """Accruals left-joined to the receipts for the same sale within the claim window.

    Either side may arrive first, so both are persisted. They are stored in tables because a stream-stream
    join would send all receipts for a hot sale key to one task. Each micro-batch reads only the month
    partitions that its entries could match, and shuffles only the rows for its own sales.
    """

    name = "matched_chargebacks"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._accruals = warehouse.table("live", "accruals_to_match")
        self._receipts = warehouse.table("live", "receipts_to_match")

    def changes(self, streams: Ledgers) -> DataFrame:
        columns = ("is_accrual", "entry_id", "sale_id", "month", "amount")
        tagged_dfs = streams.accruals.selectExpr(
            "true", *_ACCRUAL_COLUMNS
        ), streams.receipts.selectExpr("false", *_RECEIPT_COLUMNS)
        return filter_not_null(
            union_by_name(df.toDF(*columns) for df in tagged_dfs), "sale_id", "month"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialise(batch_df)
        accruals_df = (
            batch_df.filter("is_accrual").drop("is_accrual").toDF(*_ACCRUAL_COLUMNS)
        )
        receipts_df = (
            batch_df.filter("NOT is_accrual").drop("is_accrual").toDF(*_RECEIPT_COLUMNS)
        )

        def append_entries(
            table: Table, entries_df: DataFrame, month_column: str
        ) -> None:
            append_partitioned = partial(Table.append, month_column=month_column)
            write_batch_idempotently(
                table,
                with_columns(entries_df, batch=f"{batch_id}L"),
                batch_id,
                append_partitioned,
            )

        months, _, _ = run_concurrently(
            batch_df.sparkSession,
            batch_df.select("is_accrual", "month").distinct().collect,
            partial(append_entries, self._accruals, accruals_df, "sale_month"),
            partial(append_entries, self._receipts, receipts_df, "receipt_month"),
        )
        sale_months = [
            add_months(month, -lag)
            for is_accrual, month in months
            if not is_accrual
            for lag in _CLAIM_LAG_MONTHS
        ]
        receipt_months = [
            add_months(month, lag)
            for is_accrual, month in months
            if is_accrual
            for lag in _CLAIM_LAG_MONTHS
        ]
        all_accruals_df = _explode_claim_months(
            self._accruals.read(self._accruals.month_folders(sale_months))
        )
        prior_receipts_df = self._receipts.read(
            self._receipts.month_folders(receipt_months)
        ).filter(f"batch < {batch_id}")

        accruals_df = _explode_claim_months(accruals_df)
        matched_dfs = run_concurrently(
            batch_df.sparkSession,
            lambda: pair_up(
                bloom_prefilter(all_accruals_df, receipts_df, _CLAIM_JOIN_KEYS),
                receipts_df,
                _CLAIM_JOIN_KEYS,
            ),
            lambda: pair_up(
                accruals_df,
                bloom_prefilter(prior_receipts_df, accruals_df, _CLAIM_JOIN_KEYS),
                _CLAIM_JOIN_KEYS,
            ),
        )
        super().store(
            union_by_name(matched_dfs).select(
                *_ACCRUAL_COLUMNS, "receipt_id", "lag_months", "chargeback_actual"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the matched rows plus the unmatched accruals, which may still match a later receipt."""
        last_batch_id = self.table.state().notes.get("batch")
        matched_df = self.table.read()
        accruals_df = (
            self._accruals.read().filter(f"batch <= {last_batch_id}").drop("batch")
        )
        join_keys = ["sale_id", "sale_month"]
        return union_by_name(
            [
                matched_df,
                lookup_join(
                    accruals_df,
                    matched_df.select(*join_keys).distinct(),
                    join_keys,
                    "left_anti",
                ),
            ]
        )


def _explode_claim_months(accruals_df: DataFrame) -> DataFrame:
    """Explode each accrual into one row per receipt month in its claim window."""
    exploded_df = accruals_df.selectExpr(
        *_ACCRUAL_COLUMNS, f"explode(sequence(0, {CLAIM_WINDOW_MONTHS})) AS lag_months"
    )
    return with_columns(exploded_df, receipt_month="add_months(sale_month, lag_months)")
