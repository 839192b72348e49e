"""Validate sales at ingestion so that invalid rows are caught before the fact table is built."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rxledger.functions.concurrency import run_concurrently
from rxledger.functions.frames import filter_not_null
from rxledger.functions.scratch import materialise
from rxledger.operators.checks import flag_invalid_sales
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.tables import Warehouse


def load_sales(ledgers: Ledgers, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Overwrite the valid and quarantined sales tables and return both. Each row goes to exactly one table."""
    flagged_df = materialise(
        flag_invalid_sales(ledgers.sales, ledgers.brands, ledgers.countries)
    )
    valid_df, quarantined_df = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("intake", "sales").replace(
            flagged_df.filter("reason IS NULL").drop("reason")
        ),
        lambda: warehouse.table("quarantine", "sales").replace(
            filter_not_null(flagged_df, "reason")
        ),
    )
    return valid_df, quarantined_df
