"""The staging layer: one-to-one views of the raw ledgers, with no filtering, trimming or deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rxledger.functions.exact import cast_money
from rxledger.functions.frames import select_columns, union_by_name, aggregate_by
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.schemas import ENTRY_COLUMNS, SCHEMAS

# Maps each staging view to its source ledger.
STAGING_VIEWS = {
    "stg_sales": "raw_sales",
    "stg_rebates_govt": "raw_rebates_govt",
    "stg_rebates_commercial": "raw_rebates_commercial",
    "stg_chargebacks_accrual": "raw_chargebacks_accrual",
    "stg_chargebacks_actual": "raw_chargebacks_actual",
    "stg_returns": "raw_returns",
    "stg_sellthrough": "raw_distributor_sellthrough",
}


def get_staging_exprs(view: str) -> list[str]:
    """Return the SQL expressions that select a staging view's columns from its source ledger.

    The sales view adds the total of paid and free sample units. The sell-through view adds the
    sell-through rate, which exceeds 1 when distributors draw down inventory.
    """
    exprs = list(SCHEMAS[STAGING_VIEWS[view]])
    if view == "stg_sales":
        total_units_expr = (
            "paid_units_shipped + free_sample_units_shipped AS total_units_shipped"
        )
        exprs.insert(exprs.index("gross_revenue"), total_units_expr)
    elif view == "stg_sellthrough":
        exprs.append(
            "try_divide(units_sold_to_pharmacy, units_shipped_to_distributor) AS sellthrough_rate"
        )
    return exprs


def build_staging_view(ledgers: Ledgers, view: str) -> DataFrame:
    """Build the DataFrame for a staging view."""
    return ledgers[STAGING_VIEWS[view]].selectExpr(*get_staging_exprs(view))


def publish_view(ledgers: Ledgers, view: str) -> DataFrame:
    """Register a staging view as a temp view and return a DataFrame that reads from it."""
    df = build_staging_view(ledgers, view)
    df.createOrReplaceTempView(view)
    return df.sparkSession.table(view)


def compute_control_totals(views: dict[str, DataFrame]) -> DataFrame:
    """Compute the row count, distinct sale count and sum of the main measure per staging view and booking month."""

    def project_entries(view: str) -> DataFrame:
        entry_columns = ENTRY_COLUMNS[STAGING_VIEWS[view]]
        return select_columns(
            views[view],
            "sale_id",
            view_name=f"'{view}'",
            month=entry_columns.month,
            amount=entry_columns.amount,
        )

    return aggregate_by(
        union_by_name(map(project_entries, views)),
        ["view_name", "month"],
        row_count="count(*)",
        sale_count="count(DISTINCT sale_id)",
        control_total=cast_money("sum(amount)"),
    )
