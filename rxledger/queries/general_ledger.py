"""General ledger (GL) reconciliation, export and change feed ingestion."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from rxledger.functions.frames import union_by_name
from rxledger.operators import reconciliation
from rxledger.operators.reconciliation import DEFAULT_TOLERANCE
from rxledger.plans.general_ledger import update_version_history, store_changes
from rxledger.queries import inputs
from rxledger.sources.gl_records import GL_COLUMNS, GlExportTable
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.tables import Warehouse


def reconcile_with_gl(
    spark: SparkSession,
    source: str,
    tolerance: Decimal | float = DEFAULT_TOLERANCE,
    target: str | None = None,
) -> DataFrame:
    """List GL rows that differ from governed net revenue by more than ``tolerance``."""
    fact_df = inputs.load_fact(spark, source, target)
    gl_df = inputs.load_general_ledger(spark, source, target)
    return reconciliation.find_breaks(fact_df, gl_df, tolerance)


def reconcile_with_gl_strict(
    spark: SparkSession,
    source: str,
    tolerance: Decimal | float = DEFAULT_TOLERANCE,
    target: str | None = None,
) -> DataFrame:
    """List every brand, country and month that fails to reconcile, including those ``reconcile_with_gl`` cannot compare."""
    fact_df = inputs.load_fact(spark, source, target)
    gl_df = inputs.load_general_ledger(spark, source, target)
    return reconciliation.find_exceptions(fact_df, gl_df, tolerance)


def explain_gl_breaks(
    spark: SparkSession,
    source: str,
    tolerance: Decimal | float = DEFAULT_TOLERANCE,
    target: str | None = None,
) -> DataFrame:
    """Identify the deduction most likely missing from the GL for each reconciliation break."""
    fact_df = inputs.load_fact(spark, source, target)
    gl_df = inputs.load_general_ledger(spark, source, target)
    return reconciliation.explain_breaks(fact_df, gl_df, tolerance)


def gl_extract(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export governed revenue as CSV for Finance, overwriting the previous extract, and read it back."""
    export_table = GlExportTable(
        spark, Warehouse(spark, target).path("exports", "gl_extract")
    )
    return export_table.replace(
        reconciliation.to_gl_schema(inputs.load_fact(spark, source, target))
    )


def parse_gl_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store the GL change feed as typed rows, quarantine malformed records, and return all with their validation status."""
    changes_df = union_by_name(
        store_changes(
            Warehouse(spark, target), Ledgers.in_folder(spark, source).gl_feed
        )
    )
    return changes_df.selectExpr(
        "change_id", "op", "reason IS NULL AS is_valid", *GL_COLUMNS, "reason"
    )


def gl_version_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the version history of each GL key from the change feed, so that past sign-offs can be audited."""
    return update_version_history(
        Warehouse(spark, target), Ledgers.in_folder(spark, source).gl_feed
    )
