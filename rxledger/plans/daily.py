"""Daily refresh job: update the general ledger, build the warehouse, run data tests and write alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rxledger.functions.frames import select_columns
from rxledger.operators.checks import run_fact_tests
from rxledger.plans import general_ledger
from rxledger.plans.build import FACT_TABLE, GL_SEED, build, get_model_table
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.tables import Warehouse


def run_daily_refresh(ledgers: Ledgers, warehouse: Warehouse) -> DataFrame:
    """Refresh and test the warehouse, and return the stored alerts, one per failing test.

    Alerts are only written to a table, for an external monitoring tool to pick up. Each run overwrites
    that table, so retrying an interrupted run does not create duplicates.
    """
    general_ledger.sync_from_source(warehouse, ledgers.gl)
    current_gl = general_ledger.merge_feed(warehouse, ledgers.gl_feed)
    build(ledgers.replacing(finance_gl=current_gl), warehouse)

    fact = get_model_table(warehouse, FACT_TABLE).read()
    gl = get_model_table(warehouse, GL_SEED).read()
    failed_tests_df = run_fact_tests(fact, ledgers.replacing(finance_gl=gl)).filter(
        "NOT passed"
    )
    alerts_df = select_columns(
        failed_tests_df,
        "check_name",
        "failures",
        fact_rows=f"{fact.count()}L",
        gl_rows=f"{gl.count()}L",
    )
    return warehouse.table("audit", "alerts").replace(alerts_df)
