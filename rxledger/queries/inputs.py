"""Load query inputs from the warehouse at ``target``, or directly from the ledgers if no target is given."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from rxledger.operators.revenue import (
    MONEY_COLUMNS,
    SALE_KEY_COLUMNS,
    build_revenue_fact,
)
from rxledger.plans.build import GL_SEED, build, get_or_build_fact, get_model_table
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.tables import Warehouse


def load_fact(
    spark: SparkSession,
    source: str,
    target: str | None,
    columns: Iterable[str] = (*SALE_KEY_COLUMNS, *MONEY_COLUMNS),
    where: Column | str | None = None,
) -> DataFrame:
    """Load the fact table with at least ``columns``, optionally filtered by a predicate on its dimensions."""
    ledgers = Ledgers.in_folder(spark, source)
    if target is None:
        return build_revenue_fact(ledgers, columns, where)
    fact_df = get_or_build_fact(ledgers, Warehouse(spark, target))
    return fact_df if where is None else fact_df.filter(where)


def load_general_ledger(
    spark: SparkSession, source: str, target: str | None
) -> DataFrame:
    """Load the published general ledger if it exists, falling back to the one in ``source``."""
    if (
        target
        and (seed_table := get_model_table(Warehouse(spark, target), GL_SEED)).exists()
    ):
        return seed_table.read()
    return Ledgers.in_folder(spark, source).gl


def read_published_table(
    spark: SparkSession, target: str, model_name: str
) -> DataFrame:
    """Read a model's published table from the warehouse."""
    return get_model_table(Warehouse(spark, target), model_name).read()


def ensure_warehouse_built(
    spark: SparkSession, source: str, target: str | None
) -> Warehouse:
    """Build any missing models and return the warehouse. A fully built warehouse is left unchanged."""
    warehouse = Warehouse(spark, target)
    build(Ledgers.in_folder(spark, source), warehouse, resume=True)
    return warehouse
