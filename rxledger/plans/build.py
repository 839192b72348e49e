"""Build the warehouse from the raw ledgers, either in full or by resuming an incomplete build."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import cache, partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame

from rxledger.functions.concurrency import run_concurrently
from rxledger.functions.joins import KeySample
from rxledger.functions.periods import in_months
from rxledger.operators import dimensions
from rxledger.operators.checks import LOOKUP_TABLES
from rxledger.operators.divergence import build_divergence_report, sample_join_keys
from rxledger.operators.reports import build_governed_report
from rxledger.operators.revenue import FACT_TABLE, build_revenue_fact
from rxledger.operators.staging import STAGING_VIEWS, publish_view
from rxledger.plans.rebate_types import with_recorded_rebates
from rxledger.sources.ledgers import Ledgers, SourceLocation
from rxledger.sources.tables import Table, Warehouse

GL_SEED = "seed_finance_gl"

# Maps each table written by a build to its layer.
MODEL_LAYERS = {
    GL_SEED: "seeds",
    "dim_brands": "dimensions",
    "dim_countries": "dimensions",
    "dim_market_class": "dimensions",
    "time_spine": "metrics",
    FACT_TABLE: "facts",
    "rpt_governed_revenue": "reports",
    "rpt_metric_divergence": "reports",
}


def get_model_table(warehouse: Warehouse, model: str) -> Table:
    """Return the warehouse table that stores a model."""
    return warehouse.table(MODEL_LAYERS[model], model)


def publish_model(
    warehouse: Warehouse, model: str, rows: DataFrame, **metadata: Any
) -> DataFrame:
    """Overwrite a model's table and return the stored rows. The fact table is partitioned by sale month.

    The table keeps its existing build ID, so resuming that build does not revert this write.
    """
    return get_model_table(warehouse, model).replace(
        rows, "sale_month" if model == FACT_TABLE else None, **metadata
    )


def build_warehouse_fact(
    ledgers: Ledgers,
    warehouse: Warehouse,
    where: str | None = None,
    sample: KeySample | None = None,
) -> DataFrame:
    """Build the governed fact table, including any additional rebates ingested into this warehouse."""
    fact = build_revenue_fact(ledgers, where=where, sample=sample)
    return with_recorded_rebates(fact, warehouse, like=sample or ledgers.sales)


def get_or_build_fact(ledgers: Ledgers, warehouse: Warehouse) -> DataFrame:
    """Return the published fact table, which is the source of truth, or compute it if it does not exist."""
    table = get_model_table(warehouse, FACT_TABLE)
    return table.read() if table.exists() else build_warehouse_fact(ledgers, warehouse)


def build(
    ledgers: Ledgers,
    warehouse: Warehouse,
    resume: bool = False,
    calendar: tuple[date, date] = (dimensions.CALENDAR_START, dimensions.CALENDAR_END),
) -> list[str]:
    """Publish the staging views and all tables, and return the names of the tables written.

    Each table's metadata records its build ID and the call that wrote it. With ``resume``, the latest
    build is continued instead of starting a new one. Completed tables are skipped, except for reports
    whose fact table has since changed and dimensions that predate a partial refresh of the fact table.
    A new build validates every input before writing.
    """
    metadata_by_model = {
        model: get_model_table(warehouse, model).state().notes for model in MODEL_LAYERS
    }
    last_build_id, last_call_id = (
        max(metadata.get(key, 0) for metadata in metadata_by_model.values())
        for key in ("build", "call")
    )
    build_metadata = {"build": max(last_build_id, 1) if resume else last_build_id + 1}

    def write_model(model: str, rows: DataFrame, metadata: dict[str, Any]) -> None:
        source_metadata = (
            {"sources": _persist_ledger_sources(ledgers, warehouse)}
            if model == FACT_TABLE
            else {}
        )
        publish_model(
            warehouse, model, rows, call=last_call_id + 1, **metadata, **source_metadata
        )

    def publish_stale_models(
        *groups: tuple[dict[str, Callable[[], DataFrame]], dict[str, Any]]
    ) -> list[str]:
        tasks = {
            model: partial(write_model, model, builder(), expected_metadata)
            for builders, expected_metadata in groups
            for model, builder in builders.items()
            if any(
                metadata_by_model[model].get(key) != value
                for key, value in expected_metadata.items()
            )
        }
        run_concurrently(warehouse.spark, *tasks.values())
        return list(tasks)

    run_concurrently(
        warehouse.spark,
        *(partial(publish_view, ledgers, view) for view in STAGING_VIEWS),
    )
    get_sales_sample = cache(partial(sample_join_keys, ledgers))
    base_builders = {
        FACT_TABLE: lambda: build_warehouse_fact(
            ledgers, warehouse, sample=get_sales_sample()
        ),
        GL_SEED: lambda: ledgers.gl,
        "time_spine": lambda: dimensions.time_spine(warehouse.spark, *calendar),
    }
    dimension_builders = {
        "dim_brands": lambda: dimensions.build_brand_dimension(
            ledgers.sales, ledgers.brands
        ),
        "dim_countries": lambda: dimensions.build_country_dimension(
            ledgers.sales, ledgers.countries
        ),
        "dim_market_class": lambda: dimensions.build_market_dimension(ledgers.market),
    }
    dimension_metadata = build_metadata | {
        "refresh": metadata_by_model[FACT_TABLE].get("refresh")
    }
    written_models = publish_stale_models(
        (base_builders, build_metadata), (dimension_builders, dimension_metadata)
    )

    fact = get_model_table(warehouse, FACT_TABLE).read()
    # A fact table written by an earlier call may contain different sales, so the sample may not apply.
    sample = get_sales_sample() if FACT_TABLE in written_models else None
    report_builders = {
        "rpt_metric_divergence": lambda: build_divergence_report(
            fact, ledgers.receipts, ledgers.returns, ledgers.market, sample=sample
        ),
        "rpt_governed_revenue": lambda: build_governed_report(fact, ledgers.countries),
    }
    return written_models + publish_stale_models(
        (
            report_builders,
            build_metadata
            | {"fact": get_model_table(warehouse, FACT_TABLE).state().stamp},
        )
    )


def refresh_fact_months(
    ledgers: Ledgers, warehouse: Warehouse, months: Collection[date | None]
) -> DataFrame:
    """Rebuild the given sale month partitions of the fact table and return the updated table.

    Other partitions are not rewritten, and only ledger entries for these months' sales are shuffled.
    Call ``build(..., resume=True)`` afterwards to update the dimensions and reports.
    """
    table = get_model_table(warehouse, FACT_TABLE)
    rows = build_warehouse_fact(ledgers, warehouse, in_months("sale_month", months))
    source_metadata = (
        {"sources": _persist_ledger_sources(ledgers, warehouse)}
        if "sources" in table.state().notes
        else {}
    )
    return table.replace_months(rows, months, refresh=uuid4().hex, **source_metadata)


def load_source_ledgers(warehouse: Warehouse) -> Ledgers:
    """Load a built warehouse's source ledgers and lookup tables. Works from any Spark session."""
    sources = get_model_table(warehouse, FACT_TABLE).state().notes.get("sources")
    if not sources:
        raise FileNotFoundError(f"No warehouse has been built at {warehouse.root}")
    return Ledgers.at(
        warehouse.spark,
        {name: SourceLocation(*location) for name, location in sources.items()},
    )


def _persist_ledger_sources(
    ledgers: Ledgers, warehouse: Warehouse
) -> dict[str, SourceLocation]:
    """Return the locations of the staged ledgers and lookup tables, persisting any that exist only in this session."""
    names = [*STAGING_VIEWS.values(), *LOOKUP_TABLES.values()]
    for name in set(names) - set(ledgers.origins):
        warehouse.table("raw", f"{name}.parquet").replace(ledgers[name])
    raw_locations = Ledgers.in_folder(warehouse.spark, f"{warehouse.root}/raw").origins
    return {name: ledgers.origins.get(name, raw_locations[name]) for name in names}
