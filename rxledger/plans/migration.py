"""Propagate newly delivered rebates through the warehouse so net revenue stays consistent across tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.plans.build import (
    FACT_TABLE,
    build,
    build_warehouse_fact,
    get_model_table,
    publish_model,
)
from rxledger.plans.rebate_types import (
    get_ledger_metadata,
    record_rebates,
    with_recorded_rebates,
)
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.tables import Warehouse


def migrate(ledgers: Ledgers, warehouse: Warehouse) -> DataFrame:
    """Republish and return the fact table with all recorded rebates, refreshing the reports if a build exists."""
    table = get_model_table(warehouse, FACT_TABLE)
    updated_df = (
        with_recorded_rebates(table.read(), warehouse)
        if table.exists()
        else build_warehouse_fact(ledgers, warehouse)
    )
    fact = publish_model(warehouse, FACT_TABLE, updated_df)
    if "build" in table.state().notes:
        build(ledgers, warehouse, resume=True)
    return fact


def take_in_typed_rebates(
    ledgers: Ledgers,
    warehouse: Warehouse,
    rebate_types: Sequence[str],
    payer_categories: Sequence[str] = (),
) -> DataFrame:
    """Ingest new deliveries from the typed rebate ledger, then run :func:`migrate`.

    Entries whose type does not exactly match a declared type are written to ``quarantine/rebates``
    instead of being deducted. They are backfilled if their type is declared later.
    """
    entries_df = ledgers.typed_rebates
    metadata = get_ledger_metadata(warehouse)
    recorded_deliveries = metadata.get("deliveries", [])
    known_types = metadata.get("rebate_type", [])
    delivery_col = F.concat(F.lit("typed "), "delivery_no")
    type_col = F.col("rebate_type")
    is_accepted = type_col.isin([*known_types, *rebate_types]).eqNullSafe(True)

    backfill_df = entries_df.filter(
        delivery_col.isin(recorded_deliveries)
        & is_accepted
        & ~type_col.isin(known_types)
    )
    declaration_id = f"declared {sorted(rebate_types)} {sorted(payer_categories)}"
    record_rebates(
        warehouse, declaration_id, backfill_df, rebate_types, payer_categories
    )
    # Each delivery is a whole batch of entries, so there are few enough IDs to collect to the driver.
    for (delivery_id,) in sorted(entries_df.select(delivery_col).distinct().collect()):
        record_rebates(
            warehouse,
            delivery_id,
            entries_df.filter((delivery_col == delivery_id) & is_accepted),
        )
    warehouse.table("quarantine", "rebates").replace(entries_df.filter(~is_accepted))
    return migrate(ledgers, warehouse)
