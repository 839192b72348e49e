"""Maintain Finance's general ledger in the warehouse from CSV files and a change data capture (CDC) feed.

Every step is idempotent, so an interrupted job can simply be rerun.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from rxledger.functions.concurrency import run_concurrently
from rxledger.functions.frames import (
    with_columns,
    filter_not_null,
    get_latest_records,
    union_by_name,
)
from rxledger.functions.joins import bloom_prefilter
from rxledger.operators.gl_changes import (
    get_latest_changes,
    latest_states,
    build_initial_state,
    build_version_history,
)
from rxledger.plans.build import GL_SEED, publish_model
from rxledger.sources.gl_records import (
    GL_KEY_COLUMNS,
    GL_COLUMNS,
    get_invalid_changes,
    parse_changes,
    read_gl_csv,
    get_valid_changes,
)
from rxledger.sources.tables import Table, Warehouse
from rxledger.sources.upserts import upsert


def seed_from_csv(
    warehouse: Warehouse, path: str, quoted_line_breaks: bool = False
) -> DataFrame:
    """Run :func:`seed_ledger` on CSV files. If any record is invalid, the existing ledger is left unchanged."""
    return seed_ledger(
        warehouse,
        read_gl_csv(warehouse.spark, path, quoted_line_breaks=quoted_line_breaks),
    )


def seed_ledger(warehouse: Warehouse, gl: DataFrame) -> DataFrame:
    """Overwrite the ledger in the seeds layer, use it as the live ledger's initial state and return it."""
    seed_df = publish_model(warehouse, GL_SEED, gl)
    set_opening_state(warehouse, seed_df)
    return seed_df


def store_changes(warehouse: Warehouse, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append a feed batch's deduplicated changes to the valid and quarantine tables, and return both tables."""
    parsed_df = parse_changes(feed)
    valid_df, quarantined_df = run_concurrently(
        warehouse.spark,
        lambda: _append_new_changes(
            warehouse.table("intake", "gl_changes"), get_valid_changes(parsed_df)
        ),
        lambda: _quarantine_invalid_changes(warehouse, parsed_df),
    )
    return valid_df, quarantined_df


def update_version_history(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Ingest a feed batch, update the version history of the affected keys and return the full history.

    A late-arriving change renumbers subsequent versions, so each affected key is recomputed from all its changes.
    """
    changes_df, _ = store_changes(warehouse, feed)
    history_table = warehouse.table("audit", "gl_history")
    load_id = history_table.state().notes.get("load", -1) + 1
    if load_id:
        changes_df = bloom_prefilter(
            changes_df, get_valid_changes(parse_changes(feed)), GL_KEY_COLUMNS
        )
    versions_df = with_columns(build_version_history(changes_df), load=str(load_id))
    upsert(
        history_table,
        versions_df,
        ["change_id"],
        lambda df: get_latest_records(df, ["change_id"], "load"),
        load=load_id,
    )
    return history_table.read().drop("load")


def set_opening_state(warehouse: Warehouse, gl: DataFrame, **metadata: Any) -> None:
    """Replace the live ledger's initial state with ``gl``. Previously applied changes still take precedence."""
    table = _get_live_ledger_table(warehouse)
    state_df = build_initial_state(gl)
    if table.exists():
        state_df = latest_states(
            union_by_name([state_df, filter_not_null(table.read(), "last_change_id")])
        )
    table.replace(state_df, opened=True, **metadata)


def sync_from_source(warehouse: Warehouse, gl: DataFrame) -> None:
    """Initialise the live ledger from the source ``gl``, unless that would revert a newer :func:`seed_ledger`.

    The source is considered newer if its content has changed since the previous call.
    """
    table = _get_live_ledger_table(warehouse)
    checksum_expr = "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(20)))"
    fingerprint = gl.selectExpr(f"concat_ws(':', count(*), {checksum_expr})").first()[0]
    metadata = table.state().notes
    if not metadata.get("opened") or metadata.get("source", fingerprint) != fingerprint:
        set_opening_state(warehouse, gl, source=fingerprint)
    elif "source" not in metadata:
        table.append(build_initial_state(gl).limit(0), source=fingerprint)


def merge_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert a feed batch into the live ledger, quarantine invalid records and return the updated ledger.

    Batches may arrive out of order or more than once.
    """
    parsed_df = parse_changes(feed)
    run_concurrently(
        warehouse.spark,
        lambda: upsert(
            _get_live_ledger_table(warehouse),
            get_latest_changes(get_valid_changes(parsed_df)),
            GL_KEY_COLUMNS,
            latest_states,
        ),
        lambda: _quarantine_invalid_changes(warehouse, parsed_df),
    )
    return read_current_ledger(warehouse)


def read_current_ledger(warehouse: Warehouse) -> DataFrame:
    """Return the live ledger's non-deleted rows, each with the ID of its latest change, if any."""
    return (
        _get_live_ledger_table(warehouse)
        .read()
        .filter("NOT is_deleted")
        .select(*GL_COLUMNS, "last_change_id")
    )


def _get_live_ledger_table(warehouse: Warehouse) -> Table:
    return warehouse.table("intake", "general_ledger")


def _quarantine_invalid_changes(
    warehouse: Warehouse, parsed_df: DataFrame
) -> DataFrame:
    return _append_new_changes(
        warehouse.table("quarantine", "gl_changes"), get_invalid_changes(parsed_df)
    )


def _append_new_changes(table: Table, changes_df: DataFrame) -> DataFrame:
    new_changes_df = changes_df.distinct()
    if table.exists():
        new_changes_df = new_changes_df.join(
            bloom_prefilter(table.read(), changes_df, ["change_id"]),
            "change_id",
            "left_anti",
        )
    table.append(new_changes_df)
    return table.read()
