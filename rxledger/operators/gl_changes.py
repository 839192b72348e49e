"""Derive the general ledger's current state and version history from its change data capture (CDC) feed.

Changes are ordered solely by the source-assigned ``change_id``. Neither the timestamp
nor the arrival order is reliable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.exact import cast_money
from rxledger.functions.frames import (
    with_columns,
    filter_not_null,
    get_latest_records,
    select_columns,
    union_by_name,
)
from rxledger.functions.joins import lookup_join
from rxledger.functions.scratch import materialise
from rxledger.functions.windows import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    assign_range_slices,
    over,
    aggregate_boundary_groups,
)
from rxledger.sources.gl_records import GL_AMOUNT_COLUMNS, GL_KEY_COLUMNS, GL_COLUMNS

_IS_UPSERT = "op = 'upsert'"
_NET_REVENUE_AFTER_CHANGE = f"IF({_IS_UPSERT}, gl_net_revenue, NULL)"


def build_initial_state(gl: DataFrame) -> DataFrame:
    """Convert the initial ledger snapshot to the state schema expected by :func:`latest_states`."""
    return select_columns(
        gl, *GL_COLUMNS, last_change_id="bigint(NULL)", is_deleted="false"
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each key's state after the latest of its valid ``changes``. Deleted keys have null amounts."""
    amount_exprs = {
        name: f"IF({_IS_UPSERT}, {name}, NULL)" for name in GL_AMOUNT_COLUMNS
    }
    states = select_columns(
        changes,
        *GL_KEY_COLUMNS,
        **amount_exprs,
        last_change_id="change_id",
        is_deleted=f"NOT ({_IS_UPSERT})",
    )
    return get_latest_records(states, GL_KEY_COLUMNS, "last_change_id")


def latest_states(states: DataFrame) -> DataFrame:
    """Merge initial rows with :func:`get_latest_changes`. A changed key has one row, even if it initially had duplicates.

    A deleted key is kept as an ``is_deleted`` tombstone, so that a late-arriving older upsert cannot restore it.
    """
    changed_df = get_latest_records(
        filter_not_null(states, "last_change_id"), GL_KEY_COLUMNS, "last_change_id"
    )
    unchanged_df = lookup_join(
        states.filter("last_change_id IS NULL"),
        changed_df.select(*GL_KEY_COLUMNS),
        GL_KEY_COLUMNS,
        "left_anti",
    )
    return union_by_name([changed_df, unchanged_df])


def build_version_history(changes: DataFrame) -> DataFrame:
    """Return one row per upsert, with its version, net revenue delta and the change that superseded it.

    ``changes`` must be valid and deduplicated. Changes per key are unbounded, so they are processed in range slices.
    """
    sliced_df = materialise(assign_range_slices(changes, GL_KEY_COLUMNS, "change_id"))
    boundary_stats_df = aggregate_boundary_groups(
        sliced_df,
        GL_KEY_COLUMNS,
        upserts=f"count_if({_IS_UPSERT})",
        first_change="min(change_id)",
        last_net=f"max_by({_NET_REVENUE_AFTER_CHANGE}, change_id)",
    )
    carryover_df = select_columns(
        boundary_stats_df,
        *GL_KEY_COLUMNS,
        "slice",
        upserts_before=f"sum(upserts) {over(GL_KEY_COLUMNS, 'slice', ROWS_BEFORE_CURRENT)}",
        net_before=f"lag(last_net) {over(GL_KEY_COLUMNS, 'slice')}",
        change_after=f"lead(first_change) {over(GL_KEY_COLUMNS, 'slice')}",
    )

    partition_keys = [*GL_KEY_COLUMNS, "slice"]
    change_window = over(partition_keys, "change_id")
    versioned_df = with_columns(
        sliced_df.join(F.broadcast(carryover_df), partition_keys, "left"),
        version=f"coalesce(upserts_before, 0) + count_if({_IS_UPSERT}) {over(partition_keys, 'change_id', ROWS_THROUGH_CURRENT)}",
        previous_net=f"IF(row_number() {change_window} = 1, net_before, lag({_NET_REVENUE_AFTER_CHANGE}) {change_window})",
        ended_by_change_id=f"coalesce(lead(change_id) {change_window}, change_after)",
    )
    return versioned_df.filter(_IS_UPSERT).selectExpr(
        "change_id",
        "changed_at",
        *GL_KEY_COLUMNS,
        "version",
        *GL_AMOUNT_COLUMNS,
        f"{cast_money('gl_net_revenue - previous_net')} AS net_change",
        "ended_by_change_id",
        "ended_by_change_id IS NULL AS is_current",
    )
