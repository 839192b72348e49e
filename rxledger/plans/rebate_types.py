"""Ingest new rebate types and payer categories with backward-compatible schema evolution of the fact table.

Batches are appended to a single rebate table that stores type and category as column values, so neither
needs its own table. These rebates are additional to the government and commercial ledgers. Each type and
category adds a column at the end of the fact schema, and the fact totals include the new deductions.
Published tables reject dropped columns and type changes, so existing queries keep working.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rxledger.functions.exact import cast_money_or_zero
from rxledger.functions.frames import with_columns, select_columns, text_literal
from rxledger.functions.joins import SkewSource, join_totals
from rxledger.operators.revenue import NET_MARGIN_EXPR, NET_REVENUE_EXPR
from rxledger.sources.schemas import (
    MONEY_TYPE,
    SALE_ATTRIBUTE_COLUMNS,
    validate_columns,
)
from rxledger.sources.tables import Table, Warehouse

# Required columns for every batch. Extra columns such as ``payer_category`` are allowed.
REBATE_COLUMNS = {
    "sale_id": "string",
    "rebate_type": "string",
    "rebate_amount": MONEY_TYPE,
}
# Rebate types that also have a dedicated raw ledger.
BUILT_IN_TYPES = ("govt", "commercial")


def record_rebates(
    warehouse: Warehouse,
    batch_id: str,
    entries_df: DataFrame,
    new_types: Sequence[str] = (),
    new_payer_categories: Sequence[str] = (),
) -> None:
    """Append a batch of rebate entries to the rebate table, skipping batches that are already recorded.

    A rebate type must be declared with the first batch that uses it, so that a typo in the data cannot
    change the fact schema. An undeclared type fails the whole batch. Payer categories do not affect
    totals, so any value is accepted, but only declared categories get a column.
    """
    rebate_table = _get_rebate_table(warehouse)
    table_state = rebate_table.state()
    recorded_batches = table_state.notes.get("deliveries", [])
    if batch_id in recorded_batches:
        return
    validate_columns(batch_id, dict(entries_df.dtypes), REBATE_COLUMNS)
    declared_labels = {
        column: list(dict.fromkeys([*table_state.notes.get(column, []), *new_labels]))
        for column, new_labels in (
            ("rebate_type", new_types),
            ("payer_category", new_payer_categories),
        )
    }
    _build_rebate_column_exprs(declared_labels)

    is_declared = f"rebate_type IN ({', '.join(map(text_literal, declared_labels['rebate_type'])) or 'NULL'})"
    error_expr = (
        "raise_error(concat('Undeclared rebate_type: ', coalesce(rebate_type, 'null')))"
    )
    expected_schema = {"payer_category": "string"} | table_state.columns
    null_exprs = {
        name: f"CAST(NULL AS {dtype})"
        for name, dtype in expected_schema.items()
        if name not in entries_df.columns
    }
    validated_df = with_columns(
        entries_df,
        rebate_type=f"IF({is_declared}, rebate_type, {error_expr})",
        **null_exprs,
    )
    rebate_table.append(
        validated_df, deliveries=[*recorded_batches, batch_id], **declared_labels
    )


def get_ledger_metadata(warehouse: Warehouse) -> dict[str, list[str]]:
    """Return the recorded batch ids (``deliveries``) and the declared ``rebate_type`` and ``payer_category`` values."""
    return _get_rebate_table(warehouse).state().notes


def with_recorded_rebates(
    fact_df: DataFrame, warehouse: Warehouse, like: SkewSource = None
) -> DataFrame:
    """Apply the recorded rebates to the fact rows. This operation is idempotent.

    Each rebate type has a column holding its recorded total, and only the delta in that column is
    deducted. For built-in types, the delta is also added to the amount from the type's raw ledger. Payer
    categories are an alternative breakdown of the same amounts, so they are not deducted again.
    """
    rebate_table = _get_rebate_table(warehouse)
    metadata = rebate_table.state().notes
    if not (amount_exprs := _build_rebate_column_exprs(metadata)):
        return fact_df

    def build_delta_expr(label: str) -> str:
        column = _get_type_column(label)
        return f"({cast_money_or_zero(f'new_{column}')} - {column if column in fact_df.columns else 0})"

    rebate_types = metadata["rebate_type"]
    built_in_types = [label for label in rebate_types if label in BUILT_IN_TYPES]
    entries_df = select_columns(
        rebate_table.read(),
        "sale_id",
        **{f"new_{name}": sql for name, sql in amount_exprs.items()},
    )
    restated_df = with_columns(
        join_totals(
            fact_df,
            ["sale_id"],
            entries_df,
            like=like,
            spread_by=SALE_ATTRIBUTE_COLUMNS,
        ),
        total_deductions=" + ".join(
            ["total_deductions", *map(build_delta_expr, rebate_types)]
        ),
        **{
            f"{label}_rebate_amount": f"{label}_rebate_amount + {build_delta_expr(label)}"
            for label in built_in_types
        },
        **{name: cast_money_or_zero(f"new_{name}") for name in amount_exprs},
    )
    restated_df = with_columns(
        with_columns(restated_df, net_revenue=NET_REVENUE_EXPR),
        net_revenue_margin_pct=NET_MARGIN_EXPR,
    )
    return restated_df.selectExpr(*dict.fromkeys([*fact_df.columns, *amount_exprs]))


def _get_rebate_table(warehouse: Warehouse) -> Table:
    return warehouse.table("intake", "rebates")


def _get_type_column(label: str) -> str:
    return (
        f"{label}_rebates_delivered"
        if label in BUILT_IN_TYPES
        else f"{label}_rebate_amount"
    )


def _get_payer_column(label: str) -> str:
    ascii_label = (
        unicodedata.normalize("NFKD", label).encode("ascii", "ignore").decode().lower()
    )
    return "_".join(["rebates_to", *re.findall("[a-z0-9]+", ascii_label)])


def _build_rebate_column_exprs(
    declared_labels: Mapping[str, Sequence[str]],
) -> dict[str, str]:
    """Map the fact column of each declared type and category to the SQL expression that selects its amount."""
    column_exprs = {}
    for label_column, get_column_name in (
        ("rebate_type", _get_type_column),
        ("payer_category", _get_payer_column),
    ):
        for label in declared_labels.get(label_column, []):
            column = get_column_name(label)
            has_reserved_suffix = label_column == "payer_category" and column.endswith(
                "_rebate_amount"
            )
            if (
                column in column_exprs
                or has_reserved_suffix
                or not re.fullmatch("[a-z][a-z0-9_]*", column)
            ):
                raise ValueError(
                    f"{label!r} gives no column name of its own; use lower-case words joined by _"
                )
            column_exprs[column] = (
                f"IF({label_column} = {text_literal(label)}, rebate_amount, NULL)"
            )
    return column_exprs
