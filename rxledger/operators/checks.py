"""Data quality checks. Each returns its failing records, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.frames import (
    with_columns,
    filter_not_null,
    select_columns,
    quoted,
    union_by_name,
    aggregate_by,
    text_literal,
)
from rxledger.functions.joins import lookup_join
from rxledger.operators.reconciliation import DEFAULT_TOLERANCE, find_breaks
from rxledger.operators.revenue import FACT_TABLE, SALE_KEY_COLUMNS
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.schemas import BRAND_COUNTRY_MONTH_KEYS

REQUIRED_FACT_COLUMNS = (
    *SALE_KEY_COLUMNS,
    "gross_revenue",
    "net_revenue",
    "units_sold",
    "market_share_pct_sub_class",
)
REQUIRED_SALES_COLUMNS = (*SALE_KEY_COLUMNS, "paid_units_shipped", "gross_revenue")
# Maps each ID column to the lookup table of its accepted values.
LOOKUP_TABLES = {"brand_id": "brand_lookup", "country_id": "country_lookup"}
CHECK_KINDS = ("unique", "not_null", "accepted_values", "gl_reconciliation")
# Check kinds that can be evaluated from a column's value counts alone.
VALUE_CHECK_KINDS = ("unique", "accepted_values")


class Check(NamedTuple):
    """A check definition. ``kind`` is one of :data:`CHECK_KINDS`; ``accepted`` is a value list or a lookup table name."""

    model: str
    kind: str
    column: str
    accepted: str | Collection[object] | None = None


FACT_CHECKS = (
    Check(FACT_TABLE, "unique", "sale_id"),
    *(Check(FACT_TABLE, "not_null", column) for column in REQUIRED_FACT_COLUMNS),
    *(
        Check(FACT_TABLE, "accepted_values", column, lookup_table)
        for column, lookup_table in LOOKUP_TABLES.items()
    ),
    Check(FACT_TABLE, "gl_reconciliation", "net_revenue"),
)


def count_string_values(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Count the values of all checked string columns in one pass, returning ``column_name, value, n_records``.

    For columns with only a uniqueness check, only duplicate values are returned.
    """
    columns = list(dict.fromkeys(check.column for check in checks))
    # IDs have high cardinality, and a short prefix uses less memory per ID than a second grouping column.
    prefixes = {column: f"'{index}:'" for index, column in enumerate(columns)}
    prefixed_values = ", ".join(
        f"{prefix} || {quoted(column)}" for column, prefix in prefixes.items()
    )
    counts_df = _value_counts(
        select_columns(df, text=f"explode(array({prefixed_values}))"), "text"
    )
    accepted_values_filters = [
        f"startswith(text, {prefixes[check.column]})"
        for check in checks
        if check.kind == "accepted_values"
    ]
    return select_columns(
        counts_df.filter(" OR ".join(["n_records > 1", *accepted_values_filters])),
        column_name=f"array({', '.join(map(text_literal, columns))})[int(substring_index(text, ':', 1))]",
        value="substring(text, instr(text, ':') + 1)",
        n_records="n_records",
    )


def find_duplicate_values(
    df: DataFrame, column: str, tallied: bool = False
) -> DataFrame:
    """Return the duplicate values in ``column`` with their ``n_records``. Nulls are ignored."""
    return (df if tallied else _value_counts(df, column)).filter("n_records > 1")


def find_null_values(
    df: DataFrame, columns: Sequence[str], context_columns: Sequence[str]
) -> DataFrame:
    """Return one row per null in ``columns``, with its ``column_name`` and the source row's ``context_columns``."""
    null_conditions = {column: f"{quoted(column)} IS NULL" for column in columns}
    null_column_names = F.array(
        *(
            F.when(F.expr(condition), column)
            for column, condition in null_conditions.items()
        )
    )
    incomplete_df = df.filter(" OR ".join(null_conditions.values()))
    return filter_not_null(
        incomplete_df.select(
            F.explode(null_column_names).alias("column_name"), *context_columns
        ),
        "column_name",
    )


def find_unaccepted_values(
    df: DataFrame,
    column: str,
    accepted: DataFrame | Collection[object],
    tallied: bool = False,
) -> DataFrame:
    """Return the values missing from an accepted list or from the same column of a lookup table. Nulls are ignored."""
    counts_df = df if tallied else _value_counts(df, column)
    passthrough_columns = (
        [name for name in df.columns if name not in (column, "n_records")]
        if tallied
        else []
    )
    if isinstance(accepted, DataFrame):
        counts_df = counts_df.join(accepted, column, "left_anti")
    else:
        counts_df = counts_df.filter(
            ~F.col(column).isin([value for value in accepted if value is not None])
        )
    return counts_df.select(
        *passthrough_columns,
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value_field"),
        "n_records",
    )


def find_check_failures(
    check: Check,
    df: DataFrame,
    ledgers: Ledgers,
    tolerance: Decimal | float = DEFAULT_TOLERANCE,
    tallied: bool = False,
) -> DataFrame:
    """Return the values or rows of ``df`` that fail a check. ``ledgers`` provides the lookup tables and general ledger.

    For :data:`VALUE_CHECK_KINDS`, set ``tallied`` if ``df`` is pre-aggregated to the column's values and
    their ``n_records``. Any other columns are then passed through to the result.
    """
    validate_check(check, df)
    match check.kind:
        case "unique":
            return find_duplicate_values(df, check.column, tallied)
        case "not_null":
            return df.filter(f"{quoted(check.column)} IS NULL")
        case "accepted_values":
            accepted = (
                ledgers[check.accepted]
                if isinstance(check.accepted, str)
                else check.accepted
            )
            return find_unaccepted_values(df, check.column, accepted, tallied)
        case _:
            return find_breaks(df, ledgers.gl, tolerance)


def run_fact_tests(
    fact: DataFrame,
    ledgers: Ledgers,
    checks: Sequence[Check] = FACT_CHECKS,
    tolerance: Decimal | float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Run every check on the governed fact table without failing fast, returning ``check_name, failures, passed``.

    All not-null checks are evaluated in a single pass.
    """
    if {check.model for check in checks} != {FACT_TABLE}:
        raise ValueError(f"Declare at least one check, and all of them on {FACT_TABLE}")
    count_dfs, null_count_exprs = [], {}
    for check in checks:
        name = f"{check.kind}_{check.column}"
        failures_df = find_check_failures(check, fact, ledgers, tolerance)
        if check.kind == "not_null":
            null_count_exprs[name] = f"count_if({check.column} IS NULL)"
        else:
            name = check.kind if check.kind == "gl_reconciliation" else name
            count_dfs.append(
                select_columns(failures_df, check_name=f"'{name}'", failures="count(*)")
            )
    if null_count_exprs:
        count_dfs.append(
            select_columns(fact, **null_count_exprs).unpivot(
                [], None, "check_name", "failures"
            )
        )
    return with_columns(union_by_name(count_dfs), passed="failures = 0")


def flag_invalid_sales(
    sales: DataFrame, brands: DataFrame, countries: DataFrame
) -> DataFrame:
    """Add the first ``reason`` each sale would fail the fact table checks, or null if it is valid.

    All rows with a duplicate sale ID are rejected, because there is no way to tell which one is correct.
    """
    joined_df = sales.join(
        select_columns(countries, "country_id", country_listed="true"),
        "country_id",
        "left",
    )
    joined_df = lookup_join(
        joined_df,
        select_columns(brands, "brand_id", brand_listed="true"),
        ["brand_id"],
        like=sales,
    )
    joined_df = lookup_join(
        joined_df, find_duplicate_values(sales, "sale_id"), ["sale_id"], like=sales
    )
    has_required_null = " OR ".join(
        f"{column} IS NULL" for column in REQUIRED_SALES_COLUMNS
    )
    return select_columns(
        joined_df,
        *sales.columns,
        reason=f"""CASE
            WHEN {has_required_null} THEN 'null_value'
            WHEN brand_listed IS NULL THEN 'unknown_brand'
            WHEN country_listed IS NULL THEN 'unknown_country'
            WHEN n_records > 1 THEN 'repeated_id'
        END""",
    )


def validate_check(check: Check, df: DataFrame) -> None:
    """Raise ``ValueError`` if the check is misconfigured or does not match the schema of ``df``. Reads no data."""
    if check.kind not in CHECK_KINDS:
        raise ValueError(
            f"Unknown test kind {check.kind!r}; choose from {', '.join(CHECK_KINDS)}"
        )
    if check.column not in df.columns:
        raise ValueError(f"Unknown column {check.column!r} in {check.model}")
    if check.kind == "gl_reconciliation" and (
        check.column != "net_revenue" or set(BRAND_COUNTRY_MONTH_KEYS) - set(df.columns)
    ):
        raise ValueError(
            "Only net_revenue by brand, country and month can be reconciled with the general ledger"
        )
    has_value_list = check.accepted is not None and not isinstance(check.accepted, str)
    if (
        check.kind == "accepted_values"
        and not has_value_list
        and (check.column, check.accepted) not in LOOKUP_TABLES.items()
    ):
        raise ValueError(
            f"Give the accepted values of {check.column} as a list, or name its lookup table"
        )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return aggregate_by(filter_not_null(df, column), [column], n_records="count(*)")
