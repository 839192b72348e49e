"""Declared schemas for all input tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

MONEY_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(5,4)"

# Revenue is reported and booked at the brand, country and month grain.
BRAND_COUNTRY_KEYS = ("brand_id", "country_id")
BRAND_COUNTRY_MONTH_KEYS = (*BRAND_COUNTRY_KEYS, "sale_month")
# Fact table columns that distinguish sales with the same key and can be computed without a join.
SALE_ATTRIBUTE_COLUMNS = (
    "sale_id",
    *BRAND_COUNTRY_MONTH_KEYS,
    "units_sold",
    "gross_revenue",
)

_SALE_KEYS = {"sale_id": "string", "brand_id": "string", "country_id": "string"}

SCHEMAS: dict[str, dict[str, str]] = {
    "raw_sales": {
        **_SALE_KEYS,
        "sale_month": "date",
        "paid_units_shipped": "bigint",
        "free_sample_units_shipped": "bigint",
        "gross_revenue": MONEY_TYPE,
        "net_price_per_unit": MONEY_TYPE,
    },
    "raw_rebates_govt": {
        "rebate_id": "string",
        **_SALE_KEYS,
        "rebate_month": "date",
        "govt_rebate_amount": MONEY_TYPE,
        "govt_rebate_pct_applied": RATE_TYPE,
    },
    "raw_rebates_commercial": {
        "rebate_id": "string",
        **_SALE_KEYS,
        "rebate_month": "date",
        "commercial_rebate_amount": MONEY_TYPE,
        "commercial_rebate_pct_applied": RATE_TYPE,
    },
    "raw_rebates_typed": {
        "entry_id": "bigint",
        **_SALE_KEYS,
        "rebate_month": "date",
        "rebate_type": "string",
        "payer_category": "string",
        "rebate_amount": MONEY_TYPE,
        "delivery_no": "bigint",
    },
    "raw_chargebacks_accrual": {
        "accrual_id": "string",
        **_SALE_KEYS,
        "sale_month": "date",
        "chargeback_accrued": MONEY_TYPE,
    },
    "raw_chargebacks_actual": {
        "receipt_id": "string",
        **_SALE_KEYS,
        "original_sale_month": "date",
        "receipt_month": "date",
        "chargeback_actual": MONEY_TYPE,
        "variance_vs_accrual": MONEY_TYPE,
    },
    "raw_distributor_sellthrough": {
        "sellthrough_id": "string",
        **_SALE_KEYS,
        "month": "date",
        "units_shipped_to_distributor": "bigint",
        "units_sold_to_pharmacy": "bigint",
        "units_in_distributor_inventory": "bigint",
    },
    "raw_returns": {
        "return_id": "string",
        **_SALE_KEYS,
        "original_sale_month": "date",
        "return_month": "date",
        "return_units": "bigint",
        "return_value": MONEY_TYPE,
    },
    "raw_market_units": {
        "molecule": "string",
        "therapeutic_class": "string",
        "sub_class": "string",
        "is_branded": "boolean",
        "country_id": "string",
        "month": "date",
        "total_units": "bigint",
    },
    "finance_gl": {
        "brand_id": "string",
        "country_id": "string",
        "gl_month": "date",
        "gl_gross_revenue": MONEY_TYPE,
        "gl_net_revenue": MONEY_TYPE,
    },
    "finance_gl_feed": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "op": "string",
        "line": "string",
    },
    "brand_lookup": {
        "brand_id": "string",
        "brand_name": "string",
        "therapeutic_class": "string",
        "sub_class": "string",
        "molecule": "string",
        "net_price": MONEY_TYPE,
    },
    "country_lookup": {
        "country_id": "string",
        "country_name": "string",
        "currency": "string",
        "region": "string",
    },
}


class EntryColumns(NamedTuple):
    """The names of a ledger's entry ID, booking month and primary measure columns."""

    entry_id: str
    month: str
    amount: str


ENTRY_COLUMNS = {
    "raw_sales": EntryColumns("sale_id", "sale_month", "gross_revenue"),
    "raw_rebates_govt": EntryColumns("rebate_id", "rebate_month", "govt_rebate_amount"),
    "raw_rebates_commercial": EntryColumns(
        "rebate_id", "rebate_month", "commercial_rebate_amount"
    ),
    "raw_chargebacks_accrual": EntryColumns(
        "accrual_id", "sale_month", "chargeback_accrued"
    ),
    "raw_chargebacks_actual": EntryColumns(
        "receipt_id", "receipt_month", "chargeback_actual"
    ),
    "raw_distributor_sellthrough": EntryColumns(
        "sellthrough_id", "month", "units_sold_to_pharmacy"
    ),
    "raw_returns": EntryColumns("return_id", "return_month", "return_value"),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL string for ``DataFrameReader.schema``."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def validate_columns(
    table_name: str, actual: Mapping[str, str], expected: Mapping[str, str]
) -> None:
    """Raise :class:`SchemaError` if an expected column is missing or has the wrong type. Extra columns are allowed."""
    errors = [
        f"{name} is {actual.get(name, 'missing')}, expected {dtype}"
        for name, dtype in expected.items()
        # Whether a Parquet timestamp is reported with a time zone depends on the session configuration.
        if actual.get(name) not in (dtype, dtype.removesuffix("_ntz"))
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
