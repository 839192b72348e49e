"""Builders for test input tables. All rows are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rxledger.sources.schemas import ENTRY_COLUMNS, MONEY_TYPE, RATE_TYPE, SCHEMAS

Record = Mapping[str, object]

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(18, 2),
    RATE_TYPE: pa.decimal128(5, 4),
}


def month(number: int) -> date:
    """Return the first day of the given month, where month 1 is January 2024."""
    return date(2024 + (number - 1) // 12, (number - 1) % 12 + 1, 1)


def make_arrow_table(name: str, records: Iterable[Record]) -> pa.Table:
    """Build the named input table from records. Missing columns are null, and numeric amounts are cast to decimals."""
    records = list(records)

    def build_column(column_name: str, data_type: str) -> pa.Array:
        values = [record.get(column_name) for record in records]
        if data_type in (MONEY_TYPE, RATE_TYPE):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, ARROW_TYPES[data_type])

    return pa.table(
        {
            column_name: build_column(column_name, data_type)
            for column_name, data_type in SCHEMAS[name].items()
        }
    )


def write_tables(folder: Path, **tables: Iterable[Record] | None) -> str:
    """Write all input tables to a folder. Unspecified tables are written empty, and tables passed as None are skipped."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        if (records := tables.get(name, [])) is not None:
            pq.write_table(make_arrow_table(name, records), folder / f"{name}.parquet")
    return str(folder)


def write_files(folder: Path, *parts: pa.Table) -> None:
    """Write a single table as multiple Parquet part files."""
    folder.mkdir(parents=True)
    for index, part in enumerate(parts):
        pq.write_table(part, folder / f"{index}.parquet")


def brand(
    brand_id: str,
    name: str | None = None,
    therapeutic_class: str = "K",
    sub_class: str = "K1",
) -> Record:
    values = (
        brand_id,
        name or f"Brand {brand_id}",
        therapeutic_class,
        sub_class,
        f"molecule {brand_id}",
        10,
    )
    return dict(zip(SCHEMAS["brand_lookup"], values))


def country(country_id: str, region: str = "North") -> Record:
    return dict(
        zip(
            SCHEMAS["country_lookup"],
            (country_id, f"Country {country_id}", "XXD", region),
        )
    )


def make_change_record(
    change_id: int, line: str | None, op: str | None = "upsert"
) -> Record:
    return {
        "change_id": change_id,
        "changed_at": datetime(2025, 1 + change_id * 7 % 12, 1),
        "op": op,
        "line": line,
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Generate random low-cardinality rows, so nulls, duplicates, key collisions, zero sums and rounding ties are common."""
    rng = random.Random(seed)
    values_by_column = {
        "sale_id": [f"S{i}" for i in range(120)] + ["", "s1", "S1 "],
        "brand_id": [*"AABBCCDE", "a", "A ", "", 'Q"x,y', "é\n"],
        "country_id": ["XA", "XA", "XA", "XB", "XB", "XD", "xa", ""],
        "therapeutic_class": ["K", "K", "L", "k"],
        "sub_class": ["K1", "K1", "other", ""],
        "molecule": ["m", "n"],
        "rebate_type": [
            "copay",
            "copay",
            "govt",
            "commercial",
            "outcomes",
            "COPAY",
            "",
        ],
        "payer_category": ["public plan", "établissement mutuel", "Public Plan", ""],
    }
    values_by_type = {
        "bigint": [0, 0, 1, 2, 8, 16, 23, 160, 201, 20_000, -8, -160],
        "boolean": [True, False],
        "date": [
            month(number) for number in (0, 1, 2, 3, 12, 13, 14, 19, 22, 23, 24, 25)
        ],
        MONEY_TYPE: [
            0,
            0.01,
            0.5,
            1.25,
            2.01,
            23,
            49,
            50,
            51,
            100,
            160,
            200,
            5000.5,
            -0.5,
            -50,
            -100,
            "987654321098.76",
        ],
        RATE_TYPE: [0, 0.005, 0.25, 0.5, -0.25],
    }

    def generate_records(name: str, count: int) -> list[Record]:
        def generate_value(column: str, data_type: str) -> object:
            if data_type == "string" and column not in values_by_column:
                return f"E{rng.randrange(count)}"
            return (
                None
                if rng.random() < 0.06
                else rng.choice(
                    values_by_column.get(column) or values_by_type[data_type]
                )
            )

        rows = [
            {
                column: generate_value(column, data_type)
                for column, data_type in SCHEMAS[name].items()
            }
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 10)

    def format_feed_line(record: Record) -> str:
        fields = ["" if value is None else str(value) for value in record.values()]
        quoted_fields = [
            '"' + field.replace('"', '""') + '"' if rng.random() < 0.3 else field
            for field in fields
        ]
        return rng.choice([","] * 20 + [";", ",,"]).join(quoted_fields)

    tables = {
        name: generate_records(name, 150)
        for name in (*ENTRY_COLUMNS, "raw_market_units")
    }
    for name, rows in tables.items():
        if name not in ("raw_sales", "raw_market_units"):
            for row, sale in zip(
                rows[::2], rng.choices(tables["raw_sales"], k=len(rows))
            ):
                row.update(
                    {key: sale[key] for key in ("sale_id", "brand_id", "country_id")}
                )
    ops = ["upsert"] * 12 + ["delete"] * 3 + ["UPSERT", None]
    change_feed = [
        make_change_record(3 * index, format_feed_line(row), rng.choice(ops))
        for index, row in enumerate(generate_records("finance_gl", 300))
    ]
    return {
        **tables,
        "raw_market_units": generate_records("raw_market_units", 600),
        "finance_gl": generate_records("finance_gl", 250),
        "finance_gl_feed": rng.sample(change_feed, len(change_feed)) + change_feed[:20],
        "raw_rebates_typed": [
            row | {"entry_id": index // 2, "delivery_no": 1 + index % 3}
            for index, row in enumerate(generate_records("raw_rebates_typed", 150))
        ],
        "brand_lookup": [
            brand("A", "Vorquelix"),
            brand("B", "Vorquelix", "L", "other"),
            brand("C", "D'Ulvaxen", "K", "other"),
            {**brand("D", "Zéphrunol"), "net_price": None},
            brand("F"),
        ],
        "country_lookup": [country("XA"), country("XB"), country("XC", "South")],
    }
