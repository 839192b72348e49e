"""Tests for reading ledgers, general ledger CSV files and the change feed. All malformed records are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rxledger import Ledgers
from rxledger.operators.staging import publish_view
from rxledger.plans.build import GL_SEED, get_model_table
from rxledger.plans.general_ledger import seed_from_csv
from rxledger.sources.gl_records import (
    GL_COLUMNS,
    GlExportTable,
    parse_changes,
    write_gl_csv,
)
from rxledger.sources.schemas import SCHEMAS, SchemaError
from tests.comparing import assert_same_rows, collect_by_key
from tests.samples import make_arrow_table, make_change_record, month, write_files

HEADER = ",".join(GL_COLUMNS)
JAN = month(1)


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda sales: sales.drop_columns("gross_revenue"), "gross_revenue is missing"),
        (
            lambda sales: sales.set_column(3, "sale_month", pa.array(["2024-01"])),
            "sale_month is string",
        ),
    ],
)
def test_rejects_missing_column_or_type_mismatch(spark, tmp_path, damage, complaint):
    sales = make_arrow_table("raw_sales", [{}])
    path = tmp_path / "raw_sales.parquet"
    pq.write_table(sales, path)
    assert Ledgers.in_folder(spark, str(tmp_path)).sales.count() == 1
    pq.write_table(damage(sales), path)
    with pytest.raises(SchemaError, match=complaint):
        Ledgers.in_folder(spark, str(tmp_path))["raw_sales"]


@pytest.mark.parametrize(
    ("name", "column", "place"),
    [
        ("raw_rebates_govt", "govt_rebate_amount", 1),
        ("raw_rebates_govt", "govt_rebate_pct_applied", 2),
        ("raw_sales", "sale_id", 0),
        ("raw_sales", "sale_month", 1),
        ("raw_market_units", "total_units", 2),
        ("raw_market_units", "is_branded", 1),
        ("finance_gl_feed", "changed_at", 2),
    ],
)
def test_rejects_column_missing_from_any_file(spark, tmp_path, name, column, place):
    files = [make_arrow_table(name, [{}])] * 3
    files[place] = files[place].drop_columns(column)
    write_files(tmp_path / f"{name}.parquet", *files)
    with pytest.raises(
        SchemaError, match=f"{column} is missing from .*/{place}.parquet"
    ):
        Ledgers.in_folder(spark, str(tmp_path))[name]


def test_rejects_type_mismatch_between_files(spark, tmp_path):
    sales = make_arrow_table("raw_sales", [{}])
    write_files(
        tmp_path / "raw_sales.parquet",
        sales,
        sales.set_column(3, "sale_month", pa.array(["2024-01"])),
    )
    with pytest.raises(SchemaError, match="different types"):
        Ledgers.in_folder(spark, str(tmp_path))["raw_sales"]


def test_schema_validation_accepts_nulls_empty_files_and_extreme_values(
    spark, tmp_path
):
    rows_per_file = (
        [{}],
        [],
        [{"is_branded": False, "total_units": -9223372036854775783}],
    )
    write_files(
        tmp_path / "raw_market_units.parquet",
        *(make_arrow_table("raw_market_units", rows) for rows in rows_per_file),
    )
    assert Ledgers.in_folder(spark, str(tmp_path)).market.count() == 2


def test_accepts_extra_and_reordered_columns(spark, tmp_path):
    sales = make_arrow_table("raw_sales", [{"sale_id": "s"}]).append_column(
        "channel", pa.array(["retail"])
    )
    pq.write_table(
        sales.select(sales.column_names[::-1]), tmp_path / "raw_sales.parquet"
    )
    assert Ledgers.in_folder(spark, str(tmp_path)).sales.collect() == [
        ("s", *[None] * 7)
    ]


def test_ledgers_load_from_catalog_and_publish_as_sql_views(spark, small):
    sales_df = Ledgers.in_folder(spark, small).sales
    sales_df.createOrReplaceGlobalTempView("raw_sales")
    publish_view(Ledgers.in_catalog(spark, "global_temp"), "stg_sales")
    assert (
        spark.sql("SELECT total_units_shipped FROM stg_sales").count()
        == sales_df.count()
    )


def test_csv_round_trip_preserves_all_values(ledgers_of, warehouse, tmp_path):
    ids = [
        None,
        "",
        " ",
        " a ",
        "\ta\t",
        '"',
        '""',
        'a"b,c',
        "a\\",
        "\\N",
        "#a",
        "é\xa0",
        "a\nb",
        "a\r\nb",
        "a\rb",
    ]
    rows = [
        (text, text, JAN, Decimal("-0.01"), Decimal("9999999999999999.99"))
        for text in ids
    ]
    rows += [(None,) * 5, ("brand_id", "country_id", None, None, None), rows[3]]
    gl_df = ledgers_of(finance_gl=[dict(zip(GL_COLUMNS, row)) for row in rows]).gl
    write_gl_csv(gl_df.repartition(3), str(tmp_path / "csv"))
    for _ in range(2):
        assert_same_rows(
            seed_from_csv(
                warehouse, str(tmp_path / "csv"), quoted_line_breaks=True
            ).collect(),
            rows,
        )


@pytest.mark.parametrize("quoted_line_breaks", [False, True])
def test_reads_spreadsheet_csv_with_bom_and_crlf(
    warehouse, tmp_path, quoted_line_breaks
):
    path = tmp_path / "gl.csv"
    path.write_bytes(
        f'\ufeff{HEADER}\r\nA,XA,2024-01-01,175635.0,"12"\r\n"",,,"",\r\n'.encode()
    )
    loaded_df = seed_from_csv(warehouse, str(path), quoted_line_breaks)
    assert_same_rows(
        loaded_df.collect(),
        [("A", "XA", JAN, 175635, 12), ("", None, None, None, None)],
    )


@pytest.mark.parametrize(
    "text",
    [
        "country_id,brand_id,gl_month,gl_gross_revenue,gl_net_revenue\nXA,A,2024-01-01,1,1",
        "A,XA,2024-01-01,1,1\nA,XA,2024-02-01,1,1",
        f"{HEADER}\nA,XA,2024-01-01,1",
        f"{HEADER}\nA,XA,2024-01-01,1,1,1",
        f"{HEADER}\nA,XA,2024-13-01,1,1",
        f"{HEADER}\nA,XA,2024-01-01,1,1.005",
        f'{HEADER}\nA,XA,2024-01-01,1,"1,5"',
        f'{HEADER}\n"A"B,XA,2024-01-01,1,1',
    ],
)
def test_malformed_csv_fails_and_leaves_published_ledger_unchanged(
    warehouse, tmp_path, text
):
    (tmp_path / "good.csv").write_text(f"{HEADER}\nA,XA,2024-01-01,5,4\n")
    (tmp_path / "bad.csv").write_text(text)
    seed_from_csv(warehouse, str(tmp_path / "good.csv"))
    with pytest.raises(Exception, match="(?i)malformed|header|FAILED_READ_FILE"):
        seed_from_csv(warehouse, str(tmp_path / "bad.csv"))
    assert get_model_table(warehouse, GL_SEED).read().collect() == [
        ("A", "XA", JAN, 5, 4)
    ]


def test_new_export_overwrites_previous_export(spark, ledgers_of, tmp_path):
    export = GlExportTable(spark, str(tmp_path / "export"))
    for brand_id in ("old", "new"):
        export.replace(
            ledgers_of(
                finance_gl=[
                    {"brand_id": brand_id, "gl_month": JAN, "gl_net_revenue": 1.5}
                ]
            ).gl
        )
    assert [line for (line,) in spark.read.text(export.path).collect()] == [
        HEADER,
        "new,,2024-01-01,,1.50",
    ]


def test_feed_records_are_parsed_or_flagged_with_rejection_reason(ledgers_of):
    valid_cases = {
        "A,XA,2024-01-01,10,-0.5": ("A", "XA", JAN, 10, -0.5),
        '"a ""b"", c"," ","2024-01-01","",': ('a "b", c', " ", JAN, None, None),
        '"a\r\nb",XA,2024-01-01,,': ("a\r\nb", "XA", JAN, None, None),
        f"{'x' * 50_000},XA,2024-01-01,{'9' * 16},007": (
            "x" * 50_000,
            "XA",
            JAN,
            10**16 - 1,
            7,
        ),
        '"'
        + '""' * 50_000
        + '",XA,2024-01-01,,': ('"' * 50_000, "XA", JAN, None, None),
    }
    bad_amounts = ["1.", ".5", "+1", " 1", '"1\n"', "1.005", "١", "9" * 17]
    invalid_cases = {
        None: "no_record",
        "": "no_record",
        HEADER: "echoed_header",
        "A;XA;2024-01-01;1;1": "not_five_fields",
        "A,XA,2024-01-01,1": "not_five_fields",
        "A,XA,2024-01-01,1,1,": "not_five_fields",
        'A"B,XA,2024-01-01,1,1': "not_five_fields",
        '"A,XA,2024-01-01,1,1': "not_five_fields",
        "junk\nB,XA,2024-01-01,1,1": "not_five_fields",
        "A,X\rA,2024-01-01,1,1": "not_five_fields",
        "A,XA,2024-01-01,1,1\n": "not_five_fields",
        '"",XA,2024-01-01,1,1': "empty_id",
        "A,XA,2024-01-02,1,1": "bad_month",
        "A,XA,2024-13-01,1,1": "bad_month",
        "A,XA,0000-01-01,1,1": "bad_month",
        **{f"A,XA,2024-01-01,1,{text}": "bad_amount" for text in bad_amounts},
    }
    lines = [*valid_cases, *invalid_cases]
    feed = [make_change_record(i, line) for i, line in enumerate(lines)]
    feed += [
        make_change_record(-1, lines[0], "UPSERT"),
        make_change_record(-2, lines[0], None),
    ]
    expected = [(True, *values, None) for values in valid_cases.values()]
    expected += [
        (False, *[None] * 5, reason)
        for reason in [*invalid_cases.values(), "unknown_op", "unknown_op"]
    ]

    parsed_df = parse_changes(ledgers_of(finance_gl_feed=feed).gl_feed)
    assert parsed_df.columns == [
        *SCHEMAS["finance_gl_feed"],
        "is_valid",
        *GL_COLUMNS,
        "reason",
    ]
    results = collect_by_key(parsed_df, "change_id", "is_valid", *GL_COLUMNS, "reason")
    assert [results[record["change_id"]] for record in feed] == expected
