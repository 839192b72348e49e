"""Streaming tables match a row-by-row reference calculation regardless of input batching or restarts."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rxledger import Ledgers
from rxledger.operators.revenue import DEDUCTIONS, compute_gross_to_net
from rxledger.queries.sql import load_sql_statements
from rxledger.sources.schemas import ENTRY_COLUMNS
from rxledger.streaming.chargebacks import (
    CashChargebacks,
    DistinctReceipts,
    MatchedChargebacks,
)
from rxledger.streaming.inventory import InventoryPosition
from rxledger.streaming.live_table import read_ledger_streams, write_batch_idempotently
from rxledger.streaming.revenue import NetRevenue, OpenBreaks
from tests.comparing import assert_same_rows, collect_by_key, database
from tests.samples import (
    make_arrow_table,
    generate_edge_case_tables,
    make_change_record,
    month,
    write_files,
)
from tests.stopping import Stop, fail_before_publish

TABLES = {
    name: make_arrow_table(name, rows).to_pylist()
    for name, rows in generate_edge_case_tables(seed=1).items()
}
ACTUAL_CHARGEBACKS = TABLES["raw_chargebacks_actual"]


def write_input_batch(inbox: Path, number: int, **tables):
    for name, rows in tables.items():
        (inbox / name).mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(name, rows), inbox / name / f"{number}.parquet")


def run_with_interruptions(live_table, inbox: Path):
    """Process three input batches, failing the second before publish and again before the checkpoint commit."""
    streams = read_ledger_streams(live_table.warehouse.spark, str(inbox))
    for number in range(3):
        write_input_batch(
            inbox, number, **{name: rows[number::3] for name, rows in TABLES.items()}
        )
        if number == 1:
            with fail_before_publish(live_table.name), pytest.raises(
                StreamingQueryException, match="Stop"
            ):
                live_table.catch_up(streams, state_partitions=2)
            with patch_stop_after_store(live_table), pytest.raises(
                StreamingQueryException, match="Stop"
            ):
                live_table.catch_up(streams)
        else:
            live_table.catch_up(streams, state_partitions=2)
    return live_table.read().collect()


def patch_stop_after_store(live_table):
    original_store = live_table.store

    def store_then_fail(df, batch):
        original_store(df, batch)
        raise Stop(live_table.name)

    return patch.object(live_table, "store", store_then_fail)


def group_rows_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def values(rows, column):
    return [row[column] for row in rows if row.get(column) is not None]


def sum_column(rows, column):
    return sum(values(rows, column)) if values(rows, column) else None


def test_receipts_are_deduplicated(warehouse, tmp_path):
    distinct_receipts = {tuple(receipt.values()) for receipt in ACTUAL_CHARGEBACKS}
    assert len(distinct_receipts) < len(ACTUAL_CHARGEBACKS)
    assert_same_rows(
        run_with_interruptions(DistinctReceipts(warehouse), tmp_path), distinct_receipts
    )


def test_net_revenue(warehouse, tmp_path):
    entries = [{**sale, "is_sale": 1} for sale in TABLES["raw_sales"]]
    for _, ledger, _ in DEDUCTIONS:
        entries += [
            {**entry, "amount": entry[ENTRY_COLUMNS[ledger].amount]}
            for entry in TABLES[ledger]
        ]
    expected = []
    for sale_id, rows in group_rows_by(entries, lambda entry: entry["sale_id"]).items():
        gross = sum_column(rows, "gross_revenue")
        deductions = sum(values(rows, "amount"))
        if sale_id is not None:
            net = None if gross is None else gross - deductions
            expected.append(
                (sale_id, sum(values(rows, "is_sale")), gross, deductions, net)
            )
    assert_same_rows(run_with_interruptions(NetRevenue(warehouse), tmp_path), expected)


def test_cash_chargebacks(spark, awkward, warehouse, tmp_path):
    classes = {
        row["brand_id"]: row["therapeutic_class"] for row in TABLES["brand_lookup"]
    }
    regions = {row["country_id"]: row["region"] for row in TABLES["country_lookup"]}
    groups = group_rows_by(
        ACTUAL_CHARGEBACKS,
        lambda r: (
            classes.get(r["brand_id"]),
            regions.get(r["country_id"]),
            r["receipt_month"],
        ),
    )
    expected = [
        (
            *key,
            len(rows),
            sum_column(rows, "chargeback_actual"),
            max(values(rows, "chargeback_actual"), default=None),
        )
        for key, rows in groups.items()
    ]
    ledgers = Ledgers.in_folder(spark, awkward)
    assert_same_rows(
        run_with_interruptions(
            CashChargebacks(warehouse, ledgers.brands, ledgers.countries), tmp_path
        ),
        expected,
    )


def test_matched_chargebacks(warehouse, tmp_path):
    expected = []
    for accrual_id, sale_id, _, _, sale_month, accrued in map(
        dict.values, TABLES["raw_chargebacks_accrual"]
    ):
        if sale_id is None or sale_month is None:
            continue
        receipts = [
            r
            for r in ACTUAL_CHARGEBACKS
            if r["sale_id"] == sale_id and r["receipt_month"]
        ]
        lags = [
            round((receipt["receipt_month"] - sale_month).days / 30.4)
            for receipt in receipts
        ]
        matches = [
            (r["receipt_id"], lag, r["chargeback_actual"])
            for r, lag in zip(receipts, lags)
            if 0 <= lag <= 2
        ]
        expected += [
            (accrual_id, sale_id, sale_month, accrued, *match)
            for match in matches or [(None, None, None)]
        ]
    assert {row[5] for row in expected} == {None, 0, 1, 2}
    assert_same_rows(
        run_with_interruptions(MatchedChargebacks(warehouse), tmp_path), expected
    )


def test_inventory_position(warehouse, tmp_path):
    reports = [row for row in TABLES["raw_distributor_sellthrough"] if row["month"]]
    expected = []
    for key, rows in group_rows_by(
        reports, lambda row: (row["brand_id"], row["country_id"])
    ).items():
        latest_month = max(values(rows, "month"))
        stock = sum(values(rows, "units_shipped_to_distributor")) - sum(
            values(rows, "units_sold_to_pharmacy")
        )
        units_sold = sum(
            values(
                [row for row in rows if row["month"] == latest_month],
                "units_sold_to_pharmacy",
            )
        )
        if None not in key:
            expected.append(
                (
                    *key,
                    latest_month,
                    stock,
                    units_sold,
                    stock / units_sold if units_sold > 0 else None,
                )
            )
    assert_same_rows(
        run_with_interruptions(InventoryPosition(warehouse), tmp_path), expected
    )


def test_open_breaks(spark, awkward, warehouse, tmp_path):
    with database(awkward) as connection:
        governed_net_by_key = {
            row[:3]: row[3]
            for row in connection.sql(load_sql_statements()["cell_totals"]).fetchall()
        }
        changes = sorted(
            connection.sql(load_sql_statements()["valid_gl_changes"]).fetchall()
        )
    expected = []
    for key, (change_id, _, op, *_, gl_net) in {
        row[3:6]: row for row in changes
    }.items():
        net = governed_net_by_key.get(key)
        if (
            op == "upsert"
            and None not in (net, gl_net)
            and abs(net - gl_net) * 50 > gl_net > 0
        ):
            expected.append(
                (*key, change_id, net, gl_net, float(abs(net - gl_net) / gl_net))
            )

    live_table = OpenBreaks(
        warehouse, compute_gross_to_net(Ledgers.in_folder(spark, awkward))
    )
    assert expected
    assert_same_rows(run_with_interruptions(live_table, tmp_path), expected)
    assert live_table.quarantine.read().count() == len(
        set(values(TABLES["finance_gl_feed"], "change_id"))
    ) - len(changes)


def test_out_of_order_change_does_not_reopen_resolved_break(
    spark, ledgers_of, warehouse, tmp_path
):
    sale = {
        "brand_id": "A",
        "country_id": "XA",
        "sale_month": month(1),
        "gross_revenue": 100,
    }
    live_table = OpenBreaks(
        warehouse, compute_gross_to_net(ledgers_of(raw_sales=[sale]))
    )
    open_break_counts = []
    for number, (change_id, net) in enumerate([(1, 50), (3, 101), (2, 60)]):
        write_input_batch(
            tmp_path,
            number,
            finance_gl_feed=[
                make_change_record(change_id, f"A,XA,2024-01-01,100,{net}")
            ],
        )
        live_table.catch_up(read_ledger_streams(spark, str(tmp_path)))
        open_break_counts.append(live_table.read().count())
    assert open_break_counts == [1, 0, 0]


def test_stream_starts_with_empty_source_and_preserves_spark_conf(
    spark, warehouse, tmp_path
):
    live_table = DistinctReceipts(warehouse)
    streams = read_ledger_streams(spark, str(tmp_path))
    original_conf = spark.conf.getAll
    live_table.catch_up(streams, state_partitions=2)
    assert live_table.read().collect() == []
    write_input_batch(tmp_path, 0, raw_chargebacks_actual=[{"receipt_id": "r"}] * 2)
    live_table.catch_up(streams, state_partitions=2)
    assert live_table.read().count() == 1
    assert spark.conf.getAll == original_conf
    assert list(
        Path(warehouse.root).rglob("*.changelog")
    ), "state should be kept in RocksDB"


def test_running_stream_processes_one_file_per_micro_batch(spark, warehouse, tmp_path):
    live_table = NetRevenue(warehouse)
    streams = read_ledger_streams(spark, str(tmp_path), files_per_batch=1)
    for number in range(4):
        write_input_batch(
            tmp_path,
            number,
            raw_returns=[
                {"return_id": "r", "sale_id": f"s{number % 3}", "return_value": 5}
            ],
        )
    query = live_table.start(streams, every="100 milliseconds", state_partitions=2)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert live_table.table.state().notes["batch"] == 3
    for df in (live_table.read(), spark.read.parquet(live_table.table.path)):
        assert collect_by_key(df, "sale_id", "total_deductions") == {
            "s0": 10,
            "s1": 5,
            "s2": 5,
        }


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (
            lambda reports: reports.drop_columns("units_sold_to_pharmacy"),
            "units_sold_to_pharmacy is missing",
        ),
        (
            lambda reports: reports.set_column(
                7, "units_in_distributor_inventory", pa.array(["3"])
            ),
            "TYPE_MISMATCH",
        ),
    ],
)
def test_file_with_invalid_schema_fails_stream_before_write(
    spark, warehouse, tmp_path, damage, complaint
):
    reports = make_arrow_table(
        "raw_distributor_sellthrough",
        [{"brand_id": "A", "country_id": "XA", "month": month(1)}],
    )
    write_files(tmp_path / "raw_distributor_sellthrough", reports, damage(reports))
    live_table = InventoryPosition(warehouse)
    with pytest.raises(StreamingQueryException, match=complaint):
        live_table.catch_up(read_ledger_streams(spark, str(tmp_path)))
    assert not live_table.table.exists()


def test_batch_write_raises_after_checkpoint_loss(spark, warehouse):
    table = warehouse.table("live", "numbers")
    write_batch_idempotently(table, spark.range(1), batch=3)
    with pytest.raises(RuntimeError, match="checkpoint"):
        write_batch_idempotently(table, spark.range(1), batch=0)
