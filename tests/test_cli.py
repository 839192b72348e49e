"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from rxledger.cli import EXIT_DATA_TESTS_FAILED, main
from rxledger.queries.catalogue import build_query_registry
from tests.samples import (
    make_arrow_table,
    brand,
    make_change_record,
    country,
    month,
    write_tables,
)

SALE = {"sale_id": "s", "brand_id": "A", "country_id": "XA", "sale_month": month(1)}
MARKET = {
    "therapeutic_class": "K",
    "sub_class": "K1",
    "country_id": "XA",
    "month": month(1),
    "total_units": 40,
}
TABLES = {
    "raw_sales": [{**SALE, "paid_units_shipped": 10, "gross_revenue": 100}],
    "raw_market_units": [MARKET],
    "brand_lookup": [brand("A")],
    "country_lookup": [country("XA")],
}


@pytest.fixture
def faultless(tmp_path):
    return write_tables(tmp_path / "source", **TABLES)


def test_build_test_and_query(faultless, warehouse, tmp_path, capsys):
    target_args = ["--target", warehouse.root]
    common_args = ["--source", faultless, *target_args]

    def run_cli(*args, exit_code=0):
        assert main(args) == exit_code
        return capsys.readouterr().out

    assert "rpt_metric_divergence" in run_cli("build", *common_args)
    assert "Published nothing" in run_cli("build", "--resume", *common_args)
    assert run_cli("test", *common_args).count(" ok") == 12
    assert "|2024-01-01  |25.0" in run_cli(
        "metrics", "market_share_pct", "--by", "sale_month", *target_args
    )
    assert "|Country XA" in run_cli(
        "sql", "SELECT country_name FROM rpt_governed_revenue", *target_args
    )
    assert (
        run_cli(
            "dashboard", "rebate_netting", "--brands", "Brand A", *target_args
        ).count("|Brand A")
        == 4
    )
    assert "|100.00" in run_cli(
        "sql", "SELECT gross_revenue FROM staging.stg_sales", *target_args
    )
    run_cli("dashboard", "--output", str(tmp_path / "panels"), *target_args)
    assert pq.read_table(tmp_path / "panels" / "detail_sellthrough")[
        "ship_in_units"
    ].to_pylist() == [10]
    checks_path = tmp_path / "checks.json"
    checks_path.write_text(
        '[{"model": "dim_countries", "kind": "accepted_values", "column": "region", "accepted": ["East"]}]'
    )
    assert "1 failures" in run_cli(
        "check",
        "--declared",
        str(checks_path),
        *target_args,
        exit_code=EXIT_DATA_TESTS_FAILED,
    )

    gl_path = tmp_path / "gl.csv"
    gl_path.write_text(
        "brand_id,country_id,gl_month,gl_gross_revenue,gl_net_revenue\nA,XA,2024-01-01,100,90\n"
    )
    assert "Loaded 1 " in run_cli("seed", str(gl_path), *target_args)
    assert "Published nothing" in run_cli("build", "--resume", *common_args)
    assert "1 failures" in run_cli(
        "test", *common_args, exit_code=EXIT_DATA_TESTS_FAILED
    )
    run_cli("build", "--gl-csv", str(gl_path), *common_args)
    assert "|90.00" in run_cli(
        "sql", "SELECT gl_net_revenue FROM seed_finance_gl", *target_args
    )


def test_refresh_and_incremental_updates(faultless, warehouse, tmp_path):
    common_args = ["--source", faultless, "--target", warehouse.root]
    assert main(["refresh", *common_args]) == 0
    write_tables(tmp_path / "source", **TABLES | {"raw_market_units": [MARKET, MARKET]})
    main(["rebuild-months", "2024-01", *common_args])
    assert (
        warehouse.table("reports", "rpt_governed_revenue")
        .read()
        .first()
        .market_share_pct
        == 12.5
    )
    assert warehouse.table("dimensions", "dim_market_class").read().count() == 2
    main(["merge-load", "7", *common_args])
    assert warehouse.table("facts", "fct_net_revenue").read().first().last_load == 7

    feed_dir = tmp_path / "inbox" / "finance_gl_feed"
    feed_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(
            "finance_gl_feed", [make_change_record(1, "A,XA,2024-01-01,100,50")]
        ),
        feed_dir / "0.parquet",
    )
    main(["stream", "gl_breaks", "--inbox", str(feed_dir.parent), *common_args])
    assert warehouse.table("live", "gl_breaks").read().first().is_open


def test_invalid_request_exits_with_error_message(warehouse, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["metrics", "net_revenue", "--target", warehouse.root])
    assert "No table has been published" in capsys.readouterr().err


def test_lists_and_runs_registered_queries(spark, faultless, tmp_path, capsys):
    main(["list"])
    assert set(build_query_registry()) <= set(capsys.readouterr().out.split())
    main(
        [
            "run",
            "net_margin",
            "--source",
            faultless,
            "--output",
            str(tmp_path / "margins"),
        ]
    )
    assert pq.read_table(tmp_path / "margins")[
        "net_revenue_margin_pct"
    ].to_pylist() == [100]
    main(
        [
            "run",
            "dim_brands",
            "--source",
            faultless,
            "--target",
            str(tmp_path / "chosen"),
        ]
    )
    assert pq.read_table(tmp_path / "chosen" / "dimensions" / "dim_brands")[
        "brand_id"
    ].to_pylist() == ["A"]
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "run",
                "stg_sales",
                "--source",
                faultless,
                "--target",
                str(tmp_path / "chosen"),
            ]
        )
