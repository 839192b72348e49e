"""Build, test and query a governed revenue warehouse."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from rxledger.functions.periods import GRAINS
from rxledger.operators.checks import Check, run_fact_tests
from rxledger.operators.divergence import SCENARIOS
from rxledger.operators.metrics import METRICS, query_metrics
from rxledger.operators.reports import list_brand_names
from rxledger.plans import (
    build,
    catalog,
    daily,
    general_ledger,
    late_deductions,
    quality,
)
from rxledger.plans.dashboard import build_scenario_page, write_panels
from rxledger.queries.catalogue import build_query_registry
from rxledger.session import open_session
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.tables import Warehouse
from rxledger.streaming.chargebacks import (
    CashChargebacks,
    DistinctReceipts,
    MatchedChargebacks,
)
from rxledger.streaming.inventory import InventoryPosition
from rxledger.streaming.live_table import read_ledger_streams
from rxledger.streaming.revenue import NetRevenue, OpenBreaks

# Lets a scheduler distinguish data quality failures from a crash (exit code 1) or an invalid request (exit code 2).
EXIT_DATA_TESTS_FAILED = 3

LIVE_TABLES = {
    table.name: table
    for table in (
        DistinctReceipts,
        NetRevenue,
        CashChargebacks,
        MatchedChargebacks,
        OpenBreaks,
        InventoryPosition,
    )
}

SHARED_OPTIONS = {
    "--source": {"required": True, "help": "folder of the raw ledgers"},
    "--target": {"required": True, "help": "root folder of the warehouse"},
    "--output": {
        "help": "new folder to write the whole result to, as Parquet, instead of showing its first rows"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        return EXIT_DATA_TESTS_FAILED if options.action(options) else 0
    except (ValueError, FileNotFoundError) as exc:
        parser.error(str(exc))


def _cmd_build(options: Namespace) -> None:
    """Publish all tables from the raw ledgers."""
    ledgers = _load_ledgers(options)
    warehouse = _open_warehouse(options)
    if options.gl_csv:
        ledgers = ledgers.replacing(
            finance_gl=general_ledger.seed_from_csv(warehouse, options.gl_csv)
        )
    published_tables = build.build(ledgers, warehouse, options.resume)
    print(f"Published {', '.join(published_tables) or 'nothing'}")


def _cmd_seed(options: Namespace) -> None:
    """Replace the general ledger from Finance's CSV files."""
    print(
        f"Loaded {general_ledger.seed_from_csv(_open_warehouse(options), options.csv).count()} ledger rows"
    )


def _cmd_test(options: Namespace) -> bool:
    """Run the twelve data tests on the published fact and general ledger."""
    reference_ledgers = _load_ledgers(options).replacing(
        finance_gl=_read_published_table(options, build.GL_SEED)
    )
    results = run_fact_tests(
        _read_published_table(options, build.FACT_TABLE), reference_ledgers
    ).collect()
    for name, failures, passed in sorted(results):
        print(f"{name:40} {'ok' if passed else f'{failures} failures'}")
    return not all(result.passed for result in results)


def _cmd_check(options: Namespace) -> bool:
    """Run declared tests on any published tables and views, and store what fails them."""
    checks = quality.WAREHOUSE_CHECKS
    if options.declared:
        checks = [
            Check(**entry)
            for entry in json.loads(options.declared.read_text(encoding="utf-8"))
        ]
    results = quality.run_checks(_open_warehouse(options), checks).collect()
    for model, check_type, column, failures, _, passed in sorted(results):
        print(
            f"{model:25}{check_type:19}{column:28}{'ok' if passed else f'{failures} failures'}"
        )
    return not all(result.passed for result in results)


def _cmd_refresh(options: Namespace) -> bool:
    """Apply the general ledger feed, rebuild, test and record alerts."""
    alerts_df = daily.run_daily_refresh(
        _load_ledgers(options), _open_warehouse(options)
    )
    alerts_df.show(truncate=False)
    return not alerts_df.isEmpty()


def _cmd_rebuild_months(options: Namespace) -> None:
    """Rebuild some months of the fact, then the dimensions and the reports."""
    ledgers = _load_ledgers(options)
    warehouse = _open_warehouse(options)
    build.refresh_fact_months(ledgers, warehouse, options.months)
    build.build(ledgers, warehouse, resume=True)


def _cmd_merge_load(options: Namespace) -> None:
    """Merge a folder holding one load of sales and deductions into stored net revenue."""
    late_deductions.merge_load(
        _open_warehouse(options), options.number, _load_ledgers(options)
    )


def _cmd_stream(options: Namespace) -> None:
    """Bring a live table up to date with the files in an inbox and show it, or keep it current."""
    warehouse = _open_warehouse(options)
    table_cls = LIVE_TABLES[options.table]
    if table_cls is CashChargebacks:
        live_table = table_cls(
            warehouse, _load_ledgers(options).brands, _load_ledgers(options).countries
        )
    elif table_cls is OpenBreaks:
        live_table = table_cls(
            warehouse, _read_published_table(options, build.FACT_TABLE)
        )
    else:
        live_table = table_cls(warehouse)
    streams = read_ledger_streams(
        warehouse.spark, options.inbox, options.files_per_batch
    )
    if options.every:
        live_table.start(streams, options.every).awaitTermination()
    else:
        live_table.catch_up(streams)
        _write_or_show(live_table.read(), options)


def _cmd_metrics(options: Namespace) -> None:
    """Ask the published fact for named metrics."""
    fact_df = _read_published_table(options, build.FACT_TABLE)
    _write_or_show(
        query_metrics(
            fact_df, options.metrics, options.by, options.grain, options.where
        ),
        options,
    )


def _cmd_dashboard(options: Namespace) -> None:
    """Write the whole dashboard from the published reports, or show the first rows of its panels."""
    warehouse = _open_warehouse(options)
    scenarios = options.scenarios or list(SCENARIOS)
    if options.output:
        print(
            f"Wrote {', '.join(write_panels(warehouse, options.output, scenarios, options.brands))}"
        )
        return
    list_brand_names(_read_published_table(options, build.FACT_TABLE)).show(
        truncate=False
    )
    for scenario in scenarios:
        for title, panel_df in (
            build_scenario_page(warehouse, scenario, options.brands)._asdict().items()
        ):
            print(title.replace("_", " ").capitalize())
            panel_df.show(truncate=False)


def _cmd_sql(options: Namespace) -> None:
    """Run Spark SQL over the published tables and staging views, named as layer.model."""
    _write_or_show(
        catalog.run_sql(_open_warehouse(options), options.statement), options
    )


def _cmd_run(options: Namespace) -> None:
    """Run a ready-made query or job."""
    query = build_query_registry()[options.query]
    query_kwargs = {"target": options.target} if options.target else {}
    if query_kwargs and "target" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{options.query} reads only the ledgers and takes no --target"
        )
    _write_or_show(query(open_session(), options.source, **query_kwargs), options)


def _cmd_list(options: Namespace) -> None:
    """List the ready-made queries and the named metrics."""
    print("Queries")
    for name, query in build_query_registry().items():
        print(f"  {name:33}{query.__doc__.splitlines()[0]}")
    print("Metrics")
    for name, metric in METRICS.items():
        print(f"  {name:33}{metric.label}. {metric.description}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rxledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[Namespace], bool | None], *shared_flags: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for flag in shared_flags:
            subparser.add_argument(flag, **SHARED_OPTIONS[flag])
        return subparser

    path_flags = ("--source", "--target")
    build_parser = add_command("build", _cmd_build, *path_flags)
    build_parser.add_argument(
        "--resume", action="store_true", help="finish a stopped build"
    )
    build_parser.add_argument(
        "--gl-csv", help="take the general ledger from these CSV files"
    )

    add_command("seed", _cmd_seed, "--target").add_argument(
        "csv", help="a CSV file or a folder of them"
    )
    add_command("test", _cmd_test, *path_flags)
    check_parser = add_command("check", _cmd_check, "--target")
    check_parser.add_argument(
        "--declared",
        type=Path,
        help="JSON list of {model, kind, column, accepted} entries",
    )
    add_command("refresh", _cmd_refresh, *path_flags)
    add_command("rebuild-months", _cmd_rebuild_months, *path_flags).add_argument(
        "months", nargs="+", type=_parse_month, metavar="yyyy-MM"
    )
    add_command("merge-load", _cmd_merge_load, *path_flags).add_argument(
        "number", type=int, help="the load's number"
    )

    stream_parser = add_command("stream", _cmd_stream, *path_flags, "--output")
    stream_parser.add_argument("table", choices=LIVE_TABLES)
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="folder with one subfolder of Parquet files per ledger",
    )
    stream_parser.add_argument(
        "--every",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="work through a backlog this many files at a time",
    )

    metrics_parser = add_command("metrics", _cmd_metrics, "--target", "--output")
    metrics_parser.add_argument("metrics", nargs="+", choices=METRICS, metavar="metric")
    metrics_parser.add_argument("--by", nargs="+", default=[], metavar="dimension")
    metrics_parser.add_argument("--grain", choices=GRAINS, default="month")
    metrics_parser.add_argument("--where", help="a Spark SQL condition on the fact")

    dashboard_parser = add_command("dashboard", _cmd_dashboard, "--target")
    dashboard_parser.add_argument(
        "scenarios",
        nargs="*",
        metavar="scenario",
        help=f"any of {', '.join(SCENARIOS)}, or all",
    )
    dashboard_parser.add_argument(
        "--output",
        help="folder to write every panel to, whole, in place of earlier ones",
    )
    dashboard_parser.add_argument("--brands", nargs="+", metavar="name")

    add_command("sql", _cmd_sql, "--target", "--output").add_argument("statement")
    run_parser = add_command("run", _cmd_run, "--source", "--output")
    run_parser.add_argument("query", choices=build_query_registry(), metavar="query")
    run_parser.add_argument(
        "--target", help="the warehouse that the query publishes to or reads from"
    )
    add_command("list", _cmd_list)
    return parser


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _load_ledgers(options: Namespace) -> Ledgers:
    return Ledgers.in_folder(open_session(), options.source)


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(open_session(), options.target)


def _read_published_table(options: Namespace, model: str) -> DataFrame:
    return build.get_model_table(_open_warehouse(options), model).read()


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)
