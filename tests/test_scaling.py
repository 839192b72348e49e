"""Tests for the optimizations that keep jobs fast on large, skewed data, checked against Spark's physical plans."""

from __future__ import annotations

import re

import pytest

from rxledger import Ledgers
from rxledger.functions import joins
from rxledger.functions.frames import with_columns
from rxledger.functions.joins import (
    join_totals,
    estimate_key_sizes,
    sample_for_skew,
    lookup_join,
    semi_join,
    pair_up,
    bloom_prefilter,
    anti_join,
)
from rxledger.functions.windows import assign_range_slices, rank_descending
from rxledger.operators.divergence import SCENARIOS, compute_all_scenarios
from rxledger.operators.gl_changes import build_version_history
from rxledger.operators.metrics import query_metrics
from rxledger.operators.reports import sort_for_display, filter_by_brands
from rxledger.operators.revenue import build_revenue_fact, compute_gross_to_net
from rxledger.plans.build import (
    FACT_TABLE,
    build,
    build_warehouse_fact,
    get_model_table,
    publish_model,
)
from rxledger.plans.rebate_types import record_rebates
from rxledger.queries import dashboard, divergence, metrics
from rxledger.queries.sql import load_sql_statements
from rxledger.queries.warehouse import rpt_metric_divergence
from rxledger.sources.gl_records import parse_changes, get_valid_changes
from rxledger.sources.tables import Table, Warehouse
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.samples import (
    generate_edge_case_tables,
    make_change_record,
    month,
    write_tables,
)


@pytest.fixture
def cluster(spark):
    """Return a session that shuffles even small inputs, with Spark's default skew handling and compression."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def sampled(monkeypatch):
    """Record the names of the tables read during hot key detection."""
    tables, original_pieces = set(), joins._pieces

    def spy_pieces(df, *args):
        tables.update(get_input_tables(df))
        return original_pieces(df, *args)

    monkeypatch.setattr(joins, "_pieces", spy_pieces)
    return tables


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory):
    """Write synthetic ledgers skewed on one sale id, the null id, and one brand-country-month and its markets."""
    tables = generate_edge_case_tables(seed=1)
    hot_key = {"brand_id": "A", "country_id": "XA", "sale_month": month(1)}
    tables["raw_sales"] += [
        hot_key | {"sale_id": sale_id, "paid_units_shipped": i, "gross_revenue": i}
        for i, sale_id in enumerate(["S1", None] * 3_000)
    ]
    return write_tables(tmp_path_factory.mktemp("lopsided"), **tables)


def get_input_tables(df):
    return {file.rsplit("/", 1)[1].removesuffix(".parquet") for file in df.inputFiles()}


def max_partition_fraction(df, partition_expr="spark_partition_id()"):
    sizes = [
        size
        for _, size in df.selectExpr(f"{partition_expr} AS part")
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_every_fact_join_salts_hot_keys(cluster, small):
    def skewed_key_expr(hot_value, default_expr):
        return f"IF(id % 3 = 0, '{hot_value}', {default_expr})"

    sales_df = cluster.range(0, 60_000, 1, 8).selectExpr(
        f"{skewed_key_expr('S-PB0000001-XA-202401', 'string(id)')} AS sale_id",
        f"{skewed_key_expr('PB0000001', 'string(id)')} AS brand_id",
        f"{skewed_key_expr('XA', 'string(id)')} AS country_id",
        "DATE'2024-01-01' AS sale_month",
        "bigint(hash(id)) AS paid_units_shipped",
        "xxhash64(id) AS free_sample_units_shipped",
        "CAST(id AS decimal(18,2)) AS gross_revenue",
        "CAST(id AS decimal(18,2)) AS net_price_per_unit",
    )
    fact_df = build_revenue_fact(
        Ledgers.in_folder(cluster, small).replacing(raw_sales=sales_df)
    )
    assert fact_df.toArrow().num_rows == 60_000
    assert [
        "salt" in keys
        for keys in re.findall(
            r"SortMergeJoin\S* (\[.*?\])", get_physical_plan(fact_df)
        )
    ] == [True] * 3


@pytest.mark.parametrize("hot", ["7", "NULL"])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_spreads_hot_and_null_keys_across_partitions(cluster, hot, how):
    df = cluster.range(0, 60_000, 1, 1).selectExpr(
        f"IF(id % 3 = 0, {hot}, id) AS key", "id"
    )
    lookup_df = (
        cluster.range(30_000).selectExpr("int(id) AS key").groupBy("key").count()
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert max_partition_fraction(joined_df) < 0.15
    assert joined_df.toArrow().sort_by("id") == df.join(
        lookup_df, "key", how
    ).toArrow().sort_by("id")


def test_pair_up_handles_skew_on_both_sides(cluster):
    left_df, right_df = (
        cluster.range(30_000).selectExpr(
            f"IF(id % 3 = 0, {hot_key}, id) AS key", f"id AS id_{hot_key}"
        )
        for hot_key in (1, 2)
    )
    joined_df = pair_up(left_df, right_df, ["key"])
    sort_keys = [("id_1", "ascending"), ("id_2", "ascending")]
    assert max_partition_fraction(joined_df) < 0.15
    assert joined_df.toArrow().sort_by(sort_keys) == left_df.join(
        right_df, "key"
    ).toArrow().sort_by(sort_keys)


def test_totals_are_shuffled_once_without_skew(cluster, small):
    assert (
        get_physical_plan(
            compute_gross_to_net(Ledgers.in_folder(cluster, small))
        ).count("Exchange hashpartitioning")
        == 2
    )


def test_key_much_smaller_than_a_partition_does_not_reshuffle_totals(cluster):
    df = cluster.range(0, 1_000_000, 1, 4).selectExpr(
        "IF(id % 250 = 0, NULL, id) AS key"
    )
    entries_df = cluster.range(1_000).selectExpr("id % 500 AS key", "id AS units")
    assert (
        get_physical_plan(join_totals(df, ["key"], entries_df)).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


@pytest.mark.parametrize("hot", ["7", "-7", "NULL"])
def test_hot_key_is_salted_without_reshuffling_totals(cluster, hot):
    df = cluster.range(0, 60_000, 1, 1).selectExpr(
        f"IF(id % 3 = 0, {hot}, id) AS key", "id"
    )
    entries_df = cluster.range(60_000).selectExpr("id % 30000 AS key", "id AS units")
    totals_df = join_totals(df, ["key"], entries_df)
    expected_df = df.join(
        entries_df.groupBy("key").sum("units").toDF("key", "units"), "key", "left"
    )
    assert totals_df.toArrow().sort_by("id") == expected_df.toArrow().sort_by("id")
    assert (
        max_partition_fraction(totals_df.filter("units IS NULL OR units >= 0")) < 0.15
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(.*salt", get_physical_plan(totals_df)
            )
        )
        == 1
    )


def test_hot_key_detection_evaluates_input_once(cluster):
    row_counter = cluster.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    df = (
        cluster.range(10_000)
        .selectExpr("id % 2 AS key")
        .mapInArrow(count_rows, "key bigint")
    )
    join_totals(df, ["key"], cluster.range(2).selectExpr("id AS key", "id AS units"))
    assert row_counter.value == 10_000


def test_amounts_are_summed_as_integers_without_precision_loss_or_overflow(cluster):
    max_amount = "9999999999999999.99"
    amount_groups = [
        [max_amount] * 30,
        [f"-{max_amount}"] * 30,
        [max_amount, "-0.01", None],
        ["10000000", "-9999999.99"],
        [None],
        [],
    ]
    entries_df = cluster.createDataFrame(
        [
            (key, amount)
            for key, amounts in enumerate(amount_groups)
            for amount in amounts
        ],
        "id bigint, amount string",
    ).selectExpr("id", "CAST(amount AS decimal(18,2)) AS amount")
    df = cluster.range(len(amount_groups))
    totals_df = join_totals(df, ["id"], entries_df)
    expected_df = df.join(
        entries_df.groupBy("id").sum("amount").toDF("id", "amount"), "id", "left"
    )
    assert "sum(amount" not in get_physical_plan(totals_df)
    assert (totals_df.dtypes, dict(totals_df.collect())) == (
        expected_df.dtypes,
        dict(expected_df.collect()),
    )


def test_market_and_ledger_totals_use_sort_merge_join_on_key_hash(spark, awkward):
    plan = get_physical_plan(compute_all_scenarios(Ledgers.in_folder(spark, awkward)))
    assert re.findall(r"SortMergeJoin \[(\w+)", plan) == ["key_hash"] * 4


def test_bloom_prefilter_has_no_false_negatives_and_does_not_shuffle_input(cluster):
    df = cluster.range(200_000)
    keys_df = cluster.range(0, 200_000, 20).selectExpr("int(id) AS id")
    assert 10_000 <= bloom_prefilter(df, keys_df, ["id"]).count() < 10_100
    assert (
        semi_join(df, keys_df, ["id"]).count(),
        anti_join(df, keys_df, ["id"]).count(),
    ) == (10_000, 190_000)
    assert "hashpartitioning(id" not in get_physical_plan(
        bloom_prefilter(df, keys_df, ["id"])
    )


def test_market_table_is_scanned_once_for_both_aggregation_levels(cluster, small):
    kpis_df = dashboard.divergence_kpis(cluster, small)
    kpis_df.collect()
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*total_units", get_physical_plan(kpis_df)
            )
        )
        == 1
    )


@pytest.mark.parametrize("scenario", [None, *SCENARIOS])
def test_kpis_detect_hot_keys_without_computing_fact(
    cluster, awkward, sampled, scenario
):
    dashboard.divergence_kpis(cluster, awkward, scenario)
    assert sampled - {"brand_lookup"} == {"raw_sales"}


@pytest.mark.parametrize(
    "query",
    [
        divergence.approx_divergence_quantiles,
        divergence.top_divergent_sales,
        rpt_metric_divergence,
    ],
)
def test_divergence_reports_detect_hot_keys_without_computing_fact(
    spark, awkward, sampled, query
):
    query(spark, awkward)
    assert sampled == {"raw_sales", "brand_lookup"}


def test_recorded_rebate_join_detects_hot_keys_without_computing_fact(
    spark, awkward, warehouse, sampled
):
    ledgers = Ledgers.in_folder(spark, awkward)
    record_rebates(
        warehouse,
        "first",
        ledgers.typed_rebates.filter("rebate_type = 'copay'"),
        ["copay"],
    )
    assert "copay_rebate_amount" in build_warehouse_fact(ledgers, warehouse).columns
    assert sampled == {"raw_sales", "brand_lookup"}


def test_yearly_divergence_computes_fact_once_and_skips_market_table(
    cluster, awkward, sampled
):
    yearly_df = divergence.divergence_by_year(cluster, awkward)
    assert sampled == {"raw_sales", "brand_lookup"}
    assert "raw_market_units" not in get_input_tables(yearly_df)


def test_yearly_divergence_prunes_unused_columns_when_salted(cluster, lopsided):
    yearly_df = divergence.divergence_by_year(cluster, lopsided)
    assert_matches_sql(yearly_df, load_sql_statements()["divergence_by_year"], lopsided)
    assert [
        "salt" in keys
        for keys in re.findall(
            r"SortMergeJoin\S* (\[.*?\])", get_physical_plan(yearly_df)
        )
    ] == [True] * 3
    assert "raw_market_units" not in get_input_tables(yearly_df)
    assert "return_units" not in get_physical_plan(yearly_df, "formatted")


def test_divergence_report_matches_reference_sql_on_skewed_sales(cluster, lopsided):
    report_df = compute_all_scenarios(Ledgers.in_folder(cluster, lopsided))
    assert_matches_sql(
        report_df, load_sql_statements()["rpt_metric_divergence"], lopsided
    )


def test_build_samples_sales_once_and_salts_every_skewed_join(
    cluster, lopsided, tmp_path, monkeypatch
):
    ledgers = Ledgers.in_folder(cluster, lopsided)
    warehouse = Warehouse(cluster, str(tmp_path))
    sampled_tables = []
    salt_flags = {}
    original_sample = type(ledgers.sales).sample
    original_write = Table._write

    def spy_sample(df, *args, **kwargs):
        sampled_tables.append(get_input_tables(df))
        return original_sample(df, *args, **kwargs)

    def spy_write(table, df, *args):
        salt_flags[table.path] = [
            "salt" in keys
            for keys in re.findall(r"SortMergeJoin\S* (\[.*?\])", get_physical_plan(df))
        ]
        original_write(table, df, *args)

    monkeypatch.setattr(type(ledgers.sales), "sample", spy_sample)
    monkeypatch.setattr(Table, "_write", spy_write)
    build(ledgers, warehouse)
    build(ledgers, warehouse, resume=True)
    assert sampled_tables == [{"raw_sales"}]
    for model, join_count in ((FACT_TABLE, 3), ("rpt_metric_divergence", 2)):
        table = get_model_table(warehouse, model)
        assert salt_flags[table.path] == [True] * join_count
        assert_matches_sql(table.read(), load_sql_statements()[model], lopsided)


def test_salted_key_limit_applies_per_join(cluster):
    df = cluster.range(0, 2_000_000, 1, 4).selectExpr(
        "id % 300 AS common", "IF(id % 600 = 0, NULL, id) AS rare"
    )
    sizes_by_join = estimate_key_sizes(
        sample_for_skew(df), [["common"], ["rare"]]
    ).sizes
    assert [len(key_sizes.keys() - {None}) for key_sizes in sizes_by_join.values()] == [
        joins.MAX_SALTED_KEYS,
        1,
    ]
    assert estimate_key_sizes(
        sample_for_skew(df.filter("false")), [["rare"]]
    ).sizes == {("rare",): {}}


def test_month_filter_prunes_ledger_entries_before_aggregation(cluster, small):
    plan = get_physical_plan(
        build_revenue_fact(
            Ledgers.in_folder(cluster, small), where="sale_month = '2025-01-01'"
        )
    )
    assert len(re.findall(r"BroadcastHashJoin .* LeftSemi", plan)) == 5


def test_skewed_group_and_sort_keys_are_spread_across_partitions(cluster):
    df = cluster.range(0, 30_000, 1, 16).selectExpr(
        "id", "IF(id % 3 = 0, -1, id) AS key"
    )
    assert max_partition_fraction(assign_range_slices(df, ["key"], "id"), "slice") < 0.1
    assert max_partition_fraction(sort_for_display(df.select("key"), "key")) < 0.1


def test_range_sliced_rank_matches_window_rank(cluster):
    df = cluster.range(6_000).selectExpr(
        "id",
        "IF(id % 2 = 0, -1, id % 400) AS league",
        "IF(id % 3 = 0, 50, pmod(hash(id), 101)) AS points",
    )
    ranked_df = rank_descending(df, ["league"], "points", "id")
    comparison_df = with_columns(
        ranked_df, expected="rank() OVER (PARTITION BY league ORDER BY points DESC)"
    )
    assert comparison_df.selectExpr(
        "count(*)", "count_if(rank = expected)"
    ).first() == (6_000, 6_000)


def test_version_history_handles_key_spanning_many_slices(cluster, tmp_path):
    feed = [
        make_change_record(
            i, f"{'hot' if i % 2 else i % 50},XA,2024-01-01,1,{i if i % 5 else ''}", op
        )
        for i, op in enumerate(["upsert", "upsert", "delete"] * 400)
    ]
    source = write_tables(tmp_path, finance_gl_feed=feed)
    history_df = build_version_history(
        get_valid_changes(parse_changes(Ledgers.in_folder(cluster, source).gl_feed))
    )
    assert_matches_sql(history_df, load_sql_statements()["gl_version_history"], source)


def test_queries_read_only_required_tables(spark, small):
    assert get_input_tables(metrics.metric_units_sold(spark, small)) == {"raw_sales"}
    shares_df = dashboard.governed_share_detail(spark, small)
    assert get_input_tables(shares_df) == {
        "raw_sales",
        "brand_lookup",
        "raw_market_units",
    }
    assert "raw_market_units" not in get_input_tables(
        dashboard.detail_rebate_netting(spark, small)
    )


def test_filters_and_projections_are_pushed_down_to_scan(spark, small):
    plan = get_physical_plan(metrics.metrics_filtered(spark, small), "formatted")
    assert "In(country_id, [XA,XB,XC])" in plan
    assert "ReadSchema: struct<sale_id:string,govt_rebate_amount:decimal(18,2)>" in plan


def test_selective_brand_filter_prunes_ledgers_before_aggregation(spark, small):
    plan = get_physical_plan(dashboard.filter_brands(spark, small))
    assert len(re.findall(r"BroadcastHashJoin .* LeftSemi", plan)) == 5


def test_stored_fact_is_pruned_by_month_and_brand(spark, awkward, warehouse):
    fact_df = publish_model(
        warehouse, FACT_TABLE, build_revenue_fact(Ledgers.in_folder(spark, awkward))
    )
    metrics_df = query_metrics(
        filter_by_brands(fact_df, ["Vorquelix"]),
        ["units_sold"],
        where="sale_month = '2025-01-01'",
    )
    plan = get_physical_plan(metrics_df, "formatted")
    assert re.search(r"PartitionFilters: .*sale_month#\d+ = 2025-01-01", plan)
    assert "EqualTo(brand_name,Vorquelix)" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, small):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(divergence.top_divergent_sales(spark, small)),
    )


def test_feed_line_is_parsed_once(spark, small):
    changes_df = get_valid_changes(
        parse_changes(Ledgers.in_folder(spark, small).gl_feed)
    )
    assert get_physical_plan(changes_df).count("regexp_extract_all") == 1
