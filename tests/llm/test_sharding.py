"""Tests that shards are balanced, complete, deterministic and partitioned by the metadata columns."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from rxledger.llm.queries import assign_balanced_shards
from rxledger.llm.sharding import plan_shards, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, with_clashing_columns


def get_shard_sizes(plan):
    """Return the size of each shard in bytes, after asserting that its slots are contiguous from 0."""
    rows_by_shard = defaultdict(list)
    for row in plan:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in rows_by_shard.values()
    )
    return {
        shard: sum(row.size for row in rows) for shard, rows in rows_by_shard.items()
    }


def test_splits_at_exact_weighted_median(spark):
    docs_df = spark.range(500).selectExpr(
        "id AS doc_id", "id || repeat('x', int(id)) AS text", "-id AS age"
    )
    plan = sorted(plan_shards(docs_df, ["age"], shards=2).collect(), reverse=True)
    cumulative_sizes = list(accumulate(row.size for row in plan))
    split_index = 1 + min(
        range(500), key=lambda i: abs(cumulative_sizes[i] - cumulative_sizes[-1] / 2)
    )
    assert [row.shard for row in plan] == [0] * split_index + [1] * (500 - split_index)


def test_splits_widest_dimension_until_target_size_is_reached(spark):
    grid_df = spark.range(1024).selectExpr(
        "id AS doc_id",
        "lpad(string(id), 4) AS text",
        "id % 32 AS x",
        "date_add(DATE'2020-01-01', int(id div 32)) AS day",
    )
    plan = plan_shards(grid_df, ["x", "day"], target_bytes=256 * 20).collect()
    assert all(
        row.shard == 2 * (row.doc_id % 32 >= 16) + (row.doc_id >= 512) for row in plan
    )


def test_skewed_source_and_text_are_split_evenly_and_deterministically(spark):
    docs_df = spark.range(12_000).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, 'copy', 'pair ' || id div 3) AS text",
        "IF(id < 11000, 'hot', string(id)) AS source",
    )
    plan = plan_shards(docs_df, ["source"], shards=5).collect()
    sizes = get_shard_sizes(plan)
    assert sorted(sizes) == list(range(5))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 50
    shard_by_doc_id = {row.doc_id: row.shard for row in plan}
    assert all(
        shard_by_doc_id[doc_id] == shard_by_doc_id[doc_id + 1]
        for doc_id in range(1, 12_000, 3)
    )
    assert sorted(
        plan_shards(docs_df.repartition(7), ["source"], shards=5).collect()
    ) == sorted(plan)


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (3, "é"),
        (4, "long " * 400_000),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    docs_df = docs_df.selectExpr(
        "*",
        "array(NULL, double('nan'), double('inf'), 1e308, -1e308)[int(doc_id)] AS score",
    )
    plan_df = plan_shards(docs_df, ["score", "a.b"], shards=8)
    expected = [
        (doc_id, len(data := (text or "").encode()) + 16, zlib.crc32(data))
        for doc_id, text in rows
    ]
    assert_same_rows(plan_df.select("doc_id", "size", "checksum").collect(), expected)
    assert set(get_shard_sizes(plan_df.collect())) <= set(range(8))

    write_shards(docs_df, plan_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written_df.select("document.doc_id", "document.text").collect(), rows
    )
    assert_same_rows(
        written_df.select("shard", "slot").collect(),
        plan_df.select("shard", "slot").collect(),
    )


def test_handles_empty_table_and_rejects_invalid_arguments(spark):
    empty_df = make_documents_df(spark, [])
    assert plan_shards(empty_df, ["doc_id"], shards=4).collect() == []
    for invalid_kwargs in ({}, {"shards": 0}, {"shards": 2, "target_bytes": 10}):
        with pytest.raises(ValueError, match="either"):
            plan_shards(empty_df, ["doc_id"], **invalid_kwargs)


def test_full_table_shards_are_complete_and_balanced(spark, realistic):
    plan = assign_balanced_shards(spark, realistic).collect()
    sizes = get_shard_sizes(plan)
    max_doc_size = max(row.size for row in plan)
    assert (
        len({row.doc_id for row in plan})
        == len(plan)
        == pq.read_metadata(f"{realistic}/documents.parquet").num_rows
    )
    assert sorted(sizes) == list(range(40))
    assert all(
        abs(size - sum(sizes.values()) / 40) < max_doc_size for size in sizes.values()
    )
    assert {(row.law, row.grown_shard) for row in plan} == {("bytes", None)}
