"""Tests that the pivot index matches brute-force search exactly and prunes most candidates on clustered data."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import Broadcast

from rxledger.llm import pivot_search
from rxledger.llm.pivot_search import (
    NO_SCORE,
    TopKAccumulator,
    PivotIndex,
    QueryBlock,
    quantise,
)
from rxledger.llm.queries import best_matching_vectors
from tests.llm.corpus import with_clashing_columns


def table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, vector array<long>")


def brute_force_knn(vectors, queries, k):
    matches = []
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        matches += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(matches)


def generate_clustered_vectors(count):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(16, 8))[rng.integers(16, size=count)] + rng.normal(
        0, 0.05, (count, 8)
    )
    return (1000 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(int)


RNG = np.random.default_rng(0)
VECTOR_DATASETS = {
    "clusters": generate_clustered_vectors(600),
    "many ties": RNG.integers(-1, 2, (600, 3)),
    "uneven lengths": RNG.integers(-9, 10, (600, 6))
    * 10 ** RNG.integers(0, 8, (600, 1)),
    "beyond doubles": 2**29 + RNG.integers(0, 3, (600, 4)),
}


@pytest.mark.parametrize("shape", VECTOR_DATASETS)
def test_search_matches_brute_force(spark, shape):
    vectors = dict(enumerate(VECTOR_DATASETS[shape].tolist()))
    queries = {vec_id: vectors[vec_id] for vec_id in range(0, 600, 20)} | {
        -1: [-x for x in vectors[1]]
    }
    index = PivotIndex.build(table(spark, vectors.items()), pivots=12, sample_size=100)
    matches_df = index.search(
        table(spark, queries.items()), 7, block_size=20, annulus_size=8
    )
    assert index.entries.count() == len(vectors)
    assert sorted(matches_df.collect()) == brute_force_knn(vectors, queries, 7)


def test_bounds_prune_most_candidates_in_clustered_index(spark):
    vectors = generate_clustered_vectors(4000)
    index = PivotIndex.build(table(spark, enumerate(vectors.tolist())), pivots=64)
    entries = (
        index.entries.toArrow()
        .sort_by([("pivot", "ascending"), ("distance", "ascending")])
        .combine_chunks()
    )
    nearest_pivots = entries.sort_by("vec_id")["pivot"].to_numpy()[:50]
    accumulator = TopKAccumulator(
        QueryBlock(
            np.arange(50),
            vectors[:50],
            nearest_pivots,
            np.full(50, NO_SCORE),
            index.pivots,
            10,
            16,
        )
    )
    for is_nearest_pivot_pass in (True, False):
        for pivot in np.unique(entries["pivot"]):
            accumulator.expand(
                entries.filter(entries["pivot"].to_numpy() == pivot).to_batches()[0],
                is_nearest_pivot_pass,
            )
    assert len(accumulator.to_batch()) == 50 * 10
    assert accumulator.pairs_scored < 0.2 * 50 * 4000


@pytest.mark.parametrize(("block_size", "cells"), [(3, 1000), (1000, 3 * (8 + 2 * 2))])
def test_query_blocks_are_bounded_and_broadcasts_are_destroyed_after_scans(
    spark, monkeypatch, block_size, cells
):
    vectors = dict(enumerate(generate_clustered_vectors(6).tolist()))
    destroyed_broadcasts = []
    original_destroy = Broadcast.destroy

    def spy_destroy(broadcast):
        destroyed_broadcasts.append(broadcast)
        original_destroy(broadcast)

    monkeypatch.setattr(Broadcast, "destroy", spy_destroy)
    monkeypatch.setattr(pivot_search, "BLOCK_CELLS", cells)
    vectors_df = table(spark, vectors.items())
    matches_df = PivotIndex.build(vectors_df).search(vectors_df, 2, block_size)
    assert len(destroyed_broadcasts) == 2 * 2
    assert sorted(matches_df.collect()) == brute_force_knn(vectors, vectors, 2)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [0.5, -0.0001]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, [0.1, 0.1]),
        (4, [-1.0, 0.25, 9.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (9, [3e38]),
    ]
    embeddings_df = spark.createDataFrame(
        valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    vectors_df = with_clashing_columns(
        embeddings_df.select("vec_id", quantise("embedding", 1024).alias("vector"))
    )
    expected = {1: [512, -1], 2: [512], 3: [], 4: [102, 102]}
    assert sorted(
        PivotIndex.build(vectors_df).search(vectors_df, 10).collect()
    ) == brute_force_knn(expected, expected, 10)


def test_handles_empty_index_and_empty_queries(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1, 2])])
    assert PivotIndex.build(empty_df).search(single_row_df, 3).collect() == []
    assert PivotIndex.build(single_row_df).search(empty_df, 3).collect() == []


def test_full_table_matches_brute_force(spark, small):
    rows = pq.read_table(f"{small}/embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: [math.floor(1024 * x) for x in row["embedding"]] for row in rows
    }
    queries = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 100 == 0
    }
    assert sorted(best_matching_vectors(spark, small).collect()) == brute_force_knn(
        vectors, queries, 10
    )
