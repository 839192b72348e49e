"""Test token hashing, the packed shuffle and connected components against reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rxledger.llm.arrays import mix64
from rxledger.llm.components import connected_components, find_local_components
from rxledger.llm.parcels import Exchange
from rxledger.llm.tasks import map_partitions, sanitise_text
from rxledger.llm.text import characters, plain_words, spaced_words

TEXTS = [
    "",
    " ",
    "a",
    "a\0 a",
    "It’s  ÉTÉ—été,\tlong-word\r\n",
    "x" * 8,
    "x" * 9,
    "x" * 17,
    "x" * 16 + "y",
    "日本語 😀 ok",
]


@pytest.mark.parametrize(
    ("cut", "plainly"),
    [
        (spaced_words, lambda text: re.findall(r"[^\x20\x09-\x0D]+", text)),
        (plain_words, lambda text: re.findall(r"[^\W_]+", text.lower())),
        (characters, lambda text: list(text.replace("\n", ""))),
    ],
)
@pytest.mark.parametrize("texts", [TEXTS, [""], []])
def test_hashes_match_iff_tokens_match(cut, plainly, texts):
    tokens = cut(pa.array(["not in the slice", *texts])[1:])
    assert np.diff(tokens.bounds).tolist() == [len(plainly(text)) for text in texts]
    expected = [token for text in texts for token in plainly(text)]
    hashes = tokens.hashes.tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_sanitise_text_replaces_invalid_utf8(spark):
    assert (
        spark.sql("SELECT CAST(X'61FF' AS string) AS text")
        .select(sanitise_text("text"))
        .first()[0]
        == "a�"
    )


def test_exchange_uses_single_shuffle_of_primitive_arrays_at_scale(spark):
    shuffled_df = Exchange(10**13, np.uint32, np.uint64).send(
        spark.range(1), lambda batches: []
    )
    assert [dtype for _, dtype in shuffled_df.dtypes] == [
        "bigint",
        "array<int>",
        "array<bigint>",
    ]
    assert (
        shuffled_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


@pytest.mark.parametrize("bucket_entries", [100, 1])
def test_exchange_colocates_each_key_in_one_small_bucket(spark, bucket_entries):
    exchange = Exchange(5000, np.int64, np.int64, bucket_entries=bucket_entries)

    def emit_entries(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield mix64(ids % 700), ids % 700, -ids

    def read_buckets(batches):
        for keys, values in exchange.receive(batches):
            yield pa.record_batch({"keys": [keys], "values": [values]})

    shuffled_df = exchange.send(spark.range(0, 5000, 1, 3), emit_entries)
    buckets = map_partitions(
        shuffled_df, read_buckets, "keys array<long>, values array<long>"
    ).collect()
    assert sorted(pair for bucket in buckets for pair in zip(*bucket)) == sorted(
        (n % 700, -n) for n in range(5000)
    )
    assert set(Counter(key for keys, _ in buckets for key in set(keys)).values()) == {1}
    assert max(len(keys) for keys, _ in buckets) < 300


def flood_fill_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while unresolved_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unresolved_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize("seed", range(5))
def test_local_components_match_flood_fill(seed):
    rng = random.Random(seed)
    edges = [
        (rng.randrange(-100, 200), rng.randrange(-100, 200))
        for _ in range(60 * (seed + 1))
    ]
    assert dict(
        zip(*find_local_components(*np.array(edges).T))
    ) == flood_fill_components(edges)


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(250)]
        + [(1000, n) for n in range(900, 1150)]
        + [(-5, 2**62)] * 2
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=120
    )
    assert sorted(components_df.collect()) == sorted(
        flood_fill_components(edges).items()
    )
