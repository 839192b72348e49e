"""Test greedy string tiling against a reference implementation, and contamination detection on synthetic documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from rxledger.llm.arrays import mix64
from rxledger.llm.decontamination import ContaminationDetector, find_greedy_tiles
from rxledger.llm.queries import detect_benchmark_contamination
from tests.comparing import assert_same_rows, collect_by_key
from tests.llm.corpus import (
    make_documents_df,
    has_clashing_columns,
    generate_words,
    with_clashing_columns,
)


def compute_reference_tiles(item_words, doc_words, min_length):
    item_words, doc_words, tiles = list(item_words), list(doc_words), []

    def match_length(item_start, doc_start):
        pairs = list(zip(item_words[item_start:], doc_words[doc_start:]))
        return next(
            (i for i, (a, b) in enumerate(pairs) if a is None or a != b), len(pairs)
        )

    while item_words and doc_words:
        neg_length, item_start, doc_start = min(
            (-match_length(a, b), a, b)
            for a in range(len(item_words))
            for b in range(len(doc_words))
        )
        if -neg_length < min_length:
            break
        item_words[item_start : item_start - neg_length] = doc_words[
            doc_start : doc_start - neg_length
        ] = [None] * -neg_length
        tiles.append((item_start, doc_start, -neg_length))
    return tiles


@pytest.mark.parametrize("shortest", [1, 2, 4])
def test_greedy_tiles_match_reference(shortest):
    rng = np.random.default_rng(shortest)
    for _ in range(60):
        item_words, doc_words = (
            rng.integers(rng.integers(1, 4), size=rng.integers(25)) for _ in range(2)
        )
        tiles = find_greedy_tiles(
            mix64(item_words), mix64(doc_words), np.arange(len(doc_words)), shortest
        )
        assert tiles == compute_reference_tiles(item_words, doc_words, shortest)


def test_overlaps_match_brute_force_tiling(spark):
    rng = random.Random(1)
    items = [generate_words(rng, rng.randrange(14), 5) for _ in range(8)]
    documents = [generate_words(rng, 40, 5) for _ in range(40)]
    expected = []
    for doc_id, doc_words in enumerate(documents):
        for item_id, item_words in enumerate(items):
            tiles = compute_reference_tiles(item_words, doc_words, 3)
            if (
                tiles
                and (coverage := sum(tile[2] for tile in tiles) / len(item_words))
                >= 0.6
            ):
                expected.append((doc_id, item_id, coverage, tiles))
    benchmark_df = make_documents_df(spark, enumerate(map(" ".join, items)), "item_id")
    overlaps_df = ContaminationDetector(3, 0.6).overlaps(
        make_documents_df(spark, enumerate(map(" ".join, documents))), benchmark_df
    )
    assert 10 < len(expected) < 200
    assert sorted(overlaps_df.collect()) == expected


def test_detects_obfuscated_benchmark_items(spark):
    rng = random.Random(2)
    item = generate_words(rng, 40)
    texts = {
        1: " ".join(generate_words(rng, 300_000) + item),
        2: " ".join(
            item[30:] + generate_words(rng, 50) + item[:10] + item[20:30] + item[10:20]
        ),
        3: "“" + ",\n ".join(item).upper() + "”",
        4: " ".join("changed" if i % 10 == 9 else word for i, word in enumerate(item)),
        5: " ".join(item[:10] + item[30:]),
        6: " ".join(item[:13]),
        7: " ".join((item[:12] + item[33:]) * 5),
        8: " ".join(reversed(item)),
    }
    benchmark_df = make_documents_df(spark, [(7, " ".join(item))], "item_id")
    result_df = ContaminationDetector().verdicts(
        make_documents_df(spark, texts.items()), benchmark_df
    )
    assert collect_by_key(result_df, "doc_id", "coverage") == {
        1: 1,
        2: 1,
        3: 1,
        4: 0.9,
        5: 0.5,
        6: 0.325,
        7: None,
        8: None,
    }


def test_handles_edge_case_rows(spark):
    item = "which river runs through the capital"
    items = [
        (9, item),
        (3, item),
        (3, item),
        (4, None),
        (5, ""),
        (6, "too short"),
        (None, "an item without an id"),
    ]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (None, "harmless"),
        (4, "harmless"),
    ]
    contaminated_rows = [
        (4, item),
        (5, item),
        (5, item),
        (None, "an item without an id"),
    ]
    documents_df = with_clashing_columns(
        make_documents_df(spark, clean_rows + contaminated_rows)
    )
    benchmark_df = with_clashing_columns(make_documents_df(spark, items, "item_id"))
    expected = [(doc_id, False, 0, None, None) for doc_id, _ in clean_rows] + [
        (None, True, 1, None, 1.0)
    ]
    expected += [(doc_id, True, 2, 3, 1.0) for doc_id in (4, 5, 5)]
    assert_same_rows(
        ContaminationDetector().verdicts(documents_df, benchmark_df).collect(), expected
    )
    clean_df = ContaminationDetector().keep_clean(documents_df, benchmark_df)
    assert_same_rows(clean_df.select("doc_id", "text").collect(), clean_rows)
    assert has_clashing_columns(clean_df)


def test_handles_empty_inputs(spark):
    rows = [(1, "a text of five words")]
    assert (
        ContaminationDetector()
        .verdicts(
            make_documents_df(spark, []), make_documents_df(spark, rows, "item_id")
        )
        .collect()
        == []
    )
    assert (
        ContaminationDetector()
        .keep_clean(
            make_documents_df(spark, rows), make_documents_df(spark, [], "item_id")
        )
        .collect()
        == rows
    )


def test_flags_documents_containing_benchmark_items_end_to_end(spark, realistic):
    items = [
        " ".join(text.split())
        for text in pq.read_table(f"{realistic}/benchmark.parquet")["text"].to_pylist()
    ]
    rows = pq.read_table(f"{realistic}/documents.parquet").to_pylist()
    contaminated_ids = {
        row["doc_id"]
        for row in rows
        if any(item in " ".join((row["text"] or "").split()) for item in items)
    }
    actual = collect_by_key(
        detect_benchmark_contamination(spark, realistic), "doc_id", "contaminated"
    )
    assert contaminated_ids
    assert actual == {row["doc_id"]: row["doc_id"] in contaminated_ids for row in rows}
