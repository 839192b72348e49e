"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from rxledger.llm.jaccard import JaccardJoin
from rxledger.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    has_clashing_columns,
    generate_words,
    with_clashing_columns,
)


def get_shingles(text, shingle_size=5):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def brute_force_jaccard(rows, shingle_size=5, threshold_pct=80):
    """Return the similarity of every matching pair, and each document's shingle count and component ID."""
    shingle_sets = {doc_id: get_shingles(text, shingle_size) for doc_id, text in rows}
    component_ids, edges = {doc_id: doc_id for doc_id in shingle_sets}, {}
    for left, right in combinations(sorted(shingle_sets), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if intersection_size and 100 * intersection_size >= threshold_pct * union_size:
            edges[left, right] = intersection_size / union_size
            min_label, max_label = sorted((component_ids[left], component_ids[right]))
            component_ids = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component_ids.items()
            }
    return edges, sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )


def generate_near_duplicate_corpus(seed):
    """Generate documents with similarities on both sides of the threshold.

    Includes edited copies of a base text, chains of cumulative edits, appended text and shared boilerplate.
    """
    rng = random.Random(seed)
    boilerplate, texts = generate_words(rng, 120), []
    for length in (3, 5, 12, 30, 60, 100, 200, 400):
        base = edited = generate_words(rng, length)
        for _ in range(12):
            edited = apply_random_edits(rng, edited, 1 + length // 80)
            texts += [
                edited,
                apply_random_edits(rng, base, rng.randrange(2 + length // 40)),
            ]
            texts += [base + generate_words(rng, rng.randrange(length // 2))]
            texts += [boilerplate + generate_words(rng, rng.randrange(10, 25))]
    return list(zip(rng.sample(range(-500, 10_000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(cell_side=16),
        JaccardJoin(2, 55, signature_words=1),
        JaccardJoin(percent=100),
    ],
    ids=str,
)
def test_groups_match_brute_force(spark, join):
    rows = generate_near_duplicate_corpus(join.percent)
    _, expected = brute_force_jaccard(rows, join.shingle_words, join.percent)
    assert sorted(join.groups(make_documents_df(spark, rows)).collect()) == expected


def test_pairs_and_membership_cover_all_edges(spark):
    rows = generate_near_duplicate_corpus(1)
    pairs_df, members_df = JaccardJoin(cell_side=16).pairs(
        make_documents_df(spark, rows)
    )
    canonical_ids = dict(members_df.collect())
    edges = brute_force_jaccard(rows)[0]
    expected = {
        (*sorted(map(canonical_ids.get, pair)), similarity)
        for pair, similarity in edges.items()
        if similarity < 1
    }
    assert sorted(pairs_df.collect()) == sorted(expected)
    assert all(
        canonical_ids[left] == canonical_ids[right]
        for (left, right), similarity in edges.items()
        if similarity == 1
    )


def test_large_cluster_needs_one_intersection_per_near_duplicate(spark, monkeypatch):
    base = generate_words(random.Random(2), 200)
    pair_counts = []
    original_intersect = JaccardJoin._intersect

    def spy_intersect(join, pairs_df, sets_df):
        pair_counts.append(pairs_df.count())
        return original_intersect(join, pairs_df, sets_df)

    monkeypatch.setattr(JaccardJoin, "_intersect", spy_intersect)
    rows = [(doc_id, " ".join([*base, f"own{doc_id}"])) for doc_id in range(1500)]
    assert {
        row.component_id
        for row in JaccardJoin().groups(make_documents_df(spark, rows)).collect()
    } == {0}
    assert sum(pair_counts) == len(rows) - 1


def test_handles_edge_case_rows(spark):
    words = [f"w{n}" for n in range(14)]
    long_text = " ".join(generate_words(random.Random(3), 200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, " \n"),
        (None, "Two words"),
        (5, "Two words"),
        (6, "two\tWORDS"),
    ]
    rows += [
        (5, "Two words"),
        (7, "É"),
        (8, "é"),
        (9, long_text),
        (10, long_text + " more"),
        (9, "the smaller text of this id"),
    ]
    # Sharing 8 of 10 shingles is exactly at the threshold; 6 of 8 is below it.
    rows += [
        (11, " ".join(words)),
        (12, " ".join(words[:12])),
        (13, " ".join(words[:10])),
    ]
    documents_df = with_clashing_columns(make_documents_df(spark, rows))
    groups_df = JaccardJoin().groups(documents_df).select("doc_id", "component_id")
    assert sorted(groups_df.collect()) == sorted(
        ({n: n for n in range(1, 14)} | {6: 5, 10: 9, 12: 11}).items()
    )
    deduplicated_df = JaccardJoin().keep_one_per_group(documents_df)
    assert sorted(
        row.doc_id or 0 for row in deduplicated_df.select("doc_id").collect()
    ) == [0, 1, 2, 3, 4, 5, 7, 8, 9, 11, 13]
    assert has_clashing_columns(deduplicated_df)


def test_handles_empty_input(spark):
    assert JaccardJoin().groups(make_documents_df(spark, [])).collect() == []


def test_groups_match_brute_force_end_to_end(spark, realistic):
    documents = pq.read_table(f"{realistic}/documents.parquet").to_pydict()
    expected = brute_force_jaccard(zip(documents["doc_id"], documents["text"]))[1]
    assert sorted(near_duplicate_groups(spark, realistic).collect()) == expected
