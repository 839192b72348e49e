"""Tests that line deduplication matches a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from rxledger.llm.arrays import RollingHash
from rxledger.llm.line_dedup import (
    LineDeduplicator,
    edit_distance,
    compute_segment_keys,
    iter_variant_keys,
)
from rxledger.llm.queries import deduplicate_lines
from rxledger.llm.text import characters
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    has_clashing_columns,
    generate_words,
    with_clashing_columns,
)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_unit in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_unit in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_unit != right_unit),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_dedup(rows, dedup, split):
    def is_duplicate(units, earlier_units):
        min_length, max_length = sorted([len(units), len(earlier_units)])
        is_fuzzy_candidate = (
            min_length >= dedup.min_units and max_length - min_length <= dedup.max_edits
        )
        return units == earlier_units or (
            is_fuzzy_candidate and levenshtein(units, earlier_units) <= dedup.max_edits
        )

    seen, cleaned_rows = [], []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            if not split(line) or not any(
                is_duplicate(split(line), earlier_units) for earlier_units in seen
            ):
                retained_lines.append(line)
            seen.append(split(line))
        cleaned_rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    return cleaned_rows


@pytest.mark.parametrize("edits", [1, 2])
def test_blocking_keys_agree_with_edit_distance_for_all_short_strings(
    edits, monkeypatch
):
    monkeypatch.setattr("rxledger.llm.line_dedup.VARIANTS_AT_ONCE", 50)
    lines = [
        "".join(letters)
        for length in range(3, 7)
        for letters in product("ab", repeat=length)
    ]
    units = characters(pa.array(lines))
    rolling_hash = RollingHash(units.hashes)
    hashes = np.split(units.hashes, units.bounds[1:-1])
    segment_keys = [
        set(row)
        for row in compute_segment_keys(
            rolling_hash, units.bounds[:-1], np.diff(units.bounds), edits
        ).tolist()
    ]
    variant_keys = [set() for _ in lines]
    for keys, line_indices in iter_variant_keys(rolling_hash, units.bounds, edits):
        for key, line_index in zip(keys.tolist(), line_indices.tolist()):
            variant_keys[line_index].add(key)
    for i, j in combinations(range(len(lines)), 2):
        distance = levenshtein(lines[i], lines[j])
        assert bool(variant_keys[i] & variant_keys[j]) == (distance <= edits)
        assert distance > edits or segment_keys[i] & segment_keys[j]
        assert edit_distance(hashes[i], hashes[j], edits) == min(distance, edits + 1)


@pytest.mark.parametrize(
    ("dedup", "split"),
    [
        (LineDeduplicator(1), str.split),
        (LineDeduplicator(), str.split),
        (LineDeduplicator(0, 1), str.split),
        (LineDeduplicator(2, 12, characters), list),
    ],
    ids=["one word", "two words", "exact", "two characters"],
)
def test_cleaned_texts_match_brute_force(spark, dedup, split):
    rng = random.Random(dedup.max_edits)

    def generate_text():
        return "\n".join(
            " ".join(rng.choices("abé", k=rng.randrange(11)))
            for _ in range(rng.randint(1, 8))
        )

    rows = [(doc_id, generate_text()) for doc_id in rng.sample(range(-50, 1000), 80)]
    assert sorted(
        dedup.clean(make_documents_df(spark, rows), count_as="cut").collect()
    ) == brute_force_dedup(rows, dedup, split)


def test_removes_paragraph_with_two_edits_but_not_three(spark):
    rows, expected = [], []
    for positions in [
        *combinations((99, 98, 50, 49, 32, 1, 0), 2),
        (50, 50),
        (99, 50, 0),
    ]:
        for edits in product(
            [(1, ["new"]), (0, ["new"]), (1, [])], repeat=len(positions)
        ):
            words = [f"w{len(rows)}x{i}" for i in range(100)]
            original = " ".join(words)
            for position, (num_deleted, inserted_words) in zip(positions, edits):
                words[position : position + num_deleted] = inserted_words
            rows.append((len(rows), f"{original}\n{' '.join(words)}"))
            expected.append(
                (len(expected), original) if len(positions) == 2 else rows[-1]
            )
    assert (
        sorted(LineDeduplicator().clean(make_documents_df(spark, rows)).collect())
        == expected
    )


def test_boilerplate_line_is_paired_only_with_first_occurrence(spark):
    rows = [
        (doc_id, f"you are visitor {doc_id} of this site\nShare")
        for doc_id in range(3000)
    ]
    duplicates_df = LineDeduplicator().repeats(make_documents_df(spark, rows))
    counts_df = duplicates_df.groupBy("place.line", "earlier.doc_id", "edits").count()
    assert sorted(counts_df.collect()) == [(0, 0, 1, 2999), (1, 0, 0, 2999)]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(random.Random(1), 200_000))
    unchanged_rows = [
        (1, None),
        (2, ""),
        (3, " \n\n"),
        (None, "a"),
        (4, "a\n\nb"),
        (4, "a\n\nb"),
        (7, long_text),
    ]
    changed_rows = [
        (5, " a\r\n\nc\nc"),
        (5, "d\nb"),
        (6, "b\n"),
        (8, f"{long_text} end\nlast"),
    ]
    cleaned_df = LineDeduplicator().clean(
        with_clashing_columns(make_documents_df(spark, unchanged_rows + changed_rows)),
        drop_emptied=True,
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text").collect(),
        [*unchanged_rows, (5, "\nc"), (5, "d"), (8, "last")],
    )
    assert has_clashing_columns(cleaned_df)


def test_handles_empty_table(spark):
    assert LineDeduplicator().clean(make_documents_df(spark, [])).collect() == []


def test_full_table_retains_all_documents_without_duplicate_lines(spark, small):
    cleaned_rows = deduplicate_lines(spark, small).collect()
    lines = [
        tuple(line.split())
        for row in cleaned_rows
        for line in (row.text or "").split("\n")
        if line.strip()
    ]
    assert len(cleaned_rows) == spark.read.parquet(f"{small}/documents.parquet").count()
    assert (
        len(set(lines))
        == len(lines)
        > 2 * sum(row.lines_removed for row in cleaned_rows)
        > 0
    )
