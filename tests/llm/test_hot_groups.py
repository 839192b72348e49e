"""Test that results are unchanged under skew, with a third of the rows in one group and every join salted."""

from __future__ import annotations

import random

import pytest

from rxledger.functions import joins
from rxledger.llm import decontamination
from rxledger.llm.decontamination import ContaminationDetector
from rxledger.llm.jaccard import JaccardJoin
from rxledger.llm.line_dedup import LineDeduplicator
from rxledger.llm.queries import archived_pages
from rxledger.llm.sharding import plan_shards
from tests.llm.corpus import make_documents_df, generate_words

RNG = random.Random(1)
SHARED_TEXT = " ".join(generate_words(RNG, 200))
ROWS = [
    (
        n,
        (
            f"{SHARED_TEXT} own{n % 2 * n}"
            if n % 3 == 0
            else " ".join(generate_words(RNG, 50))
        ),
    )
    for n in range(150)
]
HOT_GROUP_IDS = list(range(0, 150, 3))


@pytest.fixture
def salting(spark, monkeypatch):
    """Yield a session with automatic broadcast joins disabled and a hot-key threshold of 20 rows."""
    for name, value in {
        "HOT_KEY_ROWS": 20,
        "SAMPLE_ONE_IN": 1,
        "ROWS_PER_PIECE": 5,
        "_samples": {},
    }.items():
        monkeypatch.setattr(joins, name, value)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield session
    assert any(joins._samples.values()), "no key was found hot"


def ids(df):
    return sorted(row[0] for row in df.collect())


def test_groups_near_duplicates_under_skew(salting):
    assert (
        ids(
            JaccardJoin()
            .groups(make_documents_df(salting, ROWS))
            .filter("component_id = 0")
        )
        == HOT_GROUP_IDS
    )


def test_deduplicates_lines_under_skew(salting):
    assert (
        ids(
            LineDeduplicator()
            .clean(make_documents_df(salting, ROWS))
            .filter("text = ''")
        )
        == HOT_GROUP_IDS[1:]
    )


def test_detects_contamination_under_skew(salting):
    benchmark_df = make_documents_df(salting, [(1, SHARED_TEXT)], "item_id")
    assert (
        ids(
            ContaminationDetector().overlaps(
                make_documents_df(salting, ROWS), benchmark_df
            )
        )
        == HOT_GROUP_IDS
    )


def test_common_phrase_generates_no_candidates_but_counts_towards_coverage(
    salting, monkeypatch
):
    join_results = []

    def spy_pair_up(*args):
        join_results.append(joins.pair_up(*args))
        return join_results[-1]

    monkeypatch.setattr(decontamination, "pair_up", spy_pair_up)
    phrase = "which of the following is true"
    rng = random.Random(2)
    items = [[*phrase.split(), *generate_words(rng, 40)] for _ in range(30)]
    clean_rows = [
        (n, " ".join([*generate_words(rng, 9), phrase, "then"])) for n in range(100)
    ]
    overlapping_rows = [(100, " ".join(items[7][:12])), (101, " ".join(items[8][:13]))]
    benchmark_df = make_documents_df(
        salting, enumerate(map(" ".join, items)), "item_id"
    )
    overlaps_df = ContaminationDetector().overlaps(
        make_documents_df(salting, clean_rows + overlapping_rows), benchmark_df
    )
    assert [(row.doc_id, row.item_id, row.tiles) for row in overlaps_df.collect()] == [
        (101, 8, [(0, 0, 13)])
    ]
    assert ids(join_results[0].select("row.doc_id").distinct()) == [100, 101]


def test_assigns_null_text_duplicates_to_same_shard_under_skew(salting):
    rows = [(n, None if n in HOT_GROUP_IDS else text) for n, text in ROWS] + [
        (150, SHARED_TEXT)
    ]
    plan = plan_shards(make_documents_df(salting, rows), ["doc_id"], shards=2).collect()
    assert sorted(row.doc_id for row in plan) == list(range(151))
    assert len({row.shard for row in plan if row.doc_id in HOT_GROUP_IDS}) == 1


def test_resolves_revisit_records_under_skew(salting, tmp_path):
    pages_df = make_documents_df(salting, ROWS, "page_id").selectExpr(
        "page_id", "'u' AS url", "text AS html"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert ids(
        archived_pages(salting, str(tmp_path)).filter("refers_to = 144")
    ) == list(range(0, 144, 6))
