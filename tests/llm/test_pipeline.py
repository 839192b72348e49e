"""Tests that each pipeline stage is applied to the previous stage's output. The "offensive" word is a made-up placeholder."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rxledger.functions.scratch import materialise
from rxledger.llm.queries import load_tokenizer, read_table
from tests.llm.corpus import make_documents_df, generate_words, with_clashing_columns

RNG = random.Random(1)
CLEAN_DOCS = {doc_id: " ".join(generate_words(RNG, 200)) for doc_id in range(60)}
TOXIC_DOCS = {
    doc_id: " ".join([*generate_words(RNG, 200), "blorf", "blorf"])
    for doc_id in range(100, 115)
}
BENCHMARK_ITEM = " ".join(generate_words(RNG, 20))
EDGE_CASE_DOCS = {
    200: CLEAN_DOCS[0],
    201: f"{CLEAN_DOCS[1]}\nA line of its own",
    202: f"{CLEAN_DOCS[2]} and three more",
    203: f"Before. {BENCHMARK_ITEM}. After.",
    204: None,
    205: "",
    206: " ".join(generate_words(RNG, 200_000)),
    None: "A row without an id",
}


def write_source(spark, source_dir, rows):
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        )
    )
    docs_df.write.parquet(str(source_dir / "documents.parquet"))
    labels = [
        (doc_id, 1, int(doc_id in TOXIC_DOCS))
        for doc_id in (*CLEAN_DOCS, *TOXIC_DOCS)
        if doc_id % 5
    ]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        str(source_dir / "labels.parquet")
    )
    make_documents_df(spark, [(0, BENCHMARK_ITEM)], "item_id").write.parquet(
        str(source_dir / "benchmark.parquet")
    )
    return str(source_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    source_dir = write_source(
        spark,
        tmp_path,
        [
            *CLEAN_DOCS.items(),
            *TOXIC_DOCS.items(),
            *EDGE_CASE_DOCS.items(),
            (3, CLEAN_DOCS[3]),
        ],
    )
    docs_df = original_df = read_table(spark, source_dir, "documents")
    removed_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = docs_df
        docs_df = materialise(stage(spark, docs_df, source_dir))
        assert docs_df.dtypes == original_df.dtypes
        removed_df = previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        removed_ids_by_stage[name] = sorted(row.doc_id for row in removed_df.collect())
    assert removed_ids_by_stage == {
        "toxicity": list(TOXIC_DOCS),
        "line_dedup": [200],
        "near_duplicates": [3, 202],
        "decontamination": [203],
    }

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, source_dir)
    decoded_rows = encoded_df.select(
        "doc_id", load_tokenizer(spark).decode("token_ids").cast("string"), "n_chars"
    ).collect()
    expected = (
        CLEAN_DOCS
        | {201: "A line of its own"}
        | {doc_id: EDGE_CASE_DOCS[doc_id] for doc_id in (204, 205, 206, None)}
    )
    assert {row[0]: row[1:] for row in decoded_rows} == {
        doc_id: ("", None) if text is None else (text, len(text))
        for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no texts"])
def test_handles_empty_input(spark, tmp_path, rows):
    encoded_df = corpus_pipeline.run(spark, write_source(spark, tmp_path, rows))
    assert encoded_df.select("doc_id", "token_ids", "n_tokens").collect() == [
        (doc_id, [], 0) for doc_id, _ in rows
    ]


def test_resumes_failed_run_and_restarts_when_input_changes(
    spark, tmp_path, monkeypatch
):
    source_dir = write_source(spark, tmp_path, [(1, "a"), (2, "b")])
    target_dir = str(tmp_path / "out")
    started_stages = []

    def first_stage(spark, docs_df, sf_dir):
        started_stages.append("first")
        return docs_df.filter("doc_id = 2")

    def last_stage(spark, docs_df, sf_dir):
        started_stages.append("last")
        return docs_df.withColumn(
            "n_tokens",
            (
                F.raise_error("stopped").cast("int")
                if len(started_stages) == 2
                else F.lit(1)
            ),
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("last", last_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, source_dir, target_dir)
    for _ in range(2):
        corpus_pipeline.main([source_dir, target_dir])
        assert started_stages == ["first", "last", "last"]

    make_documents_df(spark, [(1, "A new item")], "item_id").write.parquet(
        f"{source_dir}/benchmark.parquet", mode="append"
    )
    corpus_pipeline.run(spark, source_dir, target_dir)
    assert started_stages[3:] == ["first", "last"]
    assert spark.read.parquet(f"{target_dir}/corpus/last").select(
        "doc_id", "n_tokens"
    ).collect() == [(2, 1)]
