"""Tests for the classifier chain on held-out texts. The "offensive" words are made-up placeholders."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from rxledger.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from rxledger.llm.queries import fit_toxicity, read_table, score_toxicity
from rxledger.llm.toxicity import ClassifierChain, fit_chain_weights
from tests.llm.corpus import (
    make_documents_df,
    has_clashing_columns,
    generate_words,
    with_clashing_columns,
)

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def generate_examples(seed, count):
    rng, rows = random.Random(seed), []
    for _ in range(count):
        is_insult = rng.random() < 0.2
        is_threat = rng.random() < 0.1
        words = (
            generate_words(rng, rng.randint(5, 80), 300)
            + rng.choices(["Blorf", "snérk!"], k=2 * is_insult)
            + ["zugg"] * is_threat
        )
        rows.append(
            (
                " ".join(rng.sample(words, len(words))),
                int(is_insult),
                int(is_threat),
                int(is_insult or is_threat),
            )
        )
    return rows


def to_sparse_matrix(dense):
    return SparseMatrix(*np.zeros((2, 0), int), np.zeros(0), len(dense), 0).beside(
        dense
    )


@pytest.fixture(scope="module")
def chain(spark):
    rows = generate_examples(1, 900)
    texts = [(doc_id, row[0]) for doc_id, row in enumerate(rows)] + [
        (None, "Blorf"),
        (900, None),
        (0, rows[0][0]),
    ]
    labels = [
        (doc_id, row[1], None if doc_id % 4 == 0 else row[2], row[3])
        for doc_id, row in enumerate(rows)
    ]
    labels += [(None, 1, 1, 1), (900, 0, 0, 0), (5000, 1, 1, 1), labels[0]]
    training_dfs = make_documents_df(spark, texts), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )
    return ClassifierChain.fit(
        *map(with_clashing_columns, training_dfs), CATEGORIES, max_examples=800
    )


def test_held_out_accuracy_for_each_category(chain):
    texts, *labels = zip(*generate_examples(2, 500))
    for probabilities, true_labels in zip(chain.predict(pa.array(texts)), labels):
        assert np.mean((probabilities > 0.5) == true_labels) >= 0.99


def test_last_classifier_uses_earlier_predictions_as_features(chain):
    assert np.diff([len(weights) for weights in chain.weights]).tolist() == [1, 1]
    assert all(chain.weights[-1][-2:] > 1)


def test_chained_features_use_out_of_fold_predictions():
    """The first model can only overfit the random labels, so the second must not give its predictions much weight."""
    labels = np.random.default_rng(0).integers(2, size=200).astype(float)
    first_weights, second_weights = fit_chain_weights(
        to_sparse_matrix(np.eye(200)),
        np.stack([labels, labels], axis=1),
        np.arange(200) % 5,
        0,
        0.1,
    )
    assert ((first_weights > 0) == labels).all()
    assert abs(second_weights[-1]) < 1.5


def test_logistic_regression_converges_to_zero_gradient():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(300, 6)) * [1, 10, 0.1, 1, 1, 0]
    labels = (features[:, 0] + rng.normal(size=300) > 0).astype(float)
    weights = fit_logistic(to_sparse_matrix(features), labels, 0.5)
    assert (
        np.abs(
            features.T @ (sigmoid(features @ weights) - labels) + 0.5 * weights
        ).max()
        < 1e-3
    )


def test_handles_edge_case_rows_and_empty_table(spark, chain):
    filler = "harmless " * 300_000
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "w1 w2 w3"),
        (4, "w1 w2 w3"),
        (4, "w1 w2 w3"),
        (5, filler),
    ]
    toxic_rows = [(6, "w1 BLORF blorf"), (7, filler + "snérk blorf zugg " * 3)]
    docs_df = with_clashing_columns(make_documents_df(spark, clean_rows + toxic_rows))
    assert (
        chain.keep_below(docs_df, "toxic").select("doc_id", "text").collect()
        == clean_rows
    )
    assert has_clashing_columns(chain.keep_below(docs_df, "toxic"))
    assert chain.keep_below(make_documents_df(spark, []), "toxic").collect() == []


def test_chain_fitted_without_labels_retains_all_documents(spark):
    docs_df = make_documents_df(spark, [(1, "Blorf")])
    chain = ClassifierChain.fit(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA), CATEGORIES
    )
    assert docs_df.select(chain.probabilities("text")).first()[0] == pytest.approx(
        (0.5, 0.5, 0.5)
    )
    assert chain.keep_below(docs_df, "toxic").count() == 1


def test_held_out_precision_and_recall_on_full_table(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    chain = fit_toxicity(docs_df, labels_df.filter("doc_id % 4 != 0"))
    held_out_df = docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    is_flagged, is_toxic = np.array(
        held_out_df.select(
            chain.probabilities("text")["toxic"] > 0.5, "toxic"
        ).collect(),
        bool,
    ).T
    assert is_toxic[is_flagged].mean() > 0.95
    assert is_flagged[is_toxic].mean() > 0.85


def test_scores_every_document(spark, small):
    scores = score_toxicity(spark, small).collect()
    assert len(scores) == read_table(spark, small, "documents").count()
    assert all(
        0 <= row.p_toxic <= 1 and row.toxic == (row.p_toxic > 0.5) for row in scores
    )
