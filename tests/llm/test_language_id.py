"""Tests for Kneser-Ney models against the reference formula, and for language identification on held-out texts."""

from __future__ import annotations

import math
import pickle
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rxledger.llm.kneser_ney import (
    count_ngrams,
    compute_cross_entropies,
    fit_character_models,
    symbol_bits,
)
from rxledger.llm.language_id import LanguageIdentifier
from rxledger.llm.queries import predict_languages
from tests.llm.corpus import make_documents_df, with_clashing_columns

# Syllables for each synthetic language. The first two languages share an alphabet.
SYLLABLES = {
    "aa": "ka ri to mu ne",
    "bb": "ak ir ot um en",
    "cc": "жи ло ва ду",
    "unseen": "zzy qwx fjp",
}
RNG = random.Random(1)


def generate_text(language, num_words):
    return " ".join(
        "".join(RNG.choices(SYLLABLES[language].split(), k=RNG.randint(1, 4)))
        for _ in range(num_words)
    )


def get_char_ngrams(text, order):
    padded = " " * (order - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def compute_reference_entropy(training, text, order):
    counts = {
        order: Counter(
            ngram
            for training_text in training
            for ngram in get_char_ngrams(training_text, order)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram):
        if not ngram:
            return 2 ** -symbol_bits(order)
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(ngram_counts.values())
        discount = (1 + count_of_counts[1]) / (
            2 + count_of_counts[1] + 2 * count_of_counts[2]
        )
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    ngrams = get_char_ngrams(text, order)
    return -sum(math.log2(probability(ngram)) for ngram in ngrams) / max(len(ngrams), 1)


@pytest.mark.parametrize("order", [1, 4])
def test_cross_entropies_match_reference_formula(spark, order):
    corpora = {
        name: [f"12 {generate_text(name, 9).title()}!" for _ in range(6)] + ["a", ""]
        for name in ("aa", "cc")
    }
    labelled_rows = [(name, text) for name in corpora for text in corpora[name]]
    corpus_df = spark.createDataFrame(labelled_rows, "corpus string, text string")
    models = fit_character_models(count_ngrams(corpus_df, order), order, 10**6)
    texts = [
        generate_text("aa", 8),
        "",
        "a",
        "?",
        f"ЖИЛО, {generate_text('bb', 4)}",
        "日本",
    ]
    entropies, _ = compute_cross_entropies(
        pa.array(texts), [models[name] for name in corpora], order
    )
    expected = [
        compute_reference_entropy(corpora[name], text, order)
        for text in texts
        for name in corpora
    ]
    assert entropies.ravel().tolist() == pytest.approx(expected, rel=1e-5)


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (name, generate_text(name, RNG.randint(3, 60)))
        for name in ("aa", "bb", "cc")
        for _ in range(300)
    ]
    rows += [
        (None, generate_text("unseen", 500)),
        ("aa", None),
        ("no letters", "123"),
        rows[0],
    ]
    return with_clashing_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def identifier(training):
    return LanguageIdentifier.fit(training)


def test_identifies_known_languages_and_rejects_unknown_language(identifier):
    for language in SYLLABLES:
        predictions = identifier.predict(
            pa.array([generate_text(language, n) for n in range(4, 200, 4)])
        ).to_pylist()
        assert {prediction["language"] for prediction in predictions} == {
            "und" if language == "unseen" else language
        }
        assert {prediction["nearest"] for prediction in predictions} <= {
            "aa",
            "bb",
            "cc",
        }
        assert all(
            (prediction["score"] > 0.9) == (language != "unseen")
            for prediction in predictions
        )


def test_small_shards_retain_rare_ngrams(spark):
    training = [generate_text("aa", 40), generate_text("cc", 3)]
    corpus_df = spark.createDataFrame(
        [("mixed", text) for text in training], "corpus string, text string"
    )
    model = fit_character_models(count_ngrams(corpus_df, 4), 4, 40)["mixed"]
    entropies, _ = compute_cross_entropies(pa.array(training), [model], 4)
    expected = [compute_reference_entropy(training, text, 4) for text in training]
    assert entropies.ravel().tolist() == pytest.approx(expected, rel=1e-5)
    assert len(model.own.files) > 1


def test_high_cardinality_model_is_not_pruned_when_fitted_with_many_languages(spark):
    # Synthetic text of random letters, so nearly every 4-gram occurs only once.
    random_text = "".join(
        random.Random(2).choices("abcdefghijklmnopqrstuvwxyz", k=20_000)
    )
    rows = [
        ("varied", random_text),
        *((f"other {i}", "жило " * (i + 1)) for i in range(49)),
    ]
    single_language_predictions, multi_language_predictions = (
        LanguageIdentifier.fit(
            spark.createDataFrame(training_rows, "lang string, text string")
        ).predict(pa.array([random_text]))
        for training_rows in (rows[:1], rows)
    )
    assert multi_language_predictions.field(
        "cross_entropy"
    ) == single_language_predictions.field("cross_entropy")


def test_shard_size_does_not_affect_predictions(training, identifier):
    texts = pa.array(
        [generate_text("bb", 20)] * 2 + [generate_text(name, 20) for name in SYLLABLES]
    )
    predictions = LanguageIdentifier.fit(training, shard_entries=40).predict(texts)
    assert predictions.field("nearest").to_pylist()[:2] == ["bb", "bb"]
    assert predictions == identifier.predict(texts)


def test_models_serialise_as_file_paths_and_load_from_remote_storage(
    identifier, monkeypatch
):
    texts = pa.array([generate_text("aa", 20)])
    expected, _ = compute_cross_entropies(texts, identifier.models, identifier.order)
    pickled_models = pickle.dumps(identifier.models)
    assert b"numpy" not in pickled_models
    monkeypatch.setattr("rxledger.llm.hash_arrays.LocalFileSystem", type(None))
    assert np.array_equal(
        compute_cross_entropies(texts, pickle.loads(pickled_models), identifier.order)[
            0
        ],
        expected,
    )


def test_handles_edge_case_rows_and_empty_table(spark, identifier):
    mixed_language_text = (
        generate_text("aa", 2000) + f" {generate_text('cc', 100)}" * 2000
    )
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [(None, text) for text in (None, "", "12 ?́", mixed_language_text)]
        )
    )
    predictions = [
        prediction
        for (prediction,) in docs_df.select(identifier.identify("text")).collect()
    ]
    assert predictions[:3] == [("und", "und", 0, None)] * 3
    assert predictions[3].nearest == "cc"
    assert (
        make_documents_df(spark, []).select(identifier.identify("text")).collect() == []
    )


def test_handles_tied_scores_and_empty_training_set(spark):
    tied_df = spark.createDataFrame(
        [("zz", "same words"), ("yy", "same words")], "lang string, text string"
    )
    prediction = LanguageIdentifier.fit(tied_df).predict(pa.array(["same"]))[0].as_py()
    assert (prediction["language"], prediction["score"]) == ("yy", 0.5)
    assert (
        LanguageIdentifier.fit(tied_df.limit(0))
        .predict(pa.array(["same"]))[0]["nearest"]
        .as_py()
        == "und"
    )


def test_held_out_accuracy_on_full_table(spark, small):
    predictions = (
        predict_languages(spark, small)
        .join(spark.read.parquet(f"{small}/documents.parquet"), "doc_id")
        .collect()
    )
    held_out = [row for row in predictions if row.held_out]
    assert 0.15 < len(held_out) / len(predictions) < 0.35
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.97 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.05 * len(held_out)
    assert all(0 <= row.score <= 1 for row in predictions)
