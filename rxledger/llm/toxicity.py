"""Toxicity scoring with a chain of linear classifiers (Read, Pfahringer, Holmes and Frank, 2011).

Categories are predicted in sequence, and each model uses the probabilities of earlier categories as
features. Models are overconfident on their own training data, so training uses out-of-fold
probabilities: each row is scored by a model that never saw its label.

The features are term frequencies of *cues*, plus a few style features. There is no built-in word list.
Cues are the words and stems, in any language, that are statistically associated with a category's
labels. Spark counts terms over a bounded sample, and only the counts of candidate cues are collected.
The fitted chain is just a few arrays and scores the corpus in a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.frames import quoted, aggregate_by
from rxledger.functions.scratch import materialise
from rxledger.llm.arrays import (
    lengths_to_offsets,
    search_sorted,
    expand_segment_indices,
    sum_segments,
    to_list_array,
)
from rxledger.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from rxledger.llm.sampling import hash_sample
from rxledger.llm.tasks import map_batches, map_column, sanitise_text
from rxledger.llm.text import concat_utf8, plain_words

# Log-likelihood ratio critical values for p = 0.01 and p = 0.001. A term is a candidate if it reaches the first
# on the full sample, and a model uses it if it reaches the second on that model's training rows.
CANDIDATE_LLR_THRESHOLD = 6.6
CUE_LLR_THRESHOLD = 10.8
# Word prefixes serve as stems, to generalise to inflections that are missing from the training data.
STEM_BYTES = 5
# Intercept, text length, and the fractions of uppercase letters, digits and punctuation.
NUM_STYLE_FEATURES = 5


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain. Each category has a weight for every cue, style feature and earlier category."""

    categories: tuple[str, ...]
    cues: np.ndarray
    weights: tuple[np.ndarray, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        max_examples: int = 20_000,
        max_cues: int = 5_000,
        num_folds: int = 5,
        l2_penalty: float = 0.3,
    ) -> ClassifierChain:
        """Fit ``categories`` in the given order from the 0/1 columns of ``labels``, joined on ``doc_id``.

        At most ``max_examples`` labelled documents are sampled by id hash, and their text is not truncated.
        A null label excludes a document from that category, and a null id excludes it entirely. Duplicate
        labels resolve to their maximum, and examples with the same text and labels are deduplicated. If either
        input is empty, every probability is 0.5. There are no restrictions on the names of other columns.
        """
        if not categories or num_folds < 2:
            raise ValueError("A chain needs at least one category and two folds")
        sample_df = _sample_labelled_documents(
            documents, labels, categories, max_examples
        )
        cues = _select_candidate_cues(sample_df, len(categories), max_cues)

        def featurise_batch(batch: pa.RecordBatch) -> dict:
            features = extract_text_features(batch["text"], cues)
            order = np.argsort(features.rows, kind="stable")
            offsets = lengths_to_offsets(np.bincount(features.rows))
            sparse_arrays = {
                name: to_list_array(getattr(features, name)[order], offsets)
                for name in ("columns", "values")
            }
            return {
                name: batch[name] for name in ("doc_id", "fold", "labels")
            } | sparse_arrays

        # Assign folds by text hash so that duplicates cannot leak labels across folds.
        folds_df = sample_df.withColumn("fold", F.pmod(F.xxhash64("text"), num_folds))
        schema = "doc_id long, fold long, labels array<double>, columns array<long>, values array<double>"
        examples = (
            map_batches(folds_df, featurise_batch, schema).toArrow().sort_by("doc_id")
        )
        columns, values, targets = (
            examples[name].combine_chunks() for name in ("columns", "values", "labels")
        )
        coo_arrays = (
            columns.value_parent_indices(),
            columns.flatten(),
            values.flatten(),
        )
        features = SparseMatrix(
            *(array.to_numpy() for array in coo_arrays),
            len(examples),
            len(cues) + NUM_STYLE_FEATURES,
        )
        targets = (
            targets.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(categories))
        )
        weights = fit_chain_weights(
            features, targets, examples["fold"].to_numpy(), len(cues), l2_penalty
        )
        return cls(tuple(categories), cues, weights)

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return one array of probabilities per category for a batch of texts."""
        features = extract_text_features(texts, self.cues)
        has_words = features.times(np.arange(features.width) == len(self.cues) + 1) > 0
        probabilities = []
        for weights in self.weights:
            probabilities.append(sigmoid(features.times(weights)))
            features = features.beside(probabilities[-1][:, None])
        return [probability * has_words for probability in probabilities]

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct of category probabilities for the full text. All are 0 if the text is null or has no words."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_column(
            sanitise_text(text),
            lambda texts: pa.StructArray.from_arrays(
                broadcast_model.value.predict(texts), broadcast_model.value.categories
            ),
            ", ".join(f"{quoted(category)} double" for category in self.categories),
        )

    def keep_below(
        self, documents: DataFrame, category: str, threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows, unchanged, whose ``category`` probability is less than or equal to ``threshold``.

        Rows are scored independently, regardless of length or duplicates. Empty input yields empty output.
        """
        return documents.filter(self.probabilities("text")[category] <= threshold)


def extract_text_features(texts: pa.Array, cues: np.ndarray) -> SparseMatrix:
    """Build a feature matrix with one row per text: log-scaled cue counts followed by the style features."""
    terms, term_offsets = _extract_terms(texts)
    lengths = np.diff(term_offsets)
    width = max(len(cues), 1)
    cue_indices, is_cue = search_sorted(cues, terms)
    flat_indices, counts = np.unique(
        expand_segment_indices(lengths)[0][is_cue] * width + cue_indices[is_cue],
        return_counts=True,
    )

    data, offsets = concat_utf8(texts)

    def fraction_in_range(first: str, last: str) -> np.ndarray:
        return sum_segments(
            (data >= ord(first)) & (data <= ord(last)), offsets, np.int32
        ) / np.diff(offsets)

    uppercase = fraction_in_range("A", "Z")
    digits = fraction_in_range("0", "9")
    punctuation = (
        fraction_in_range("!", "~") - fraction_in_range("a", "z") - uppercase - digits
    )
    style_features = np.stack(
        [np.ones(len(texts)), np.log10(1 + lengths), uppercase, digits, punctuation],
        axis=1,
    )
    return SparseMatrix(
        flat_indices // width,
        flat_indices % width,
        np.log2(1 + counts),
        len(texts),
        len(cues),
    ).beside(style_features)


def fit_chain_weights(
    features: SparseMatrix,
    targets: np.ndarray,
    fold_ids: np.ndarray,
    num_cues: int,
    l2_penalty: float,
) -> tuple[np.ndarray, ...]:
    """Fit one weight vector per column of ``targets``, where NaN marks a missing label."""

    def fit_classifier(
        features: SparseMatrix, train_mask: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        doc_freq, positive_doc_freq = (
            features.column_sums(weights, power=0)
            for weights in (train_mask, train_mask * labels)
        )
        feature_mask = (
            log_likelihood_ratio(
                positive_doc_freq, doc_freq, labels[train_mask].sum(), train_mask.sum()
            )
            >= CUE_LLR_THRESHOLD
        )
        feature_mask[num_cues:] = True
        return fit_logistic(features.only(train_mask, feature_mask), labels, l2_penalty)

    chain_weights = []
    for labels in targets.T:
        is_labelled, labels = ~np.isnan(labels), np.nan_to_num(labels)
        chain_weights.append(fit_classifier(features, is_labelled, labels))
        if len(chain_weights) < targets.shape[1]:
            out_of_fold_probs = np.zeros(len(labels))
            for fold in np.unique(fold_ids):
                in_fold = fold_ids == fold
                out_of_fold_probs[in_fold] = sigmoid(
                    features.times(
                        fit_classifier(features, is_labelled & ~in_fold, labels)
                    )
                )[in_fold]
            features = features.beside(out_of_fold_probs[:, None])
    return tuple(chain_weights)


def log_likelihood_ratio(
    positive_doc_freq: np.ndarray,
    doc_freq: np.ndarray,
    num_positive: float,
    num_examples: float,
) -> np.ndarray:
    """Return the G-test statistic for each term's association with a label, or 0 if the association is negative."""

    def sum_xlogx(*counts: np.ndarray | float) -> np.ndarray:
        return sum(count * np.log(np.maximum(count, 1)) for count in counts)

    cells = (
        positive_doc_freq,
        doc_freq - positive_doc_freq,
        num_positive - positive_doc_freq,
        num_examples - doc_freq - num_positive + positive_doc_freq,
    )
    marginals = (
        doc_freq,
        num_examples - doc_freq,
        num_positive,
        num_examples - num_positive,
    )
    return (
        2
        * (sum_xlogx(*cells, num_examples) - sum_xlogx(*marginals))
        * (positive_doc_freq * num_examples > doc_freq * num_positive)
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return interleaved word and stem hashes, with per-text offsets."""
    words = plain_words(texts)
    return (
        np.stack([words.hashes, words.stems(STEM_BYTES)], axis=1).ravel(),
        2 * words.bounds,
    )


def _sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int,
) -> DataFrame:
    """Sample at most ``max_examples`` rows with ``doc_id``, ``text`` and a ``labels`` array."""
    label_aggs = [
        F.max((F.col(quoted(category)).cast("double") > 0).cast("double"))
        for category in categories
    ]
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.array(*label_aggs).alias("labels")
    )
    texts_df = documents.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    valid_labels_df = labels.filter("exists(labels, label -> label IS NOT NULL)").join(
        texts_df, "doc_id", "left_semi"
    )
    valid_labels_df = materialise(valid_labels_df)
    sampled_labels_df = hash_sample(
        valid_labels_df, "doc_id", max_examples, valid_labels_df.count()
    )
    sample_df = aggregate_by(
        texts_df.join(F.broadcast(sampled_labels_df), "doc_id"),
        ["doc_id", "labels"],
        text="max(text)",
    )
    # Deduplicate, or every word of a heavily duplicated text would be selected as a cue.
    return materialise(
        aggregate_by(sample_df, ["text", "labels"], doc_id="min(doc_id)")
    )


def _select_candidate_cues(
    sample_df: DataFrame, num_categories: int, max_cues: int
) -> np.ndarray:
    """Return the sorted hashes of up to ``max_cues`` terms with the highest log-likelihood ratio for any category."""

    def tokenise_batch(batch: pa.RecordBatch) -> dict:
        return {
            "labels": batch["labels"],
            "words": to_list_array(*_extract_terms(batch["text"])),
        }

    count_aggs = {
        f"positive_{i}": f"count_if(labels[{i}] = 1)" for i in range(num_categories)
    }
    count_aggs |= {f"known_{i}": f"count(labels[{i}])" for i in range(num_categories)}
    totals = aggregate_by(sample_df, [], **count_aggs).first().asDict()

    def score_terms(batch: pa.RecordBatch) -> dict:
        column_pairs = [(f"positive_{i}", f"known_{i}") for i in range(num_categories)]
        scores = [
            log_likelihood_ratio(
                batch[pos_col].to_numpy(),
                batch[known_col].to_numpy(),
                totals[pos_col],
                totals[known_col],
            )
            for pos_col, known_col in column_pairs
        ]
        return {"word": batch["word"], "evidence": np.max(scores, axis=0)}

    terms_df = map_batches(
        sample_df, tokenise_batch, "labels array<double>, words array<long>"
    )
    counts_df = aggregate_by(
        terms_df.select("labels", F.explode(F.array_distinct("words")).alias("word")),
        ["word"],
        **count_aggs,
    )
    candidates_df = map_batches(
        counts_df, score_terms, "word long, evidence double"
    ).filter(F.col("evidence") >= CANDIDATE_LLR_THRESHOLD)
    top_terms_df = candidates_df.orderBy(F.desc("evidence"), "word").limit(max_cues)
    return np.sort(top_terms_df.toArrow()["word"].to_numpy().view(np.uint64))
