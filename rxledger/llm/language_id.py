"""Language identification with character n-gram models: predict the language with the lowest cross-entropy.

The nearest language may still be a poor fit, and a small margin may not be significant. Both are calibrated
by scoring held-out labelled texts with trial models. This sets each language's *ceiling*, the cross-entropy
above which a text is rejected, and the *sharpness* (inverse temperature) that converts a margin to a probability.
The final models are trained on all labelled texts, whose n-grams are counted in a single pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.frames import select_columns, aggregate_by
from rxledger.llm.arrays import to_list_array
from rxledger.llm.hash_arrays import ENTRIES_PER_SHARD
from rxledger.llm.kneser_ney import (
    CharacterModel,
    count_ngrams,
    compute_cross_entropies,
    fit_character_models,
)
from rxledger.llm.tasks import map_batches, map_column, sanitise_text

UNDETERMINED = "und"
# One in this many labelled texts is held out from the trial models.
HOLDOUT_ONE_IN = 16
SHARPNESS_GRID = 2.0 ** np.arange(-3, 3.5, 0.5)
# Sampling noise can move a text of n symbols away from its language's cross-entropy by up to this value / sqrt(n).
ENTROPY_TOLERANCE_BITS = 5.0
# Minimum margin between a ceiling and the median cross-entropy, however similar the held-out texts are.
MIN_MARGIN_BITS = 0.5


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted models and their calibration parameters, ordered alphabetically by language."""

    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    order: int
    ceilings: tuple[float, ...]
    sharpness: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int = 4,
        shard_entries: int = ENTRIES_PER_SHARD,
        false_rejection_rate: float = 0.01,
    ) -> LanguageIdentifier:
        """Train on the full ``text`` of every row with a non-null ``lang``. Duplicate rows are each counted.

        The models keep every n-gram, in shards of about ``shard_entries`` entries in the shared folder, and
        remain usable as long as those files exist. At most about ``false_rejection_rate`` of a trained
        language's texts will be rejected. A language whose texts have no letters gets no model, and one
        with too few texts to calibrate is never rejected. Empty input produces no models.
        Other columns may have any names.
        """
        if not 1 <= order <= 7:
            raise ValueError("order must lie in 1 to 7")
        labelled = documents.filter("lang IS NOT NULL").select(
            "lang", sanitise_text("text").alias("text")
        )
        # Split on the text's hash so that duplicates of a held-out text cannot leak into the trial models.
        is_holdout = F.pmod(F.xxhash64("text"), HOLDOUT_ONE_IN) == 0
        split_name = F.concat(F.when(is_holdout, "spare ").otherwise("trial "), "lang")
        counts = count_ngrams(
            labelled.select(split_name.alias("corpus"), "text"), order
        )
        model_names = "filter(array('final ' || substr(corpus, 7), corpus), name -> NOT startswith(name, 'spare '))"
        models = fit_character_models(
            select_columns(counts, "gram", "n", corpus=f"explode({model_names})"),
            order,
            shard_entries,
        )

        def select_models(prefix: str) -> dict[str, CharacterModel]:
            return {
                name.removeprefix(prefix): models[name]
                for name in sorted(models)
                if name.startswith(prefix)
            }

        final_models = select_models("final ")
        ceilings, sharpness = _calibrate(
            labelled.filter(is_holdout),
            select_models("trial "),
            order,
            false_rejection_rate,
        )
        ceilings = tuple(ceilings.get(language, math.inf) for language in final_models)
        return cls(
            tuple(final_models),
            tuple(final_models.values()),
            order,
            ceilings,
            sharpness,
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        entropies, lengths = compute_cross_entropies(texts, self.models, self.order)
        scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.models)
        nearest = np.full(len(texts), len(self.models))
        entropy = np.zeros(len(texts))
        score = np.zeros(len(texts))
        if scorable.any():
            nearest[scorable], entropy[scorable] = entropies[scorable].argmin(
                axis=1
            ), entropies[scorable].min(axis=1)
            score[scorable] = _compute_posteriors(
                entropies[scorable], lengths[scorable], self.sharpness
            ).max(axis=1)
        accepted = (
            _entropy_lower_bound(entropy, lengths)
            <= np.array([*self.ceilings, -math.inf])[nearest]
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        predictions = {
            "language": labels.take(np.where(accepted, nearest, len(self.models))),
            "nearest": labels.take(nearest),
            "score": score * accepted,
            "cross_entropy": pa.array(entropy, mask=~scorable),
        }
        return pa.record_batch(predictions).to_struct_array()

    def identify(self, text: Column | str) -> Column:
        """Return a struct column with the prediction for each row, based only on its full text. Needs no shuffle.

        ``nearest`` is the language with the lowest ``cross_entropy``, in bits per symbol, with ties broken
        alphabetically. ``language`` equals ``nearest``, or is ``und`` if the text is rejected.
        ``score`` is the probability that the nearest language is correct, or 0 if rejected. If the text
        is null or has no letters, or there are no models, both labels are ``und`` and the score is 0.
        Duplicate rows get identical results, and empty input gives empty output.
        """
        broadcast_identifier = SparkSession.active().sparkContext.broadcast(self)
        schema = "language string, nearest string, score double, cross_entropy double"
        return map_column(
            sanitise_text(text),
            lambda texts: broadcast_identifier.value.predict(texts),
            schema,
        )


def _compute_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Softmax the negated cross-entropies. Symbols are far from independent, so margins scale only by sqrt(length)."""
    odds = np.exp(
        -sharpness
        * np.sqrt(lengths)[:, None]
        * (entropies - entropies.min(axis=1, keepdims=True))
    )
    return odds / odds.sum(axis=1, keepdims=True)


def _entropy_lower_bound(entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return entropies - ENTROPY_TOLERANCE_BITS / np.sqrt(np.maximum(lengths, 1))


def _calibrate(
    holdout: DataFrame,
    models: dict[str, CharacterModel],
    order: int,
    false_rejection_rate: float,
) -> tuple[dict[str, float], float]:
    """Return each language's ceiling and the sharpness that minimises the Brier score on the holdout set."""
    broadcast_models = holdout.sparkSession.sparkContext.broadcast(
        tuple(models.values())
    )
    languages = list(models)

    def evaluate_batch(batch: pa.RecordBatch) -> dict:
        entropies, lengths = compute_cross_entropies(
            batch["text"], broadcast_models.value, order
        )
        label_mask = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()[
            :, None
        ] == np.arange(len(languages))
        errors = [
            (
                (_compute_posteriors(entropies, lengths, sharpness) - label_mask) ** 2
            ).sum(axis=1)
            for sharpness in SHARPNESS_GRID
        ]
        return {
            "lang": batch["lang"],
            "symbols": lengths,
            "entropy": entropies[label_mask],
            "least_entropy": _entropy_lower_bound(entropies[label_mask], lengths),
            "errors": to_list_array(
                np.stack(errors, axis=1).ravel(),
                np.arange(len(batch) + 1) * len(errors),
            ),
        }

    schema = "lang string, symbols long, entropy double, least_entropy double, errors array<double>"
    scored = map_batches(
        holdout.filter(F.col("lang").isin(languages)), evaluate_batch, schema
    ).filter("symbols > 0")
    quantile = f"percentile_approx(least_entropy, {1 - false_rejection_rate}D)"
    ceiling = (
        f"greatest({quantile}, percentile_approx(entropy, 0.5) + {MIN_MARGIN_BITS}D)"
    )
    errors = (
        f"array({', '.join(f'sum(errors[{i}])' for i in range(len(SHARPNESS_GRID)))})"
    )
    summary = aggregate_by(scored, ["lang"], ceiling=ceiling, errors=errors).collect()
    # Break ties (to three decimal places) in favour of the lowest, most conservative sharpness.
    best_index = np.argmin(
        np.round(sum((np.array(row.errors) for row in summary), 0 * SHARPNESS_GRID), 3)
    )
    return {row.lang: row.ceiling for row in summary}, float(SHARPNESS_GRID[best_index])
