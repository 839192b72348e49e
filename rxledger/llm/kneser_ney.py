"""Character n-gram language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Text is normalised to lowercase letters, with each run of other characters collapsed to one separator. An
n-gram is packed into a single integer, with the last character in the lowest bits, so its context can be
extracted with a bit shift and its lower-order n-grams with a bit mask, in both Spark and NumPy.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.frames import (
    with_columns,
    select_columns,
    union_by_name,
    aggregate_by,
)
from rxledger.functions.scratch import materialise
from rxledger.functions.windows import over
from rxledger.llm.arrays import lengths_to_offsets, mix64, sum_segments
from rxledger.llm.hash_arrays import (
    ENTRIES_PER_SHARD,
    ShardedHashArray,
    write_sharded_arrays,
)
from rxledger.llm.parcels import Batches, EntryArrays, iter_blocks
from rxledger.llm.tasks import map_batches, map_partitions
from rxledger.llm.text import decode_code_points, concat_utf8

# All letters and marks are in the first four Unicode planes, except for some variation selectors.
NUM_CODE_POINTS = 0x40000


def symbol_bits(order: int) -> int:
    return min(63 // order, 21)


@cache
def _build_symbol_table(bits: int) -> np.ndarray:
    """Map each code point to a symbol id, with 0 for separators. Code points too large for ``bits`` wrap around."""
    code_points = range(NUM_CODE_POINTS)
    lowercased = np.array(
        [
            ord(chr(cp).lower()[0]) if unicodedata.category(chr(cp))[0] in "LM" else 0
            for cp in code_points
        ]
    )
    return np.where(lowercased > 0, 1 + lowercased % ((1 << bits) - 1), 0).astype(
        np.int32
    )


def extract_char_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol, and per-text offsets. Texts are left-padded with separators."""
    bits = symbol_bits(order)
    symbols = _build_symbol_table(bits).take(
        decode_code_points(concat_utf8(texts)[0]), mode="clip"
    )
    keep_mask = symbols > 0
    keep_mask[1:] |= keep_mask[:-1].copy()
    lengths = sum_segments(
        keep_mask, lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1), np.int32
    )
    symbols = symbols[keep_mask].astype(np.int64)
    offsets = lengths_to_offsets(lengths)
    ngrams = symbols.copy()
    for lag in range(1, order):
        ngrams[lag:] |= symbols[:-lag] << lag * bits
    for position in range(order - 1):
        ngrams[offsets[:-1][lengths > position] + position] &= (
            1 << (position + 1) * bits
        ) - 1
    return ngrams, offsets


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (``own``) and backoff weights (``passed_down``).

    P(symbol | context) = own[n-gram] + passed_down[context] * P(symbol | shorter context).
    """

    own: ShardedHashArray
    passed_down: ShardedHashArray


def compute_cross_entropies(
    texts: pa.Array, models: Sequence[CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits per symbol of each text (row) under each model (column), and each text's symbol count.

    N-grams repeat heavily within a batch, so each distinct n-gram is looked up only once per model.
    """
    ngrams, offsets = extract_char_ngrams(texts, order)
    encoded = pc.dictionary_encode(ngrams)
    bits = symbol_bits(order)
    ngrams = encoded.dictionary.to_numpy()
    ngram_indices = encoded.indices.to_numpy().astype(np.intp)
    levels = []
    for length in range(order, 0, -1):
        contexts, context_indices = np.unique(
            _hash_ngrams(ngrams >> bits, length), return_inverse=True
        )
        suffixes, suffix_indices = np.unique(
            ngrams & ((1 << (length - 1) * bits) - 1), return_inverse=True
        )
        levels.insert(
            0, (_hash_ngrams(ngrams, length), contexts, context_indices, suffix_indices)
        )
        ngrams = suffixes

    lengths = np.diff(offsets)
    entropies = np.zeros((len(texts), len(models)))
    for model_index, model in enumerate(models):
        probs = np.full(1, 2.0**-bits)
        for hashes, contexts, context_indices, suffix_indices in levels:
            probs = (
                model.own.get(hashes, 0)
                + model.passed_down.get(contexts, 1)[context_indices]
                * probs[suffix_indices]
            )
        entropies[:, model_index] = sum_segments(
            (-np.log2(probs)).take(ngram_indices), offsets
        ) / np.maximum(lengths, 1)
    return entropies, lengths


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return partial counts ``n`` of each ``gram`` in ``text`` by ``corpus``, pre-aggregated per block."""

    def count_partition(batches: Batches) -> Batches:
        corpus_ids: dict[str, int] = defaultdict(lambda: len(corpus_ids))

        def iter_batch_counts() -> Iterator[EntryArrays]:
            for batch in batches:
                for corpus in pc.unique(batch["corpus"]):
                    ngrams, _ = extract_char_ngrams(
                        batch["text"].filter(pc.equal(batch["corpus"], corpus)), order
                    )
                    unique_ngrams, counts = (
                        field.to_numpy() for field in pc.value_counts(ngrams).flatten()
                    )
                    yield np.full(
                        len(unique_ngrams), corpus_ids[corpus.as_py()]
                    ), unique_ngrams, counts

        for block in iter_blocks(iter_batch_counts()):
            grouped = pa.table(list(block), ["corpus", "gram", "n"]).group_by(
                ["corpus", "gram"], use_threads=False
            )
            totals = grouped.aggregate([("n", "sum")])
            corpus_names = pa.array(list(corpus_ids), pa.string()).take(
                totals["corpus"]
            )
            yield from pa.table(
                {"corpus": corpus_names, "gram": totals["gram"], "n": totals["n_sum"]}
            ).to_batches()

    return map_partitions(texts, count_partition, "corpus string, gram long, n long")


def fit_character_models(
    counts: DataFrame, order: int, shard_entries: int = ENTRIES_PER_SHARD
) -> dict[str, CharacterModel]:
    """Fit one model per ``corpus`` from partial counts of its highest-order n-grams.

    All counts, continuation counts and discounts are exact, and no n-grams are pruned. Models are written to
    the shared folder in shards of about ``shard_entries`` entries. Shard size does not affect any probability.
    """
    bits = symbol_bits(order)
    group_keys = ["corpus", "length"]
    count_dfs = [materialise(aggregate_by(counts, ["corpus", "gram"], n="sum(n)"))]
    for length in range(order - 1, 0, -1):
        # Lower orders use continuation counts (distinct preceding symbols) rather than occurrence counts.
        suffixes = select_columns(
            count_dfs[-1], "corpus", gram=f"gram & {(1 << length * bits) - 1}L"
        )
        count_dfs.append(aggregate_by(suffixes, ["corpus", "gram"], n="count(*)"))
    ngrams = union_by_name(
        df.withColumn("length", F.lit(order - i)) for i, df in enumerate(count_dfs)
    )
    ngrams = materialise(with_columns(ngrams, context=f"shiftright(gram, {bits})"))

    discount = "(1 + count_if(n = 1)) / (2 + count_if(n = 1) + 2 * count_if(n = 2))"
    discounted = ngrams.join(
        F.broadcast(aggregate_by(ngrams, group_keys, discount=discount)), group_keys
    )
    # A context has at most one n-gram per symbol, and only the first of them emits its backoff weight.
    context_window = over([*group_keys, "context"])
    weighted = with_columns(
        discounted,
        own=f"(n - discount) / sum(n) {context_window}",
        passed_down=f"discount * count(*) {context_window} / sum(n) {context_window}",
        is_first=f"gram = min(gram) {context_window}",
    )
    unpivot_expr = "stack(2, 'own ', gram, own, 'passed down ', context, passed_down) AS (kind, key, value)"
    weights = weighted.selectExpr(*group_keys, "is_first", unpivot_expr).filter(
        "kind = 'own ' OR is_first"
    )
    weights = select_columns(
        weights, "length", "key", name="kind || corpus", value="float(value)"
    )

    def hash_keys(batch: pa.RecordBatch) -> dict:
        hashes = _hash_ngrams(batch["key"].to_numpy(), batch["length"].to_numpy())
        return {
            "name": batch["name"],
            "hash": hashes.view(np.int64),
            "value": batch["value"],
        }

    entries = materialise(
        map_batches(weights, hash_keys, "name string, hash long, value float")
    )
    arrays = write_sharded_arrays(entries, shard_entries)
    corpora = [name.removeprefix("own ") for name in arrays if name.startswith("own ")]
    return {
        corpus: CharacterModel(arrays[f"own {corpus}"], arrays[f"passed down {corpus}"])
        for corpus in corpora
    }


def _hash_ngrams(ngrams: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    return mix64(mix64(ngrams) + np.asarray(length, np.uint64))
