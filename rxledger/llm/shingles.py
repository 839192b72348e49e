"""Word shingle sets for near-duplicate detection.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the
shingle width yields a single shingle of all its words, and a text with no words yields none.
Shingles are stored as 64-bit hashes. Input DataFrames must have non-null ``doc_id`` and ``text`` columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rxledger.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    digest_segments,
    mix64,
    mark_run_starts,
    expand_segment_indices,
    to_list_array,
)
from rxledger.llm.parcels import Batches, EntryArrays, Exchange, iter_blocks
from rxledger.llm.tasks import map_batches, map_partitions
from rxledger.llm.text import spaced_words


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as a flat array, with per-text offsets."""
    words = spaced_words(pc.ascii_lower(texts))
    word_offsets = words.bounds
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    text_indices, positions = expand_segment_indices(shingle_counts)
    starts = word_offsets[text_indices] + positions
    ends = starts + np.minimum(word_counts, width)[text_indices]
    shingles = mix64(RollingHash(words.hashes).of(starts, ends)).view(np.int64)
    for text_shingles in np.split(shingles, lengths_to_offsets(shingle_counts)[1:-1]):
        text_shingles.sort()
    distinct_mask = mark_run_starts(shingles) | (positions == 0)
    return shingles[distinct_mask], lengths_to_offsets(
        np.bincount(text_indices[distinct_mask], minlength=len(texts))
    )


def compute_set_digests(texts_df: DataFrame, width: int) -> DataFrame:
    """Return the ``size`` and ``digest`` of each shingle set. Identical sets have the same digest."""

    def compute_digests(batch: pa.RecordBatch) -> dict:
        shingles, offsets = compute_shingle_sets(batch["text"], width)
        return {
            "doc_id": batch["doc_id"],
            "size": np.diff(offsets),
            "digest": digest_segments(shingles, offsets),
        }

    return map_batches(
        texts_df, compute_digests, "doc_id long, size long, digest binary"
    )


def compute_set_signatures(
    texts_df: DataFrame, width: int, signature_words: int
) -> DataFrame:
    """Return each set's ``size``, ``shingles`` and a bitmap ``signature`` in which each shingle toggles one bit.

    The input also needs a ``digest`` column, which selects the set to keep when an id has multiple texts.
    """

    def compute_signatures(batch: pa.RecordBatch) -> dict:
        shingles, offsets = compute_shingle_sets(batch["text"], width)
        signatures = np.zeros(len(batch) * signature_words, np.int64)
        word_indices = (
            expand_segment_indices(np.diff(offsets))[0] * signature_words
            + (shingles >> 6) % signature_words
        )
        np.bitwise_xor.at(signatures, word_indices, 1 << (shingles & 63))
        return {
            "doc_id": batch["doc_id"],
            "size": np.diff(offsets),
            "signature": to_list_array(
                signatures, np.arange(len(batch) + 1) * signature_words
            ),
            "shingles": to_list_array(shingles, offsets),
            "counts": pc.equal(digest_segments(shingles, offsets), batch["digest"]),
        }

    schema = "doc_id long, size long, signature array<long>, shingles array<long>, counts boolean"
    return (
        map_batches(texts_df, compute_signatures, schema)
        .filter("counts")
        .drop("counts")
    )


def count_unshared_shingles(
    texts_df: DataFrame, width: int, num_documents: int, num_shingles: int
) -> DataFrame:
    """Return ``private``, a lower bound on the number of shingles unique to each document, omitting zero counts.

    ``num_documents`` and ``num_shingles`` are corpus totals. Shingles are identified by 32 bits within
    a bucket, and the rare hash collisions only cause them to be treated as shared.
    """
    shingle_exchange = Exchange(num_shingles, np.uint32, np.int64)
    document_exchange = Exchange(
        min(num_shingles, num_documents * shingle_exchange.buckets), np.int64, np.int32
    )

    def extract_postings(batch: pa.RecordBatch) -> EntryArrays:
        shingles, offsets = compute_shingle_sets(batch["text"], width)
        return shingles.view(np.uint64), np.repeat(
            batch["doc_id"].to_numpy(), np.diff(offsets)
        )

    def emit_capped_postings(batches: Batches) -> Iterator[EntryArrays]:
        # Two postings prove that a shingle is shared. Capping at two per block keeps frequent shingles from skewing a bucket.
        for shingles, doc_ids in iter_blocks(map(extract_postings, batches)):
            order = np.argsort(shingles)
            sorted_shingles = shingles[order]
            keep_mask = np.ones(len(shingles), bool)
            keep_mask[order[2:][sorted_shingles[2:] == sorted_shingles[:-2]]] = False
            shingles = shingles[keep_mask]
            yield shingles >> np.uint64(32), shingles.astype(np.uint32), doc_ids[
                keep_mask
            ]

    def count_unshared_per_bucket(batches: Batches) -> Iterator[EntryArrays]:
        for shingles, doc_ids in shingle_exchange.receive(batches):
            order = np.argsort(shingles)
            is_run_start = mark_run_starts(shingles[order])
            is_unshared = is_run_start & np.append(is_run_start[1:], True)
            unique_ids, counts = np.unique(
                doc_ids[order[is_unshared]], return_counts=True
            )
            yield mix64(unique_ids), unique_ids, counts

    def sum_partial_counts(batches: Batches) -> Batches:
        for doc_ids, counts in document_exchange.receive(batches):
            unique_ids, inverse = np.unique(doc_ids, return_inverse=True)
            yield pa.record_batch(
                {
                    "doc_id": unique_ids,
                    "private": np.bincount(inverse, counts).astype(np.int64),
                }
            )

    partial_counts_df = document_exchange.send(
        shingle_exchange.send(texts_df, emit_capped_postings), count_unshared_per_bucket
    )
    return map_partitions(
        partial_counts_df, sum_partial_counts, "doc_id long, private long"
    )
