"""Benchmark contamination detection using greedy string tiling (Wise, 1993).

A benchmark item and a document are matched with *tiles*: non-overlapping runs of words common to both,
chosen longest first. Tiles may appear in any order, so an item is still detected after its sentences are
reordered, separated or lightly edited. Coverage is the fraction of the item's words inside tiles.

Every tile starts with a *seed*, an n-gram of ``min_match`` words. A fixed-size Bloom filter of the
benchmark's seeds reduces each document to its candidate spans before any shuffle. These are joined to
the items on seed, and only pairs with enough seeds to reach the threshold are tiled. Phrases common to
many items are excluded from that join, provided they could not trigger a match on their own. The
benchmark itself is never collected to the driver, so it can be of any size.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.frames import with_columns, select_columns, aggregate_by
from rxledger.functions.joins import lookup_join, pair_up, anti_join
from rxledger.functions.scratch import materialise
from rxledger.functions.windows import over
from rxledger.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    from_list_array,
    mix64,
    expand_segment_indices,
    to_list_array,
)
from rxledger.llm.tasks import map_batches, sanitise_text
from rxledger.llm.text import Tokens, plain_words

# The Bloom filter holds 2^20 64-bit words.
BLOOM_FILTER_ADDRESS_BITS = 20
# A seed found in at least this many items is a common phrase, such as "which of the following".
COMMON_PHRASE_ITEMS = 16
TILES_TYPE = pa.list_(
    pa.struct(
        [
            ("item_word", pa.int32()),
            ("document_word", pa.int32()),
            ("words", pa.int32()),
        ]
    )
)

Tile = tuple[int, int, int]


@dataclass(frozen=True)
class ContaminationDetector:
    """Flags documents in which tiles of at least ``min_match`` words cover ``min_coverage`` of any item.

    A single tile of at least ``long_tile`` words is unlikely to be chance, and is flagged regardless of coverage.

    Words are runs of letters and digits, so matching ignores case, punctuation and spacing. Texts are
    never truncated. Null or empty documents are clean, as is every document if the benchmark is empty,
    and an empty input gives an empty result. Items shorter than ``min_match`` words never match.
    Each row is evaluated on its own text, even if ids are null or duplicated. Only ``doc_id``, ``item_id``
    and ``text`` are read, so other columns may have any names.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    long_tile: int = 13

    def __post_init__(self) -> None:
        if not 0 < self.min_match <= self.long_tile or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must lie in 1 to long_tile, and min_coverage above 0 and at most 1"
            )

    def overlaps(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``item_id`` pairs that meet a threshold, with their ``coverage`` and ``tiles``."""
        return self._overlaps(documents, benchmark).select(
            "row.doc_id", "item.item_id", "coverage", "tiles"
        )

    def verdicts(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's ``contaminated`` flag, number of matched items and highest-coverage item.

        Ties are broken by the smallest ``item_id``. For clean rows, ``item_id`` and ``coverage`` are null.
        """
        best_match = "min(struct(-coverage, item.item_id, coverage))"
        matches_df = aggregate_by(
            self._overlaps(documents, benchmark),
            ["row"],
            items="count(*)",
            best=best_match,
        )
        joined_df = documents.select(_row_key().alias("row")).join(
            materialise(matches_df), "row", "left"
        )
        verdict_exprs = {
            "contaminated": "items IS NOT NULL",
            "n_items": "coalesce(items, 0)",
        }
        return select_columns(
            joined_df,
            "row.doc_id",
            **verdict_exprs,
            item_id="best.item_id",
            coverage="best.coverage",
        )

    def keep_clean(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the uncontaminated rows of ``documents``, unchanged."""
        join_key = f"row_{uuid4().hex}"
        flagged_df = materialise(
            self._overlaps(documents, benchmark).select("row").distinct().toDF(join_key)
        )
        return anti_join(
            documents.withColumn(join_key, _row_key()), flagged_df, [join_key]
        ).drop(join_key)

    def _overlaps(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        items_df = self._items(benchmark)
        item_seeds_df = select_columns(
            items_df, "item", "length", seed="explode(seeds)"
        )
        excerpts_df = self._excerpts(documents, item_seeds_df)

        document_seeds_df = select_columns(
            excerpts_df, "row", seed="explode(array_distinct(seeds))"
        )
        seed_matches_df = pair_up(
            document_seeds_df, self._telling_seeds(item_seeds_df), ["seed"]
        )
        seed_matches_df = aggregate_by(
            seed_matches_df,
            ["row", "item", "length"],
            places="sum(places) + max(presumed)",
        )
        candidates_df = materialise(
            seed_matches_df.filter(self._could_be_enough(F.col("places")))
        )
        item_words_df = select_columns(items_df, "item", item_words="words")
        pairs_df = lookup_join(
            candidates_df.join(excerpts_df.drop("seeds"), "row"),
            item_words_df,
            ["item"],
            "inner",
            like=candidates_df,
        )

        def tile_batch(batch: pa.RecordBatch) -> dict:
            pairs = zip(
                *(
                    from_list_array(batch[name])
                    for name in ("item_words", "words", "positions")
                )
            )
            tiles = [
                find_greedy_tiles(item, words, positions, self.min_match)
                for item, words, positions in pairs
            ]
            return {name: batch[name] for name in ("row", "item", "length")} | {
                "tiles": pa.array(tiles, TILES_TYPE)
            }

        tiles_ddl = (
            "tiles array<struct<item_word: int, document_word: int, words: int>>"
        )
        tiled_df = map_batches(
            pairs_df,
            tile_batch,
            f"{_types(pairs_df, 'row', 'item', 'length')}, {tiles_ddl}",
        )
        tiled_df = with_columns(
            tiled_df,
            covered="aggregate(tiles.words, 0, (a, b) -> a + b)",
            coverage="covered / length",
        )
        return tiled_df.filter(
            self._is_enough(F.col("covered"), F.array_max("tiles.words"))
        )

    def _is_enough(self, covered: Column, longest_tile: Column) -> Column:
        return (covered / F.col("length") >= self.min_coverage) | (
            longest_tile >= self.long_tile
        )

    def _could_be_enough(self, places: Column) -> Column:
        """Check whether this many seed matches in an item, disjoint or consecutive, could meet a threshold."""
        return self._is_enough(places * self.min_match, places + self.min_match - 1)

    def _telling_seeds(self, item_seeds_df: DataFrame) -> DataFrame:
        """Return the seeds to use as join keys, with each seed's occurrence count in its item as ``places``.

        A common phrase would join every document that contains it to every item that does. Each item therefore
        drops its most common phrases, as long as they could not meet a threshold together, and these are
        ``presumed`` to occur in every document. Any pair that meets a threshold still shares a remaining seed.
        """
        seeds_df = materialise(
            aggregate_by(item_seeds_df, ["item", "length", "seed"], places="count(*)")
        )
        common_seeds_df = aggregate_by(seeds_df, ["seed"], items="count(*)").filter(
            f"items >= {COMMON_PHRASE_ITEMS}"
        )
        running_total = F.expr(
            f"sum(places) {over(['item'], 'items DESC NULLS LAST, seed')}"
        )
        is_excluded = F.col("items").isNotNull() & ~self._could_be_enough(running_total)
        seeds_df = lookup_join(seeds_df, common_seeds_df, ["seed"]).withColumn(
            "is_left_out", is_excluded
        )
        seeds_df = with_columns(
            seeds_df, presumed=f"sum(IF(is_left_out, places, 0)) {over(['item'])}"
        )
        return materialise(
            seeds_df.filter("NOT is_left_out").drop("items", "is_left_out")
        )

    def _items(self, benchmark: DataFrame) -> DataFrame:
        def tokenize_items(batch: pa.RecordBatch) -> dict:
            words = plain_words(batch["text"])
            seeds, _, text_indices = self._seeds(words)
            return {
                "item": batch["item"],
                "length": np.diff(words.bounds),
                "words": to_list_array(words.hashes, words.bounds),
                "seeds": to_list_array(
                    seeds, np.searchsorted(text_indices, np.arange(len(batch) + 1))
                ),
            }

        item_key = F.struct("item_id", F.xxhash64("text").alias("version"))
        texts_df = benchmark.select(
            item_key.alias("item"), sanitise_text("text").alias("text")
        ).distinct()
        schema = f"{_types(texts_df, 'item')}, length long, words array<long>, seeds array<long>"
        return materialise(map_batches(texts_df, tokenize_items, schema))

    def _excerpts(self, documents: DataFrame, item_seeds_df: DataFrame) -> DataFrame:
        """Return the ``seeds`` that pass the Bloom filter and the ``words`` they span, for documents with a hit."""
        address = F.shiftrightunsigned("seed", 64 - BLOOM_FILTER_ADDRESS_BITS)
        bit_mask = F.expr(
            "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
        )
        addresses, bits = (
            item_seeds_df.groupBy(address).agg(F.bit_or(bit_mask)).toArrow().columns
        )
        bloom = np.zeros(1 << BLOOM_FILTER_ADDRESS_BITS, np.int64)
        bloom[addresses.to_numpy()] = bits.to_numpy()
        bloom_bc = documents.sparkSession.sparkContext.broadcast(bloom)

        def extract_excerpts(batch: pa.RecordBatch) -> dict:
            words = plain_words(batch["text"])
            seeds, starts, text_indices = self._seeds(words)
            bloom_bits = bloom_bc.value[
                seeds >> np.uint64(64 - BLOOM_FILTER_ADDRESS_BITS)
            ]
            signed_seeds = seeds.view(np.int64)
            hits = np.flatnonzero(
                (bloom_bits >> (signed_seeds & 63))
                & (bloom_bits >> (signed_seeds >> 6 & 63))
                & 1
            )
            hit_rows, hit_counts = np.unique(text_indices[hits], return_counts=True)
            word_indices = np.unique(starts[hits, None] + np.arange(self.min_match))
            text_starts = words.bounds[hit_rows]
            offsets = np.append(
                np.searchsorted(word_indices, text_starts), len(word_indices)
            )
            return {
                "row": batch["row"].take(hit_rows),
                "seeds": to_list_array(seeds[hits], lengths_to_offsets(hit_counts)),
                "words": to_list_array(words.hashes[word_indices], offsets),
                "positions": to_list_array(
                    word_indices - np.repeat(text_starts, np.diff(offsets)), offsets
                ),
            }

        texts_df = documents.select(
            _row_key().alias("row"), sanitise_text("text").alias("text")
        )
        schema = f"{_types(texts_df, 'row')}, seeds array<long>, words array<long>, positions array<long>"
        return materialise(map_batches(texts_df, extract_excerpts, schema).distinct())

    def _seeds(self, words: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, starting word index and source text index of every seed in a batch."""
        offsets = words.bounds
        text_indices, positions = expand_segment_indices(
            np.maximum(np.diff(offsets) - self.min_match + 1, 0)
        )
        starts = offsets[text_indices] + positions
        return (
            mix64(RollingHash(words.hashes).of(starts, starts + self.min_match)),
            starts,
            text_indices,
        )


class _TilingSequence:
    """One of the two word sequences being tiled. It may be an excerpt, in which case tiles never span its gaps."""

    def __init__(self, words: np.ndarray, positions: np.ndarray):
        self.words, self.positions = words, positions
        self.marked = np.zeros(len(words), bool)
        self._rolling = RollingHash(words)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and Karp-Rabin hashes of all contiguous, unmarked runs of this length."""
        starts = np.arange(len(self.words) - length + 1)
        marked_cumsum = lengths_to_offsets(self.marked)
        is_contiguous = (
            self.positions[starts + length - 1] - self.positions[starts] == length - 1
        )
        starts = starts[
            is_contiguous & (marked_cumsum[starts + length] == marked_cumsum[starts])
        ]
        return starts, self._rolling.of(starts, starts + length)

    def is_free(self, start: int, length: int) -> bool:
        """Check that a run is unmarked. Existing tiles are at least as long, so any overlap includes an endpoint."""
        return not (self.marked[start] or self.marked[start + length - 1])


def find_greedy_tiles(
    item_words: np.ndarray, words: np.ndarray, positions: np.ndarray, min_length: int
) -> list[Tile]:
    """Return tiles as (item start, document start, length), ordered longest first and then leftmost."""
    item = _TilingSequence(item_words, np.arange(len(item_words)))
    document = _TilingSequence(words, positions)

    def has_match(length: int) -> bool:
        return not set(item.windows(length)[1].tolist()).isdisjoint(
            document.windows(length)[1].tolist()
        )

    tiles = []
    lengths = range(min(len(item_words), len(words)), min_length - 1, -1)
    while lengths and has_match(min_length):
        longest_index = (
            0 if has_match(lengths[0]) else bisect_left(lengths, True, key=has_match)
        )
        tiles += _mark_matches(item, document, lengths[longest_index])
        lengths = lengths[longest_index + 1 :]
    return tiles


def _mark_matches(
    item: _TilingSequence, document: _TilingSequence, length: int
) -> list[Tile]:
    doc_starts_by_hash: dict[int, deque[int]] = defaultdict(deque)
    for start, window_hash in zip(
        *(column.tolist() for column in document.windows(length))
    ):
        doc_starts_by_hash[window_hash].append(start)
    tiles = []
    for start, window_hash in zip(
        *(column.tolist() for column in item.windows(length))
    ):
        while doc_starts_by_hash[window_hash] and item.is_free(start, length):
            doc_start = doc_starts_by_hash[window_hash].popleft()
            item_span = slice(start, start + length)
            doc_span = slice(doc_start, doc_start + length)
            if document.is_free(doc_start, length) and np.array_equal(
                item.words[item_span], document.words[doc_span]
            ):
                item.marked[item_span] = document.marked[doc_span] = True
                tiles.append((start, int(document.positions[doc_start]), length))
    return tiles


def _row_key() -> Column:
    """Build a row key from the id and a hash of the text. Wrapping them in a struct makes joins null-safe."""
    return F.struct("doc_id", F.xxhash64("text").alias("version"))


def _types(rows: DataFrame, *names: str) -> str:
    return ", ".join(
        f"{name} {rows.schema[name].dataType.simpleString()}" for name in names
    )
