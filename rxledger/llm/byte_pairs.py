"""Byte-level BPE encoding and decoding, implemented as a reduction over a binary tree.

Encodings form a monoid: the empty encoding is the identity, and :meth:`Vocabulary.join` combines the
encodings of two byte strings into the encoding of their concatenation. A piece of text is therefore
encoded by recursively encoding its halves and joining them, down to single bytes.

A join is cheap because validity can be checked locally. A token sequence is a valid encoding if and
only if every adjacent pair, encoded in isolation, yields the same two tokens: the first merge to cross
a token boundary in the full sequence would also cross it in the pair. So a window around the join
point is re-encoded, and widened until its outermost tokens are unchanged. Every adjacent pair is then
known to be valid, and no token outside the window can change.

Halves and windows repeat far more often than whole words, so rare words are mostly assembled from
cached parts, and a million-byte piece avoids the quadratic cost of naive merging.
"""

from __future__ import annotations

import base64
import weakref
from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from types import MethodType

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession

from rxledger.llm.arrays import lengths_to_offsets, from_list_array, to_list_array
from rxledger.llm.tasks import map_column, sanitise_text

# The GPT-2 pre-tokenization pattern. Tokens never span the pieces it produces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# With this pattern and its successors, a letter followed by a space always ends a piece.
PIECE_BOUNDARY_PATTERN = regex.compile(r"\p{L}(?= )")

# Per-worker cache capacities (about 120 MB in total) and the maximum length of a cache key.
MAX_CACHED_PIECES = 300_000
MAX_CACHED_PARTS = 150_000
MAX_CACHED_LENGTH = 32
ENCODE_LEAF_SIZE = 1 << 14
DECODE_LEAF_SIZE = 1 << 12
REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()

TokenIds = tuple[int, ...]


class BoundedCache(dict):
    """Memoises a method's results for short inputs. A cache hit costs only a dictionary lookup.

    When full, it evicts the newest quarter of its entries, since frequent inputs tend to appear early.
    """

    def __init__(self, method: MethodType, capacity: int):
        super().__init__()
        # A strong reference would create a cycle and keep the caches alive on a worker long after the job ends.
        self._compute = method.__func__
        self._owner = weakref.ref(method.__self__)
        self._capacity = capacity

    def __missing__(self, key):
        result = self._compute(self._owner(), key)
        if len(key) <= MAX_CACHED_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 4 + 1):
                    self.popitem()
            self[key] = result
        return result


class Vocabulary:
    """A BPE vocabulary of ranked byte strings. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks, self.pattern = dict(ranks), pattern
        self._tokens = {rank: token for token, rank in ranks.items()}
        # The extra entry after the last rank is the fallback for out-of-range ids.
        token_bytes = [
            self._tokens.get(rank, REPLACEMENT_BYTES)
            for rank in range(max(self._tokens) + 2)
        ]
        self._spellings = np.array(token_bytes, object)
        self._split = regex.compile(pattern).findall
        self._pieces = BoundedCache(self._encode_piece, MAX_CACHED_PIECES)
        self._halves = BoundedCache(self.encode_bytes, MAX_CACHED_PARTS)
        self._windows = BoundedCache(self._merge_anew, MAX_CACHED_PARTS)

    def __reduce__(self):
        return Vocabulary, (self.ranks, self.pattern)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a local ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            entries = [line.split() for line in lines if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. Long text is split at a piece boundary, so the halves can be concatenated."""
        if len(text) > ENCODE_LEAF_SIZE and (
            boundary := PIECE_BOUNDARY_PATTERN.search(text, len(text) // 2)
        ):
            return np.concatenate(
                [
                    self.encode(text[: boundary.end()]),
                    self.encode(text[boundary.end() :]),
                ]
            )
        return np.frombuffer(
            b"".join(
                map(self._pieces.__getitem__, self._split(text, concurrent=False))
            ),
            np.int32,
        )

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) > DECODE_LEAF_SIZE:
            middle = len(ids) // 2
            return self.decode(ids[:middle]) + self.decode(ids[middle:])
        in_range = (ids >= 0) & (ids < len(self._spellings))
        return b"".join(
            self._spellings[np.where(in_range, ids, -1).astype(np.intp)].tolist()
        )

    def encode_bytes(self, data: bytes) -> TokenIds:
        """Return the token ids produced by applying BPE merges to ``data`` in rank order."""
        if len(data) <= 1:
            return (self.ranks[data],) if data else ()
        middle = len(data) // 2
        return self.join(self._halves[data[:middle]], self._halves[data[middle:]])

    def join(self, left: TokenIds, right: TokenIds) -> TokenIds:
        """Combine the encodings of two byte strings into the encoding of their concatenation."""
        n_left = n_right = 1
        while left and right:
            window = self._windows[left[-n_left:] + right[:n_right]]
            left_stable = n_left >= len(left) or window[0] == left[-n_left]
            right_stable = n_right >= len(right) or window[-1] == right[n_right - 1]
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left = n_left if left_stable else 2 * n_left
            n_right = n_right if right_stable else 2 * n_right
        return left + right

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        return array(
            "i", (self.ranks[data],) if data in self.ranks else self.encode_bytes(data)
        ).tobytes()

    def _merge_anew(self, window: TokenIds) -> TokenIds:
        """Re-encode a window from its bytes by repeatedly merging the lowest-ranked pair, leftmost first."""
        get_rank = self.ranks.get
        data = b"".join([self._tokens[token] for token in window])
        # Linked list indexed by start offset: each part's end (0 if none starts there) and the previous part's start.
        ends = [*range(1, len(data) + 1), 0]
        prev_starts = list(range(-1, len(data)))
        heap = [
            (rank, i, i + 2)
            for i in range(len(data) - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            if (middle := ends[start]) and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                if (
                    start
                    and (rank := get_rank(data[prev_starts[start] : end])) is not None
                ):
                    heappush(heap, (rank, prev_starts[start], end))
                if (
                    ends[end]
                    and (rank := get_rank(data[start : ends[end]])) is not None
                ):
                    heappush(heap, (rank, start, ends[end]))
        merged = tuple(
            [get_rank(data[start:end]) for start, end in enumerate(ends) if end]
        )
        # Most windows are unchanged, so reuse the input tuple and let the cache's key and value share it.
        return window if merged == window else merged


class Tokenizer:
    """Encoding and decoding as column expressions. Neither shuffles, and only the vocabulary is broadcast.

    Rows are processed independently, so duplicate rows get identical results, an empty DataFrame stays
    empty and other columns may have any names. Merges of equal rank are applied leftmost first.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, with no truncation or special tokens. Null or empty text gives an empty array."""
        vocab_bc = self._vocabulary

        def encode_batch(texts: pa.Array) -> pa.Array:
            encoded = [vocab_bc.value.encode(text) for text in texts.to_pylist()]
            return to_list_array(
                np.concatenate([np.empty(0, np.int32), *encoded]),
                lengths_to_offsets(list(map(len, encoded))),
            )

        return map_column(sanitise_text(text), encode_batch, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array gives empty bytes, and a null or unknown id gives U+FFFD."""
        vocab_bc = self._vocabulary

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return pa.array(
                [vocab_bc.value.decode(ids) for ids in from_list_array(id_lists)],
                pa.binary(),
            )

        return map_column(ids, decode_batch, "binary")

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``packed_ids`` and the ``decoded`` bytes.

        The ids are packed as little-endian 32-bit integers, the format that training jobs read.
        """
        vocab_bc = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            encoded = [vocab_bc.value.encode(text) for text in texts.to_pylist()]
            packed = pa.array(
                [ids.astype("<u4").tobytes() for ids in encoded], pa.binary()
            )
            decoded = pa.array(
                [vocab_bc.value.decode(ids) for ids in encoded], pa.binary()
            )
            return pa.StructArray.from_arrays(
                [packed, decoded], ["packed_ids", "decoded"]
            )

        return map_column(
            sanitise_text(text), encode_and_decode, "packed_ids binary, decoded binary"
        )
