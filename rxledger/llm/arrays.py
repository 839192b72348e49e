"""Vectorised hashing and ragged-array operations for batches of texts.

Variable-length segments are stored as one flat array plus ``offsets``: segment ``i`` is
``values[offsets[i]:offsets[i + 1]]``. Hash arithmetic wraps around at 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment id and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    totals = np.zeros(len(offsets) - 1, dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def digest_segments(hashes: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Compute an order-independent 128-bit digest for each segment of hashes."""
    digests = np.stack(
        [
            sum_segments(hashes.view(np.uint64), offsets),
            sum_segments(mix64(hashes), offsets),
        ],
        axis=1,
    )
    byte_offsets = np.arange(len(offsets), dtype=np.int32) * 16
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(digests.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(digests), buffers)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def search_sorted(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in ``sorted_values`` and a mask of the values that were found."""
    indices = sorted_values.searchsorted(values)
    return indices, (
        sorted_values.take(indices, mode="clip") == values
        if len(sorted_values)
        else np.zeros(len(values), bool)
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert segments to an Arrow list array. Spark has no unsigned types, so uint64 is reinterpreted as int64."""
    signed_values = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(signed_values)
    )


def from_list_array(list_array: pa.ListArray) -> list[np.ndarray]:
    """Convert an Arrow list array to one NumPy array per row. Null rows become empty arrays."""
    offsets = lengths_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    ).tolist()
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


class RollingHash:
    """Karp-Rabin rolling hash that hashes any span of a sequence of hashed symbols in constant time."""

    def __init__(self, symbols: np.ndarray):
        self._undo_shift = self._powers(
            pow(int(GOLDEN_GAMMA), -1, 1 << 64), len(symbols) + 1
        )
        self._running = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            symbols.view(np.uint64) * self._powers(int(GOLDEN_GAMMA), len(symbols)),
            out=self._running[1:],
        )

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.full(count, base, np.uint64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of each span ``symbols[start:end]``."""
        return (self._running[ends] - self._running[starts]) * self._undo_shift[starts]
