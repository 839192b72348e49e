"""Vectorised tokenisation of text batches into hashed words or characters, without per-token Python objects."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxledger.llm.arrays import (
    lengths_to_offsets,
    mix64,
    expand_segment_indices,
    sum_segments,
)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts. ``data`` holds the concatenated texts, each terminated by a newline."""

    data: np.ndarray
    text_bounds: np.ndarray
    # Each token's byte range in ``data`` and the 64-bit hash of those bytes.
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """Per-text offsets into the token arrays."""
        return np.searchsorted(self.starts, self.text_bounds)

    def stems(self, length: int) -> np.ndarray:
        """Hash the first ``length`` bytes (at most eight) of each token. These hashes are distinct from whole-token hashes."""
        prefix_masks = LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, length)]
        return mix64(
            mix64(_sliding_uint64_view(self.data)[self.starts] & prefix_masks)
            + np.uint64(length)
        )


def concat_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate non-null texts as newline-terminated UTF-8, returning the bytes and per-text offsets."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def spaced_words(texts: pa.Array) -> Tokens:
    """Tokenise on ASCII whitespace, without normalisation."""
    data, offsets = concat_utf8(texts)
    return _tokenize_runs(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def plain_words(texts: pa.Array) -> Tokens:
    """Tokenise into lowercased runs of Unicode letters, marks and digits. All other characters are delimiters."""
    data, offsets = concat_utf8(pc.utf8_lower(texts))
    token_mask = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    code_points, inverse = np.unique(
        decode_code_points(non_ascii_bytes), return_inverse=True
    )
    is_word_char = np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LMN"
            for code_point in code_points.tolist()
        ],
        bool,
    )
    token_mask[non_ascii_indices] = is_word_char[inverse][
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]
    return _tokenize_runs(data, offsets, token_mask)


def characters(texts: pa.Array) -> Tokens:
    """Tokenise into individual characters, excluding newlines."""
    data, offsets = concat_utf8(texts)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    keep_mask = data[char_offsets[:-1]] != ord("\n")
    return _tokens(
        data, offsets, char_offsets[:-1][keep_mask], char_offsets[1:][keep_mask]
    )


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")


def _tokenize_runs(
    data: np.ndarray, text_offsets: np.ndarray, token_mask: np.ndarray
) -> Tokens:
    boundaries = np.flatnonzero(np.diff(token_mask, prepend=False))
    return _tokens(data, text_offsets, boundaries[0::2].copy(), boundaries[1::2].copy())


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each byte offset as a little-endian uint64."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def _tokens(
    data: np.ndarray, text_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Tokens:
    """Hash tokens in eight-byte chunks. Most tokens fit in a single chunk."""
    uint64_view = _sliding_uint64_view(data)
    lengths = ends - starts
    hashes = mix64(
        uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_indices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_indices] - 1) // 8
    segment_indices, positions = expand_segment_indices(extra_chunk_counts)
    token_indices = long_indices[segment_indices]
    byte_offsets = 8 * (positions + 1)
    chunks = (
        uint64_view[starts[token_indices] + byte_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[token_indices] - byte_offsets, 8)]
    )
    hashes[long_indices] += sum_segments(
        mix64(chunks ^ mix64(byte_offsets)), lengths_to_offsets(extra_chunk_counts)
    )
    return Tokens(data, text_offsets, starts, ends, hashes)
