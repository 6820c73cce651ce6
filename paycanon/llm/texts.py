"""Batches of text stored in one UTF-8 byte buffer, for vectorised splitting and hashing with NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paycanon.llm.arrays import (
    counts_to_offsets,
    mix64,
    concat_ranges,
    row_sums,
    run_offsets,
)

# Small enough that the arrays derived from one block fit in the CPU cache.
BLOCK_BYTES = 1 << 19

# Byte translation tables for two word-splitting modes. Both lowercase A-Z and map separators to spaces.
SPLIT_AT_SPACE = bytes(
    32 if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
SPLIT_AT_PUNCTUATION = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ROLLING_BASE = np.uint64(0x9E3779B97F4A7C15)


def iter_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return row slices of about ``size`` bytes each. A text is never split across blocks."""
    byte_offsets = counts_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1
    )[:-1]
    block_offsets = run_offsets(byte_offsets // size).tolist()
    return map(slice, block_offsets, block_offsets[1:])


@dataclass(frozen=True)
class Texts:
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Texts:
        """Build from an Arrow string or binary array, treating nulls as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def eights(self) -> np.ndarray:
        """Return the 8 bytes starting at each position as a little-endian uint64, zero-padded at the end."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> Texts:
        """Extract short byte ranges, which may overlap."""
        max_length = int(lengths.max(initial=1))
        padded = np.concatenate([self.data, np.zeros(max_length, np.uint8)])
        windows = np.lib.stride_tricks.sliding_window_view(padded, max_length)[starts]
        return Texts(
            windows[np.arange(max_length) < lengths[:, None]],
            counts_to_offsets(lengths),
        )

    def without(self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Return the texts with the given byte spans removed. Spans must be sorted and must not overlap."""
        boundaries = (
            np.stack([starts, ends], axis=1) + self.bounds[rows, None]
        ).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(self.data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        removed_bytes = np.bincount(rows, ends - starts, len(self)).astype(np.int64)
        return Texts(
            self.data[keep_mask], self.bounds - counts_to_offsets(removed_bytes)
        )

    def words(self, translation_table: bytes) -> Words:
        folded = np.frombuffer(
            self.data.tobytes().translate(translation_table), np.uint8
        )
        in_word = folded != 32
        is_boundary = np.empty(len(folded) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return Words(
            Texts(folded, self.bounds),
            starts,
            ends,
            np.searchsorted(starts, self.bounds),
        )


@dataclass(frozen=True)
class Words:
    """Lowercased words of a batch of texts, as byte ranges. ``bounds`` holds the word offsets of each text."""

    folded: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def to_arrow(self) -> pa.BinaryArray:
        word_bytes = np.frombuffer(
            self.folded.data.tobytes().translate(None, b" "), np.uint8
        )
        return Texts(word_bytes, counts_to_offsets(self.ends - self.starts)).to_arrow()

    def codes(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's vocabulary index by exact byte match, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(self.to_arrow(), value_set=vocabulary).fill_null(-1).to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = self.folded.eights()
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64)
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, n_tail_chunks)
        offsets = concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks) << 3
        tail_hashes = hash_chunks(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] += row_sums(tail_hashes, counts_to_offsets(n_tail_chunks))
        return hashes


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a polynomial hash of every ``size``-word n-gram within a text, and the per-text offsets."""
    n_windows = max(len(hashes) - size + 1, 0)
    rolling_hashes = hashes[:n_windows].copy()
    for step in range(1, size):
        rolling_hashes *= _ROLLING_BASE
        rolling_hashes += hashes[step : step + n_windows]
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return mix64(
        rolling_hashes[concat_ranges(offsets[:-1], counts)]
    ), counts_to_offsets(counts)
