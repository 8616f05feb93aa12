"""Ragged arrays that store batches of texts, words and ids in flat buffers for vectorized processing in tasks."""

from __future__ import annotations

import string
from collections.abc import Container, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = ord(" ")
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: Sequence[int]) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, column: pa.Array) -> RaggedArray:
        """Build a ragged array from the bytes of a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return RaggedArray.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def sums(self, weights: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Return the per-row sum of ``weights``, which has one entry per value."""
        totals = np.zeros(len(self), dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64) + _GOLDEN_RATIO_64
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def build_word_table(separators: Container[str]) -> bytes:
    """Build a translation table for ``hash_words`` that maps the ASCII ``separators`` to spaces and lowercases A-Z."""
    return bytes(
        _SPACE if chr(byte) in separators else byte for byte in range(256)
    ).lower()


WHITESPACE_WORD_TABLE = build_word_table(string.whitespace)


def hash_words(
    texts: RaggedArray, word_table: bytes = WHITESPACE_WORD_TABLE
) -> RaggedArray:
    """Split each text into words and return their 64-bit hashes in order."""
    normalized = (b" ".join([b"", *texts, b" " * 8])).translate(word_table)
    is_word_byte = np.frombuffer(normalized, np.uint8) != _SPACE
    starts, ends = (
        (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1).reshape(-1, 2).T
    )

    # Read each word in 8-byte blocks, shifting any bytes past the end of the word out of the last block.
    block_counts = (ends - starts + 7) >> 3
    block_indices = concat_ranges(0, block_counts)
    block_starts = np.repeat(starts, block_counts) + 8 * block_indices
    blocks = RaggedArray.of_sizes(
        np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))[block_starts],
        block_counts,
    )
    blocks.values[blocks.offsets[1:] - 1] <<= (8 * ((starts - ends) & 7)).astype(
        np.uint64
    )
    block_hashes = mix64(
        blocks.values ^ (block_indices.astype(np.uint64) * _GOLDEN_RATIO_64)
    )
    hashes = blocks.sums(block_hashes, np.uint64) + (ends - starts).astype(np.uint64)
    return RaggedArray(
        hashes, np.searchsorted(starts, texts.offsets + np.arange(len(texts) + 1))
    )


def build_shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Return each row's distinct ``width``-word shingles as sorted hashes. Shorter rows yield one, empty rows none."""
    counts = np.where(words.sizes > 0, np.maximum(words.sizes - width + 1, 1), 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    row_ends = np.repeat(words.offsets[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = mix64(
            hashes
            + words.values.take(starts + offset, mode="clip")
            * (starts + offset < row_ends)
        )
    shingles = RaggedArray.of_sizes(hashes, counts)
    for row in shingles:
        row.sort()
    is_distinct = hashes != np.roll(hashes, 1)
    is_distinct[shingles.offsets[:-1][counts > 0]] = True
    return RaggedArray.of_sizes(
        hashes[is_distinct], shingles.sums(is_distinct, np.int64)
    )
