"""A minimal perfect hash function based on cascading bitmaps (Limasset et al., 2017).

Each level hashes the remaining keys into a bitmap with two bits per key, and sets the bits that have no collision. A
key's slot is the rank of its bit, i.e. the number of set bits before it. A lookup reads fewer than two levels on
average, regardless of the number of keys.
"""

from __future__ import annotations

import math

import numpy as np

from crosswind.llm.ragged import mix64

NOT_FOUND = -1

_MAX_LEVELS = 200


class PerfectHash:
    """Maps ``n`` distinct keys, each a row of two 64-bit words, one-to-one onto the slots 0 to ``n - 1``."""

    def __init__(self, words_per_level: np.ndarray, bitmap: np.ndarray):
        self._level_words = words_per_level
        self._bitmap = bitmap
        popcounts = np.bitwise_count(bitmap).astype(np.int64)
        self._bits_before = np.cumsum(popcounts) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys are not distinct")
            num_words = math.ceil(2 * len(keys) / 64)
            positions = _bit_positions(keys, len(levels), num_words)
            is_unique = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            np.array([len(level) for level in levels], "<u8"),
            np.concatenate([np.zeros(0, "<u8"), *levels]),
        )

    @classmethod
    def read(cls, content: bytes) -> tuple[PerfectHash, int]:
        """Deserialize the hash function at the start of ``content``, and return it with the number of bytes read."""
        words = np.frombuffer(content, "<u8", len(content) // 8)
        start = 1 + int(words[0])
        end = start + int(words[1:start].sum())
        return cls(words[1:start], words[start:end]), 8 * end

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit words: the level count, the word count of each level, then the bitmaps."""
        return (
            len(self._level_words).to_bytes(8, "little")
            + self._level_words.tobytes()
            + self._bitmap.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Keys outside the original key set get an arbitrary slot or ``NOT_FOUND``."""
        slots = np.full(len(keys), NOT_FOUND)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, num_words in enumerate(self._level_words.tolist()):
            if not len(pending):
                break
            word_index, bit_index = np.divmod(
                _bit_positions(keys[pending], level, num_words) + 64 * word_offset, 64
            )
            mask = np.uint64(1) << bit_index.astype(np.uint64)
            is_set = self._bitmap[word_index] & mask != 0
            rank = self._bits_before[word_index] + np.bitwise_count(
                self._bitmap[word_index] & (mask - np.uint64(1))
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + num_words
        return slots


def _bit_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    return (
        mix64(keys[:, 0] ^ mix64(keys[:, 1] + np.uint64(level)))
        % np.uint64(64 * num_words)
    ).astype(np.int64)
