"""A word-level suffix array over one shard of training text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SEPARATOR_ID = 0


class SuffixRanges(NamedTuple):
    """The suffix array ranges ``[low, high)`` that match the first ``length`` words of each of ``queries``.

    ``narrows`` flags the ranges in which at least one suffix does not also match the next word.
    """

    length: int
    queries: np.ndarray
    low: np.ndarray
    high: np.ndarray
    narrows: np.ndarray


class SuffixArray:
    """A suffix array whose ``positions`` are the start indices of the suffixes of ``words``, in sorted order.

    Matches never cross a ``SEPARATOR_ID``, and ``words`` must end with one.
    """

    def __init__(self, words: np.ndarray):
        self._words = words
        self.positions = np.flatnonzero(words != SEPARATOR_ID)
        # Prefix doubling. Every separator has a unique rank, so a suffix is fully sorted once its prefix reaches one.
        ranks = np.arange(len(words))
        slots = np.arange(len(self.positions))
        keys = words[self.positions]
        prefix_length = 1
        while len(slots):
            order = np.argsort(keys)
            suffixes = self.positions[slots][order]
            keys = keys[order]
            self.positions[slots] = suffixes
            is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
            ranks[suffixes] = len(words) + np.maximum.accumulate(
                slots * is_boundary[:-1]
            )
            is_tied = ~(is_boundary[:-1] & is_boundary[1:])
            slots = slots[is_tied]
            suffixes = suffixes[is_tied]
            keys = ranks[suffixes] * 2 * len(words) + ranks[suffixes + prefix_length]
            prefix_length *= 2

    def search(self, words: np.ndarray) -> Iterator[SuffixRanges]:
        """Binary-search all suffixes of ``words`` at once, extending them by one word per step until none matches.

        ``words`` must also be delimited and terminated by separators. A query is identified by its start index in it.
        """
        queries = np.flatnonzero(words != SEPARATOR_ID)
        low = np.zeros(len(queries), np.int64)
        high = np.full(len(queries), len(self.positions))
        length = 0
        while len(queries):
            targets = words[queries + length]
            next_low = self._first_from(targets, length, low, high)
            next_high = self._first_from(
                targets + (targets != SEPARATOR_ID), length, next_low, high
            )
            yield SuffixRanges(
                length, queries, low, high, next_high - next_low < high - low
            )
            has_match = next_low < next_high
            queries = queries[has_match]
            low = next_low[has_match]
            high = next_high[has_match]
            length = length + 1

    def _first_from(
        self, targets: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound in each range: the first entry whose word at ``offset`` is at least the target."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) >> 1
            is_less = self._words[self.positions[mid] + offset] < targets[active]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
        return low
