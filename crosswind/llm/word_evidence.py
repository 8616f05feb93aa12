"""Per-word evidence that a text is faulty, based on whole words and their prefixes.

With few labelled examples, no single word is conclusive. Words with a common prefix pool their counts, and weak
signals from many words accumulate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from crosswind.llm.ragged import RaggedArray, hash_words, mix64

_STEM_LENGTHS = range(3, 8)
# Stems are hashed to this many bits, which bounds the model size without dropping any stem.
_STEM_BITS = 22
# The prior log odds that a stem is indicative, and the share of an indicative stem's occurrences in faulty texts.
_INDICATIVE_LOG_ODDS = -8.0
_INDICATIVE_SHARE = 0.8
# Multiples of this step sum exactly in floating point, so a text's evidence is independent of the rest of its batch.
_QUANTIZATION_STEP = 2.0**-20


@dataclass(frozen=True)
class Vocabulary:
    """The distinct words in a batch of texts.

    ``hashes`` holds the sorted word hashes, ``heads`` their leading bytes, and ``texts`` each text's word indices.
    """

    hashes: np.ndarray
    heads: np.ndarray
    texts: RaggedArray

    @classmethod
    def of(cls, texts: RaggedArray, translation_table: bytes) -> Vocabulary:
        words = hash_words(texts, translation_table)
        hashes, first_indices, word_indices = np.unique(
            mix64(words.values), return_index=True, return_inverse=True
        )
        normalized = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(normalized, np.uint8) != ord(" ")
        starts, ends = (
            (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
            .reshape(-1, 2)[first_indices]
            .T
        )
        leading_bytes = np.ndarray(
            len(normalized) - 7, "<i8", normalized, strides=(1,)
        )[starts]
        return cls(
            hashes,
            _prefix_bytes(leading_bytes, np.minimum(ends - starts, _STEM_LENGTHS[-1])),
            RaggedArray(word_indices, words.offsets),
        )

    def by_text(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's distinct words, and the index into them of every word occurrence in ``texts``."""
        vocab_size = max(len(self.hashes), 1)
        pairs, inverse = np.unique(
            self.texts.owners * vocab_size + self.texts.values, return_inverse=True
        )
        return (
            RaggedArray.of_sizes(
                pairs % vocab_size,
                np.bincount(pairs // vocab_size, minlength=len(self.texts)),
            ),
            inverse,
        )


def compute_stems(hashes: np.ndarray, leading_bytes: np.ndarray) -> np.ndarray:
    """Return one row of hashed stems per word: the whole word, followed by its prefixes of several lengths."""
    prefixes = (
        _prefix_bytes(leading_bytes, length) | length << 56 for length in _STEM_LENGTHS
    )
    return (
        mix64(np.column_stack([hashes.view(np.int64), *prefixes]))
        >> np.uint64(64 - _STEM_BITS)
    ).astype(np.int32)


@dataclass(frozen=True)
class StemCounts:
    """The sorted ``stems`` seen in faulty examples, with word counts in ``faulty`` and ``sound`` (clean) examples.

    Each word is counted once per example. ``faulty_share`` is the fraction of all counted words in faulty examples.
    """

    stems: np.ndarray
    faulty: np.ndarray
    sound: np.ndarray
    faulty_share: float

    def evidence(self, vocabulary: Vocabulary) -> np.ndarray:
        """Return the weight of the most indicative stem for every word in the texts."""
        return self._weights(*self._counts(vocabulary)[1:])[vocabulary.texts.values]

    def evidence_of_others(
        self, vocabulary: Vocabulary, is_faulty: np.ndarray
    ) -> np.ndarray:
        """Return leave-one-out evidence for training examples, so that rare words do not leak the label."""
        distinct_words, word_indices = vocabulary.by_text()
        stems, faulty_counts, clean_counts = (
            values[distinct_words.values] for values in self._counts(vocabulary)
        )
        text_indices = distinct_words.owners[:, None]
        _, inverse, pair_counts = np.unique(
            (text_indices << _STEM_BITS | stems).ravel(),
            return_inverse=True,
            return_counts=True,
        )
        own_counts = pair_counts[inverse].reshape(stems.shape)
        faulty_counts = faulty_counts - own_counts * is_faulty[text_indices]
        clean_counts = clean_counts - own_counts * ~is_faulty[text_indices]
        return self._weights(np.maximum(faulty_counts, 0), np.maximum(clean_counts, 0))[
            word_indices
        ]

    def _counts(
        self, vocabulary: Vocabulary
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        stems = compute_stems(vocabulary.hashes, vocabulary.heads)
        indices = np.minimum(np.searchsorted(self.stems, stems), len(self.stems) - 1)
        is_known = self.stems[indices] == stems
        return stems, self.faulty[indices] * is_known, self.sound[indices] * is_known

    def _weights(
        self, faulty_counts: np.ndarray, clean_counts: np.ndarray
    ) -> np.ndarray:
        """Weight each stem by its smoothed log odds ratio times the posterior probability that it is indicative."""
        base_rate = self.faulty_share
        indicative_rate = max(_INDICATIVE_SHARE, (1 + base_rate) / 2)
        log_odds_ratio = np.log(
            (faulty_counts + base_rate)
            / (clean_counts + 1 - base_rate)
            * (1 - base_rate)
            / base_rate
        )
        log_likelihood_ratio = faulty_counts * np.log(
            indicative_rate / base_rate
        ) + clean_counts * np.log((1 - indicative_rate) / (1 - base_rate))
        weights = (
            log_odds_ratio
            * (1 + np.tanh((log_likelihood_ratio + _INDICATIVE_LOG_ODDS) / 2))
            / 2
        )
        return (
            np.round(weights.max(axis=1, initial=0) / _QUANTIZATION_STEP)
            * _QUANTIZATION_STEP
        )


def _prefix_bytes(leading_bytes: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    return leading_bytes & ((1 << 8 * num_bytes) - 1)
