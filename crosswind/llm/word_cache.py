"""Word-level tokenization cache. Most words in a corpus are repeats, so each distinct word is tokenized once."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from crosswind.errors import InputError
from crosswind.llm.ragged import RaggedArray

_MAX_CACHED_WORD_BYTES = 40
_WORDS_PER_CALL = 4096


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


class WordCache:
    """Caches the token ids of up to ``capacity`` short words. Other words are re-encoded in each batch."""

    def __init__(
        self, encode: Callable[[list[str]], Iterable[list[int]]], capacity: int
    ):
        self._encode, self._capacity = encode, capacity
        self._known: dict[bytes, bytes] = {}

    def encode(self, words: pa.Array, text_offsets: np.ndarray) -> RaggedArray:
        """Return each text's int32 token ids, given all words as bytes and the offset of each text's first word."""
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._known.get, distinct_words))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for i, ids in zip(
                indices, self._encode([distinct_words[i].decode() for i in indices])
            ):
                packed_ids[i] = array("i", ids).tobytes()
                if (
                    len(self._known) < self._capacity
                    and len(distinct_words[i]) <= _MAX_CACHED_WORD_BYTES
                ):
                    self._known[distinct_words[i]] = packed_ids[i]

        token_counts = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        ids_by_word = RaggedArray.of_sizes(
            np.frombuffer(b"".join(packed_ids), np.int32), token_counts
        ).take(dict_encoded.indices.to_numpy())
        return RaggedArray(ids_by_word.values, ids_by_word.offsets[text_offsets])
