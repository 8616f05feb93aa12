"""Token ids from a vocabulary file of the tokenizers library."""

from __future__ import annotations

import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from crosswind.llm.ragged import RaggedArray
from crosswind.llm.word_cache import WordCache


class TokenEncoder:
    """Encodes whole texts without special tokens, padding or truncation, and appends ``end_id`` to each.

    Set ``wordwise`` for a tokenizer that drops white space and never joins a letter with the punctuation after it.
    Each distinct word is then encoded only once, which gives the same ids several times faster.
    """

    def __init__(self, path: str, end_id: int, wordwise: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self.end_id, self._wordwise = end_id, wordwise
        tokenizer = Tokenizer.from_str(self._definition)
        self.highest_id = max(end_id, *tokenizer.get_vocab().values())
        in_added_tokens = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        marks = set(string.punctuation) - set(in_added_tokens) - set("'_")
        # Letters are 1, marks that end a word are 2, and all other bytes are 0.
        self._byte_kinds = bytes(
            (chr(byte) in string.ascii_letters) + 2 * (chr(byte) in marks)
            for byte in range(256)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(self._encode, capacity=690_000)

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """The ids of each text. A null text is an empty one."""
        if self._wordwise:
            words = pc.ascii_split_whitespace(
                self._with_marks_apart(RaggedArray.of_bytes(texts))
            )
            ids = self._words.encode(
                words.flatten().view(pa.binary()), words.offsets.to_numpy()
            )
        else:
            rows = self._encode(texts.fill_null("").to_pylist())
            ids = RaggedArray.of_sizes(
                np.fromiter(chain.from_iterable(rows), np.int32), list(map(len, rows))
            )
        return RaggedArray.of_sizes(
            np.insert(ids.values, ids.offsets[1:], self.end_id), ids.sizes + 1
        )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _with_marks_apart(self, texts: RaggedArray) -> pa.Array:
        kinds = np.frombuffer(
            texts.values.tobytes().translate(self._byte_kinds), np.uint8
        )
        cuts = np.flatnonzero((kinds[:-1] == 1) & (kinds[1:] == 2)) + 1
        spaced = RaggedArray(
            np.insert(texts.values, cuts, ord(" ")),
            texts.offsets + np.searchsorted(cuts, texts.offsets),
        )
        return spaced.as_binary().view(pa.string())
