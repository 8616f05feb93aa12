"""SentencePiece encoding and decoding, with the byte offsets of each piece in the original text.

Normalization records the source offset of each normalized byte. The sentencepiece library, with its own normalization
disabled, then tokenizes the normalized text, and the piece boundaries are mapped back through that alignment.
No shuffle is needed, and a task holds about one megabyte of text at a time, or a single text if it is longer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from crosswind.llm.piece_normalizer import SPACE_MARK, CharacterMap, Normalizer
from crosswind.llm.ragged import RaggedArray
from crosswind.llm.tasks import Columns, add_text_features, share, valid_utf8_column
from crosswind.llm.word_cache import WordCache

# Protobuf field numbers and enum values used in the model file.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_KIND = 1, 3
_ALGORITHM, _SPACE_IS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_SQUEEZES_SPACES = 4
_MARKS_SPACES = 5
_USER_DEFINED, _BYTE = 4, 6
_BPE_MODEL_TYPE = 2

# A normalizer spec with an empty character map that neither adds nor collapses spaces. It overrides earlier specs.
_IDENTITY_NORMALIZER_SPEC = bytes.fromhex("1a06 1200 1800 2000")


def encode_pieces(docs: DataFrame, model_path: str, decode: bool = False) -> DataFrame:
    """Add ``ids``, the SentencePiece ids for the full ``text``, and each piece's span as ``starts`` and ``ends``.

    A span is a half-open byte range in the original UTF-8 text. When one character or rule produces several pieces,
    the last gets the span and the others get empty spans. No BOS or EOS ids are added. Null and empty texts yield empty
    arrays. Rows are encoded independently, so duplicate rows and null document ids pass through.

    If ``decode`` is set, the ids are also decoded into ``decoded``, which avoids a separate ``decode_pieces`` pass.
    """
    model = share(docs.sparkSession, PieceModel(Path(model_path).read_bytes()))

    def encode_batch(texts: pa.Array) -> Columns:
        encoded = model.value.encode(texts)
        return (
            {**encoded, "decoded": model.value.decode(encoded["ids"])}
            if decode
            else encoded
        )

    schema = "ids array<int>, starts array<int>, ends array<int>" + (
        ", decoded string" if decode else ""
    )
    return add_text_features(docs, valid_utf8_column(), schema, encode_batch)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the SentencePiece decoding of ``ids``. A null or empty array yields an empty string."""
    model = share(df.sparkSession, PieceModel(Path(model_path).read_bytes()))
    decode_udf = arrow_udf(lambda id_lists: model.value.decode(id_lists), "string")
    return df.withColumn("decoded", decode_udf(col("ids").cast("array<int>")))


class PieceModel:
    """A parsed SentencePiece model that can be sent to executors. The processors are created lazily on first use."""

    def __init__(self, content: bytes):
        self._content = content
        fields = list(_iter_fields(content))
        pieces = [
            _parse_message(value)
            for field_number, value, _ in fields
            if field_number == _PIECE
        ]
        trainer_spec, normalizer_spec = (
            _parse_message(
                b"".join(
                    value
                    for field_number, value, _ in fields
                    if field_number == spec_field
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        user_symbols = [
            piece[_PIECE_TEXT]
            for piece in pieces
            if piece.get(_PIECE_KIND) == _USER_DEFINED
        ]
        symbol_pattern = b"|".join(
            map(re.escape, sorted(user_symbols, key=len, reverse=True))
        )
        self._normalize = Normalizer(
            CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b"")),
            verbatim=re.compile(b"(?=(%s))" % symbol_pattern) if user_symbols else None,
            adds_space=bool(normalizer_spec.get(_ADDS_SPACE, True)),
            space_is_suffix=bool(trainer_spec.get(_SPACE_IS_SUFFIX)),
            squeezes_spaces=bool(normalizer_spec.get(_SQUEEZES_SPACES, True)),
            space=SPACE_MARK if normalizer_spec.get(_MARKS_SPACES, True) else b" ",
        )
        self._bare_content = (
            b"".join(
                raw for field_number, _, raw in fields if field_number <= _NORMALIZER
            )
            + _IDENTITY_NORMALIZER_SPEC
        )
        self._piece_bytes = np.array(
            [
                1 if piece.get(_PIECE_KIND) == _BYTE else len(piece[_PIECE_TEXT])
                for piece in pieces
            ]
        )
        has_cross_word_pieces = any(
            re.search("[^▁]▁", piece[_PIECE_TEXT].decode()) for piece in pieces
        )
        self._merges_within_words = (
            trainer_spec.get(_ALGORITHM) == _BPE_MODEL_TYPE
            and not has_cross_word_pieces
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._bare_content)

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(
            partial(self._segmenter.encode, num_threads=1), capacity=170_000
        )

    def encode(self, texts: pa.Array) -> Columns:
        normalized, alignments = zip(*map(self._normalize, RaggedArray.of_bytes(texts)))
        ids = self._segment(
            RaggedArray.of_sizes(
                np.frombuffer(b"".join(normalized), np.uint8),
                list(map(len, normalized)),
            )
        )
        boundaries = [
            alignment[self._edges(text, row_ids)]
            for text, alignment, row_ids in zip(normalized, alignments, ids)
        ]
        return {
            "ids": ids.as_lists(),
            "starts": RaggedArray(
                np.concatenate([row[:-1] for row in boundaries]), ids.offsets
            ).as_lists(),
            "ends": RaggedArray(
                np.concatenate([row[1:] for row in boundaries]), ids.offsets
            ).as_lists(),
        }

    def decode(self, id_lists: pa.Array) -> pa.Array:
        rows = (
            row.values.drop_null().to_numpy() if row.is_valid else ()
            for row in id_lists
        )
        return pa.array(
            [self._library.decode(ids.tolist()) if len(ids) else "" for ids in rows],
            pa.string(),
        )

    def _segment(self, texts: RaggedArray) -> RaggedArray:
        """Tokenize normalized texts into ids, word by word for BPE models in which no piece crosses a word boundary."""
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        if self._merges_within_words:
            space_offsets = np.flatnonzero(texts.values == SPACE_MARK[0])
            space_offsets = space_offsets[
                (texts.values[space_offsets + 1] == SPACE_MARK[1])
                & (texts.values[space_offsets + 2] == SPACE_MARK[2])
            ]
            is_boundary[space_offsets] = True
            is_boundary[space_offsets + len(SPACE_MARK)] = False
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return self._words.encode(
            RaggedArray(texts.values, boundaries).as_binary(),
            np.searchsorted(boundaries, texts.offsets),
        )

    def _edges(self, text: bytes, ids: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the piece boundaries in the normalized text.

        The length of an unknown piece cannot be derived from its id, so texts that contain one are tokenized again.
        """
        piece_lengths = self._piece_bytes[ids]
        if (ids == self._segmenter.unk_id()).any():
            piece_lengths = [
                len(piece.encode())
                for piece in self._segmenter.encode_as_pieces(text.decode())
            ]
        return np.concatenate([[0], np.cumsum(piece_lengths, dtype=np.int64)])


def _parse_message(content: bytes) -> dict[int, int | bytes]:
    return {field_number: value for field_number, value, _ in _iter_fields(content)}


def _iter_fields(content: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Yield the field number, value and raw bytes of each field in a protobuf message."""
    end = 0
    while end < len(content):
        start = end
        tag, end = _read_varint(content, end)
        if tag & 7 == 0:
            value, end = _read_varint(content, end)
        else:
            size, end = (
                _read_varint(content, end)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], end)
            )
            value, end = content[end : end + size], end + size
        yield tag >> 3, value, content[start:end]


def _read_varint(content: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while content[offset] & 0x80:
        value = value | (content[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | content[offset] << shift, offset + 1
