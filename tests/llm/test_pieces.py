import hashlib
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from crosswind.llm.pieces import PieceModel, decode_pieces, encode_pieces
from crosswind.llm.queries import PIECE_MODEL, read_corpus_table, piece_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_long_text,
    get_vocabulary_path,
    with_clashing_columns,
)

MODEL = get_vocabulary_path(PIECE_MODEL)


def section(field_number, payload):
    """Encode a length-delimited protobuf field for a SentencePiece model file."""
    size = len(payload)
    prefix = bytes([field_number << 3 | 2])
    while size >= 0x80:
        size, prefix = size >> 7, prefix + bytes([size & 0x7F | 0x80])
    return prefix + bytes([size]) + payload


def with_character_map(model_proto, adds_space=True, squeezes_spaces=True):
    normalizer_spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf"
    ).serialized_normalizer_spec()
    return model_proto + section(
        3,
        normalizer_spec
        + bytes([3 << 3, adds_space, 4 << 3, squeezes_spaces, 5 << 3, True]),
    )


def make_tiny_unigram_model():
    """Build a minimal unigram model with no byte fallback and a user-defined symbol that normalization would change."""
    piece_types = {
        "<unk>": 2,
        "AB": 4,
        **dict.fromkeys(["▁", "a", "b", "e", "▁a", "ab", "a▁b", "fi"], 1),
    }
    pieces = (
        section(1, text.encode()) + struct.pack("<BfBB", 0x15, -1.0, 0x18, piece_type)
        for text, piece_type in piece_types.items()
    )
    return b"".join(section(1, piece) for piece in pieces)


@pytest.fixture(
    scope="module",
    params=["plain", "folding", "no prefix", "all spaces", "suffix", "unigram"],
)
def models(request):
    base_proto = Path(MODEL).read_bytes()
    model_proto = {
        "plain": base_proto,
        "folding": with_character_map(base_proto),
        "no prefix": with_character_map(base_proto, adds_space=False),
        "all spaces": with_character_map(base_proto, squeezes_spaces=False),
        "suffix": with_character_map(base_proto) + section(2, b"\xc0\x01\x01"),
        "unigram": with_character_map(make_tiny_unigram_model()),
    }[request.param]
    return PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto)


def assert_matches_sentencepiece(models, texts):
    model, reference_tokenizer = models
    for text, actual in zip(
        texts, pa.table(model.encode(pa.array(texts, pa.string()))).to_pylist()
    ):
        expected = reference_tokenizer.encode_as_offset_mapping(text or "")
        spans = [
            (len(text[:start].encode()), len(text[:end].encode()))
            for start, end in expected["offsets"]
        ]
        assert actual["ids"] == expected["ids"], text
        assert list(zip(actual["starts"], actual["ends"])) == spans, text


def test_ids_and_spans_match_sentencepiece_on_edge_cases(models):
    assert_matches_sentencepiece(models, EDGE_CASE_TEXTS)


@settings(deadline=None)
@given(
    st.lists(
        st.text("abABe \n\x01́¨▁ﬁ㌀🦩ｶﾞ가", max_size=12) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_ids_and_spans_match_sentencepiece_on_arbitrary_text(models, texts):
    assert_matches_sentencepiece(models, texts)


def test_spans_cover_text_and_decoding_matches_sentencepiece(spark):
    reference_tokenizer = SentencePieceProcessor(model_file=MODEL)
    texts = [*EDGE_CASE_TEXTS, generate_long_text(), "again", "again"]
    docs = with_clashing_columns(
        documents(spark, texts, [None, *[7] * (len(texts) - 1)]),
        "ids",
        "ENDS",
        "decoded",
    )
    rows = decode_pieces(encode_pieces(docs, MODEL), MODEL).collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        text_bytes = (row.text or "").encode()
        assert row.ids == reference_tokenizer.encode(row.text or "")
        assert row.decoded == (reference_tokenizer.decode(row.ids) if row.ids else "")
        assert (
            b"".join(text_bytes[start:end] for start, end in zip(row.starts, row.ends))
            == text_bytes
        )
        assert row["odd.name"] == "mine"


def test_empty_tables_null_arrays_and_invalid_utf8(spark):
    assert (
        decode_pieces(encode_pieces(documents(spark, []), MODEL), MODEL).collect() == []
    )
    assert (
        decode_pieces(spark.sql("SELECT CAST(NULL AS array<int>) AS ids"), MODEL)
        .first()
        .decoded
        == ""
    )
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert (
        decode_pieces(encode_pieces(invalid_utf8_df, MODEL), MODEL).first().decoded
        == "a�b"
    )


def test_sample_document_digests_match_sentencepiece(spark, small_dir):
    reference_tokenizer = SentencePieceProcessor(model_file=MODEL)
    rows_by_id = collect_by_id(piece_digests(spark, small_dir))
    for doc in read_corpus_table(spark, small_dir, "documents").collect():
        ids = reference_tokenizer.encode(doc.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), reference_tokenizer.decode(ids))
        )
        assert tuple(rows_by_id[doc.doc_id]) == (
            doc.doc_id,
            len(ids),
            *digests,
            len(doc.text.encode()),
        )
