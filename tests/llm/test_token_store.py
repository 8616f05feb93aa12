import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crosswind.errors import InputError
from crosswind.llm.perfect_hash import PerfectHash
from crosswind.llm.queries import WORD_VOCABULARY, read_corpus_table, stored_token_ids
from crosswind.llm.token_ids import TokenEncoder
from crosswind.llm.token_store import TokenReader, TokenStore, write_token_store
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    generate_prose,
    get_vocabulary_path,
    with_clashing_columns,
)

REFERENCE_TOKENIZER = Tokenizer.from_file(get_vocabulary_path(WORD_VOCABULARY))


def encoded(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(get_vocabulary_path(WORD_VOCABULARY), end_id=1, wordwise=True)


@pytest.mark.parametrize("count", [0, 1, 33, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    serialized = PerfectHash.build(keys).to_bytes()
    perfect_hash, bytes_read = PerfectHash.read(serialized + b"records")
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert bytes_read == len(serialized) <= 128 + count / 2


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("aAsJΣ'.,!<|=_1 \n ̸̌", max_size=14) | st.text(), min_size=1, max_size=5
    )
)
def test_wordwise_encoding_matches_reference_tokenizer(encoder, texts):
    assert [row.tolist() for row in encoder(pa.array(texts))] == list(
        map(encoded, texts)
    )


def test_payload_files_and_key_lookups_round_trip(spark, tmp_path, encoder):
    rng, path = random.Random(7), tmp_path / "a store"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_long_text(),
        *(generate_prose(rng, 20) for _ in range(300)),
    ]
    texts_by_id = dict(
        sorted(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    )
    doc_ids, texts = zip(
        (None, "no id"), *texts_by_id.items(), (2**62, "twice"), (2**62, "twice")
    )
    docs_df = with_clashing_columns(
        documents(spark, texts[::-1], doc_ids[::-1]), "shard", "copy", "offset", "ids"
    )
    store = write_token_store(docs_df, str(path), encoder, bucket_keys=50)

    expected = list(map(encoded, texts))
    payload = np.concatenate(
        [np.fromfile(shard, "<u2") for shard in sorted(path.glob("payload/*"))]
    )
    assert payload.tolist() == [token for row in expected for token in row]
    assert (store.documents, store.tokens) == (len(texts), len(payload))
    rows = store.read(store.keys(spark)).orderBy("start").collect()
    start_offsets = accumulate(map(len, expected), initial=0)
    assert [(row.doc_id, row.start, row.ids) for row in rows] == list(
        zip(doc_ids, start_offsets, expected)
    )

    reader = TokenReader(TokenStore.open(str(path)))
    assert [reader.get(doc_id).tolist() for doc_id in doc_ids] == expected
    assert reader.get(2**62, copy=1).tolist() == encoded("twice")
    assert (
        all(reader.get(missing_id) is None for missing_id in range(500))
        and reader.get(2**62, copy=2) is None
    )
    lookup_keys_df = make_df(
        spark, "doc_id bigint", [(doc_ids[5],), (doc_ids[5],), (12,)]
    )
    assert [row.ids for row in store.read(lookup_keys_df).collect()] == [
        expected[5]
    ] * 2
    with pytest.raises(InputError):
        write_token_store(docs_df, str(path), encoder)


def test_full_text_encoding_with_string_keys_and_32_bit_token_ids(spark, out):
    vocabulary_path = get_vocabulary_path("byte_bpe_50k.json")
    docs_df = make_df(
        spark, "doc_id string, text string", [("b", " two  spaces\n"), ("a", None)]
    )
    store = write_token_store(
        docs_df, out, TokenEncoder(vocabulary_path, end_id=70_000), bucket_keys=1
    )
    expected = {
        "a": [70_000],
        "b": [
            *Tokenizer.from_file(vocabulary_path).encode(" two  spaces\n").ids,
            70_000,
        ],
    }
    assert dict(store.read(docs_df).select("doc_id", "ids").collect()) == expected


def test_empty_table(spark, out, encoder):
    store = write_token_store(documents(spark, []), out, encoder)
    assert (
        store.read(store.keys(spark)).collect() == []
        and TokenReader(store).get(1) is None
    )


def test_sample_documents_round_trip(spark, small_dir):
    expected, start_offset = [], 0
    for doc in (
        read_corpus_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    ):
        token_ids = np.array(encoded(doc.text), "<u4")
        expected.append(
            (doc.doc_id, start_offset, len(token_ids), zlib.crc32(token_ids))
        )
        start_offset += len(token_ids)
    assert sorted(map(tuple, stored_token_ids(spark, small_dir).collect())) == expected
