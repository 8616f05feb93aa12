import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from crosswind.llm.ragged import RaggedArray, hash_words, build_shingle_sets
from crosswind.llm.tasks import iter_chunks, map_groups
from tests.helpers import settings

TEXTS = st.lists(
    st.none() | st.text("aAb\x00é \n", max_size=40), min_size=1, max_size=8
)


def split(text):
    return re.findall(rb"[^ \n]+", (text or "").encode().lower())


@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashed = hash_words(
        RaggedArray.of_bytes(pa.array(["cut off", *texts], pa.string())[1:])
    )
    expected = [word for text in texts for word in split(text)]
    assert hashed.sizes.tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(zip(expected, hashed.values)))
        == len(set(expected))
        == len(set(hashed.values))
    )


@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_match_brute_force(texts, shingle_size):
    shingle_sets = build_shingle_sets(
        hash_words(RaggedArray.of_bytes(pa.array(texts, pa.string()))), shingle_size
    )
    for words, shingles in zip(map(split, texts), shingle_sets):
        assert len(shingles) == (
            len(set(zip(*(words[offset:] for offset in range(shingle_size)))))
            or bool(words)
        )


@given(TEXTS, st.integers(1, 50))
def test_chunks_cover_all_texts_and_have_bounded_size(texts, chunk_bytes):
    chunks = [
        texts[chunk_slice]
        for chunk_slice in iter_chunks(pa.array(texts, pa.string()), chunk_bytes)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        sum(len((text or "").encode()) for text in chunk[:-1]) < chunk_bytes
        for chunk in chunks
    )


def test_map_groups_does_not_split_groups_across_batches(spark):
    def compute_group_sizes(batch, offsets):
        yield {
            "key": batch["key"].take(offsets[:-1]),
            "size": offsets[1:] - offsets[:-1],
        }

    df = spark.range(400).selectExpr("bigint(sqrt(id)) AS key")
    with settings(spark, execution_arrow_maxRecordsPerBatch="7"):
        group_sizes = map_groups(
            df, "key", "key bigint, size bigint", compute_group_sizes
        ).collect()
    assert sorted(map(tuple, group_sizes)) == [(key, 2 * key + 1) for key in range(20)]
