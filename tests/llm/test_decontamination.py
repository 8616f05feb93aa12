import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crosswind.llm.decontamination import find_contamination, remove_contaminated
from crosswind.llm.queries import benchmark_overlaps, read_corpus_table
from crosswind.llm.suffix_array import SEPARATOR_ID, SuffixArray
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_long_text,
    with_clashing_columns,
)

QUESTION = (
    "Which of the 12 éclairs did the baker, to her great regret, leave out in the rain?"
)


def split(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def build_ngram_index(items, window=10):
    ngram_index = {}
    for item_id, words in (
        (item_id, split(text)) for item_id, text in items if split(text)
    ):
        for start in range(max(len(words) - window, 0) + 1):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    return ngram_index


def brute_force_overlap(text, ngram_index):
    """Return the word count, matched word count and matching item IDs by checking every position in the text."""
    words = split(text)
    matched_positions = set()
    item_ids = set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if words[start : start + size] in ngram_index:
                matched_positions.update(range(start, start + size))
                item_ids |= ngram_index[words[start : start + size]]
    return len(words), len(matched_positions), sorted(map(str, item_ids - {None}))


def benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


@given(st.lists(st.integers(0, 3), max_size=80))
def test_suffixes_are_sorted_up_to_separator(values):
    values = [*values, SEPARATOR_ID]
    positions = SuffixArray(np.array(values)).positions.tolist()
    suffixes = [
        values[start : values.index(SEPARATOR_ID, start)] for start in positions
    ]
    assert suffixes == sorted(suffixes)
    assert sorted(positions) == [
        position for position, value in enumerate(values) if value != SEPARATOR_ID
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 250}])
def test_find_contamination_matches_brute_force(spark, sizes):
    rng = random.Random(5)
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randint(4, 25))))
        for item_id in range(5, 20)
    ]
    items += [
        items[0],
        (5, QUESTION),
        (None, "x"),
        (30, None),
        (31, "?!"),
        (32, "a " * 30),
    ]
    texts = [
        " ".join(rng.choices(["a", "B,", "c", "z"], [9, 9, 9, 1], k=rng.randint(0, 70)))
        for _ in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 500,
        QUESTION.upper(),
        *[f"So: {QUESTION}"] * 2,
        QUESTION[:18],
        QUESTION[18:35],
    ]
    ngram_index = build_ngram_index(items, 6)
    rows = (
        find_contamination(documents(spark, texts), benchmark(spark, items), 6, **sizes)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_words, row.n_hit, row["items"]) for row in rows] == [
        brute_force_overlap(text, ngram_index) for text in texts
    ]
    for row in rows:
        assert row.contaminated == (row.n_hit > 0)
        for start, end, item_id, item_start in row.matches:
            source_spans = [
                split(text)[item_start : item_start + end - start]
                for source_id, text in items
                if f"{source_id}" == f"{item_id}"
            ]
            assert split(row.text)[start:end] in source_spans
    assert (rows[-3].longest_match, rows[-3].matches) == (17, [(1, 18, "5", 0)])
    assert rows[-6].longest_match == 30


def test_remove_contaminated_scans_full_text_and_preserves_clean_rows(spark):
    texts = [f"{generate_long_text()} {QUESTION}", "clean", "clean", None, QUESTION]
    docs = with_clashing_columns(
        documents(spark, texts, [1, 2, 2, None, 2]),
        "items",
        "contaminated",
        "row",
        "n_hit",
    )
    clean_df = remove_contaminated(docs, benchmark(spark, [(1, QUESTION)]))
    assert clean_df.dtypes == docs.dtypes
    assert clean_df.collect() == docs.collect()[1:4]


def test_empty_tables(spark):
    row = find_contamination(documents(spark, [QUESTION]), benchmark(spark, [])).first()
    assert (row.n_words, row.n_hit, row.longest_match, row.contaminated) == (
        17,
        0,
        0,
        False,
    )
    assert (
        remove_contaminated(
            documents(spark, []), benchmark(spark, [(1, QUESTION)])
        ).collect()
        == []
    )


def test_sample_documents_match_brute_force(spark, medium_dir):
    ngram_index = build_ngram_index(
        read_corpus_table(spark, medium_dir, "benchmark").collect()
    )
    rows_by_id = collect_by_id(benchmark_overlaps(spark, medium_dir))
    for doc in read_corpus_table(spark, medium_dir, "documents").collect():
        n_words, n_hit, item_ids = brute_force_overlap(doc.text, ngram_index)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert rows_by_id[doc.doc_id][1:6] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0,
        )
    assert any(row.contaminated for row in rows_by_id.values())


def test_matches_are_independent_of_benchmark_block_size(spark):
    passage = [f"w{i}" for i in range(40)]
    spans = [(0, 30), (0, 12), (5, 20), (18, 30), (0, 30), (25, 40)]
    items = [
        (f"item{i}", " ".join(passage[start:end]))
        for i, (start, end) in enumerate(spans)
    ]
    docs = documents(spark, [" ".join(passage), None])
    benchmark_df = make_df(spark, "item_id string, text string", items)
    single_block, multi_block = (
        collect_by_id(find_contamination(docs, benchmark_df, block_bytes=size))
        for size in (1 << 20, 200)
    )
    assert [tuple(match) for match in single_block[0].matches] == [
        (0, 30, "item0", 0),
        (25, 40, "item5", 0),
    ]
    assert multi_block == single_block
