import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from crosswind.errors import InputError
from crosswind.llm.language import fit_language_model, identify_languages
from crosswind.llm.queries import read_corpus_table, document_languages
from crosswind.llm.ragged import RaggedArray
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_long_text,
    generate_prose,
    with_clashing_columns,
)

LANGUAGES = {"aa": SYLLABLES, "bb": "ért ouk ing sch al ém ox ur".split()}
RNG = random.Random(1)
TRAINING = [
    (lang, generate_prose(RNG, 60, syllables))
    for lang, syllables in LANGUAGES.items()
    for _ in range(20)
]


def training_rows(spark):
    return make_df(
        spark,
        "lang string, text string",
        [*TRAINING, (None, "qqq"), ("cc", None), ("dd", "")],
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(training_rows(spark))


def reference_ppm_bits(text, lang, order=3):
    """Compute the code length in bits, byte by byte, using PPM with escape method C and exclusions."""
    context_counts = defaultdict(Counter)
    for sample in (
        b"\xff" * order + training_text.encode()
        for label, training_text in TRAINING
        if label == lang
    ):
        for position in range(order, len(sample)):
            for length in range(order + 1):
                context_counts[sample[position - length : position]][
                    sample[position]
                ] += 1
    data, bits = b"\xff" * order + text.encode(), 0
    for position in range(order, len(data)):
        excluded = set()
        for counts in filter(
            None,
            (
                context_counts.get(data[position - length : position])
                for length in range(order, -1, -1)
            ),
        ):
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(data[position], len(counts)) / total)
            if data[position] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm(model):
    texts = [*EDGE_CASE_TEXTS, TRAINING[0][1], TRAINING[-1][1]]
    expected = [
        [reference_ppm_bits(text or "", lang) for text in texts] for lang in LANGUAGES
    ]
    assert list(model.trees) == list(LANGUAGES)
    assert model.code_lengths(RaggedArray.of_bytes(pa.array(texts))) == pytest.approx(
        np.array(expected)
    )


def test_probabilities_sum_to_one_in_full_and_pruned_trees(spark, model):
    pruned_model = fit_language_model(training_rows(spark), max_entries=800)
    for tree in [*model.trees.values(), *pruned_model.trees.values()]:
        for context in (b"\xff\xff\xff", b" ka", b"sch", b"zzk", b"123"):
            windows = (int.from_bytes(context, "big") << 8) + np.arange(256)
            assert np.exp2(-tree.code_lengths(windows, 3)).sum() == pytest.approx(1)
    training_bytes = RaggedArray.of_bytes(pa.array([text for _, text in TRAINING]))
    assert (
        pruned_model.code_lengths(training_bytes).argmin(axis=0).tolist()
        == [0] * 20 + [1] * 20
    )
    assert (
        pruned_model.code_lengths(training_bytes).sum()
        != model.code_lengths(training_bytes).sum()
    )
    with pytest.raises(InputError):
        fit_language_model(training_rows(spark), max_entries=300)


def test_unused_entry_budget_is_redistributed_and_pruning_is_logged(spark, caplog):
    training_df = make_df(
        spark,
        "lang string, text string",
        [*TRAINING, *((f"x{i}", "q") for i in range(6))],
    )

    def fit_tree_sizes(**kwargs):
        return {
            lang: len(tree._keys)
            for lang, tree in fit_language_model(training_df, **kwargs).trees.items()
        }

    full_sizes = fit_tree_sizes()
    total = sum(full_sizes.values())
    largest = max(full_sizes, key=full_sizes.get)
    assert (
        fit_tree_sizes(max_entries=total) == full_sizes
        and "max_entries" not in caplog.text
    )
    pruned_sizes = fit_tree_sizes(max_entries=total - 1)
    assert [lang for lang in full_sizes if pruned_sizes[lang] < full_sizes[lang]] == [
        largest
    ] and pruned_sizes[largest] > total / len(full_sizes)
    assert (
        f"{largest!r} keeps {pruned_sizes[largest]} of {full_sizes[largest]} counts"
        in caplog.text
    )


def test_identify_languages_handles_edge_cases_and_scores_full_text(spark, model):
    mixed_language_text = (
        generate_prose(RNG, 500, LANGUAGES["bb"]) + generate_long_text()
    )
    expected = {
        None: "und",
        "": "und",
        "12 + 3 …": "und",
        "ouking ért": "bb",
        mixed_language_text: "aa",
    }
    docs = with_clashing_columns(
        documents(spark, [*expected] * 2, [None] * 10), "score", "lang_pred", "lang"
    )
    rows = identify_languages(docs, model).collect()
    assert [row.lang_pred for row in rows] == [*expected.values()] * 2
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in rows
    )


def test_ties_and_empty_tables(spark, model):
    tied_model = fit_language_model(
        make_df(spark, "lang string, text string", [("yy", "same"), ("xx", "same")])
    )
    assert identify_languages(documents(spark, ["same"]), tied_model).first()[2:4] == (
        "xx",
        0.5,
    )
    untrained_model = fit_language_model(training_rows(spark).limit(0))
    assert identify_languages(documents(spark, ["text"]), untrained_model).first()[
        2:
    ] == ("und", 0, None)
    assert identify_languages(documents(spark, []), model).collect() == []


def test_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = collect_by_id(document_languages(spark, medium_dir))
    docs = read_corpus_table(spark, medium_dir, "documents").collect()
    assert all(
        predictions[doc.doc_id].held_out == (zlib.crc32(b"%d" % doc.doc_id) % 3 == 1)
        for doc in docs
    )
    assert (
        np.mean(
            [
                predictions[doc.doc_id].lang_pred == doc.lang
                for doc in docs
                if predictions[doc.doc_id].held_out
            ]
        )
        > 0.97
    )
