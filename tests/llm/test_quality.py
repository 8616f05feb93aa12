import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from crosswind.llm.quality import (
    fit_quality_classifier,
    extract_host,
    extract_first_path_segment,
    remove_low_quality_documents,
    score_quality,
)
from crosswind.llm.queries import read_corpus_table, document_site_columns
from crosswind.llm.text_classifier import DefectModel, TextClassifier
from tests.helpers import make_df
from tests.llm.corpus import collect_by_id, documents, with_clashing_columns, words

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def classifier(spark, large_dir):
    docs, labels = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    return fit_quality_classifier(docs, labels.filter("doc_id % 4 != 0"))


def url_host_and_path():
    return extract_host("url"), extract_first_path_segment("url")


def make_uppercase_classifier(classifier):
    """Build a classifier that scores 'AAAA' as junk, 'aaaa' as clean and 'AAaa' as ambiguous."""
    zero_weights = np.zeros_like(classifier.faults["junk"].weights)
    no_markers = np.zeros(0, np.uint64)
    junk_model = DefectModel(
        no_markers,
        np.concatenate([[20.0], zero_weights[1:]]),
        bias=-10.0,
        base_rate=0.5,
    )
    return TextClassifier(
        {
            "junk": junk_model,
            "toxic": DefectModel(no_markers, zero_weights, bias=-20.0, base_rate=0.5),
        }
    )


def test_accuracy_on_held_out_labels(spark, large_dir, classifier):
    scores = collect_by_id(
        score_quality(
            read_corpus_table(spark, large_dir, "documents"),
            classifier,
            *document_site_columns(),
        )
    )
    held_out = (
        read_corpus_table(spark, large_dir, "labels").filter("doc_id % 4 = 0").collect()
    )
    assert (
        np.mean(
            [
                scores[row.doc_id].keep
                for row in held_out
                if row.quality and not row.toxic
            ]
        )
        > 0.99
    )
    assert (
        np.mean(
            [
                scores[row.doc_id].junk_chance > 0.5
                for row in held_out
                if not row.quality
            ]
        )
        > 0.98
    )
    assert (
        np.mean(
            [scores[row.doc_id].toxic_chance > 0.5 for row in held_out if row.toxic]
        )
        > 0.9
    )


def test_long_texts_are_scored_by_worst_segment(spark, large_dir, classifier):
    labelled = read_corpus_table(spark, large_dir, "documents").join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    )
    rows = labelled.filter("quality = 1 AND lang = 'en'").orderBy("doc_id").collect()
    toxic = list(dict.fromkeys(row.text for row in rows if row.toxic))
    clean = list(
        dict.fromkeys(row.text for row in rows if not row.toxic and row.doc_id % 4 == 0)
    )
    texts = [
        "\n".join(parts)
        for parts in (toxic + clean[:20], clean + toxic[:3], toxic[:3] + clean, clean)
    ]
    assert min(len(text.split()) for text in texts) >= 100_000
    scores = (
        score_quality(documents(spark, texts), classifier, lit(None), lit(None))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.toxic_by_text > 0.5 for row in scores] == [True, True, True, False]
    assert not any(row.keep for row in scores[:3])


def generate_synthetic_texts(rng, toxic_labels):
    """Generate synthetic texts in which toxic examples contain a few words that share a prefix but rarely repeat."""
    prefix_lists = (
        (
            ["grx"] * 4
            if is_toxic
            else ["".join(rng.choices("bcdfhjkl", k=3)) for _ in range(4)]
        )
        for is_toxic in toxic_labels
    )
    return [
        " ".join(
            words(rng, 80) + [prefix + "".join(words(rng, 2)) for prefix in prefixes]
        )
        for prefixes in prefix_lists
    ]


def test_learns_from_words_too_rare_to_be_markers(spark):
    rng = random.Random(2)
    toxic_labels = [1] * 8 + [0] * 192
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, 1, label) for doc_id, label in enumerate(toxic_labels)],
    )
    fitted = fit_quality_classifier(
        documents(spark, generate_synthetic_texts(rng, toxic_labels)), labels
    )
    assert len(fitted.faults["toxic"].markers) == 0
    held_out_labels = [True, False] * 20
    assert (
        fitted.log_odds(pa.array(generate_synthetic_texts(rng, held_out_labels)))[
            "toxic"
        ]
        > 0
    ).tolist() == held_out_labels


def test_downsampling_preserves_rare_label_and_base_rate(spark):
    rng = random.Random(3)
    toxic_labels = [1] * 10 + [0] * 990
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, None, label) for doc_id, label in enumerate(toxic_labels)],
    )
    fitted = fit_quality_classifier(
        documents(spark, generate_synthetic_texts(rng, toxic_labels)),
        labels,
        max_examples=100,
    )
    assert fitted.faults["toxic"].base_rate == pytest.approx(10.5 / 1001)
    held_out_labels = [True, False] * 20
    assert (
        fitted.log_odds(pa.array(generate_synthetic_texts(rng, held_out_labels)))[
            "toxic"
        ]
        > 0
    ).tolist() == held_out_labels


def test_site_priors_resolve_ambiguous_texts_with_shrinkage_for_sparse_sites(
    spark, classifier
):
    site_counts = {
        "good/a/": (1, 99),
        "good/spam/": (40, 0),
        "bad/a/": (50, 2),
        "bad/b/": (50, 2),
        "new/a/": (1, 0),
    }
    site_counts |= {
        f"other{host}/{path}/": (2, 40) for host in range(5) for path in "ab"
    }
    rows = [
        (None, text, url)
        for url, (n_junk, n_clean) in site_counts.items()
        for text in ["AAAA"] * n_junk + ["aaaa"] * n_clean
    ]
    probe_urls = [
        "good/a/",
        "good/spam/",
        "bad/a/",
        "bad/unseen/",
        "new/a/",
        "unseen/a/",
    ]
    rows += [
        *((doc_id, "AAaa", url) for doc_id, url in enumerate(probe_urls)),
        (9, "aaaa", "bad/a/"),
    ]
    docs = make_df(spark, "doc_id bigint, text string, url string", rows)
    scores = collect_by_id(
        score_quality(docs, make_uppercase_classifier(classifier), *url_host_and_path())
    )

    p_good, p_spam_path, p_bad, p_new_path, p_sparse, p_unseen = (
        scores[doc_id].junk_chance for doc_id in range(len(probe_urls))
    )
    corpus_rate = np.mean(
        [{"AAAA": 1, "AAaa": 0.5, "aaaa": 0}[text] for _, text, _ in rows]
    )
    assert p_unseen == pytest.approx(corpus_rate, abs=1e-3)
    assert (
        p_good < 0.05
        and p_spam_path > 0.9
        and p_unseen < p_sparse < p_bad
        and 0.5 < p_new_path < p_bad
    )
    assert scores[0].keep and scores[9].keep and not scores[2].keep


def test_extracts_host_and_first_path_segment_from_urls(spark):
    expected = {
        "https://me@WWW.Example.org:8080/de/4818?a=/b/": ("example.org", "de"),
        "example.org/page.html#x/y/": ("example.org", None),
        "crawl7": ("crawl7", None),
        None: (None, None),
    }
    assert make_df(spark, "url string", [(url,) for url in expected]).select(
        *url_host_and_path()
    ).collect() == list(expected.values())


def test_edge_case_rows_are_filtered_individually(spark, medium_dir, classifier):
    labelled = read_corpus_table(spark, medium_dir, "documents").join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    clean_texts = [
        row.text
        for row in labelled.filter("quality = 1 AND toxic = 0")
        .orderBy("doc_id")
        .collect()
    ]
    retained_rows = [
        (1, clean_texts[0], None),
        (1, clean_texts[0], None),
        (None, clean_texts[1], "a/b/"),
        (2, "\n".join(clean_texts), ""),
    ]
    # These junk texts are synthetic test data.
    dropped_rows = [
        (1, "BUY!! NOW!! " * 90, None),
        (None, None, None),
        (3, "", "a"),
        (4, " \n", "a"),
        (5, "x " * 600_000, "a"),
    ]
    docs = make_df(
        spark, "doc_id bigint, text string, url string", retained_rows + dropped_rows
    )
    docs = with_clashing_columns(docs, "host", "keep", "junk", "row_key")
    filtered_df = remove_low_quality_documents(docs, classifier, *url_host_and_path())
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(filtered_df.collect(), key=str) == sorted(
        docs.collect()[: len(retained_rows)], key=str
    )
    assert (
        remove_low_quality_documents(
            docs.limit(0), classifier, *url_host_and_path()
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, None, None), (None, 0, 1), (1, 1, 0), (1, 1, None), (99, 0, 1)]]
)
def test_defect_without_positive_examples_rejects_no_documents(spark, labels):
    docs = documents(spark, ["some words", "OTHER WORDS"])
    untrained_classifier = fit_quality_classifier(
        docs, make_df(spark, LABELS_SCHEMA, labels)
    )
    assert [
        row.keep
        for row in score_quality(
            docs, untrained_classifier, lit(None), lit(None)
        ).collect()
    ] == [True, True]
