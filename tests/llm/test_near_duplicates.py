import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from crosswind.llm.chosen_paths import (
    NUM_MINHASHES,
    ChosenPathForest,
    compute_minhash_signatures,
)
from crosswind.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from crosswind.llm.queries import read_corpus_table, document_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    generate_long_text,
    with_clashing_columns,
    words,
)


def brute_force_clusters(texts_by_id, shingle_size=3, threshold_percent=85):
    shingles = {}
    for doc_id, text in texts_by_id.items():
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = set(
            zip(*(tokens[offset:] for offset in range(shingle_size)))
        ) or ({tuple(tokens)} if tokens else set())
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap
        >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in find_connected_components(shingles, edges).items()
    )


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"new{rng.random()}"
    return edited


def make_threshold_pair_signatures(num_pairs):
    """Return MinHash signatures for text pairs with Jaccard similarity 0.85 (170 of 200 shingles shared)."""
    token_lists = [
        [f"w{pair}x{position}" for position in range(202)] for pair in range(num_pairs)
    ]
    texts = [
        " ".join(side) for tokens in token_lists for side in (tokens[:187], tokens[15:])
    ]
    return compute_minhash_signatures(SimilarityConfig(3).sets(pa.array(texts)))


def test_signature_agreement_matches_independent_minhashes():
    signatures = make_threshold_pair_signatures(2000).values.reshape(
        -1, 2, NUM_MINHASHES
    )
    agreement = (signatures[:, 0] == signatures[:, 1]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.85, abs=0.005)
    assert agreement.std() == pytest.approx(
        np.sqrt(0.85 * 0.15 / NUM_MINHASHES), rel=0.1
    )


def test_forest_reaches_target_recall_at_max_depth(spark):
    forest = ChosenPathForest(0.85, target_recall=0.9, levels=2)
    docs = spark.createDataFrame(
        pa.table(
            {
                "doc_id": range(2000),
                "signature": make_threshold_pair_signatures(1000).as_binary(),
            }
        )
    )
    paths = forest.branch(forest.plant(docs).join(docs, "doc_id"))
    collisions = (
        paths.groupBy("node", expr("doc_id div 2 AS pair")).count().filter("count = 2")
    )
    assert 880 <= collisions.select("pair").distinct().count() < 1000
    assert forest.trees < ChosenPathForest(0.85, target_recall=0.999, levels=2).trees


def test_large_clusters_chains_and_edge_cases_match_brute_force(spark):
    rng = random.Random(2)
    cluster_base = words(rng, 150)
    shared_prefix = words(rng, 90)
    chain = words(rng, 400)
    boundary_case = [f"b{n}" for n in range(22)]
    rows = [cluster_base] * 40 + [
        apply_random_edits(rng, cluster_base, rng.randint(1, 7)) for _ in range(200)
    ]
    rows += [shared_prefix + words(rng, 25) for _ in range(150)]
    rows += [apply_random_edits(rng, row, 1) for row in rows[-30:]]
    rows += [chain[start : start + 100] for start in range(0, 300, 6)]
    rows += [
        boundary_case,
        boundary_case[:19],
        boundary_case[4:],
        ["Two", "words"],
        ["two", "WORDS"],
        ["É"],
        ["é"],
    ]
    texts = [
        *map(" ".join, rows),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_long_text(),
        f"{generate_long_text()} and more",
    ]
    ids = rng.sample(range(-1000, 1000), len(texts))
    groups_df = find_near_duplicate_groups(
        documents(spark, texts, ids), SimilarityConfig(3, 0.85), leaf_size=16
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_clusters(
        dict(zip(ids, texts))
    )


def test_sample_documents_match_brute_force(spark, small_dir):
    texts = dict(
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        map(tuple, document_near_duplicates(spark, small_dir).collect())
    ) == brute_force_clusters(texts)


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rng = random.Random(3)
    text_a, text_b, text_c = (" ".join(words(rng, 80)) for _ in range(3))
    retained_rows = [
        (1, text_a),
        (4, text_b),
        (4, text_c),
        (7, None),
        (8, None),
        (None, text_a),
    ]
    duplicate_rows = [
        (1, text_a),
        (2, f"{text_a} more"),
        (2, f"{text_a} more"),
        (3, text_a.upper()),
        (5, text_c),
        (None, text_a),
    ]
    ids, texts = zip(*retained_rows, *duplicate_rows)
    docs = with_clashing_columns(
        documents(spark, texts, ids), "kept", "count", "tile", "signature"
    )
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(deduplicated_df.collect(), key=str) == sorted(
        docs.collect()[: len(retained_rows)], key=str
    )


def test_empty_table(spark):
    assert remove_near_duplicates(documents(spark, [])).collect() == []
