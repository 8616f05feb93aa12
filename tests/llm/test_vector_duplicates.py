import math

import numpy as np

from crosswind.llm.vector_clusters import SphericalKMeans
from crosswind.llm.vector_duplicates import (
    GraphIndexConfig,
    find_near_duplicate_vectors,
)
from crosswind.llm.vector_graph import NO_NODE, build_graph, find_medoid, range_search
from tests.llm.corpus import find_connected_components, with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosines(rng, vectors, cosines):
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    noise = rng.normal(size=vectors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def generate_vectors_with_duplicates(num_vectors, num_pairs, cluster_size):
    """Generate random vectors, pairs on both sides of the threshold, and a dense cluster of near and exact duplicates."""
    rng = np.random.default_rng(4)
    base_vectors = l2_normalize(rng.normal(size=(num_vectors, 48)))
    paired_vectors = rotate_to_cosines(
        rng, base_vectors[:num_pairs], rng.uniform(0.94, 0.98, num_pairs)
    )
    near_duplicates = rotate_to_cosines(
        rng, base_vectors[[-1] * cluster_size], rng.uniform(0.96, 1, cluster_size)
    )
    return rng.permutation(
        np.vstack(
            [
                base_vectors,
                paired_vectors,
                near_duplicates,
                near_duplicates[: cluster_size // 4],
            ]
        )
    )


def search(spark, vectors, index_config):
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    return (
        find_near_duplicate_vectors(df, index=index_config).orderBy("vec_id").toPandas()
    )


def test_range_search_on_single_graph_has_high_recall():
    vectors = generate_vectors_with_duplicates(1500, 300, 400).astype(np.float32)
    edges = build_graph(vectors, 0.95, degree=24, beam=24, alpha=1.2)
    matches = np.vstack(
        list(range_search(vectors, edges, vectors, find_medoid(vectors), 0.95, beam=24))
    )
    ground_truth = vectors @ vectors.T >= 0.95
    assert (
        (matches & ground_truth).sum(axis=1) / ground_truth.sum(axis=1)
    ).mean() > 0.98
    assert all(
        len(set(row) - {NO_NODE, node}) == (row != NO_NODE).sum()
        for node, row in enumerate(edges)
    )


def test_pruning_drops_occluded_neighbours():
    angles = np.random.default_rng(0).permutation(200) * 2 * math.pi / 200
    circle = np.stack([np.cos(angles), np.sin(angles)], axis=1).astype(np.float32)
    assert (build_graph(circle, 1.0, degree=24, beam=24, alpha=1.0) != NO_NODE).sum(
        axis=1
    ).mean() < 4


def test_codebooks_stay_small_for_many_clusters():
    vectors = generate_vectors_with_duplicates(3000, 0, 0)
    kmeans = SphericalKMeans.fit(vectors, 40_000)
    nearest = kmeans.nearest(vectors, 4)
    assert sum(map(len, kmeans.codebooks)) <= 400
    assert len(set(nearest[:, 0])) > 2500 and all(len(set(row)) == 4 for row in nearest)


def test_sharded_search_on_skewed_data_matches_brute_force(spark):
    vectors = generate_vectors_with_duplicates(800, 200, 500)
    ground_truth = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    component_ids = np.array(
        list(
            find_connected_components(
                range(len(vectors)), np.argwhere(ground_truth).tolist()
            ).values()
        )
    )
    result = search(spark, vectors, GraphIndexConfig(shard_size=150))
    assert (
        result.n_links <= ground_truth.sum(axis=1)
    ).all() and result.n_links.sum() % 2 == 0
    assert result.n_links.sum() > 0.98 * ground_truth.sum()
    assert (component_ids[result.component_id] == component_ids).all() and (
        result.component_id == component_ids
    ).mean() > 0.99
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_low_audited_recall_widens_search(spark):
    vectors = generate_vectors_with_duplicates(500, 500, 0)
    result = search(
        spark, vectors, GraphIndexConfig(shard_size=50, probes=1, least_recall=0.85)
    )
    recall = result.n_links.sum() / ((vectors @ vectors.T >= 0.95).sum() - len(vectors))
    assert recall >= 0.85 and math.isclose(recall, result.audited_recall[0])


def test_recall_audit_keeps_sampling_when_links_are_rare(spark):
    vectors = generate_vectors_with_duplicates(600, 30, 0)
    result = search(
        spark,
        vectors,
        GraphIndexConfig(
            shard_size=20, probes=1, fit_sample=100, audit_sample=100, least_recall=0
        ),
    )
    recall = result.n_links.sum() / ((vectors @ vectors.T >= 0.95).sum() - len(vectors))
    assert recall < 1 and math.isclose(recall, result.audited_recall[0])


def test_audited_recall_is_null_without_links(spark):
    result = search(
        spark,
        generate_vectors_with_duplicates(60, 0, 0),
        GraphIndexConfig(audit_sample=30),
    )
    assert result.audited_recall.isna().all() and result.kept.all()


def test_handles_edge_case_vectors_and_duplicate_rows(spark):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2 + [[1.0, 2.0, 0.0], [-1.0, -2.0]]
    duplicates = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-300, 2.1e-300]),
    ]
    df = spark.createDataFrame(
        [
            *enumerate(singletons),
            *duplicates,
            (30, [5.0]),
            (31, [7.0]),
            (None, [1.0, 2.0]),
        ],
        SCHEMA,
    )
    result = (
        find_near_duplicate_vectors(with_clashing_columns(df, "node", "copies", "kept"))
        .orderBy("vec_id")
        .collect()
    )
    assert [row[:4] for row in result] == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(singletons))),
        *((vec_id, 3, 20, vec_id == 20) for vec_id, _ in duplicates),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_empty_table(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )
