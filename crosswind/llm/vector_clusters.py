"""Clustering used to assign vectors to graph shards."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crosswind.llm.ragged import concat_ranges

_CENTROIDS_PER_CODEBOOK = 1024
_K_MEANS_ITERATIONS = 6
_ROWS_PER_MATMUL = 2048
# Centroids with a higher cosine similarity than this would split a group of near-duplicates across clusters.
_MAX_CENTROID_SIMILARITY = 0.9


def to_unit_vectors(column: pa.Array, dim: int) -> np.ndarray:
    """Convert a list column to a float64 matrix of L2-normalized rows, truncating or zero-padding lists to ``dim``."""
    column = pc.list_slice(column, 0, dim)
    sizes = pc.list_value_length(column).to_numpy()
    matrix = np.zeros((len(column), dim))
    matrix[np.repeat(np.arange(len(column)), sizes), concat_ranges(0, sizes)] = (
        pc.list_flatten(column).to_numpy()
    )
    # Scaling by a power of two first is exact, and avoids overflow and underflow when the components are squared.
    return _normalize_rows(
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    )


@dataclass(frozen=True)
class SphericalKMeans:
    """Spherical k-means with product quantization.

    Each codebook covers a subset of the dimensions, and a cluster is a combination of one centroid from each codebook.
    One codebook supports up to 1,024 clusters, two a million and three a billion, so the model stays small at any scale.
    """

    centre: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, count: int) -> SphericalKMeans:
        n_codebooks = min(
            max(math.ceil(math.log(count, _CENTROIDS_PER_CODEBOOK)), 1), sample.shape[1]
        )
        mean = sample.mean(axis=0)
        subspaces = np.array_split(
            (sample - mean).astype(np.float32), n_codebooks, axis=1
        )
        return cls(
            mean,
            [
                _fit_k_means(subvectors, math.ceil(count ** (1 / n_codebooks)))
                for subvectors in subspaces
            ],
        )

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the ids of each vector's ``count`` nearest clusters (or all, if there are fewer), nearest first."""
        cluster_ids = np.zeros((len(vectors), 1), np.int64)
        scores = np.zeros((len(vectors), 1), np.float32)
        subspaces = np.array_split(
            (vectors - self.centre).astype(np.float32), len(self.codebooks), axis=1
        )
        for subvectors, centroids in zip(subspaces, self.codebooks):
            centroid_scores, centroid_ids = _top_k(subvectors @ centroids.T, count)
            scores, top_indices = _top_k(
                (scores[:, :, None] + centroid_scores[:, None, :]).reshape(
                    len(vectors), -1
                ),
                count,
            )
            candidate_ids = (
                cluster_ids[:, :, None] * len(centroids) + centroid_ids[:, None, :]
            )
            cluster_ids = np.take_along_axis(
                candidate_ids.reshape(len(vectors), -1), top_indices, axis=1
            )
        return cluster_ids


def _fit_k_means(points: np.ndarray, count: int) -> np.ndarray:
    centroids = _deduplicate_centroids(_normalize_rows(points[: 4 * count]))[:count]
    blocks = np.array_split(points, math.ceil(len(points) / _ROWS_PER_MATMUL))
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = np.concatenate(
            [(block @ centroids.T).argmax(axis=1) for block in blocks]
        )
        sums = np.stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T],
            axis=1,
        )
        centroids = _deduplicate_centroids(
            _normalize_rows(sums[np.unique(assignments)].astype(np.float32))
        )
    return centroids


def _deduplicate_centroids(centroids: np.ndarray) -> np.ndarray:
    return centroids[
        ~np.tril(centroids @ centroids.T > _MAX_CENTROID_SIMILARITY, -1).any(axis=1)
    ]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _top_k(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    indices = np.argpartition(-scores, min(count, scores.shape[1]) - 1, axis=1)[
        :, :count
    ]
    indices = np.take_along_axis(
        indices,
        np.argsort(-np.take_along_axis(scores, indices, axis=1), axis=1),
        axis=1,
    )
    return np.take_along_axis(scores, indices, axis=1), indices
