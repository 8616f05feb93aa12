"""A flat proximity graph over the unit vectors of one shard (Vamana; Subramanya et al., 2019).

Edges are stored as a matrix with one row of neighbours per vector, padded with ``NO_NODE``. Searches are vectorised
across batches of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from crosswind.llm.ragged import RaggedArray, concat_ranges

NO_NODE = -1
BATCH_SIZE = 256

_EXPANSIONS_PER_STEP = 16_384
# The graph uses single precision, so its thresholds are this much looser than those used in later verification.
_COSINE_TOLERANCE = 1e-4


def find_medoid(vectors: np.ndarray) -> int:
    return int(np.argmax(vectors @ vectors.mean(axis=0)))


def build_neighbour_matrix(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Build a padded neighbour matrix for ``num_nodes`` nodes from an edge list sorted by source."""
    degrees = np.bincount(sources, minlength=num_nodes)
    edges = np.full((num_nodes, degrees.max(initial=1)), NO_NODE)
    edges[sources, concat_ranges(0, degrees)] = targets
    return edges


def build_graph(
    vectors: np.ndarray, threshold: float, degree: int, beam: int, alpha: float
) -> np.ndarray:
    """Insert vectors in growing batches: search for each, prune the visited nodes, and add reverse edges.

    A vector within ``threshold`` of an earlier one gets no reverse edges, since a large group of near-duplicates would
    saturate the nearby neighbour lists and beams. Range expansion still reaches it through the earlier vector.
    """
    edges = np.full((len(vectors), degree), NO_NODE)
    entry_point = find_medoid(vectors)
    pending = np.delete(np.arange(len(vectors)), entry_point)
    batch_size = 1
    while len(pending):
        new_nodes = pending[:batch_size]
        pending = pending[batch_size:]
        batch_size = min(2 * batch_size, BATCH_SIZE)
        edges[new_nodes] = _robust_prune(
            vectors,
            new_nodes,
            _greedy_search(vectors, edges, vectors[new_nodes], entry_point, beam),
            degree,
            alpha,
        )
        new_nodes = new_nodes[
            _cosines(vectors[new_nodes], vectors[edges[new_nodes, 0]]) < threshold
        ]

        sources = edges[new_nodes].ravel()
        targets = np.repeat(new_nodes, degree)
        sources, targets = sources[sources != NO_NODE], targets[sources != NO_NODE]
        nearest_first = np.lexsort(
            (-_cosines(vectors[sources], vectors[targets]), sources)
        )
        affected, rows = np.unique(sources[nearest_first], return_inverse=True)
        candidates = np.hstack(
            [
                edges[affected],
                build_neighbour_matrix(len(affected), rows, targets[nearest_first])[
                    :, :degree
                ],
            ]
        )
        for start in range(0, len(affected), BATCH_SIZE):
            chunk = slice(start, start + BATCH_SIZE)
            edges[affected[chunk]] = _robust_prune(
                vectors, affected[chunk], candidates[chunk], degree, alpha
            )
    return edges


def range_search(
    vectors: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    entry_point: int,
    threshold: float,
    beam: int,
) -> Iterator[np.ndarray]:
    """Yield, per query batch, a mask of the vectors found with cosine similarity of about ``threshold`` or more.

    A greedy search from ``entry_point`` locates each query's neighbourhood. The search then expands through every
    vector within twice the threshold angle, with no limit on the number of results.
    """
    neighbours = _add_reverse_edges(vectors, edges, threshold - _COSINE_TOLERANCE)
    expansion_threshold = 2 * threshold**2 - 1 - _COSINE_TOLERANCE
    for start in range(0, len(queries), BATCH_SIZE):
        batch = queries[start : start + BATCH_SIZE]
        seen, is_match = np.zeros((2, len(batch), len(vectors)), bool)
        visited = _greedy_search(vectors, edges, batch, entry_point, beam)
        rows = np.nonzero(visited != NO_NODE)[0]
        nodes = visited[visited != NO_NODE]
        stack = []
        while True:
            is_new = ~seen[rows, nodes]
            rows, nodes = np.divmod(
                np.unique(rows[is_new] * len(vectors) + nodes[is_new]), len(vectors)
            )
            cosines = _paired_cosines(batch, rows, vectors, nodes)
            seen[rows, nodes], is_match[rows, nodes] = (
                True,
                cosines >= threshold - _COSINE_TOLERANCE,
            )
            frontier = np.stack([rows, nodes])[:, cosines >= expansion_threshold]
            stack += [
                frontier[:, offset : offset + _EXPANSIONS_PER_STEP]
                for offset in range(0, frontier.shape[1], _EXPANSIONS_PER_STEP)
            ]
            if not stack:
                break
            rows, nodes = stack.pop()
            adjacent = neighbours.take(nodes)
            rows = np.repeat(rows, adjacent.sizes)
            nodes = adjacent.values
        yield is_match


def _greedy_search(
    vectors: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    entry_point: int,
    beam_width: int,
) -> np.ndarray:
    """Run a best-first beam search and return the nodes expanded for each query."""
    rows = np.arange(len(queries))[:, None]
    # The extra last column is indexed by NO_NODE (-1).
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, [entry_point, NO_NODE]] = True
    # An expanded node keeps its beam slot and score, but its id is replaced with NO_NODE.
    beam = np.full((len(queries), beam_width), NO_NODE)
    beam_scores = np.full((len(queries), beam_width), -np.inf, np.float32)
    beam[:, 0], beam_scores[:, 0] = entry_point, queries @ vectors[entry_point]
    expanded = []
    while (is_pending := beam != NO_NODE).any():
        best = np.where(is_pending, beam_scores, -np.inf).argmax(axis=1, keepdims=True)
        expanded.append(beam[rows, best])
        beam[rows, best] = NO_NODE
        candidates = edges[expanded[-1][:, 0]]
        candidates[seen[rows, candidates] | (expanded[-1] == NO_NODE)] = NO_NODE
        is_new = candidates != NO_NODE
        query_rows = np.nonzero(is_new)[0]
        nodes = candidates[is_new]
        scores = np.full(candidates.shape, -np.inf, np.float32)
        seen[query_rows, nodes], scores[is_new] = True, _paired_cosines(
            queries, query_rows, vectors, nodes
        )
        beam = np.hstack([beam, candidates])
        beam_scores = np.hstack([beam_scores, scores])
        top_k = np.argpartition(-beam_scores, beam_width - 1, axis=1)[:, :beam_width]
        beam = beam[rows, top_k]
        beam_scores = beam_scores[rows, top_k]
    return np.hstack(expanded)


def _robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each node's neighbours nearest first, skipping candidates ``alpha`` times closer to a selected one."""
    rows = np.arange(len(nodes))
    candidate_vectors = vectors[candidates]
    # For unit vectors, one minus the cosine is half the squared Euclidean distance.
    distance = np.where(
        candidates == NO_NODE,
        np.inf,
        1 - (candidate_vectors @ vectors[nodes, :, None])[:, :, 0],
    )
    scaled_pair_distance = alpha**2 * (
        1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    )
    edges = np.full((len(nodes), degree), NO_NODE)
    for slot in range(min(degree, candidates.shape[1])):
        nearest = distance.argmin(axis=1)
        edges[:, slot] = np.where(
            distance[rows, nearest] < np.inf, candidates[rows, nearest], NO_NODE
        )
        distance[scaled_pair_distance[rows, nearest] <= distance] = np.inf
        distance[rows, nearest] = np.inf
    return edges


def _add_reverse_edges(
    vectors: np.ndarray, edges: np.ndarray, threshold: float
) -> RaggedArray:
    """Return adjacency lists with a reverse edge added for every edge between near-duplicates."""
    sources = np.nonzero(edges != NO_NODE)[0]
    targets = edges[edges != NO_NODE]
    is_close = _paired_cosines(vectors, sources, vectors, targets) >= threshold
    sources, targets = np.concatenate([sources, targets[is_close]]), np.concatenate(
        [targets, sources[is_close]]
    )
    return RaggedArray.of_sizes(
        targets[np.argsort(sources, kind="stable")],
        np.bincount(sources, minlength=len(vectors)),
    )


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _paired_cosines(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    cosines = np.empty(len(left_rows), np.float32)
    chunk_size = 4 * BATCH_SIZE
    for start in range(0, len(left_rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        cosines[chunk] = _cosines(
            left.take(left_rows[chunk], axis=0), right.take(right_rows[chunk], axis=0)
        )
    return cosines
