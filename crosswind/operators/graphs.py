"""Iterative algorithms on edge lists: connected components, PageRank, best paths and sparse linear systems.

Edges have a ``source`` and a ``target``. The iteration state is a DataFrame that is checkpointed to the shared
directory to truncate its lineage. Only a few aggregates per step are collected to the driver to check convergence.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, first, lit, when

from crosswind.sources.workspace import (
    checkpoint,
    choose_join_strategy,
    materialize_lookup,
    materialize,
    materialize_with_metrics,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STEPS_PER_CHECKPOINT = 6
_RELAXATIONS_PER_CHECKPOINT = 3


def find_local_components(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on in-memory edges and return the nodes and the lowest node ID in each one's component."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    sources, targets = endpoint_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[sources] != parent[targets]).any():
        left, right = parent[sources], parent[targets]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return nodes, nodes[parent]


def connected_components(
    edges: DataFrame, links_per_chunk: int = 1_000_000
) -> DataFrame:
    """Return each bigint ``node`` in ``edges`` with its ``component``, the lowest node ID it is connected to.

    Each pass contracts every chunk of edges to one root per local component. A node assigned to two roots
    produces an edge between them for the next pass, until no edges remain. Later passes range-partition their
    edges into partitions of about ``links_per_chunk``, so that every task has enough edges to contract.
    """

    def find_local_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        return pa.record_batch(
            list(find_local_components(*endpoints)), ["node", "root"]
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= links_per_chunk:
                yield find_local_roots(chunk)
                chunk = []
        if chunk:
            yield find_local_roots(chunk)

    pass_labels = []
    while True:
        roots = edges.select("source", "target").mapInArrow(
            contract_partition, "node bigint, root bigint"
        )
        # A node has at most one root per chunk, so this window has no hot keys.
        node_window = Window.partitionBy("node").orderBy("root")
        roots, metrics = materialize_with_metrics(
            roots.withColumn("component", first("root").over(node_window)),
            open=count(when(expr("root != component"), 1)),
        )
        pass_labels.append(roots.select("node", "component").distinct())
        if not metrics["open"]:
            break
        edges = (
            roots.filter("root != component")
            .selectExpr("root AS source", "component AS target")
            .distinct()
        )
        edges = edges.orderBy("source", "target").coalesce(
            math.ceil(metrics["open"] / links_per_chunk)
        )

    components = pass_labels.pop()
    for labels in reversed(pass_labels):
        merged = labels.join(
            materialize_lookup(components.toDF("component", "merged_into")),
            "component",
            "left",
        )
        components = merged.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return components


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Run PageRank to convergence on edges with a ``weight`` and return ``node`` and ``score``. Scores sum to 1.

    ``edges`` is read twice, so it should be cheap to scan.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, 0 * weight) AS (node, sent)"
    )
    nodes, metrics = checkpoint(
        endpoints.groupBy("node").agg(F.sum("sent").alias("sent")), count=count("*")
    )
    uniform_prob = 1 / max(metrics["count"], 1)
    transitions = materialize(
        _build_transition_matrix(edges, nodes, damping, uniform_prob)
    )

    scores = nodes.select("node", lit(uniform_prob).alias("score"))
    join_strategy = choose_join_strategy(scores)
    step_aggs = [
        expr("sum(share * score) AS score"),
        expr("max(if(source <=> target, score, 0)) AS before"),
    ]
    metric_aggs = {
        "change": expr("sum(abs(score - before))"),
        "mass": expr("sum(if(node IS NULL, 0, score))"),
    }
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = _propagate_messages(transitions, scores, join_strategy).agg(
                *step_aggs
            )
        scores, metrics = checkpoint(scores, **metric_aggs)
        if (metrics["change"] or 0) < tolerance:
            return scores.filter("node IS NOT NULL").select(
                "node", (col("score") / metrics["mass"]).alias("score")
            )


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Return the transition probability (``share``) from each ``source`` to each ``target``.

    Teleportation and the scores of dangling nodes are routed through a virtual node with a null ID. Each step is
    then a single join and sum, with no global total to collect in between. The virtual node has a self-loop of
    probability 0.5 to damp oscillation. Zero-probability self-loops keep every other node in the state table.
    """
    out_edges = edges.join(nodes.withColumnRenamed("node", "source"), "source")
    transitions = [
        out_edges.select(
            "source", "target", (damping * col("weight") / col("sent")).alias("share")
        ),
        nodes.select(
            "node", lit(None), when(col("sent") > 0, 1 - damping).otherwise(1.0)
        ),
        nodes.select(lit(None), "node", lit(uniform_prob / 2)),
        nodes.limit(1).select(lit(None), lit(None), lit(0.5)),
        nodes.select("node", "node", lit(0.0)),
    ]
    return reduce(DataFrame.union, transitions)


def _propagate_messages(
    edges: DataFrame, state: DataFrame, join_strategy: str
) -> GroupedData:
    """Join each edge to its source's state and group by target, which becomes the next state's ``node``."""
    return edges.join(state.hint(join_strategy), expr("source <=> node")).groupBy(
        expr("target AS node")
    )


def find_most_probable_paths(edges: DataFrame, start: DataFrame) -> DataFrame:
    """Return ``node``, ``chance`` and ``previous`` for the most probable path from ``start`` to each reachable node.

    Each edge has a probability (``chance``) below 1, and a path's probability is the product over its edges.
    The start node, given by the ``node`` column of ``start``, is included with a null ``previous``.
    """
    transitions = edges.select("source", "target", col("chance").alias("step"))
    self_loops = (
        edges.select("target")
        .union(start.select("node"))
        .distinct()
        .selectExpr("target", "target", "1D")
    )
    transitions = materialize(transitions.union(self_loops))
    join_strategy = choose_join_strategy(transitions.filter("source = target"))
    paths = materialize(
        start.selectExpr("node", "1D AS chance", "if(false, node, NULL) AS previous")
    )
    # Self-loops win ties, so a node is only updated when a strictly better path reaches it.
    candidate = expr(
        "struct(chance * step AS chance, source = target AS stayed, if(source = target, previous, source) AS previous)"
    )
    while True:
        for _ in range(_RELAXATIONS_PER_CHECKPOINT):
            paths = (
                _propagate_messages(transitions, paths, join_strategy)
                .agg(F.max(candidate).alias("best"))
                .select("node", "best.*")
            )
        paths, metrics = checkpoint(paths, improved=count_if(~col("stayed")))
        if not metrics["improved"]:
            return paths.drop("stayed")


def solve_conjugate_gradient(
    matrix: DataFrame, rhs: DataFrame, tolerance: float
) -> DataFrame:
    """Solve a positive definite system with the Jacobi-preconditioned conjugate gradient method.

    ``matrix`` holds the non-zero entries as ``source``, ``target`` and ``weight``, and ``rhs`` has ``node`` and
    ``value``. Returns ``node`` and ``solution`` once the Euclidean norm of the residual is at most ``tolerance``.
    """
    matrix = materialize(matrix)
    diagonal = matrix.filter("source = target").selectExpr(
        "source AS node", "weight AS diagonal"
    )
    initial_exprs = (
        "0D AS solution",
        "value AS residual",
        "value / diagonal AS direction",
    )
    state = materialize(
        rhs.join(diagonal, "node").selectExpr("node", "diagonal", *initial_exprs)
    )
    join_strategy = choose_join_strategy(state)
    # Pass each node's state through its diagonal entry to avoid joining it back after the matrix-vector product.
    state_aggs = [
        expr(f"sum(if(source = target, {name}, 0)) AS {name}")
        for name in state.columns[1:]
    ]
    dot_products = {
        "norm": expr("sqrt(sum(residual * residual))"),
        "scaled": expr("sum(residual * residual / diagonal)"),
        "curvature": expr("sum(direction * product)"),
        "mixed": expr("sum(residual * product / diagonal)"),
        "squared": expr("sum(product * product / diagonal)"),
    }
    while True:
        product_df = _propagate_messages(matrix, state, join_strategy).agg(
            expr("sum(weight * direction) AS product"), *state_aggs
        )
        state, metrics = checkpoint(product_df, **dot_products)
        if (metrics["norm"] or 0) <= tolerance:
            return state.select("node", "solution")
        alpha = metrics["scaled"] / metrics["curvature"]
        # Derive the next residual's norm from this pass's dot products to avoid a second pass.
        beta = (
            1
            + alpha
            * (alpha * metrics["squared"] - 2 * metrics["mixed"])
            / metrics["scaled"]
        )
        if not np.isfinite([alpha, beta]).all():
            raise ArithmeticError(
                "The system's values are too large to solve in double precision"
            )
        residual = col("residual") - alpha * col("product")
        state = state.withColumns(
            {
                "solution": col("solution") + alpha * col("direction"),
                "residual": residual,
                "direction": residual / col("diagonal") + beta * col("direction"),
            }
        ).drop("product")
