"""Near-duplicate detection for embeddings, using range search over a sharded proximity graph.

1. Identical vectors are deduplicated into one node, and each node is routed to its nearest clusters.
2. A node is a member of its two nearest clusters. Each cluster builds a robust-pruned graph of its members, and a
   node's neighbour lists from these overlapping clusters are merged.
3. In each cluster it probes, a node searches the merged graph from the medoid, expanding through all nodes in range.
4. Candidate pairs are verified in double precision. Each pair is owned by exactly one cluster, so tasks emit link
   counts and spanning edges instead of pairs.
5. Blocks of nodes are compared with all other nodes by brute force, until enough of them have links. If recall on
   this sample is too low, the search is retried with wider parameters.

Oversized clusters are split into partitions that are searched pairwise, which bounds the size of each task. Run time,
but not memory, grows with the number of links between distinct vectors, since every link is counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    forall,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from crosswind.llm.ragged import RaggedArray
from crosswind.llm.tasks import Columns, map_batches, share
from crosswind.llm.vector_clusters import SphericalKMeans, to_unit_vectors
from crosswind.llm.vector_graph import (
    BATCH_SIZE,
    NO_NODE,
    build_graph,
    build_neighbour_matrix,
    find_medoid,
    range_search,
)
from crosswind.operators.graphs import connected_components, find_local_components
from crosswind.sources.workspace import (
    materialize_lookup,
    materialize,
    materialize_with_metrics,
)

# Two hashes identify a distinct vector. Within a single shard, the first is sufficient.
_NODE_KEY_COLUMNS = ["node", "check"]
_CLUSTERS_PER_NODE = 2
_MAX_SEARCH_WIDENINGS = 4


@dataclass(frozen=True)
class GraphIndexConfig:
    """Parameters for building and searching the graph index.

    Each cluster has about ``shard_size`` members, and each node searches its ``probes`` nearest clusters. Centroids
    are fitted on at most ``fit_sample`` vectors, but all vectors are indexed. The recall audit compares blocks of
    about ``audit_sample`` nodes with all nodes until ``audit_linked`` of them have a link or no blocks remain, so it
    costs more when links are rare.
    """

    shard_size: int = 2048
    probes: int = 4
    degree: int = 24
    beam: int = 24
    alpha: float = 1.2
    fit_sample: int = 16_384
    audit_sample: int = 2048
    least_recall: float = 0.95
    audit_linked: int = 100


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    index: GraphIndexConfig = GraphIndexConfig(),
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``threshold``, returning one row per input row.

    The output columns are ``vec_id``, ``n_links`` (the number of directly linked rows), ``component_id`` (the smallest
    reachable id), ``kept`` and ``audited_recall`` (the fraction of true links found for the audited nodes). The job
    fails if recall stays below ``index.least_recall``. The audit covers vectors of the median dimension; if no two
    distinct vectors among them are linked, recall is undefined and reported as null.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Rows with a null
    id are not linked either; they are kept and have no component. Vectors of different dimensions are not linked.
    Duplicate rows link to each other, and rows with the same id belong to the same component.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    key_columns = [
        when(is_valid, xxhash64(lit(name), "embedding")).alias(name)
        for name in _NODE_KEY_COLUMNS
    ]
    rows = vectors.select(col("vec_id").cast("bigint"), "embedding").select(
        "*", *key_columns
    )
    nodes = rows.filter("node IS NOT NULL").groupBy(*_NODE_KEY_COLUMNS, "embedding")
    nodes = nodes.agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    nodes, metrics = materialize_with_metrics(
        nodes, count=count("*"), length=percentile_approx(size("embedding"), 0.5)
    )

    matches, recall = _search_with_recall_audit(
        nodes, metrics["count"], metrics["length"] or 1, threshold, index
    )
    spanning_edges = matches.filter("first_id != root").selectExpr(
        "first_id AS source", "root AS target"
    )
    link_counts = nodes.drop("embedding").join(
        matches.groupBy(*_NODE_KEY_COLUMNS).agg(F.sum("links").alias("links")),
        _NODE_KEY_COLUMNS,
        "left",
    )
    linked_nodes = materialize(link_counts.filter("copies > 1 OR links > 0"))
    rows = materialize(
        rows.drop("embedding").join(linked_nodes, _NODE_KEY_COLUMNS, "left")
    )
    duplicate_edges = rows.filter("first_id < vec_id").select("vec_id", "first_id")
    components = connected_components(spanning_edges.union(duplicate_edges)).toDF(
        "vec_id", "component_id"
    )
    component_id = coalesce("component_id", "vec_id")
    return rows.join(components, "vec_id", "left").select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )


def _search_with_recall_audit(
    nodes: DataFrame,
    num_nodes: int,
    dim: int,
    threshold: float,
    index: GraphIndexConfig,
) -> tuple[DataFrame, float | None]:
    sample = to_unit_vectors(
        _sample_nodes(nodes, num_nodes, index.fit_sample)["embedding"], dim
    )
    num_clusters = max(math.ceil(num_nodes * _CLUSTERS_PER_NODE / index.shard_size), 1)
    kmeans = SphericalKMeans.fit(
        sample if len(sample) else np.zeros((1, dim)), num_clusters
    )
    auditable_nodes = nodes.filter(size("embedding") == dim)
    ground_truth = _sample_ground_truth(
        auditable_nodes, num_nodes, dim, threshold, index
    )
    for _ in range(_MAX_SEARCH_WIDENINGS + 1):
        routed = _route_to_clusters(nodes, kmeans, dim, index)
        oversized = _find_oversized_clusters(routed, index)
        graph = _build_merged_graph(
            _assign_cluster_partitions(routed, oversized), threshold, index
        )
        # Join the neighbour lists before exploding nodes by cluster, so the join shuffles each vector only once.
        matches = materialize(
            _search_clusters(
                _assign_cluster_partitions(
                    routed.join(graph, _NODE_KEY_COLUMNS), oversized
                ),
                threshold,
                index,
            )
        )
        recall = _estimate_recall(matches, ground_truth)
        if recall is None or recall >= index.least_recall:
            return matches, recall
        index = replace(
            index, probes=2 * index.probes, degree=index.degree + 8, beam=2 * index.beam
        )
    raise RuntimeError(
        f"The graph finds only {recall:.1%} of the audited links; use larger shards or more probes"
    )


def _sample_nodes(nodes: DataFrame, num_nodes: int, sample_size: int) -> pa.Table:
    """Return a deterministic, hash-based sample of at most ``sample_size`` nodes."""
    sampled = nodes.filter(
        pmod("node", lit(max(math.ceil(num_nodes / sample_size), 1))) == 0
    )
    return sampled.orderBy(*_NODE_KEY_COLUMNS).limit(sample_size).toArrow()


def _route_to_clusters(
    nodes: DataFrame, kmeans: SphericalKMeans, dim: int, index: GraphIndexConfig
) -> DataFrame:
    """Add a ``clusters`` column listing the clusters each node probes, nearest first."""
    broadcast_kmeans = share(nodes.sparkSession, kmeans)

    def find_nearest_clusters(embeddings):
        blocks = (
            embeddings[start : start + 8 * BATCH_SIZE]
            for start in range(0, len(embeddings), 8 * BATCH_SIZE)
        )
        nearest = np.vstack(
            [
                broadcast_kmeans.value.nearest(
                    to_unit_vectors(block, dim), index.probes
                )
                for block in blocks
            ]
        )
        return RaggedArray.of_sizes(
            nearest.ravel(), [nearest.shape[1]] * len(nearest)
        ).as_lists()

    routed = nodes.withColumn(
        "clusters", arrow_udf(find_nearest_clusters, "array<bigint>")("embedding")
    )
    clusters_by_dim = transform(
        "clusters", lambda cluster: xxhash64(cluster, size("embedding"))
    )
    return materialize(routed.withColumn("clusters", clusters_by_dim))


def _find_oversized_clusters(routed: DataFrame, index: GraphIndexConfig) -> DataFrame:
    """Return each ``cluster`` that is too large for one task, with the number of ``parts`` to split it into."""
    num_parts = ceil(count("*") / (3 * index.shard_size))
    part_counts = (
        routed.select(explode("clusters").alias("cluster"))
        .groupBy("cluster")
        .agg(num_parts.alias("parts"))
    )
    return materialize_lookup(part_counts.filter("parts > 1"))


def _assign_cluster_partitions(routed: DataFrame, oversized: DataFrame) -> DataFrame:
    """Explode nodes to one row per probed ``cluster``, with its probe ``rank`` and partition (``part`` of ``parts``)."""
    assignments = routed.select("*", posexplode("clusters").alias("rank", "cluster"))
    assignments = assignments.join(oversized, "cluster", "left").fillna(1, ["parts"])
    return assignments.withColumn("part", pmod("check", "parts"))


def _build_merged_graph(
    assignments: DataFrame, threshold: float, index: GraphIndexConfig
) -> DataFrame:
    """Build a graph per cluster and merge each node's ``neighbours`` across the clusters it is a member of.

    A node gets one list per probed cluster, containing only the neighbours that also probe that cluster.
    """

    def build_shard_graph(members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        edges = build_graph(
            _embedding_matrix(members).astype(np.float32),
            threshold,
            index.degree,
            index.beam,
            index.alpha,
        )
        return members.select(_NODE_KEY_COLUMNS).append_column(
            "by_rank", _neighbours_by_rank(members, edges)
        )

    def merge_neighbours(_: Column, rank: Column) -> Column:
        return array_sort(
            array_distinct(flatten(transform("graphs", lambda by_rank: by_rank[rank])))
        )

    members = assignments.filter(col("rank") < _CLUSTERS_PER_NODE).select(
        "cluster", "part", *_NODE_KEY_COLUMNS, "embedding", "clusters"
    )
    schema = "node bigint, check bigint, by_rank array<array<int>>"
    neighbour_lists = _repartition_and_group(members, "cluster", "part").applyInArrow(
        build_shard_graph, schema
    )
    neighbour_lists = neighbour_lists.groupBy(*_NODE_KEY_COLUMNS).agg(
        collect_list("by_rank").alias("graphs")
    )
    return neighbour_lists.select(
        *_NODE_KEY_COLUMNS,
        transform(col("graphs")[0], merge_neighbours).alias("neighbours"),
    )


def _neighbours_by_rank(members: pa.Table, edges: np.ndarray) -> pa.Array:
    clusters = _cluster_matrix(members)
    shares_cluster = np.zeros((*clusters.shape, edges.shape[1]), bool)
    for probed in clusters.T:
        shares_cluster |= clusters[:, :, None] == probed[edges][:, None, :]
    shares_cluster &= (edges != NO_NODE)[:, None, :]
    neighbour_ids = np.broadcast_to(
        _short_node_ids(members)[edges][:, None, :], shares_cluster.shape
    )[shares_cluster]
    neighbour_lists = RaggedArray.of_sizes(
        neighbour_ids, shares_cluster.sum(axis=2).ravel()
    ).as_lists()
    return pa.ListArray.from_arrays(
        np.arange(0, len(neighbour_lists) + 1, clusters.shape[1], np.int32),
        neighbour_lists,
    )


def _short_node_ids(rows: pa.Table) -> np.ndarray:
    """Truncate node hashes to 32 bits, which is enough for the few thousand nodes in a partition.

    A rare collision misdirects an edge but never creates a false link.
    """
    return rows["node"].to_numpy().astype(np.int32)


def _cluster_matrix(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["clusters"]).to_numpy().reshape(len(rows), -1)


def _search_clusters(
    assignments: DataFrame, threshold: float, index: GraphIndexConfig
) -> DataFrame:
    """Search each tile (a pair of partitions of one cluster) and return one row per tile and linked node.

    ``links`` counts the rows linked to the node in that tile, and ``root`` is the id of its local component's root.
    """

    def search_tile(key: tuple, tile: pa.Table) -> pa.Table:
        cluster, low, high = (value.as_py() for value in key)
        tile = tile.sort_by([("part", "ascending"), ("node", "ascending")])
        vectors = _embedding_matrix(tile)
        boundary = int(np.searchsorted(tile["part"].to_numpy(), high))
        low_slice = slice(0, boundary)
        high_slice = slice(boundary, len(tile))
        candidate_bits = np.zeros((len(tile), math.ceil(len(tile) / 8)), np.uint8)
        for query_slice, target_slice in (
            [(high_slice, high_slice)]
            if low == high
            else [(low_slice, high_slice), (high_slice, low_slice)]
        ):
            row = query_slice.start
            for mask in _search_partition(
                tile[target_slice],
                vectors[target_slice],
                vectors[query_slice],
                threshold,
                index.beam,
            ):
                mask = np.pad(
                    mask, [(0, 0), (target_slice.start, len(tile) - target_slice.stop)]
                )
                candidate_bits[row : row + len(mask)] = np.packbits(mask, axis=1)
                row += len(mask)
        return _verify_pairs(tile, vectors, candidate_bits, cluster, threshold)

    tiles = assignments.withColumn("neighbours", col("neighbours")[col("rank")])
    tiles = tiles.withColumn("partner", explode(sequence(lit(0), col("parts") - 1)))
    tiles = tiles.withColumns(
        {"low": least("part", "partner"), "high": greatest("part", "partner")}
    )
    schema = "node bigint, check bigint, first_id bigint, links bigint, root bigint"
    return _repartition_and_group(tiles, "cluster", "low", "high").applyInArrow(
        search_tile, schema
    )


def _repartition_and_group(df: DataFrame, *keys: str):
    """Group by ``keys`` over a fixed number of partitions.

    Spark would otherwise coalesce partitions by byte size, which underestimates the compute cost.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    ).groupBy(*keys)


def _embedding_matrix(rows: pa.Table) -> np.ndarray:
    return to_unit_vectors(rows["embedding"], len(rows["embedding"][0]))


def _search_partition(
    partition: pa.Table,
    vectors: np.ndarray,
    queries: np.ndarray,
    threshold: float,
    beam: int,
) -> Iterator[np.ndarray]:
    """Range-search the subgraph induced by one partition's nodes, starting from the medoid of its cluster members."""
    members = np.flatnonzero(partition["rank"].to_numpy() < _CLUSTERS_PER_NODE)
    if len(members):
        neighbour_lists = partition["neighbours"].combine_chunks()
        vectors = vectors.astype(np.float32)
        targets = (
            pc.index_in(neighbour_lists.flatten(), pa.array(_short_node_ids(partition)))
            .fill_null(-1)
            .to_numpy()
        )
        sources = np.repeat(
            np.arange(len(partition)), pc.list_value_length(neighbour_lists)
        )
        edges = build_neighbour_matrix(
            len(partition), sources[targets >= 0], targets[targets >= 0]
        )
        entry_point = members[find_medoid(vectors[members])]
        yield from range_search(
            vectors, edges, queries.astype(np.float32), entry_point, threshold, beam
        )


def _verify_pairs(
    tile: pa.Table,
    vectors: np.ndarray,
    candidate_bits: np.ndarray,
    cluster: int,
    threshold: float,
) -> pa.Table:
    """Count links and find local components from the candidate pairs found in either direction.

    Only pairs that meet ``threshold`` and are owned by ``cluster`` are included.
    """
    copies = tile["copies"].to_numpy()
    first_id = tile["first_id"].to_numpy()
    clusters = _cluster_matrix(tile)
    link_counts = np.zeros(len(tile), np.int64)
    all_nodes = np.arange(len(tile))
    roots = all_nodes
    for start in range(0, len(tile), BATCH_SIZE):
        forward = np.unpackbits(
            candidate_bits[start : start + BATCH_SIZE], axis=1, count=len(tile)
        )
        reverse = np.unpackbits(
            candidate_bits[:, start // 8 : (start + BATCH_SIZE) // 8],
            axis=1,
            count=len(forward),
        ).T
        is_candidate = np.triu(forward | reverse, start + 1).astype(bool)
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        is_match = is_candidate[np.ix_(rows, columns)] & (
            vectors[start + rows] @ vectors[columns].T >= threshold
        )
        left = start + rows[np.nonzero(is_match)[0]]
        right = columns[np.nonzero(is_match)[1]]
        is_owned = _select_owner_cluster(clusters, left, right) == cluster
        left, right = left[is_owned], right[is_owned]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = find_local_components(
            np.concatenate([all_nodes, left]), np.concatenate([roots, right])
        )[1]
    result = (
        tile.select([*_NODE_KEY_COLUMNS, "first_id"])
        .append_column("links", [link_counts])
        .append_column("root", [first_id[roots]])
    )
    return result.filter(link_counts > 0)


def _select_owner_cluster(
    clusters: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Select each pair's owner from the clusters both nodes probe, by best rank for either node, then for the other."""
    no_cluster = np.iinfo(np.int64).max
    owners = np.full(len(left), no_cluster)
    unassigned = np.arange(len(left))
    for min_rank, max_rank in zip(*np.triu_indices(clusters.shape[1])):
        for nodes_a, nodes_b in (
            (left[unassigned], right[unassigned]),
            (right[unassigned], left[unassigned]),
        ):
            common_cluster = np.where(
                clusters[nodes_a, min_rank] == clusters[nodes_b, max_rank],
                clusters[nodes_a, min_rank],
                no_cluster,
            )
            owners[unassigned] = np.minimum(owners[unassigned], common_cluster)
        unassigned = unassigned[owners[unassigned] == no_cluster]
    return owners


def _sample_ground_truth(
    nodes: DataFrame,
    num_nodes: int,
    dim: int,
    threshold: float,
    index: GraphIndexConfig,
) -> DataFrame:
    """Compute ``true_links`` block by block, until enough nodes have links or all nodes have been audited."""
    num_blocks = math.ceil(num_nodes / index.audit_sample)
    linked_rows = []
    for block in range(num_blocks):
        audit_nodes = nodes.filter(pmod("check", lit(num_blocks)) == block).toArrow()
        if len(audit_nodes):
            linked_rows += _count_true_links(nodes, audit_nodes, dim, threshold)
        if len(linked_rows) >= index.audit_linked:
            break
    return nodes.sparkSession.createDataFrame(
        linked_rows, "node bigint, check bigint, true_links bigint"
    )


def _count_true_links(
    nodes: DataFrame, audit_nodes: pa.Table, dim: int, threshold: float
) -> list[Row]:
    """Count each audited node's ``true_links`` by blockwise brute force, omitting nodes without links."""
    audit_keys = {name: audit_nodes[name].to_numpy() for name in _NODE_KEY_COLUMNS}
    broadcast_queries = share(
        nodes.sparkSession, to_unit_vectors(audit_nodes["embedding"], dim)
    )

    def count_links(batch: pa.RecordBatch) -> Iterator[Columns]:
        link_counts = np.zeros(len(broadcast_queries.value), np.int64)
        for block in (
            batch[start : start + 2 * BATCH_SIZE]
            for start in range(0, len(batch), 2 * BATCH_SIZE)
        ):
            query_rows, match_rows = np.nonzero(
                broadcast_queries.value @ to_unit_vectors(block["embedding"], dim).T
                >= threshold
            )
            is_other_node = (
                audit_keys["node"][query_rows] != block["node"].to_numpy()[match_rows]
            )
            np.add.at(
                link_counts,
                query_rows,
                block["copies"].to_numpy()[match_rows] * is_other_node,
            )
        yield {
            name: values[link_counts > 0]
            for name, values in {**audit_keys, "links": link_counts}.items()
        }

    partial_counts = map_batches(
        nodes, "node bigint, check bigint, links bigint", count_links
    )
    linked_rows = (
        partial_counts.groupBy(*_NODE_KEY_COLUMNS)
        .agg(F.sum("links").alias("true_links"))
        .collect()
    )
    broadcast_queries.unpersist()
    return linked_rows


def _estimate_recall(matches: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the lower of overall link recall and mean per-node recall, so that large groups cannot mask misses."""
    audited_counts = (
        matches.join(broadcast(ground_truth), _NODE_KEY_COLUMNS, "left_semi")
        .groupBy(*_NODE_KEY_COLUMNS)
        .agg(F.sum("links").alias("links"))
    )
    found_links: Column = zeroifnull("links")
    recall = least(
        F.sum(found_links) / F.sum("true_links"),
        avg(found_links / col("true_links")),
        lit(1.0),
    )
    return (
        ground_truth.join(audited_counts, _NODE_KEY_COLUMNS, "left")
        .select(when(count("*") > 0, recall))
        .collect()[0][0]
    )
