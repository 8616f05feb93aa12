"""Near-duplicate document detection using a chosen-path similarity join on word shingle sets.

1. Each document gets a MinHash signature, and documents with identical shingle sets are deduplicated.
2. Signatures are routed through the first level of several chosen-path trees. Most documents collide with no other
   document and drop out here.
3. A document similar to the pivot (smallest id) of one of its nodes is assigned to a block based on that pivot.
   Comparing within each block connects most of a duplicate group at linear cost, regardless of the group's size.
4. Nodes that still contain several groups are compared exhaustively if they are small, and split further otherwise.
   Nodes that are still large at the last level are tiled. Documents in the same group are never compared again.
5. Candidates with enough signature agreement are verified on their full shingle sets, one block pair at a time.

Tasks emit spanning edges and bitmasks of the documents to compare rather than all pairs, and no task holds more than
two blocks. The cost is quadratic only when many distinct documents all fall just below the similarity threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bit_get,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from crosswind.llm.chosen_paths import (
    MINHASH_BYTES,
    NUM_MINHASHES,
    ChosenPathForest,
    compute_minhash_signatures,
    minhash_at,
)
from crosswind.llm.ragged import RaggedArray, hash_words, mix64, build_shingle_sets
from crosswind.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    add_text_features,
    map_groups,
    valid_utf8_column,
)
from crosswind.operators.graphs import connected_components, find_local_components
from crosswind.sources.workspace import (
    materialize_lookup,
    materialize,
    materialize_with_metrics,
)

_BLOCK_SHINGLES = 500_000
_PREFILTER_MINHASHES = 32
_MAX_PIVOTS = 64
_SHINGLES_PER_MATMUL = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``words``-word shingle sets is at least ``threshold``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``words`` words is one shingle.
    """

    words: int = 5
    threshold: float = 0.8

    def sets(self, texts: pa.Array) -> RaggedArray:
        return build_shingle_sets(hash_words(RaggedArray.of_bytes(texts)), self.words)

    def reached(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    target_recall: float = 0.999,
    leaf_size: int = 256,
    levels: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Every match is verified on the full sets of 64-bit shingle hashes, and each true match is found with probability at
    least ``target_recall``. A node is compared once at most ``leaf_size`` of its documents are outside its largest
    group, or when the last of the ``levels`` is reached.

    Texts that are null or have no words never match. Rows with a null id never match either: they are kept and have a
    null component. Rows that share an id are treated as one document, which can match through any of its texts.
    """
    forest = ChosenPathForest(similarity.threshold, target_recall, levels)
    sketches = materialize(_compute_sketches(docs, similarity))
    duplicate_edges, unique_sketches = _deduplicate_shingle_sets(
        sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    )
    paths = _find_shared_paths(unique_sketches, forest)
    block_members = _assign_blocks(paths, unique_sketches, similarity, leaf_size)

    pivot_candidates = block_members.filter(size("pivots") > 0)
    pivot_candidates = pivot_candidates.selectExpr(
        "block AS tile", "explode(array_append(pivots, doc_id)) AS doc_id"
    )
    labels = materialize(
        connected_components(
            _verify_candidates(pivot_candidates, docs, similarity)
        ).toDF("doc_id", "label")
    )
    paths = paths.join(labels, "doc_id", "left").select(
        "node", "doc_id", coalesce("label", "doc_id").alias("label")
    )
    leaves = _split_into_leaves(paths, block_members, forest, leaf_size)
    cross_block_edges = _verify_candidates(
        _find_candidate_pairs(leaves, block_members, forest, similarity),
        docs,
        similarity,
    )

    components = connected_components(
        cross_block_edges.union(labels).union(duplicate_edges)
    ).toDF("doc_id", "component_id")
    component_id = coalesce("component_id", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the unmodified rows of ``docs`` with the smallest id in their group, deduplicated by id and text."""
    id_counts = (
        find_near_duplicate_groups(docs, similarity).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = materialize(id_counts.filter("NOT kept OR count > 1"))

    def join_on_doc_id(ids: DataFrame, how: str) -> DataFrame:
        ids = materialize_lookup(ids.select("doc_id"))
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)

    deduplicated_docs = join_on_doc_id(
        duplicate_ids.filter("kept"), "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return join_on_doc_id(duplicate_ids, "left_anti").union(deduplicated_docs)


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> Columns:
        shingle_sets = similarity.sets(texts)
        digests = np.stack(
            [
                shingle_sets.sums(hashes, np.uint64)
                for hashes in (shingle_sets.values, mix64(shingle_sets.values))
            ],
            axis=1,
        )
        return {
            "n_shingles": shingle_sets.sizes,
            "set_digest": RaggedArray.of_sizes(
                digests.ravel(), [2] * len(shingle_sets)
            ).as_binary(),
            "signature": compute_minhash_signatures(shingle_sets).as_binary(),
        }

    df = docs.select(col("doc_id").cast("bigint"), "text")
    return add_text_features(
        df,
        valid_utf8_column(),
        "n_shingles bigint, set_digest binary, signature binary",
        sketch_batch,
    ).drop("text")


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges from duplicates to the smallest id with the same shingle set, and the deduplicated sketches."""
    id_ranges = sketches.groupBy("set_digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    with_first_id = sketches.join(
        materialize_lookup(id_ranges.filter("first < last").drop("last")),
        "set_digest",
        "left",
    )
    unique_sketches = with_first_id.filter("first IS NULL OR first = doc_id").select(
        "doc_id", "n_shingles", "signature"
    )
    return (
        with_first_id.filter("first < doc_id").select("doc_id", "first"),
        unique_sketches,
    )


def _find_shared_paths(
    unique_sketches: DataFrame, forest: ChosenPathForest
) -> DataFrame:
    """Return each ``doc_id`` in a first-level ``node`` with several documents, and the node's smallest id as ``pivot``."""
    paths = forest.plant(unique_sketches.select("doc_id", "signature"))
    nodes = paths.groupBy("node").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    return materialize(
        paths.join(materialize(nodes.filter("pivot < last").drop("last")), "node")
    )


def _assign_blocks(
    paths: DataFrame,
    unique_sketches: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Return the sketches of the documents in ``paths``, each with its ``block`` and first few similar ``pivots``.

    Documents with the same first pivot share blocks of about ``block_size`` documents, or fewer if they are long.
    Blocks only determine where documents are compared, so checking a signature prefix is sufficient.
    """
    prefixes = unique_sketches.select(
        "doc_id",
        substring("signature", 1, _PREFILTER_MINHASHES * MINHASH_BYTES).alias("own"),
    )
    pairs = paths.select("doc_id", "pivot").distinct().join(prefixes, "doc_id")
    pairs = pairs.join(prefixes.toDF("pivot", "other"), "pivot")
    matching_positions = F.filter(
        lit(list(range(_PREFILTER_MINHASHES))),
        lambda i: minhash_at("own", i) == minhash_at("other", i),
    )
    is_similar = (col("pivot") < col("doc_id")) & (
        size(matching_positions) >= _PREFILTER_MINHASHES * similarity.threshold / 2
    )
    pivots = F.slice(array_sort(collect_set(when(is_similar, col("pivot")))), 1, 4)
    block_members = unique_sketches.join(
        pairs.groupBy("doc_id").agg(pivots.alias("pivots")), "doc_id"
    ).distinct()
    block_members = materialize(
        block_members.withColumn("anchor", coalesce(get("pivots", 0), "doc_id"))
    )

    num_blocks = ceil(
        greatest(count("*") / block_size, F.sum("n_shingles") / _BLOCK_SHINGLES)
    )
    skewed_anchors = materialize_lookup(
        block_members.groupBy("anchor")
        .agg(num_blocks.alias("parts"))
        .filter("parts > 1")
    )
    block_id = xxhash64(
        "anchor", pmod(xxhash64("doc_id", "signature"), coalesce("parts", lit(1)))
    )
    return (
        block_members.join(skewed_anchors, "anchor", "left")
        .withColumn("block", block_id)
        .drop("anchor", "parts")
    )


def _split_into_leaves(
    paths: DataFrame, block_members: DataFrame, forest: ChosenPathForest, leaf_size: int
) -> DataFrame:
    """Split nodes with several labels until they are small enough, and tile those that remain too large.

    Each output row is a document in a ``leaf``. Documents in the node's largest group are flagged as ``settled``,
    because they are already connected to each other.
    """
    terminal_paths = []
    for level in range(1, forest.levels + 1):
        paths = materialize(paths)
        nodes = paths.groupBy("node", "label").count().groupBy("node")
        nodes = nodes.agg(
            F.max(struct("count", "label")).alias("largest"),
            F.sum("count").alias("size"),
        )
        nodes = nodes.selectExpr(
            "node",
            "largest.label AS main",
            "largest.count AS inside",
            "size - inside AS outside",
        )
        nodes, metrics = materialize_with_metrics(
            nodes.filter("outside > 0"), most=F.max("outside")
        )
        paths_with_stats = paths.join(nodes, "node")
        is_small = col("outside") <= leaf_size
        if level == forest.levels or (metrics["most"] or 0) <= leaf_size:
            terminal_paths.append(paths_with_stats)
            break
        terminal_paths.append(paths_with_stats.filter(is_small))
        oversized_paths = paths_with_stats.filter(~is_small).select(
            "node", "doc_id", "label"
        )
        paths = forest.branch(
            oversized_paths.join(block_members.select("doc_id", "signature"), "doc_id")
        )

    # Unsettled buckets are numbered first and paired with every bucket. Settled buckets pair only with unsettled ones.
    is_settled = col("label") == col("main")
    doc_hash = xxhash64("doc_id")
    num_unsettled_buckets = ceil(col("outside") / leaf_size)
    num_settled_buckets = ceil(col("inside") / leaf_size)
    bucket = when(
        is_settled, num_unsettled_buckets + pmod(doc_hash, num_settled_buckets)
    ).otherwise(pmod(doc_hash, num_unsettled_buckets))
    partner_buckets = sequence(
        lit(0),
        num_unsettled_buckets + when(is_settled, 0).otherwise(num_settled_buckets) - 1,
    )
    leaf_id = xxhash64("node", least(bucket, "partner"), greatest(bucket, "partner"))
    exploded = reduce(DataFrame.unionByName, terminal_paths).withColumn(
        "partner", explode(partner_buckets)
    )
    return exploded.select(
        leaf_id.alias("leaf"), "doc_id", "label", is_settled.alias("settled")
    )


def _find_candidate_pairs(
    leaves: DataFrame,
    block_members: DataFrame,
    forest: ChosenPathForest,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compare signatures within each leaf, and assign both documents of a candidate pair to their block pair's ``tile``.

    Many leaves select the same documents, so each document is hashed to one of 64 slots in its block (``seat``), and a
    task only emits a bitmask of the slots that a tile needs (``seats``). Documents that share a slot with a candidate
    are compared too.
    """
    min_agreement = forest.least_agreement

    def compare_signatures(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[Columns]:
        batch = batch.sort_by([("leaf", "ascending"), ("settled", "ascending")])
        slots, labels, sizes = (
            batch[name].to_numpy() for name in ("seat", "label", "n_shingles")
        )
        block_ids, block_indices = np.unique(
            batch["block"].to_numpy(), return_inverse=True
        )
        minhashes = (
            RaggedArray.of_bytes(batch["signature"])
            .values.view(np.uint16)
            .reshape(-1, NUM_MINHASHES)
        )
        leaf_ends = np.repeat(offsets[1:], np.diff(offsets))
        active_rows = np.flatnonzero(~batch["settled"].to_numpy(zero_copy_only=False))
        distance = 1
        candidate_keys = []
        while len(
            active_rows := active_rows[active_rows + distance < leaf_ends[active_rows]]
        ):
            left, right = active_rows, active_rows + distance
            passes_size_filter = similarity.reached(
                np.minimum(sizes[left], sizes[right]),
                np.maximum(sizes[left], sizes[right]),
            )
            left = left[
                passes_size_filter
                & (labels[left] != labels[right])
                & (block_indices[left] != block_indices[right])
            ]
            left = left[
                (minhashes[left] == minhashes[left + distance]).sum(
                    axis=1, dtype=np.uint8
                )
                >= min_agreement
            ]
            for source, target in ((left, left + distance), (left + distance, left)):
                candidate_keys.append(
                    (block_indices[source] * len(block_ids) + block_indices[target])
                    * _MAX_PIVOTS
                    + slots[source]
                )
            distance += 1
        if candidate_keys:
            block_pairs, candidate_slots = np.divmod(
                np.unique(np.concatenate(candidate_keys)), _MAX_PIVOTS
            )
            block_pairs, pair_starts = np.unique(block_pairs, return_index=True)
            source, target = (
                block_ids[indices] for indices in np.divmod(block_pairs, len(block_ids))
            )
            yield {
                "tile": source ^ target,
                "block": source,
                "seats": np.bitwise_or.reduceat(1 << candidate_slots, pair_starts),
            }

    members_with_slot = block_members.drop("pivots").withColumn(
        "seat", pmod(F.hash("doc_id"), lit(_MAX_PIVOTS))
    )
    slot_masks = map_groups(
        leaves.join(members_with_slot, "doc_id"),
        "leaf",
        "tile bigint, block bigint, seats bigint",
        compare_signatures,
    )
    slot_masks = slot_masks.groupBy("tile", "block").agg(bit_or("seats").alias("seats"))
    return (
        members_with_slot.join(slot_masks, "block")
        .filter(bit_get("seats", "seat") == 1)
        .select("tile", "doc_id")
    )


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the full shingle sets within each ``tile``, and return edges from documents to their component's root."""

    def verify_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        doc_ids = batch["doc_id"].to_numpy()
        tile_byte_offsets = RaggedArray.of_bytes(batch["text"]).offsets[offsets[:-1]]
        chunk_bounds = [
            *np.unique(tile_byte_offsets // CHUNK_BYTES, return_index=True)[1],
            len(offsets) - 1,
        ]
        for tile_offsets in (
            offsets[first : last + 1]
            for first, last in zip(chunk_bounds, chunk_bounds[1:])
        ):
            shingle_sets = similarity.sets(
                batch["text"][tile_offsets[0] : tile_offsets[-1]]
            )
            pairs = [
                start
                + _find_similar_pairs(
                    shingle_sets.take(np.arange(start, end) - tile_offsets[0]),
                    similarity,
                )
                for start, end in zip(tile_offsets, tile_offsets[1:])
            ]
            nodes, roots = find_local_components(*doc_ids[np.concatenate(pairs).T])
            yield {"source": nodes[nodes != roots], "target": roots[nodes != roots]}

    candidate_texts = docs.select(
        col("doc_id").cast("bigint"), valid_utf8_column()
    ).join(materialize_lookup(candidates.distinct()), "doc_id")
    edges = map_groups(
        candidate_texts.repartition("tile").distinct(),
        "tile",
        "source bigint, target bigint",
        verify_batch,
    )
    return materialize(edges)


def _find_similar_pairs(
    shingle_sets: RaggedArray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return the row pairs that meet the threshold.

    Intersection sizes are computed by multiplying the incidence matrix of rows and shared shingles by its transpose.
    """
    sort_order = np.argsort(shingle_sets.values, kind="stable")
    shingles = shingle_sets.values[sort_order]
    row_indices = shingle_sets.owners[sort_order]
    is_repeat = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])[
        : len(shingles) + 1
    ]
    is_shared = is_repeat[:-1] | is_repeat[1:]
    row_indices = row_indices[is_shared]
    col_indices = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    overlap = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for first_col in range(0, col_indices.max(initial=-1) + 1, _SHINGLES_PER_MATMUL):
        start, end = np.searchsorted(
            col_indices, [first_col, first_col + _SHINGLES_PER_MATMUL]
        )
        incidence = np.zeros(
            (len(shingle_sets), col_indices[end - 1] + 1 - first_col), np.float32
        )
        incidence[row_indices[start:end], col_indices[start:end] - first_col] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    is_match = (overlap > 0) & similarity.reached(
        overlap, np.add.outer(shingle_sets.sizes, shingle_sets.sizes) - overlap
    )
    return np.argwhere(np.triu(is_match, 1))
