"""Chosen-path trees over MinHash signatures (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples random signature positions, 1 / threshold of them on average, and routes each of its documents
to the child keyed by the document's MinHash value at each sampled position. Two documents at the similarity threshold
therefore share about one path at any depth, while less similar documents diverge.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, pmod, substring, when, xxhash64

from crosswind.llm.ragged import RaggedArray, mix64

NUM_MINHASHES = 128
MINHASH_BYTES = 2

_STEPS_PER_LEVEL = 4
_SAMPLING_RESOLUTION = 1 << 20


def compute_minhash_signatures(hash_sets: RaggedArray) -> RaggedArray:
    """Compute ``NUM_MINHASHES`` 16-bit MinHash values for each set of hashes. Empty sets get an empty signature."""
    non_empty = hash_sets.sizes > 0
    starts = hash_sets.offsets[:-1][non_empty]
    elements = hash_sets.values.astype(np.uint32) | np.uint32(1)
    multipliers = mix64(np.arange(NUM_MINHASHES)).astype(np.uint32) | np.uint32(1)
    minhashes = np.stack(
        [
            np.minimum.reduceat(elements * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    return RaggedArray.of_sizes(
        mix64(minhashes.ravel()).astype(np.uint16), non_empty * NUM_MINHASHES
    )


def minhash_at(signature_col: str, position: Column) -> Column:
    return substring(
        signature_col, (MINHASH_BYTES * position + 1).cast("int"), lit(MINHASH_BYTES)
    )


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized so that a pair with similarity ``threshold`` collides with probability ``target_recall``.

    This is the worst case, where the pair's nodes stay oversized through all ``levels``. Other pairs have higher recall.
    """

    threshold: float
    target_recall: float
    levels: int

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.target_recall < 1 and self.levels >= 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], target_recall in (0, 1), and levels must be at least 1"
            )

    @cached_property
    def _agreement_chances(self) -> np.ndarray:
        """Binomial distribution of the number of matching MinHash values for a pair at the threshold."""
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(NUM_MINHASHES, n) * p**n * q ** (NUM_MINHASHES - n)
                for n in range(NUM_MINHASHES + 1)
            ]
        )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum matching MinHash values for a pair to be verified. Uses a tenth of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances), (1 - self.target_recall) / 10
            )
        )

    @cached_property
    def trees(self) -> int:
        base_fanout, extra_prob = divmod(1 / self.threshold, 1)
        match_rate = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
        collision_prob = np.ones(NUM_MINHASHES + 1)
        for _ in range(self.levels * _STEPS_PER_LEVEL):
            miss_prob = 1 - match_rate * collision_prob
            collision_prob = 1 - miss_prob**base_fanout * (
                1 - extra_prob + extra_prob * miss_prob
            )
        collision_prob[: self.least_agreement] = 0
        num_trees = 1
        while (
            self._agreement_chances @ (1 - collision_prob) ** num_trees
            > 1 - self.target_recall
        ):
            num_trees += 1
        return num_trees

    def plant(self, signatures_df: DataFrame) -> DataFrame:
        """Explode each row with a ``signature`` into one row per first-level ``node`` that it reaches."""
        return self.branch(
            signatures_df.withColumn(
                "node", explode(expr(f"sequence(1L, {self.trees}L)"))
            )
        )

    def branch(self, paths_df: DataFrame) -> DataFrame:
        """Route rows with a ``node`` and a ``signature`` to their nodes on the next level."""
        base_fanout, extra_prob = divmod(1 / self.threshold, 1)
        base_children, extended_children = (
            lit(list(range(int(base_fanout) + extra))) for extra in (0, 1)
        )
        has_extra_child = (
            pmod(xxhash64("node"), lit(_SAMPLING_RESOLUTION))
            < extra_prob * _SAMPLING_RESOLUTION
        )
        branch_hash = xxhash64("node", "child")
        child_node = xxhash64(
            branch_hash, minhash_at("signature", pmod(branch_hash, lit(NUM_MINHASHES)))
        )
        for _ in range(_STEPS_PER_LEVEL):
            paths_df = paths_df.withColumn(
                "child",
                explode(
                    when(has_extra_child, extended_children).otherwise(base_children)
                ),
            )
            paths_df = paths_df.withColumn("node", child_node)
        return paths_df.drop("child", "signature")
