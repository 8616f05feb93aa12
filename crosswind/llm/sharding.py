"""Size-balanced sharding by range partitioning on sampled splitters.

Keys are sampled with probability proportional to their byte size, and the sample quantiles split the key space into
many more ranges than there are shards. Exact range sizes are then computed, and oversized ranges are resampled and
split again. Each shard is a sequence of adjacent ranges. Rows are processed only with built-in Spark functions.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_mod,
    when,
    xxhash64,
)

from crosswind.llm.tasks import unique_column_name
from crosswind.sources.workspace import (
    materialize_lookup,
    materialize,
    materialize_with_metrics,
)

RECORD_OVERHEAD_BYTES = 8

_RANGES_PER_BOUNDARY = 32
_SAMPLES_PER_RANGE = 16
# Rows are sorted by key, then by a 63-bit hash of their id, which lies strictly between these sentinels.
_BEFORE_ALL, _AFTER_ALL = -(2**63), 2**63 - 1

Position = tuple[int, int]


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    tolerance: float = 0.01,
    range_bytes: int = 1 << 30,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and zero-based, contiguous ``slot`` within that shard.

    The size is the UTF-8 length of ``text`` (0 for null) plus 8. Shards and slots are ordered by ``key``, a bigint,
    nulls first. The default key is a hash of the text, which randomizes the order and keeps duplicates adjacent.

    Each shard boundary is within ``tolerance`` times the shard size, or half a document, of its ideal position. Rows
    with the same key are split only when needed to meet that bound, so a hot key spans as many shards as it fills.
    This also applies to rows with the same key and a duplicate or null ``doc_id``; each gets a slot, but their relative
    order is nondeterministic. Otherwise the result is independent of the input partitioning. Some shards are empty if
    there are too few documents.

    Slots are numbered per range, and no multi-row range exceeds ``range_bytes``.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    key = coalesce(
        (xxhash64("text") if key is None else key).cast("bigint"), lit(_BEFORE_ALL)
    )
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + RECORD_OVERHEAD_BYTES
    position_col = unique_column_name("position")
    range_col = unique_column_name("range")
    keyed_docs = docs.withColumns(
        {
            position_col: struct(
                key.alias("key"), _tiebreaker_hash("doc_id").alias("tie")
            ),
            "size": size,
        }
    )

    duplicate_bytes = when(col("rows") > 1, col("bytes"))
    weights, metrics = materialize_with_metrics(
        _weights(keyed_docs, position_col),
        total=F.sum("bytes"),
        repeated=F.max(duplicate_bytes),
    )
    skew_threshold = min(tolerance * (metrics["total"] or 0) / shards, range_bytes)
    if (metrics["repeated"] or 0) > skew_threshold:
        keyed_docs = _salt_hot_keys(
            keyed_docs, position_col, weights.filter(duplicate_bytes > skew_threshold)
        )
        weights = materialize(_weights(keyed_docs, position_col))

    splitters: list[Position] = []
    while True:
        bucketed = weights.withColumn(
            "range", _range_index(struct("key", "tie"), splitters)
        )
        range_stats = _collect_range_stats(bucketed)
        oversized = _find_oversized_ranges(range_stats, shards, tolerance, range_bytes)
        if not oversized:
            break
        splitters = sorted(
            {*splitters, *_sample_splitters(bucketed, oversized, len(splitters) + 1)}
        )

    shard_by_range, first_slot_by_range = _assign_ranges_to_shards(
        range_stats, shards, len(splitters) + 1
    )
    offset_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(position_col)) - 1
    )
    return (
        keyed_docs.withColumn(range_col, _range_index(col(position_col), splitters))
        .withColumn(
            "shard", _bigint_array_literal(shard_by_range)[col(range_col)].cast("int")
        )
        .withColumn(
            "slot",
            _bigint_array_literal(first_slot_by_range)[col(range_col)]
            + offset_in_range,
        )
        .drop(position_col, range_col)
    )


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned into ``shard=N/block=M``, sorted by slot."""
    blocks = sharded_docs.withColumn("block", expr(f"slot div {int(rows_per_file)}"))
    ordered = blocks.repartition("shard", "block").sortWithinPartitions(
        "shard", "block", "slot"
    )
    ordered.write.partitionBy("shard", "block").parquet(path)


def _tiebreaker_hash(*columns: Column | str) -> Column:
    return shiftright(xxhash64(*columns), 1)


def _weights(keyed_docs: DataFrame, position_col: str) -> DataFrame:
    """Aggregate total ``bytes`` and ``rows`` by ``key`` and ``tie``."""
    grouped = keyed_docs.select(f"{position_col}.*", "size").groupBy("key", "tie")
    return grouped.agg(F.sum("size").alias("bytes"), count("*").alias("rows"))


def _salt_hot_keys(
    keyed_docs: DataFrame, position_col: str, hot_keys: DataFrame
) -> DataFrame:
    """Give each row matching ``hot_keys`` its own tiebreaker, so that splitters can separate them.

    These rows are indistinguishable, so the salt is a generated id. It is materialized to stay stable on task retries.
    """
    hot_keys = materialize_lookup(hot_keys.select("key", "tie"))
    is_hot = (col(position_col)["key"] == hot_keys["key"]) & (
        col(position_col)["tie"] == hot_keys["tie"]
    )
    salted_position = col(position_col).withField(
        "tie", _tiebreaker_hash(position_col, monotonically_increasing_id())
    )
    salted_docs = materialize(
        keyed_docs.join(hot_keys, is_hot, "left_semi").withColumn(
            position_col, salted_position
        )
    )
    return keyed_docs.join(hot_keys, is_hot, "left_anti").union(salted_docs)


def _bigint_array_literal(values: Iterable[int]) -> Column:
    """Build a bigint array column from a single string literal, regardless of the number of values."""
    return F.split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _range_index(position: Column, splitters: list[Position]) -> Column:
    """Return the number of splitters less than or equal to ``position``, using binary search."""
    if not splitters:
        return lit(0)
    keys, ties = map(_bigint_array_literal, zip(*splitters))

    def search_step(acc: Column, step: Column) -> Column:
        key = get(keys, acc + step - 1)
        tie = get(ties, acc + step - 1)
        should_advance = (key < position["key"]) | (
            (key == position["key"]) & (tie <= position["tie"])
        )
        return when(should_advance, acc + step).otherwise(acc)

    return aggregate(
        lit([1 << bit for bit in reversed(range(len(splitters).bit_length()))]),
        lit(0),
        search_step,
    )


def _collect_range_stats(bucketed: DataFrame) -> list[Row]:
    """Collect statistics for each non-empty range, sorted by range index."""
    totals = [F.sum(name).alias(name) for name in ("bytes", "rows")]
    bounds = [
        F.min("key").alias("first_key"),
        F.max("key").alias("last_key"),
        F.max("tie").alias("last_tie"),
    ]
    return sorted(
        bucketed.groupBy("range")
        .agg(*totals, *bounds, count("*").alias("documents"))
        .collect()
    )


def _find_oversized_ranges(
    range_stats: list[Row], shards: int, tolerance: float, range_bytes: int
) -> dict[Row, int]:
    """Map each range that is too large for one task, or extends too far across a shard boundary, to its split count."""
    offsets = [0, *accumulate(stats.bytes for stats in range_stats)]
    shard_bytes = offsets[-1] / shards
    boundaries = [shard_bytes * shard for shard in range(1, shards)]
    oversized = {}
    for stats, start, end in zip(range_stats, offsets, offsets[1:]):
        n_crossed = bisect_left(
            boundaries, end - tolerance * shard_bytes
        ) - bisect_right(boundaries, start + tolerance * shard_bytes)
        if stats.documents > 1 and (n_crossed > 0 or stats.bytes > range_bytes):
            oversized[stats] = max(
                _RANGES_PER_BOUNDARY * n_crossed,
                math.ceil(2 * stats.bytes / range_bytes),
            )
    return oversized


def _sample_splitters(
    bucketed: DataFrame, oversized: dict[Row, int], range_count: int
) -> Iterable[Position]:
    """Yield quantiles of a size-weighted sample of each oversized range. Only single-key ranges split within a key."""
    bytes_per_sample = [0] * range_count
    for stats, n_splits in oversized.items():
        bytes_per_sample[stats.range] = math.ceil(
            stats.bytes / (n_splits * _SAMPLES_PER_RANGE)
        )
    stride = _bigint_array_literal(bytes_per_sample)[col("range")]
    sample_hash = try_mod(
        shiftrightunsigned(xxhash64("key", "tie", lit(range_count)), 1), stride
    )
    sampled = bucketed.filter(sample_hash < col("bytes")).select(
        "range", "key", "tie", greatest("bytes", stride)
    )
    samples_by_range = defaultdict(list)
    for range_index, *record in sorted(sampled.collect()):
        samples_by_range[range_index].append(record)

    for stats, n_splits in oversized.items():
        is_single_key = stats.first_key == stats.last_key
        # Guarantee progress: this splitter divides the range regardless of what was sampled.
        yield stats.first_key, stats.last_tie if is_single_key else _AFTER_ALL
        sample = samples_by_range[stats.range]
        cumulative_weights = list(accumulate(weight for _, _, weight in sample))
        for split in range(1, n_splits if sample else 0):
            key, tie, _ = sample[
                bisect_right(
                    cumulative_weights, cumulative_weights[-1] * split // n_splits
                )
            ]
            yield key, tie if is_single_key else _BEFORE_ALL


def _assign_ranges_to_shards(
    range_stats: list[Row], shards: int, range_count: int
) -> tuple[list[int], list[int]]:
    """Assign each range to the shard containing its midpoint, and return each range's shard and first slot."""
    shard_by_range = [0] * range_count
    first_slot_by_range = [0] * range_count
    offsets = [0, *accumulate(stats.bytes for stats in range_stats)]
    rows_per_shard = Counter()
    for stats, start, end in zip(range_stats, offsets, offsets[1:]):
        shard = shards * (start + end) // (2 * offsets[-1])
        shard_by_range[stats.range], first_slot_by_range[stats.range] = (
            shard,
            rows_per_shard[shard],
        )
        rows_per_shard[shard] += stats.rows
    return shard_by_range, first_slot_by_range
