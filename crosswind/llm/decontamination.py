"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it for every suffix of
every benchmark item. The search does not shuffle the corpus, so duplicates and common passages cause no data skew.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)

from crosswind.llm.ragged import RaggedArray, hash_words, build_word_table
from crosswind.llm.suffix_array import SEPARATOR_ID, SuffixArray
from crosswind.llm.tasks import (
    Columns,
    add_text_features,
    apply_text_step,
    share,
    unique_column_name,
    valid_utf8_column,
)
from crosswind.sources.workspace import materialize, materialize_with_metrics

# Words are delimited by non-alphanumeric ASCII characters.
_ALNUM_WORD_TABLE = build_word_table(
    {chr(code) for code in range(128) if not chr(code).isalnum()}
)

_CONTAMINATION_SCHEMA = """
    n_words bigint, items array<string>, matches array<struct<start: int, end: int, item_id: string, item_start: int>>
"""
_COVERED_WORDS_SQL = """
    aggregate(
        matches,
        named_struct('words', 0L, 'end', 0),
        (seen, match) -> named_struct(
            'words', seen.words + greatest(match.end - greatest(match.start, seen.end), 0),
            'end', greatest(match.end, seen.end)
        )
    ).words
"""
_MAXIMAL_MATCHES_SQL = """
    aggregate(
        array_sort(transform(matches, match -> struct(match.start, -match.end, isnull(match.item_id), match AS own))).own,
        slice(matches, 1, 0),
        (kept, match) -> if(match.end <= try_element_at(kept, -1).end, kept, array_append(kept, match))
    )
"""


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add the overlap between each full ``text`` and ``benchmark_df``, whose items have an ``item_id`` and a ``text``.

    Matching ignores ASCII punctuation and case. A match must span at least ``window`` words; a shorter item matches
    only if it occurs in full. The added columns are:

    - ``n_words``, ``n_hit`` (the number of words covered by a match) and ``contaminated`` (whether there are any);
    - ``items``: the distinct ids of the matching items, as sorted strings;
    - ``matches``: the maximal exact matches, each with its ``start`` and ``end`` word offsets in the document, and
      the ``item_id`` and ``item_start`` of one occurrence in the benchmark;
    - ``longest_match``: the length in words of the longest match, or 0.

    A null text has no words. Items without words never match, and items with a null id match but are omitted from
    ``items``. Each row is searched independently, so duplicate rows and null ids pass through.

    Each suffix array covers about ``shard_bytes`` of text. The benchmark is broadcast in blocks of about
    ``block_bytes``, and each block requires one pass over the corpus.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items_df = (
        benchmark_df.select(valid_utf8_column("item_id"), valid_utf8_column())
        .filter("text IS NOT NULL")
        .distinct()
    )
    items_df, metrics = materialize_with_metrics(
        items_df, bytes=F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    )
    num_blocks = math.ceil((metrics["bytes"] or 1) / block_bytes)

    def search_block(df: DataFrame, block_id: int) -> DataFrame:
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        broadcast_block = share(
            docs.sparkSession, _BenchmarkBlock(block_df.toArrow(), window)
        )
        return add_text_features(
            df,
            valid_utf8_column(),
            _CONTAMINATION_SCHEMA,
            lambda texts: broadcast_block.value.search(texts),
            shard_bytes,
        )

    result_df = search_block(docs, 0)
    if other_block_dfs := [
        _matches_by_text_digest(search_block(docs.select("text"), block_id))
        for block_id in range(1, num_blocks)
    ]:
        result_df = _merge_block_matches(
            result_df, reduce(DataFrame.union, other_block_dfs)
        )
    return result_df.withColumns(
        {
            "n_hit": expr(_COVERED_WORDS_SQL),
            "longest_match": coalesce(
                array_max(transform("matches", lambda m: m["end"] - m["start"])), lit(0)
            ),
            "contaminated": size("matches") > 0,
        }
    )


def remove_contaminated(
    docs: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination`` and return the rest unchanged."""
    return apply_text_step(
        docs,
        lambda df: find_contamination(df, benchmark_df, window).filter(
            "NOT contaminated"
        ),
    )


def _matches_by_text_digest(result_df: DataFrame) -> DataFrame:
    return materialize(
        result_df.filter(size("matches") > 0).select(
            sha2("text", 256).alias("digest"), "items", "matches"
        )
    )


def _merge_block_matches(
    result_df: DataFrame, other_matches_df: DataFrame
) -> DataFrame:
    """Merge in the matches from the other blocks, dropping any match contained in one from another block.

    Identical texts have identical matches, so deduplication leaves at most one row per text and block.
    """
    other_col = unique_column_name("further")
    agg_exprs = [
        flatten(collect_list(name)).alias(name) for name in ("items", "matches")
    ]
    other_matches_df = materialize(
        other_matches_df.distinct().groupBy("digest").agg(*agg_exprs)
    ).select(struct("*").alias(other_col))
    joined_df = result_df.join(
        other_matches_df, sha2("text", 256) == col(other_col)["digest"], "left"
    )
    merged_columns = {
        name: coalesce(array_sort(array_union(name, col(other_col)[name])), name)
        for name in ("items", "matches")
    }
    return (
        joined_df.withColumns(merged_columns)
        .withColumn("matches", expr(_MAXIMAL_MATCHES_SQL))
        .drop(other_col)
    )


class _BenchmarkBlock:
    """A block of benchmark items encoded as a single sequence of word ids."""

    def __init__(self, items: pa.Table, window: int):
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        word_hashes = hash_words(
            RaggedArray.of_bytes(items["text"].combine_chunks()), _ALNUM_WORD_TABLE
        )
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = np.unique(word_hashes.values)
        self._items = self._numbered(word_hashes)
        self._item_of = self._items.owners
        self._shortest_match = np.minimum(word_hashes.sizes, window)[self._item_of]

    def _numbered(self, word_hashes: RaggedArray) -> RaggedArray:
        """Encode rows as separator-terminated word ids. Out-of-vocabulary words cannot match, so they become separators."""
        word_ids = (
            pc.add(pc.index_in(word_hashes.values, pa.array(self._vocabulary)), 1)
            .fill_null(SEPARATOR_ID)
            .to_numpy()
        )
        return RaggedArray.of_sizes(
            np.insert(word_ids, word_hashes.offsets[1:], SEPARATOR_ID),
            word_hashes.sizes + 1,
        )

    def search(self, texts: pa.Array) -> Columns:
        shard = self._numbered(
            hash_words(RaggedArray.of_bytes(texts), _ALNUM_WORD_TABLE)
        )
        suffix_array = SuffixArray(shard.values)
        doc_indices = shard.owners
        lengths, query_starts = np.zeros((2, len(suffix_array.positions)), np.int64)
        item_ids_by_doc = [set() for _ in range(len(shard))]
        for length, queries, lows, highs, range_narrows in suffix_array.search(
            self._items.values
        ):
            is_min_length = length == self._shortest_match[queries]
            for item_idx, low, high in set(
                zip(
                    self._item_of[queries[is_min_length]],
                    lows[is_min_length],
                    highs[is_min_length],
                )
            ):
                for doc_idx in np.unique(doc_indices[suffix_array.positions[low:high]]):
                    item_ids_by_doc[doc_idx].add(self._item_ids[item_idx])
            # Longer matches from later iterations overwrite these. Ties on length go to the first query.
            is_match_end = range_narrows & (length >= self._shortest_match[queries])
            for query, low, high in zip(
                *(values[is_match_end][::-1] for values in (queries, lows, highs))
            ):
                lengths[low:high], query_starts[low:high] = length, query
        return {
            "n_words": shard.sizes - 1,
            "items": [sorted(item_ids - {None}) for item_ids in item_ids_by_doc],
            "matches": self._maximal(
                shard,
                *(
                    values[lengths > 0]
                    for values in (suffix_array.positions, lengths, query_starts)
                ),
            ),
        }

    def _maximal(
        self,
        shard: RaggedArray,
        starts: np.ndarray,
        lengths: np.ndarray,
        query_starts: np.ndarray,
    ) -> list[list[tuple]]:
        """Return each document's maximal matches, i.e. those not contained in another match."""
        sort_indices = np.argsort(starts)
        starts, ends, query_starts = (
            starts[sort_indices],
            (starts + lengths)[sort_indices],
            query_starts[sort_indices],
        )
        is_maximal = ends > np.maximum.accumulate(np.concatenate([[0], ends]))[:-1]
        matches = [[] for _ in range(len(shard))]
        for start, end, query_start in zip(
            *(values[is_maximal] for values in (starts, ends, query_starts))
        ):
            doc_idx = np.searchsorted(shard.offsets, start, "right") - 1
            item_idx = self._item_of[query_start]
            doc_start = shard.offsets[doc_idx]
            matches[doc_idx].append(
                (
                    start - doc_start,
                    end - doc_start,
                    self._item_ids[item_idx],
                    query_start - self._items.offsets[item_idx],
                )
            )
        return matches
