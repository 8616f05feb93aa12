"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context in which it
was observed, after an escape from each longer context. Escapes are weighted by the context's number of distinct bytes
(method C), and bytes ruled out by an escape are excluded. Counts are not updated during scoring, and the predicted
language is the one whose tree gives the shortest code length.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    shiftright,
    when,
)

from crosswind.errors import InputError
from crosswind.llm.ragged import RaggedArray
from crosswind.llm.shares import allocate_fair_shares
from crosswind.llm.tasks import (
    Columns,
    add_text_features,
    iter_chunks,
    map_batches,
    share,
    valid_utf8_column,
)
from crosswind.sources.workspace import materialize

log = logging.getLogger(__name__)

UNDETERMINED = "und"

_CHUNK_BYTES = 2 << 20
_MAX_ORDER = 6


class ContextTree:
    """N-gram counts for one language. A key packs a sentinel 1, the context bytes (oldest first) and the next byte."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, orders: np.ndarray):
        sort_indices = np.argsort(keys)
        self._keys = keys[sort_indices]
        self._counts = counts[sort_indices]
        orders = orders[sort_indices]
        self._contexts, context_starts, self._distinct = np.unique(
            self._keys >> 8, return_index=True, return_counts=True
        )
        self._totals = np.add.reduceat(self._counts, context_starts)
        # PPM exclusion: sum the counts of each context's bytes in the next lower order, to subtract after an escape.
        lower_order_idx, _ = _search_sorted(
            self._keys, _key(self._keys, np.maximum(orders - 1, 0))
        )
        self._excludes = np.add.reduceat(self._counts[lower_order_idx], context_starts)

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding ``order`` bytes."""
        probs = np.ones(len(ngrams))
        excluded_counts = np.zeros(len(ngrams), np.int64)
        pending = np.arange(len(ngrams))
        for context_length in range(order, -1, -1):
            keys = _key(ngrams[pending], context_length)
            context_idx, has_context = _search_sorted(self._contexts, keys >> 8)
            entry_idx, has_byte = _search_sorted(self._keys, keys)
            weight = np.where(
                has_byte, self._counts[entry_idx], self._distinct[context_idx]
            )
            total = (
                self._totals[context_idx]
                - excluded_counts[pending]
                + self._distinct[context_idx]
            )
            probs[pending] *= np.where(has_context, weight / total, 1)
            excluded_counts[pending] = np.where(
                has_context, self._excludes[context_idx], 0
            )
            pending = pending[~has_byte]
        probs[pending] /= 256 - self._distinct[0]
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: RaggedArray) -> np.ndarray:
        """Return the exact code lengths in bits, with one row per language and one column per text."""
        encoded = pa.array(_context_windows(texts, self.order)).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        return np.array(
            [
                texts.sums(tree.code_lengths(unique_ngrams, self.order)[indices])
                for tree in self.trees.values()
            ]
        )

    def predict(self, column: pa.Array) -> Columns:
        texts = RaggedArray.of_bytes(column)
        if not self.trees:
            return dict.fromkeys(
                ("lang_pred", "score", "bits_per_byte"), [None] * len(texts)
            )
        bits = self.code_lengths(texts)
        return {
            "lang_pred": pa.array(list(self.trees)).take(bits.argmin(axis=0)),
            "score": 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0),
            "bits_per_byte": bits.min(axis=0) / np.maximum(texts.sizes, 1),
        }


def fit_language_model(
    docs: DataFrame, order: int = 3, max_entries: int = 2_000_000
) -> LanguageModel:
    """Fit a PPM model with contexts of up to ``order`` bytes on the full ``text`` of each row labelled with a ``lang``.

    All counts are kept if there are at most ``max_entries``. Otherwise that budget is split evenly across languages,
    and quota unused by smaller languages is redistributed to larger ones. A tree over its quota is pruned of its least
    frequent contexts, with a warning, and their bytes back off to shorter contexts. Rows with a null text or language
    are ignored, and duplicate rows are counted once per occurrence.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 0 and {_MAX_ORDER}")

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in iter_chunks(texts, _CHUNK_BYTES):
                ngrams, counts = pc.value_counts(
                    _context_windows(RaggedArray.of_bytes(texts[chunk]), order)
                ).flatten()
                yield {
                    "lang": pa.repeat(lang, len(counts)),
                    "bytes": ngrams,
                    "count": counts,
                }

    labelled_df = docs.select(valid_utf8_column("lang"), valid_utf8_column()).dropna()
    ngrams_df = map_batches(
        labelled_df, "lang string, bytes bigint, count bigint", count_ngrams
    )
    ngrams_df = ngrams_df.groupBy("lang", "bytes").agg(F.sum("count").alias("count"))
    # Derive the lower-order counts by aggregating the highest-order counts.
    sentinel_bit = expr("shiftleft(1L, 8 * (order + 1))")
    entries_df = materialize(
        ngrams_df.withColumn("order", explode(lit(list(range(order + 1)))))
        .groupBy(
            "lang", "order", (col("bytes") % sentinel_bit + sentinel_bit).alias("key")
        )
        .agg(F.sum("count").alias("count"))
    )
    entry_counts = dict(entries_df.groupBy("lang").count().collect())
    if sum(entry_counts.values()) > max_entries:
        if (
            min_entries := sum(min(count, 256) for count in entry_counts.values())
        ) > max_entries:
            raise InputError(
                f"{len(entry_counts)} languages need max_entries of at least {min_entries}"
            )
        entries_df = _keep_most_frequent_contexts(
            entries_df, allocate_fair_shares(entry_counts, max_entries)
        )

    entries_table = entries_df.toArrow()
    trees = {}
    for lang in sorted(pc.unique(entries_table["lang"]).to_pylist()):
        lang_entries = entries_table.filter(pc.equal(entries_table["lang"], lang))
        if len(lang_entries) < entry_counts[lang]:
            log.warning(
                "Language %r keeps %d of %d counts, as max_entries is %d",
                lang,
                len(lang_entries),
                entry_counts[lang],
                max_entries,
            )
        trees[lang] = ContextTree(
            *(
                lang_entries[name].to_numpy().astype(np.int64)
                for name in ("key", "count", "order")
            )
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` columns, computed from the full ``text`` only.

    The score is the predicted language's posterior probability under a uniform prior. Ties are broken by language
    name. Texts that are null or contain no letters get 'und', 0 and null, as do all texts if the model is empty.
    Each row is scored independently, so duplicate rows and null ids pass through.
    """
    broadcast_model = share(docs.sparkSession, model)
    schema = "lang_pred string, score double, bits_per_byte double"
    scored_df = add_text_features(
        docs,
        valid_utf8_column(),
        schema,
        lambda texts: broadcast_model.value.predict(texts),
    )
    has_prediction = col("text").rlike(r"\p{L}") & col("lang_pred").isNotNull()
    defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "bits_per_byte": None}
    return scored_df.withColumns(
        {
            name: when(has_prediction, col(name)).otherwise(defaults[name])
            for name in defaults
        }
    )


def _keep_most_frequent_contexts(
    entries_df: DataFrame, quotas: dict[str, int]
) -> DataFrame:
    """Keep the entries of each language's most frequent contexts. A retained context's suffixes are always retained too."""
    context_count = F.sum("count").over(
        Window.partitionBy("lang", shiftright("key", 8))
    )
    banded_df = entries_df.withColumn("band", floor(4 * log2(context_count)))
    cumulative_entries = F.sum(F.count("*")).over(
        Window.partitionBy("lang").orderBy(desc("band"), "order")
    )
    bands_df = banded_df.groupBy("lang", "band", "order").agg(
        cumulative_entries.alias("so_far")
    )
    bands_df = bands_df.join(
        entries_df.sparkSession.createDataFrame(
            list(quotas.items()), "lang string, share bigint"
        ),
        "lang",
    )
    return banded_df.join(
        bands_df.filter("so_far <= share"), ["lang", "band", "order"], "left_semi"
    )


def _context_windows(texts: RaggedArray, order: int) -> np.ndarray:
    """Pack each byte with its ``order`` preceding bytes. Texts are left-padded with 0xFF, which never occurs in UTF-8."""
    padded = np.concatenate([np.zeros(7, np.uint8), texts.values])
    ngrams = np.ndarray(len(texts.values), ">i8", padded, strides=(1,)).astype(np.int64)
    for position in range(order):
        ngrams[texts.offsets[:-1][texts.sizes > position] + position] |= -1 << 8 * (
            position + 1
        )
    ngrams &= (1 << 8 * (order + 1)) - 1
    return ngrams


def _key(ngrams: np.ndarray, order: int | np.ndarray) -> np.ndarray:
    sentinel_bit = 1 << 8 * (order + 1)
    return ngrams & (sentinel_bit - 1) | sentinel_bit


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries
