"""Classifiers that score a text for defects, such as junk or toxicity, from its content alone.

Each defect has its own logistic regression over text statistics, marker words for the defect, and the summed weak
evidence of all words in the text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    inline,
    lit,
    log,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from crosswind.llm.ragged import (
    RaggedArray,
    hash_words,
    build_shingle_sets,
    concat_ranges,
    build_word_table,
)
from crosswind.llm.tasks import (
    Columns,
    add_text_features,
    iter_chunks,
    map_batches,
    share,
    valid_utf8_column,
)
from crosswind.llm.word_evidence import StemCounts, Vocabulary, compute_stems
from crosswind.sources.workspace import materialize, materialize_with_metrics

# One translation table per character class, mapping bytes in the class to 1 and all others to 0.
_CAPITALS, _DIGITS, _STOPS, _SYMBOLS, _LINE_ENDS = (
    bytes(chr(byte) in characters for byte in range(256))
    for characters in (
        string.ascii_uppercase,
        string.digits,
        ".,",
        set(string.punctuation) - set(".,'\"()-"),
        "\n",
    )
)

_NO_PUNCTUATION_WORD_TABLE = build_word_table(string.whitespace + string.punctuation)
_SEGMENT_WORDS = 500

# A marker word must be this many times more frequent in defective texts, and significant under a G-test.
_MIN_RATE_RATIO = 30
_MIN_G_STATISTIC = 20
_MAX_MARKER_WORDS = 4096
_L2_PENALTY = 0.1
_NEWTON_STEPS = 50
_MIN_LOG_ODDS = -20.0


@dataclass(frozen=True)
class DefectModel:
    """A logistic regression model for one defect.

    ``weights`` covers the text statistics followed by the word features. ``base_rate`` is the fraction of positive
    (defective) examples.

    Each feature is clipped to its training range, ``lowest`` to ``highest``. The weights do not extrapolate beyond it,
    where text length alone could dominate the score. Word features use the text's highest-scoring window, so scattered
    words do not accumulate and clean text cannot dilute a defective passage.
    """

    markers: np.ndarray
    weights: np.ndarray
    bias: float
    base_rate: float
    lowest: np.ndarray | float = -np.inf
    highest: np.ndarray | float = np.inf
    stems: StemCounts | None = None

    def log_odds(self, text_stats: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
        features = _features(
            text_stats,
            vocabulary,
            self.markers,
            self.stems and self.stems.evidence(vocabulary),
        )
        return features.clip(self.lowest, self.highest) @ self.weights + self.bias


@dataclass(frozen=True)
class TextClassifier:
    faults: dict[str, DefectModel]

    def log_odds(self, texts: pa.Array) -> Columns:
        """Return ``n_words`` and one log-odds column per defect, keyed by the defect's name."""
        n_words, text_stats, vocabulary = _extract_features(texts)
        scores = {
            name: model.log_odds(text_stats, vocabulary)
            for name, model in self.faults.items()
        }
        return {"n_words": n_words} | scores


def fit_text_classifier(
    examples_df: DataFrame, defects: Sequence[str]
) -> TextClassifier:
    """Fit on a DataFrame of bounded size with ``text`` and one boolean label column per defect (null if unlabeled).

    An optional ``weight`` column gives the number of texts each example represents. A defect with no positive examples
    is never predicted.
    """
    weight = col("weight") if "weight" in examples_df.columns else lit(1)
    examples_df = materialize(
        examples_df.select(
            valid_utf8_column(), *defects, weight.cast("double").alias("weight")
        )
    )
    word_counts_df, totals = _count_words(examples_df, defects)
    markers = {
        name: _select_marker_words(word_counts_df, name, totals) for name in defects
    }
    stem_counts = _count_stems(word_counts_df, defects)
    broadcast_stem_counts = share(examples_df.sparkSession, stem_counts)

    def featurize(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows in (batch[chunk] for chunk in iter_chunks(batch["text"])):
            _, text_stats, vocabulary = _extract_features(rows["text"])
            columns = {name: rows[name] for name in ("key", "weight", *defects)}
            for name, counts in broadcast_stem_counts.value.items():
                is_positive = rows[name].fill_null(False).to_numpy(zero_copy_only=False)
                evidence = counts and counts.evidence_of_others(vocabulary, is_positive)
                columns[f"{name}_features"] = list(
                    _features(text_stats, vocabulary, markers[name], evidence)
                )
            yield columns

    schema = ", ".join(
        [
            "key bigint, weight double",
            *(f"{name} boolean, {name}_features array<double>" for name in defects),
        ]
    )
    table = map_batches(
        examples_df.withColumn("key", xxhash64("text")), schema, featurize
    ).toArrow()
    n_features = _features(
        *_extract_features(pa.array([""]))[1:], np.zeros(0, np.uint64), None
    ).shape[1]
    models = {}
    for name in defects:
        labeled = table.filter(table[name].is_valid()).sort_by(
            [(column, "ascending") for column in ("key", name, "weight")]
        )
        labels = labeled[name].to_numpy().astype(float)
        sample_weights = labeled["weight"].to_numpy()
        features = (
            pc.list_flatten(labeled[f"{name}_features"])
            .to_numpy()
            .reshape(-1, n_features)
        )
        bounds = (features.min(axis=0), features.max(axis=0)) if len(features) else ()
        base_rate = float((sample_weights @ labels + 0.5) / (sample_weights.sum() + 1))
        models[name] = DefectModel(
            markers[name],
            *_fit_logistic_regression(features, labels, sample_weights),
            base_rate,
            *bounds,
            stems=stem_counts[name],
        )
    return TextClassifier(models)


def _extract_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, Vocabulary]:
    """Return each text's word count, its text statistics, and its words with punctuation removed."""
    texts = RaggedArray.of_bytes(column)
    words = hash_words(texts)
    raw_bytes = texts.values.tobytes()
    vocabulary = Vocabulary.of(texts, _NO_PUNCTUATION_WORD_TABLE)
    n_bytes = np.maximum(texts.sizes, 1)
    n_words = np.maximum(words.sizes, 1)
    n_uppercase, n_digits, n_periods_and_commas, n_symbols, n_newlines = (
        texts.sums(np.frombuffer(raw_bytes.translate(char_class), np.uint8), np.uint32)
        for char_class in (_CAPITALS, _DIGITS, _STOPS, _SYMBOLS, _LINE_ENDS)
    )
    repeats_previous = words.values == np.roll(words.values, 1)
    repeats_previous[words.offsets[:-1][words.sizes > 0]] = False
    ratios = [
        n_uppercase / n_bytes,
        n_digits / n_bytes,
        n_symbols / n_bytes,
        np.minimum(n_periods_and_commas / n_words, 1),
        words.sums(repeats_previous) / n_words,
        np.minimum(_count_distinct_by_segment(vocabulary.texts) / n_words, 1),
        build_shingle_sets(words, 3).sizes / np.maximum(n_words - 2, 1),
        1 / n_words,
    ]
    lengths = [n_words, n_bytes / n_words, n_words / (n_newlines + 1)]
    return words.sizes, np.stack([*ratios, *np.log(lengths)], axis=1), vocabulary


def _count_distinct_by_segment(words: RaggedArray) -> np.ndarray:
    """Sum each text's distinct word counts per segment. A whole-text count would make any long text look repetitive."""
    n_segments = -(-words.sizes // _SEGMENT_WORDS)
    starts = RaggedArray.of_sizes(
        np.repeat(words.offsets[:-1], n_segments)
        + _SEGMENT_WORDS * concat_ranges(0, n_segments),
        n_segments,
    )
    segments = RaggedArray(
        words.values.astype(np.uint64), np.append(starts.values, len(words.values))
    )
    return starts.sums(build_shingle_sets(segments, 1).sizes)


def _features(
    text_stats: np.ndarray,
    vocabulary: Vocabulary,
    markers: np.ndarray,
    evidence: np.ndarray | None,
) -> np.ndarray:
    is_marker = pc.is_in(vocabulary.hashes, pa.array(markers)).to_numpy(
        zero_copy_only=False
    )
    marker_counts = _max_window_score(
        vocabulary.texts, is_marker[vocabulary.texts.values]
    )
    evidence_scores = (
        np.zeros(len(text_stats))
        if evidence is None
        else _max_window_score(vocabulary.texts, evidence)
    )
    return np.column_stack(
        [
            text_stats,
            np.minimum(marker_counts, 1),
            np.log1p(marker_counts),
            np.log1p(evidence_scores),
        ]
    )


def _max_window_score(words: RaggedArray, scores: np.ndarray) -> np.ndarray:
    """Return each text's maximum sum of ``scores`` over the distinct words in a sliding window."""
    positions = np.flatnonzero(scores)
    scores = scores[positions].astype(float)
    word_ids = words.values[positions]
    text_indices = words.owners[positions]
    # An occurrence counts until it leaves the window, its text ends, or the same word occurs again.
    ends = np.minimum(positions + _SEGMENT_WORDS, words.offsets[text_indices + 1])
    word_order = np.argsort(word_ids, kind="stable")
    repeats = np.flatnonzero(np.diff(word_ids[word_order]) == 0)
    np.minimum.at(ends, word_order[repeats], positions[word_order[repeats + 1]])
    end_order = np.argsort(ends, kind="stable")
    expired_sums = np.append(0, np.cumsum(scores[end_order]))[
        np.searchsorted(ends[end_order], positions, "right")
    ]
    max_scores = np.zeros(len(words))
    np.maximum.at(max_scores, text_indices, np.cumsum(scores) - expired_sums)
    return max_scores


def _count_words(
    examples_df: DataFrame, defects: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Return each word's document frequency in positive and negative examples, and the total examples per class.

    Examples with the same labels are deduplicated by their minimum shingle hash. Otherwise every rare word in a heavily
    duplicated text would look like a marker for that text's defects.
    """

    def extract_words(texts: pa.Array) -> Columns:
        words = hash_words(RaggedArray.of_bytes(texts), _NO_PUNCTUATION_WORD_TABLE)
        vocabulary = Vocabulary.of(
            RaggedArray.of_bytes(texts), _NO_PUNCTUATION_WORD_TABLE
        )
        distinct_words, _ = vocabulary.by_text()
        return {
            "family": [
                shingles[:1].tobytes() for shingles in build_shingle_sets(words, 3)
            ],
            "words": RaggedArray(
                vocabulary.hashes.view(np.int64)[distinct_words.values],
                distinct_words.offsets,
            ).as_lists(),
            "heads": RaggedArray(
                vocabulary.heads[distinct_words.values], distinct_words.offsets
            ).as_lists(),
        }

    count_exprs = {
        f"{name}_{value}": F.count(when(col(name) == value, 1))
        for name in defects
        for value in (True, False)
    }
    docs_df = add_text_features(
        examples_df,
        valid_utf8_column(),
        "family binary, words array<bigint>, heads array<bigint>",
        extract_words,
    )
    docs_df = docs_df.groupBy("family", *defects).agg(
        F.max(struct("words", "heads")).alias("one")
    )
    docs_df, totals = materialize_with_metrics(
        docs_df.select("one.*", *defects), **count_exprs
    )
    grouped_words = docs_df.select(
        inline(arrays_zip("words", "heads")).alias("word", "head"), *defects
    ).groupBy("word", "head")
    return (
        materialize(
            grouped_words.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        ),
        totals,
    )


def _count_stems(
    word_counts_df: DataFrame, defects: Sequence[str]
) -> dict[str, StemCounts | None]:
    """Aggregate word counts by stem for each defect. A defect maps to None if either of its classes has no words."""
    count_cols = [f"{name}_{value}" for name in defects for value in (True, False)]

    def explode_stems(batch: pa.RecordBatch) -> Iterator[Columns]:
        stems = compute_stems(batch["word"].to_numpy(), batch["head"].to_numpy())
        yield {"stem": stems.ravel()} | {
            name: np.repeat(batch[name].to_numpy(), stems.shape[1])
            for name in count_cols
        }

    table = map_batches(
        word_counts_df,
        ", ".join(["stem int", *(f"{name} bigint" for name in count_cols)]),
        explode_stems,
    )
    table = (
        table.groupBy("stem")
        .agg(*(F.sum(name).cast("int").alias(name) for name in count_cols))
        .toArrow()
        .sort_by("stem")
    )
    stem_counts = dict.fromkeys(defects)
    for name in defects:
        stems, positives, negatives = (
            table[column].to_numpy()
            for column in ("stem", f"{name}_True", f"{name}_False")
        )
        if positives.any() and negatives.any():
            positive_rate = float(positives.sum() / (positives.sum() + negatives.sum()))
            stem_counts[name] = StemCounts(
                *(values[positives > 0] for values in (stems, positives, negatives)),
                positive_rate,
            )
    return stem_counts


def _select_marker_words(
    word_counts_df: DataFrame, defect: str, totals: dict[str, int]
) -> np.ndarray:
    """Select a defect's marker words by their document frequencies in positive and negative examples."""
    n_positive = totals[f"{defect}_True"]
    n_negative = totals[f"{defect}_False"]
    if not n_positive or not n_negative:
        return np.zeros(0, np.uint64)
    positives = col(f"{defect}_True")
    negatives = col(f"{defect}_False")

    def log_likelihood(hits: Column, total: int) -> Column:
        return sum(
            zeroifnull(count * log(count / total)) for count in (hits, total - hits)
        )

    alt_log_likelihood = log_likelihood(positives, n_positive) + log_likelihood(
        negatives, n_negative
    )
    scored_df = word_counts_df.withColumn(
        "g",
        2
        * (
            alt_log_likelihood
            - log_likelihood(positives + negatives, n_positive + n_negative)
        ),
    )
    is_marker = (col("g") >= _MIN_G_STATISTIC) & (
        positives / n_positive >= _MIN_RATE_RATIO * (negatives + 0.5) / n_negative
    )
    markers_df = (
        scored_df.filter(is_marker).orderBy(desc("g"), "word").limit(_MAX_MARKER_WORDS)
    )
    return np.array([row.word for row in markers_df.collect()], np.int64).view(
        np.uint64
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a sample-weighted, L2-regularized logistic regression on standardized features using Newton's method."""
    if len(np.unique(labels)) < 2:
        return np.zeros(features.shape[1]), (
            -_MIN_LOG_ODDS if labels.any() else _MIN_LOG_ODDS
        )
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.02)
    design = np.column_stack([(features - mean) / std, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    weighted_design_t = design.T * (sample_weights / sample_weights.mean())
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (
            weighted_design_t * (probs * (1 - probs))
        ) @ design + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, weighted_design_t @ (labels - probs) - _L2_PENALTY * weights
        )
        weights += step / max(np.abs(step).max(), 1)
    return weights[:-1] / std, float(weights[-1] - mean @ (weights[:-1] / std))
