"""Document quality scoring with hierarchical empirical Bayes, combining a text classifier with site-level priors.

A classifier predicts each document's log-odds of being junk and of being toxic. The predictions are aggregated into
defect rates per host and per path within a host. Host rates are shrunk toward the corpus rate and path rates toward
their host's, by an amount estimated from the between-host and between-path variance, so sites with few documents stay
close to the mean. Each path's leave-one-out rate then replaces the classifier's own prior.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    tanh,
    when,
    xxhash64,
    zeroifnull,
)

from crosswind.llm.shares import allocate_fair_shares
from crosswind.llm.tasks import (
    add_text_features,
    share,
    unique_column_name,
    valid_utf8_column,
)
from crosswind.llm.text_classifier import TextClassifier, fit_text_classifier
from crosswind.sources.workspace import materialize_lookup, materialize

DEFECT_TYPES = ("junk", "toxic")

# Bounds on the prior weight (a pseudo-count of documents) estimated from the corpus.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e9
# Clamp site priors this far from 0 and 1, so that a confident text prediction can always override them.
_RATE_EPSILON = 1e-3
_URL_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*(?:/([^/?#]*)/)?"


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host of a URL, without 'www.'. A bare name is treated as a host."""
    return regexp_extract(lower(url), _URL_PATTERN, 1)


def extract_first_path_segment(url: Column | str) -> Column:
    """Extract the first directory of a URL's path, or null if there is none."""
    return nullif(regexp_extract(url, _URL_PATTERN, 2), lit(""))


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> TextClassifier:
    """Fit on at most ``max_examples`` labelled documents, stratified by label so that rare labels are fully used.

    ``labels`` has ``doc_id``, ``quality`` (0 is junk) and ``toxic`` (1 is toxic). Null labels and null texts are
    ignored. If an id has conflicting labels, the defect label wins; if it has several texts, only one is used.
    """
    defect_labels = labels.filter(
        "doc_id IS NOT NULL AND (quality IS NOT NULL OR toxic IS NOT NULL)"
    ).groupBy("doc_id")
    defect_labels = defect_labels.agg(
        bool_or(col("quality") == 0).alias("junk"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    sampled = _stratified_sample(
        materialize(defect_labels.join(docs.select("doc_id"), "doc_id", "left_semi")),
        max_examples,
    )
    examples = (
        docs.select("doc_id", "text")
        .filter("text IS NOT NULL")
        .join(broadcast(sampled), "doc_id")
    )
    return fit_text_classifier(
        examples.groupBy("doc_id", "weight", *DEFECT_TYPES).agg(
            F.max("text").alias("text")
        ),
        DEFECT_TYPES,
    )


def score_quality(
    docs: DataFrame, classifier: TextClassifier, host: Column, path: Column
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``host``, ``path``, quality scores and ``keep`` flag.

    'junk' and 'toxic' each have four probability columns: ``_by_text`` (classifier only), ``_host_rate`` and
    ``_path_rate`` (after shrinkage), and ``_chance`` (the posterior). ``quality`` is the probability of neither defect.
    A document is kept if both posteriors are below 0.5. ``row_key`` distinguishes rows that share an id.

    Text that is null or has no words is scored as junk and excluded from the site statistics. A null host or path is
    treated as the empty string. Duplicate rows are each counted and get the same scores.
    """
    broadcast_classifier = share(docs.sparkSession, classifier)
    site_cols = {"host": host, "path": path}
    site_cols = [
        coalesce(column.cast("string"), lit("")).alias(name)
        for name, column in site_cols.items()
    ]
    keyed_docs = docs.select(
        "doc_id", _row_key(host, path).alias("row_key"), *site_cols, "text"
    )
    schema = ", ".join(
        ["n_words bigint", *(f"{defect} double" for defect in DEFECT_TYPES)]
    )
    predictions = materialize(
        add_text_features(
            keyed_docs,
            valid_utf8_column(),
            schema,
            lambda texts: broadcast_classifier.value.log_odds(texts),
        ).drop("text")
    )

    site_stats = _aggregate_by_site(predictions.filter("n_words > 0"))
    scored = predictions.join(
        materialize_lookup(site_stats), ["host", "path"], "left"
    ).fillna(0, site_stats.columns[2:])
    for defect, priors in _estimate_priors(site_stats).items():
        scored = scored.withColumns(
            _compute_posteriors(defect, classifier.faults[defect].base_rate, *priors)
        )
    p_junk = when(col("n_words") > 0, col("junk_chance")).otherwise(1.0)
    p_toxic = col("toxic_chance")
    score_cols = [
        f"{defect}_{suffix}"
        for defect in DEFECT_TYPES
        for suffix in ("by_text", "host_rate", "path_rate", "chance")
    ]
    result_cols = {
        "junk_chance": p_junk,
        "keep": (p_junk < 0.5) & (p_toxic < 0.5),
        "quality": (1 - p_junk) * (1 - p_toxic),
    }
    return scored.withColumns(result_cols).select(
        "doc_id", "keep", "quality", "host", "path", *score_cols, "row_key"
    )


def remove_low_quality_documents(
    docs: DataFrame, classifier: TextClassifier, host: Column, path: Column
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` flags as ``keep``, leaving them unchanged."""
    rejected = (
        score_quality(docs, classifier, host, path)
        .filter("NOT keep")
        .select("doc_id", "row_key")
        .distinct()
    )
    doc_id_col = unique_column_name("doc_id")
    row_key_col = unique_column_name("row_key")
    join_condition = col("doc_id").eqNullSafe(col(doc_id_col)) & (
        _row_key(host, path) == col(row_key_col)
    )
    return docs.join(
        materialize_lookup(rejected.toDF(doc_id_col, row_key_col)),
        join_condition,
        "left_anti",
    )


def _stratified_sample(defect_labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample a fair share of each label combination by id hash, and add an inverse-probability ``weight``."""
    stratum_sizes = {
        row[:-1]: row[-1]
        for row in defect_labels.groupBy(*DEFECT_TYPES).count().collect()
    }
    sampled = defect_labels.limit(0).withColumn("weight", lit(1.0))
    for labels, count in allocate_fair_shares(stratum_sizes, sample_size).items():
        stratum = defect_labels
        for defect, label in zip(DEFECT_TYPES, labels):
            stratum = stratum.filter(col(defect).eqNullSafe(label))
        if count < stratum_sizes[labels]:
            stratum = stratum.orderBy(xxhash64("doc_id")).limit(count)
        sampled = sampled.union(
            stratum.withColumn("weight", lit(stratum_sizes[labels] / max(count, 1)))
        )
    return sampled


def _row_key(host: Column, path: Column) -> Column:
    return xxhash64(coalesce("text", lit("")), host, lit("/"), path)


def _chance(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


def _aggregate_by_site(predictions: DataFrame) -> DataFrame:
    """Compute the document count and expected defect counts for each path, joined with the totals for its host."""
    metrics = {
        "docs": lit(1.0),
        **{defect: _chance(col(defect)) for defect in DEFECT_TYPES},
    }
    path_stats = predictions.groupBy("host", "path").agg(
        *(F.sum(metrics[name]).alias(f"path_{name}") for name in metrics)
    )
    path_stats = materialize(path_stats)
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(f"path_{name}").alias(f"host_{name}") for name in metrics)
    )
    return path_stats.join(materialize_lookup(host_stats), "host")


def _estimate_priors(site_stats: DataFrame) -> dict[str, tuple[float, float, float]]:
    """Estimate (corpus rate, corpus prior weight, host prior weight) for each defect by the method of moments."""
    path_docs = col("path_docs")
    host_docs = col("host_docs")
    terms = {"docs": path_docs, "paths": lit(1), "hosts": path_docs / host_docs}
    terms |= {
        "host_squares": path_docs * host_docs,
        "path_squares": path_docs * path_docs / host_docs,
    }
    for defect in DEFECT_TYPES:
        path_rate = col(f"path_{defect}") / path_docs
        host_rate = col(f"host_{defect}") / host_docs
        terms |= {
            defect: path_docs * path_rate,
            f"hosts_{defect}": path_docs * host_rate**2,
            f"paths_{defect}": path_docs * path_rate**2,
        }
    totals = site_stats.select(
        *(zeroifnull(F.sum(term)).alias(name) for name, term in terms.items())
    ).collect()[0]

    n_docs = max(totals.docs, 1)
    n_hosts = round(totals.hosts)
    priors = {}
    for defect in DEFECT_TYPES:
        corpus_rate = totals[defect] / n_docs
        ss_between_hosts = totals[f"hosts_{defect}"] - n_docs * corpus_rate**2
        ss_between_paths = totals[f"paths_{defect}"] - totals[f"hosts_{defect}"]
        priors[defect] = (
            corpus_rate,
            _estimate_prior_weight(
                corpus_rate,
                ss_between_hosts,
                n_hosts - 1,
                n_docs - totals.host_squares / n_docs,
            ),
            _estimate_prior_weight(
                corpus_rate,
                ss_between_paths,
                totals.paths - n_hosts,
                n_docs - totals.path_squares,
            ),
        )
    return priors


def _estimate_prior_weight(
    rate: float, sum_of_squares: float, dof: int, effective_docs: float
) -> float:
    """Estimate a beta prior's pseudo-count from how far the between-group ``sum_of_squares`` exceeds sampling noise."""
    variance = rate * (1 - rate)
    excess = sum_of_squares - dof * variance
    if dof < 1 or excess <= 0:
        return _STRONGEST_PRIOR
    return min(
        max(variance * (effective_docs - dof) / excess - 1, _WEAKEST_PRIOR),
        _STRONGEST_PRIOR,
    )


def _compute_posteriors(
    defect: str,
    base_rate: float,
    corpus_rate: float,
    corpus_weight: float,
    host_weight: float,
) -> dict[str, Column]:
    """Build a defect's score columns. Each level's prior leaves out the current path or document to avoid double counting."""
    p_text = _chance(col(defect))
    is_counted = (col("n_words") > 0).cast("double")
    host_defects = col(f"host_{defect}") + corpus_weight * corpus_rate
    host_docs = col("host_docs") + corpus_weight
    path_defects = col(f"path_{defect}")
    path_docs = col("path_docs")
    other_paths_rate = (host_defects - path_defects) / (host_docs - path_docs)
    # Discount the rate of the host's other paths for both its sampling error and the between-path variance.
    weight = 1 / (1 / host_weight + 1 / (host_docs - path_docs))
    path_rate = (weight * other_paths_rate + path_defects - is_counted * p_text) / (
        weight + path_docs - is_counted
    )
    prior = least(greatest(path_rate, lit(_RATE_EPSILON)), lit(1 - _RATE_EPSILON))
    log_odds_shift = log(prior / (1 - prior)) - math.log(base_rate / (1 - base_rate))
    return {
        f"{defect}_by_text": p_text,
        f"{defect}_host_rate": host_defects / host_docs,
        f"{defect}_path_rate": path_rate,
        f"{defect}_chance": _chance(col(defect) + log_odds_shift),
    }
