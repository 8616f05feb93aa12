"""Odds ratios of an arrival delay for bad weather at the origin and destination, controlling for the hour."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crosswind.functions.delays import delayed_flight_count, flight_count

TERMS = {
    "intercept": "1",
    "origin_bad": "zeroifnull(origin_score)",
    "dest_bad": "zeroifnull(dest_score)",
    "hour": "hour",
}


def fit_delay_odds_ratios(flagged: DataFrame) -> DataFrame:
    """Fit an unpenalised logistic regression and return each term's ``odds_ratio``; null without a unique finite fit.

    The terms have at most 2 x 2 x 24 combinations of values. A single pass counts the flights and delays for
    each, and those 96 rows are sufficient statistics for the likelihood.
    """
    grouped_counts = (
        flagged.filter("hour BETWEEN 0 AND 23")
        .selectExpr("delayed", *(f"{sql} AS {term}" for term, sql in TERMS.items()))
        .groupBy(*TERMS)
        .agg(flight_count(), delayed_flight_count())
    )
    counts = np.array(sorted(grouped_counts.collect()), dtype=np.int64).reshape(
        -1, len(TERMS) + 2
    )
    design = counts[:, :-2]
    flight_counts = counts[:, -2]
    delayed_counts = counts[:, -1]
    signed_design = np.vstack([design, -design])
    weights = np.concatenate([delayed_counts, flight_counts - delayed_counts])
    signed_design = signed_design[weights > 0]
    weights = weights[weights > 0]

    odds_ratios = (
        np.exp(_maximise_likelihood(signed_design, weights))
        if _has_unique_fit(signed_design)
        else [None] * len(TERMS)
    )
    result = {
        "term": list(TERMS),
        "odds_ratio": pa.array(odds_ratios, pa.float64()),
        "flights": np.full(len(TERMS), flight_counts.sum()),
    }
    return flagged.sparkSession.createDataFrame(pa.table(result))


def _has_unique_fit(signed_design: np.ndarray) -> bool:
    """Return False if the terms are collinear or a hyperplane separates the delayed flights from the rest.

    A separating hyperplane can be rotated until it passes through three rows, so only those candidates are
    checked. Among rows that differ only in the hour, only the earliest and latest can constrain it.
    """
    if len(signed_design) == 0 or np.linalg.matrix_rank(signed_design) < len(TERMS):
        return False
    sorted_rows = np.unique(signed_design, axis=0)
    is_group_boundary = (sorted_rows[1:, :-1] != sorted_rows[:-1, :-1]).any(axis=1)
    extreme_rows = sorted_rows[
        np.r_[True, is_group_boundary] | np.r_[is_group_boundary, True]
    ]
    triples = np.array(list(itertools.combinations(extreme_rows, 3)), dtype=float)
    normals = np.rint(
        [
            (-1) ** term_idx * np.linalg.det(np.delete(triples, term_idx, axis=2))
            for term_idx in range(len(TERMS))
        ]
    )
    margins = extreme_rows @ normals
    return not ((margins > 0).any(axis=0) ^ (margins < 0).any(axis=0)).any()


def _maximise_likelihood(signed_design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit the coefficients with Newton's method, halving any step that would lower the likelihood."""

    def loss(coefficients: np.ndarray) -> float:
        return weights @ np.logaddexp(0, -signed_design @ coefficients)

    coefficients = np.zeros(signed_design.shape[1])
    for _ in range(200):
        error_prob = np.exp(-np.logaddexp(0, signed_design @ coefficients))
        step = np.linalg.solve(
            signed_design.T * (weights * error_prob * (1 - error_prob)) @ signed_design,
            signed_design.T @ (weights * error_prob),
        )
        while loss(coefficients + step) > loss(coefficients) * (1 + 1e-12):
            step /= 2
        coefficients += step
        if np.abs(step).max() < 1e-10:
            break
    if np.abs(step).max() > 1e-6:
        raise ArithmeticError("The fit of the delay odds has not converged")
    return coefficients
