"""Expanding-window ridge logistic regression: one model per month, trained on all earlier months.

Fitting the models separately would copy and scan the history once per month. Instead, flights are stored once in
compact blocks, and each Spark pass aggregates the loss and gradient of every unconverged model. The objective matches
MLlib's ``LogisticRegression``: mean log loss with an L2 penalty on standardised features and none on the intercept.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import unwrap_udt

from crosswind.sources.workspace import get_shared_root

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_SCHEMA = (
    "month date, flights bigint, delayed_flights bigint, size bigint, content binary"
)
_FLIGHTS_PER_BLOCK = 1 << 14
_MAX_BUFFERED_FLIGHTS = 1 << 18
_MAX_ITERATIONS = 100
_LBFGS_HISTORY_SIZE = 10


class _FeatureBlock(NamedTuple):
    """Feature matrix for flights from a single month, with one column per flight.

    ``ones`` holds the indices of each flight's active binary features, padded with the feature count.
    ``number_slots`` holds the indices of the few non-binary features, each stored as a dense row of ``numbers``.
    Weight and total vectors have one element per feature, followed by one for the intercept.
    """

    delayed: np.ndarray
    ones: np.ndarray
    number_slots: np.ndarray
    numbers: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        margins = weights[self.number_slots] @ self.numbers + weights[-1]
        padded_weights = np.append(weights[:-1], 0)
        for indices in self.ones:
            margins += padded_weights.take(indices, mode="clip")
        return margins

    def totals(self, multipliers: np.ndarray, places: int) -> np.ndarray:
        """Return the sum of the feature vectors weighted by ``multipliers``, as an array of length ``places``."""
        totals = np.zeros(places)
        for indices in self.ones:
            np.add.at(totals, indices, multipliers)
        totals[self.number_slots] = self.numbers @ multipliers
        totals[-1] = multipliers.sum()
        return totals


def build_month_blocks(encoded: DataFrame, slots: int) -> DataFrame:
    """Pack rows of ``month``, ``delayed`` and sparse ``features`` into checkpointed blocks with flight counts."""
    vector = unwrap_udt("features")
    sparse_rows = encoded.select(
        "month",
        "delayed",
        vector["indices"].alias("slots"),
        vector["values"].alias("values"),
    )
    blocks = sparse_rows.mapInArrow(partial(_pack_blocks, slots=slots), _BLOCK_SCHEMA)
    get_shared_root(encoded.sparkSession)
    # Balance each pass across all cores. A checkpoint is read one block at a time; Parquet would load thousands.
    return blocks.repartition(
        encoded.sparkSession.sparkContext.defaultParallelism
    ).checkpoint()


def fit_expanding_window(
    blocks: DataFrame, slots: int, reg_param: float, tolerance: float
) -> dict[date, np.ndarray]:
    """Return model weights for each month except the first, trained on all flights from earlier months."""
    blocks_rdd = blocks.rdd
    moments = _sum_by_month(blocks_rdd, partial(_compute_moments, places=slots + 1))
    optimizers, cumulative_moments = {}, None
    for month in sorted(moments):
        if cumulative_moments is not None:
            optimizers[month] = _minimize_lbfgs(
                cumulative_moments, reg_param, tolerance
            )
        cumulative_moments = (
            moments[month]
            if cumulative_moments is None
            else cumulative_moments + moments[month]
        )

    models = {}
    evaluations = dict.fromkeys(optimizers)
    while True:
        trial_weights = {}
        for month, evaluation in evaluations.items():
            try:
                trial_weights[month] = optimizers[month].send(evaluation)
            except StopIteration as stop:
                models[month] = stop.value
        if not trial_weights:
            return models
        broadcast_weights = blocks_rdd.context.broadcast(trial_weights)
        evaluations = _sum_by_month(
            blocks_rdd, partial(_compute_gradients, trials=broadcast_weights)
        )
        broadcast_weights.destroy()


def predict_months(blocks: DataFrame, models: Mapping[date, np.ndarray]) -> DataFrame:
    """Return ``month``, ``delayed`` and the predicted ``risk`` for every flight whose month has a model."""
    broadcast_models = blocks.sparkSession.sparkContext.broadcast(dict(models))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            row
            for batch in batches
            for row in batch.to_pylist()
            if row["month"] in broadcast_models.value
        ):
            block = _deserialize_block(row)
            risk = np.exp(
                -np.logaddexp(0, -block.margins(broadcast_models.value[row["month"]]))
            )
            yield pa.record_batch(
                {
                    "month": pa.repeat(row["month"], len(risk)),
                    "delayed": block.delayed,
                    "risk": risk,
                }
            )

    return blocks.mapInArrow(predict, "month date, delayed boolean, risk double")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= _MAX_BUFFERED_FLIGHTS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], slots: int
) -> Iterator[pa.RecordBatch]:
    for flights in _gathered(batches):
        for month in pc.unique(flights["month"]):
            month_flights = flights.filter(pc.equal(flights["month"], month))
            for start in range(0, month_flights.num_rows, _FLIGHTS_PER_BLOCK):
                block = _build_block(
                    month_flights.slice(start, _FLIGHTS_PER_BLOCK), slots
                )
                serialized = pickle.dumps(tuple(block))
                counts = {
                    "flights": len(block.delayed),
                    "delayed_flights": int(block.delayed.sum()),
                }
                payload = {
                    "size": len(serialized),
                    "content": pa.compress(serialized, "zstd", asbytes=True),
                }
                yield pa.RecordBatch.from_pylist(
                    [{"month": month.as_py(), **counts, **payload}]
                )


def _build_block(flights: pa.Table, slots: int) -> _FeatureBlock:
    num_rows = flights.num_rows
    feature_idx, values = (
        pc.list_flatten(flights[name]).to_numpy() for name in ("slots", "values")
    )
    row_idx = np.repeat(
        np.arange(num_rows), pc.list_value_length(flights["slots"]).to_numpy()
    )
    is_dense_feature = np.bincount(feature_idx[values != 1], minlength=slots) > 0
    is_dense_entry = is_dense_feature[feature_idx]
    dense_values = np.zeros((is_dense_feature.sum(), num_rows))
    dense_values[
        is_dense_feature.cumsum()[feature_idx[is_dense_entry]] - 1,
        row_idx[is_dense_entry],
    ] = values[is_dense_entry]
    binary_counts = np.bincount(row_idx[~is_dense_entry], minlength=num_rows)
    binary_idx = np.full(
        (num_rows, binary_counts.max()), slots, np.min_scalar_type(slots)
    )
    binary_idx[np.arange(binary_counts.max()) < binary_counts[:, None]] = feature_idx[
        ~is_dense_entry
    ]
    return _FeatureBlock(
        flights["delayed"].to_numpy(),
        binary_idx.T.copy(),
        np.flatnonzero(is_dense_feature),
        dense_values,
    )


def _deserialize_block(row: Mapping) -> _FeatureBlock:
    block = _FeatureBlock(
        *pickle.loads(pa.decompress(row["content"], row["size"], "zstd"))
    )
    return block._replace(ones=block.ones.astype(np.intp))


def _sum_by_month(
    blocks_rdd: RDD,
    map_block: Callable[[date, _FeatureBlock], Iterable[tuple[date, np.ndarray]]],
) -> dict[date, np.ndarray]:
    """Apply ``map_block`` to each block and sum the results by month. The driver collects one array per month."""
    partial_sums = blocks_rdd.flatMap(
        lambda row: map_block(row["month"], _deserialize_block(row))
    )
    return partial_sums.reduceByKey(
        np.add, blocks_rdd.context.defaultParallelism
    ).collectAsMap()


def _compute_moments(
    month: date, block: _FeatureBlock, places: int
) -> Iterator[tuple[date, np.ndarray]]:
    """Yield the block's feature sums, sums of squares, and feature sums over delayed flights."""
    unit_weights = np.ones(len(block.delayed))
    squared_block = block._replace(numbers=block.numbers**2)
    totals = (
        block.totals(unit_weights, places),
        squared_block.totals(unit_weights, places),
        block.totals(unit_weights * block.delayed, places),
    )
    yield month, np.stack(totals)


def _compute_gradients(
    month: date, block: _FeatureBlock, trials: Broadcast
) -> Iterator[tuple[date, np.ndarray]]:
    """Yield the block's log-loss gradient, with the loss appended, for each later month's model."""
    sign = 1.0 - 2 * block.delayed
    for test_month, weights in trials.value.items():
        if month < test_month:
            signed_margins = sign * block.margins(weights)
            losses = np.maximum(signed_margins, 0) + np.log1p(
                np.exp(-np.abs(signed_margins))
            )
            yield test_month, np.append(
                block.totals(sign * np.exp(signed_margins - losses), len(weights)),
                losses.sum(),
            )


def _minimize_lbfgs(
    moments: np.ndarray, reg_param: float, tolerance: float
) -> Generator[np.ndarray, np.ndarray, np.ndarray]:
    """Run L-BFGS on standardised features as a coroutine.

    Yields trial weights, receives their summed ``_compute_gradients`` output, and returns the fitted weights.
    """
    num_flights = moments[0, -1]
    delay_rate = moments[2, -1] / moments[0, -1]
    if delay_rate in (0, 1):
        return np.append(
            np.zeros(moments.shape[1] - 1), np.inf if delay_rate else -np.inf
        )
    means, mean_squares = moments[:2] / num_flights
    nonconstant_idx = np.flatnonzero(mean_squares - means**2 > 1e-12 * mean_squares)
    means = means[nonconstant_idx]
    stddevs = np.sqrt(
        (mean_squares[nonconstant_idx] - means**2) * num_flights / (num_flights - 1)
    )

    def to_original_scale(params: np.ndarray) -> np.ndarray:
        weights = np.zeros(moments.shape[1])
        weights[nonconstant_idx] = params[:-1] / stddevs
        weights[-1] = params[-1] - weights[nonconstant_idx] @ means
        return weights

    def evaluate(
        params: np.ndarray,
    ) -> Generator[np.ndarray, np.ndarray, tuple[float, np.ndarray]]:
        evaluation = (yield to_original_scale(params)) / num_flights
        coefficients = params[:-1]
        intercept_gradient = evaluation[-2]
        loss = evaluation[-1]
        coef_gradient = (
            evaluation[nonconstant_idx] - intercept_gradient * means
        ) / stddevs + reg_param * coefficients
        return loss + reg_param / 2 * (coefficients @ coefficients), np.append(
            coef_gradient, intercept_gradient
        )

    params = np.append(
        np.zeros(len(nonconstant_idx)), np.log(delay_rate / (1 - delay_rate))
    )
    loss, gradient = yield from evaluate(params)
    history = []
    initial_scale = 1 / (delay_rate * (1 - delay_rate) + reg_param)
    for _ in range(_MAX_ITERATIONS):
        if np.linalg.norm(gradient) <= max(tolerance * loss, 1e-8):
            break
        step = -_apply_inverse_hessian(gradient, history, initial_scale)
        new_loss, new_gradient = yield from evaluate(params + step)
        while new_loss > loss + 1e-4 * (gradient @ step) + 1e-12:
            step /= 2
            new_loss, new_gradient = yield from evaluate(params + step)
        grad_delta = new_gradient - gradient
        if step @ grad_delta > 0:
            history = [*history, (step, grad_delta)][-_LBFGS_HISTORY_SIZE:]
            initial_scale = (step @ grad_delta) / (grad_delta @ grad_delta)
        params, loss, gradient = params + step, new_loss, new_gradient
    return to_original_scale(params)


def _apply_inverse_hessian(
    gradient: np.ndarray,
    history: list[tuple[np.ndarray, np.ndarray]],
    initial_scale: float,
) -> np.ndarray:
    """Multiply the gradient by the L-BFGS inverse Hessian estimate, built from recent steps and gradient deltas."""
    if not history:
        return initial_scale * gradient
    step, grad_delta = history[-1]
    alpha = (step @ gradient) / (step @ grad_delta)
    direction = _apply_inverse_hessian(
        gradient - alpha * grad_delta, history[:-1], initial_scale
    )
    return direction + (alpha - (grad_delta @ direction) / (step @ grad_delta)) * step
