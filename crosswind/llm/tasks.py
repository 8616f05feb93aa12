"""Helpers for running vectorized code inside Spark tasks on batches of bounded size."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session sets its own limit. Spark's default uses far more memory."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)


def valid_utf8_column(name: str = "text") -> Column:
    return make_valid_utf8(col(name).cast("string")).alias(name)


def unique_column_name(prefix: str) -> str:
    """Return a temporary column name that does not collide with any input column."""
    return f"{prefix}_{uuid.uuid4().int}"


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a column into slices of whole texts, each at most ``chunk_bytes`` in size excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.unique((np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def add_text_features(
    df: DataFrame,
    text_col: Column,
    schema: str,
    func: Callable[[pa.Array], Columns],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each chunk of texts. Only the texts leave the JVM."""
    _set_default_arrow_batch_size(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunks(texts, chunk_bytes):
                yield pa.record_batch(
                    func(texts[chunk]), schema=arrow_schema
                ).to_struct_array()

    # The UDF is deterministic; marking it otherwise only stops Spark from re-evaluating it for a filter on its result.
    features_udf = arrow_udf(apply, return_type).asNondeterministic()
    result_col = unique_column_name("result")
    feature_cols = {name: col(result_col)[name] for name in return_type.names}
    return (
        df.withColumn(result_col, features_udf(text_col))
        .withColumns(feature_cols)
        .drop(result_col)
    )


def apply_text_step(
    docs_df: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step``, which may filter rows or modify ``text``.

    Any columns it adds are dropped and cannot collide with the input columns.
    """
    result_df = step(
        docs_df.select("text", struct("*").withField("text", lit("")).alias("row"))
    )
    return result_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def map_batches(
    df: DataFrame, schema: str, func: Callable[[pa.RecordBatch], Iterator[Columns]]
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and return the rows it yields."""
    _set_default_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches):
        return (
            pa.record_batch(columns, schema=arrow_schema)
            for batch in batches
            for columns in func(batch)
        )

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    key: str,
    schema: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Iterator[Columns]],
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing the offsets of the group boundaries.

    Intended for millions of small groups, where the overhead of one call per group would dominate. ``key`` must be a
    non-null bigint column, and the caller must ensure that group sizes are bounded.
    """
    _set_default_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_complete_groups(batches):
        pending = None
        for batch in batches:
            batch = batch if pending is None else pa.concat_batches([pending, batch])
            group_starts = np.unique(batch[key].to_numpy(), return_index=True)[1]
            if len(group_starts) > 1:
                yield batch[: group_starts[-1]], group_starts
            pending = batch[group_starts[-1] :]
        if pending is not None:
            yield pending, np.array([0, len(pending)])

    def apply(batches):
        for batch, offsets in iter_complete_groups(batches):
            yield from (
                pa.record_batch(columns, schema=arrow_schema)
                for columns in func(batch, offsets)
            )

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)


class _CloudpickleWrapper:
    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker deserializes it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))
