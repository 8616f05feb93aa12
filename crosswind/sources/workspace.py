"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written there survives the loss of any executor, which cached blocks and shuffle files do not.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructField

from crosswind.session import is_local
from crosswind.sources import files

# Maximum memory a broadcast lookup table may use on each executor.
BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024

# Estimated memory overhead per hash table row, and size per entry of a numeric array or map.
_ROW_OVERHEAD_BYTES = 64
_ENTRY_BYTES = {ArrayType: 8, MapType: 48}


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared directory. If none is configured, only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="crosswind-")
    checkpoint_dir = sc.getCheckpointDir()
    if not checkpoint_dir or urlparse(root).path.rstrip("/") not in checkpoint_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory. Paths from the same Spark application share a parent."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_root(spark)}/crosswind-{app_id}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a new scratch table and read it back. The table is deleted when the application exits."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path, partitionBy=list(partition_by))
    fs, hadoop_path = files.resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return them with the named aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the right side of a lookup join and add a join hint based on its measured size.

    Join the result directly: the hint would still apply after a transformation that adds rows.
    """
    materialized_df, metrics = materialize_with_metrics(
        rows, size=_estimate_hash_table_bytes(rows)
    )
    return materialized_df.hint(
        _join_strategy_for_size(rows.sparkSession, metrics["size"])
    )


def choose_join_strategy(df: DataFrame) -> str:
    """Return the join hint, 'broadcast' or 'merge', for a lookup table no larger than ``df``.

    Small lookups are broadcast to avoid shuffling the large side. Larger ones use a sort-merge join, where
    adaptive query execution (AQE) handles skewed keys. Always returns 'merge' if the session disables broadcasts.
    """
    return _join_strategy_for_size(
        df.sparkSession, df.select(_estimate_hash_table_bytes(df)).collect()[0][0]
    )


def _join_strategy_for_size(spark: SparkSession, size: int) -> str:
    broadcast_enabled = not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        "broadcast" if broadcast_enabled and size <= BROADCAST_LIMIT_BYTES else "merge"
    )


def _estimate_hash_table_bytes(rows: DataFrame) -> Column:
    row_size_expr = " + ".join(
        [f"{_ROW_OVERHEAD_BYTES}L", *map(_value_size_expr, rows.schema.fields)]
    )
    return F.expr(f"coalesce(sum({row_size_expr}), 0)")


def _value_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length(`{field.name}`), 0)"
    if type(field.dataType) in _ENTRY_BYTES:
        return f"32 + {_ENTRY_BYTES[type(field.dataType)]}L * greatest(size(`{field.name}`), 0)"
    return "8"


def checkpoint(rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Checkpoint an iteration's state to truncate its lineage, and return it with the named aggregate metrics."""
    get_shared_root(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    metrics_df = checkpointed_df.agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return checkpointed_df, metrics_df.collect()[0].asDict()
