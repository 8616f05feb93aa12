"""Ranking and cumulative sums that avoid shuffling all rows of a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, struct, xxhash64, zeroifnull


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark applies the per-group limit within each task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    lowest: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order_by`` and the minimum of each ``lowest`` column.

    This is an aggregation, so duplicates of a hot key are partially aggregated before the shuffle.
    """
    payload_cols = [
        name for name in df.columns if name not in (*key_cols, *order_by, *lowest)
    ]
    latest = F.max(struct(*order_by, *payload_cols)).alias("latest")
    # This is a sort-based aggregation, and a leading hash resolves nearly every comparison on the first field.
    deduplicated = df.groupBy(xxhash64(*key_cols), *key_cols).agg(
        latest, *(F.min(name).alias(name) for name in lowest)
    )
    return deduplicated.select(*key_cols, "latest.*", *lowest).select(df.columns)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from ``left``."""
    right_aliases = {name: f"right_{name}" for name in on}
    join_condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def with_cumulative_weight(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    band: Column,
) -> DataFrame:
    """Add ``below``, the cumulative weight of the group's smaller values, and ``total``, the group's total weight.

    ``histogram`` has one row per group and value. ``band`` buckets the values into ranges and must be
    non-decreasing in the value. Each band is summed separately, so only a group's band totals go to a single task.
    """
    banded = histogram.withColumn("band", band)
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*group_cols).orderBy("band")
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_offsets = (
        banded.groupBy(*group_cols, "band")
        .agg(F.sum(weight_col).alias(weight_col))
        .select(
            *group_cols,
            "band",
            F.sum(weight_col)
            .over(group_window.rowsBetween(*preceding_frame))
            .alias("before_band"),
            F.sum(weight_col).over(full_group_window).alias("total"),
        )
    )
    within_band = F.sum(weight_col).over(
        Window.partitionBy(*group_cols, "band")
        .orderBy(value_col)
        .rowsBetween(*preceding_frame)
    )
    return (
        join_null_safe(
            banded.withColumn("within_band", within_band),
            band_offsets,
            [*group_cols, "band"],
        )
        .withColumn("below", zeroifnull("before_band") + zeroifnull("within_band"))
        .drop("band", "before_band", "within_band")
    )
