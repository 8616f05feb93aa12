"""Hourly or daily numeric time series, packed 64 positions per row so that they can be broadcast.

Each row in a broadcast hash table has about 100 bytes of overhead. A packed row stores a ``present`` bitmask of
the populated positions and one array per measure with only their values, which is about ten times smaller.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, shiftright, sort_array, struct


def pack_series(df: DataFrame, key: Sequence[str], position_col: str) -> DataFrame:
    """Pack rows that are unique by ``key`` and the integer ``position_col``. All other columns are measures."""
    measures = [name for name in df.columns if name not in (*key, position_col)]
    blocks = df.groupBy(*key, shiftright(position_col, 6).alias("block")).agg(
        expr(f"bit_or(shiftleft(1L, {position_col} & 63)) AS present"),
        sort_array(collect_list(struct(position_col, *measures))).alias("entries"),
    )
    return blocks.selectExpr(
        *key, "block", "present", *(f"entries.{name} AS {name}" for name in measures)
    )


def with_series_values(
    df: DataFrame,
    packed: DataFrame,
    join_keys: Mapping[str, str],
    position_col: str,
    prefix: str = "",
) -> DataFrame:
    """Add each measure at ``position_col``, or null. ``join_keys`` maps key columns of ``packed`` to those of ``df``."""
    lookup = packed.toDF(*(f"packed_{name}" for name in packed.columns))
    conditions = [
        f"packed_block = shiftright({position_col}, 6)",
        *(
            f"packed_{packed_col} = {df_col}"
            for packed_col, df_col in join_keys.items()
        ),
    ]
    # A value's array index is the number of set bits below its position.
    index = f"bit_count(packed_present & ~shiftleft(-1L, {position_col} & 63))"
    value_exprs = (
        f"if(getbit(packed_present, {position_col} & 63) = 1, packed_{name}[{index}], NULL) AS {prefix}{name}"
        for name in packed.columns
        if name not in (*join_keys, "block", "present")
    )
    return (
        df.join(lookup, expr(" AND ".join(conditions)), "left")
        .selectExpr("*", *value_exprs)
        .drop(*lookup.columns)
    )
