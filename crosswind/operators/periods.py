"""Range joins between dates and the periods that contain them, without a cross join.

The calendar is divided into tiles of 1, 16, 256 and more days. Every period is the union of a few tiles of each
size, and every date falls in exactly one tile of each size. Periods can therefore be aggregated to one row per tile
and then equi-joined to dates on the ``TILE_KEY`` columns.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, unix_date

TILE_KEY = ("tile_bits", "tile")

_TILE_BITS_STEP = 4
_MAX_TILE_BITS = 20


def _explode_tile_sizes(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "tile_bits", expr(f"explode(sequence(0, {_MAX_TILE_BITS}, {_TILE_BITS_STEP}))")
    )


def explode_date_tiles(df: DataFrame, date_col: str) -> DataFrame:
    """Explode each row into one row per tile that contains its date."""
    return _explode_tile_sizes(df).withColumn(
        "tile", expr(f"shiftright(unix_date({date_col}), tile_bits)")
    )


def explode_period_tiles(
    df: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Explode each row into the tiles that make up its period. Both dates are inclusive, and null means unbounded."""
    bounded = df.withColumns(
        {
            "from_day": unix_date(
                coalesce(start_date, lit(str(date.min)).cast("date"))
            ),
            "until_day": unix_date(coalesce(end_date, lit(str(date.max)).cast("date")))
            + 1,
        }
    )
    # Only this many tiles are needed at each end of a period; the interior is covered by larger tiles.
    max_boundary_tiles = 2**_TILE_BITS_STEP - 1
    return (
        _explode_tile_sizes(bounded)
        .selectExpr(
            "*",
            "-shiftright(-from_day, tile_bits) AS low",
            "shiftright(until_day, tile_bits) - 1 AS high",
        )
        .filter("low <= high")
        .selectExpr(
            *df.columns,
            "tile_bits",
            f"explode(array_union(sequence(low, least(low + {max_boundary_tiles - 1}, high)),"
            f" sequence(greatest(high - {max_boundary_tiles - 1}, low), high))) AS tile",
        )
    )
