"""Exact k-nearest-neighbour search on the sphere, using equi-joins on grid cells.

Space is divided into a hierarchical grid of cubic cells whose edge length halves at each level. The smallest cell
that contains a point and enough targets gives an upper bound on the distance to its nearest targets. Only cells
within that radius are searched, so no distance limit is needed and dense regions use a finer resolution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    sequence,
    sqrt,
)

from crosswind.functions.geo import great_circle_km, unit_vector
from crosswind.operators.ranking import top_n_per_group
from crosswind.sources.workspace import materialize

_AXES = ("x", "y", "z")
_CELL_KEY = ["level", "cell_x", "cell_y", "cell_z"]
# At level 0, one cell with edge length 4 contains the whole unit sphere. At the finest level an edge is about 100 m.
_FINEST_LEVEL = 18
_ROUNDING_TOLERANCE = 1e-9


def nearest(
    points: DataFrame,
    point_key: Sequence[str],
    targets: DataFrame,
    target_key: Sequence[str],
    count: int,
) -> DataFrame:
    """Return both keys and ``distance_km`` for each point's ``count`` nearest targets.

    Both inputs must have ``latitude`` and ``longitude``. Ties are broken by the lowest target key. A point with
    no coordinates or no targets gets one row with a null target key and distance.
    """
    position = unit_vector(col("latitude"), col("longitude"))
    points = materialize(
        points.select(*point_key, "latitude", "longitude").withColumns(position)
    )
    # Among targets with identical coordinates, only the first ``count`` by key can appear in the result.
    targets = top_n_per_group(
        targets, ["latitude", "longitude"], target_key, count
    ).withColumns(position)
    targets = materialize(
        targets.selectExpr(
            *target_key, *_AXES, "latitude AS to_lat", "longitude AS to_lon"
        )
    )
    target_cells = _explode_grid_levels(targets)

    search_cells = _explode_search_cells(
        _with_search_radius(points, target_cells, count)
    )
    distance = great_circle_km(*map(col, ("latitude", "longitude", "to_lat", "to_lon")))
    candidates = search_cells.join(target_cells.drop(*_AXES), _CELL_KEY).select(
        *point_key, *target_key, distance.alias("distance_km")
    )
    neighbours = top_n_per_group(
        candidates, point_key, ["distance_km", *target_key], count
    ).drop("rank")
    return points.select(*point_key).join(neighbours, list(point_key), "left")


def _cell_index(coordinate: Column) -> Column:
    return floor((coordinate + 1.5) / 4 * F.pow(2, col("level")))


def _explode_grid_levels(df: DataFrame) -> DataFrame:
    levels = df.withColumn("level", explode(sequence(lit(0), lit(_FINEST_LEVEL))))
    return levels.withColumns(
        {f"cell_{axis}": _cell_index(col(axis)) for axis in _AXES}
    )


def _with_search_radius(
    points: DataFrame, target_cells: DataFrame, count: int
) -> DataFrame:
    """Add ``reach``, a Euclidean radius that contains at least ``count`` targets, or all of them if there are fewer."""
    bounds = [
        agg_func(axis).alias(f"{agg_func.__name__}_{axis}")
        for axis in _AXES
        for agg_func in (F.min, F.max)
    ]
    bounding_boxes = target_cells.groupBy(_CELL_KEY).agg(
        F.count("*").alias("targets"), *bounds
    )
    eligible_boxes = bounding_boxes.filter(
        (col("targets") >= count) | (col("level") == 0)
    )
    squared_offsets = (
        f"pow(greatest({axis} - min_{axis}, max_{axis} - {axis}), 2)" for axis in _AXES
    )
    max_corner_distance = sqrt(expr(" + ".join(squared_offsets)))
    return (
        _explode_grid_levels(points)
        .join(eligible_boxes, _CELL_KEY)
        .groupBy(points.columns)
        .agg((F.min(max_corner_distance) + _ROUNDING_TOLERANCE).alias("reach"))
    )


def _explode_search_cells(points: DataFrame) -> DataFrame:
    """Explode each point into its search cells, at a level where the search range spans at most five per axis."""
    radius = col("reach")
    cells = points.withColumn(
        "level", least(floor(log2(8 / radius)).cast("int"), lit(_FINEST_LEVEL))
    )
    for axis in _AXES:
        cell_range = sequence(
            _cell_index(col(axis) - radius), _cell_index(col(axis) + radius)
        )
        cells = cells.withColumn(f"cell_{axis}", explode(cell_range))
    return cells
