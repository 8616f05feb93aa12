"""Bad-weather spells: their duration, their spread between airports, and delay recovery afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    getbit,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
)

from crosswind.functions.delays import delay_rate, flight_count, totals
from crosswind.functions.times import epoch_hour_to_timestamp
from crosswind.operators.graphs import connected_components
from crosswind.operators.hour_masks import (
    hours_since_latest,
    find_consecutive_runs,
    with_hour_score,
    with_lookback_masks,
)
from crosswind.operators.nearest import nearest
from crosswind.operators.ranking import top_n_per_group
from crosswind.session import run_concurrently
from crosswind.sources.workspace import materialize


def _explode_spell_hours(spells: DataFrame) -> DataFrame:
    return spells.withColumn("epoch_hour", explode(sequence("first_hour", "last_hour")))


def find_bad_weather_spells(flights: DataFrame, masks: DataFrame) -> DataFrame:
    """Find each airport's runs of consecutive bad-weather hours and count the departures during them.

    A good or missing hour ends a spell. Spells can span day, month and year boundaries.
    """
    hourly_departures = (
        with_hour_score(flights, masks, "origin_score", "origin")
        .filter("origin_score = 1")
        .groupBy(col("origin").alias("station"), "epoch_hour")
        .agg(
            count("*").alias("departures"),
            count_if("delayed").alias("delayed_departures"),
        )
    )
    start_hour = col("first_hour")
    end_hour = col("last_hour") + 1
    return (
        _explode_spell_hours(find_consecutive_runs(masks, "bad"))
        .join(hourly_departures, ["station", "epoch_hour"], "left")
        .fillna(0, ["departures", "delayed_departures"])
        .groupBy("station", "first_hour", "last_hour")
        .agg(count("*").alias("hours"), *totals("departures", "delayed_departures"))
        .withColumns(
            {
                "spell_start": epoch_hour_to_timestamp(start_hour),
                "spell_end": epoch_hour_to_timestamp(end_hour),
            }
        )
    )


def compute_delay_recovery(
    flights: DataFrame, masks: DataFrame, horizon_hours: int = 12
) -> DataFrame:
    """Aggregate delays for departures in observed good weather, by origin and hours since its last bad hour."""
    if not 1 <= horizon_hours <= 63:
        raise ValueError("horizon_hours must be from 1 to 63")
    window_hours = lit(horizon_hours + 1)
    return (
        with_lookback_masks(flights, masks, "origin", "epoch_hour", window_hours)
        .filter(getbit("recent_known", lit(horizon_hours)) == 1)
        .withColumn("hours_since", hours_since_latest(col("recent_bad"), window_hours))
        .filter("hours_since > 0")
        .groupBy("origin", "hours_since")
        .agg(
            flight_count(),
            delay_rate().alias("delay_rate"),
            avg("dep_delay").alias("mean_dep_delay"),
        )
    )


def find_neighbouring_airports(places: DataFrame, k: int = 3) -> DataFrame:
    """Return symmetric ``station``, ``neighbour`` pairs where either airport is among the other's ``k`` nearest."""
    points, targets = (
        places.withColumnRenamed("airport", name) for name in ("station", "neighbour")
    )
    nearest_with_self = nearest(points, ["station"], targets, ["neighbour"], k + 1)
    neighbours = top_n_per_group(
        nearest_with_self.filter("station != neighbour"),
        ["station"],
        ["distance_km", "neighbour"],
        k,
    )
    return neighbours.selectExpr(
        "stack(2, station, neighbour, neighbour, station) AS (station, neighbour)"
    ).distinct()


def find_storm_systems(spells: DataFrame, places: DataFrame) -> DataFrame:
    """Group spells that overlap in time at neighbouring airports into connected components and aggregate each."""
    # The generated ids are nondeterministic, so they must be materialized before reuse.
    spells_with_ids = spells.withColumn("node", monotonically_increasing_id())
    spells, neighbours = run_concurrently(
        spells.sparkSession,
        lambda: materialize(spells_with_ids),
        lambda: materialize(find_neighbouring_airports(places)),
    )
    # Two spells overlap if and only if one starts during the other, so joining on start hours finds every edge.
    edges = (
        spells.join(neighbours, "station")
        .selectExpr(
            "node AS source", "neighbour AS station", "first_hour AS epoch_hour"
        )
        .join(
            _explode_spell_hours(spells).selectExpr(
                "node AS target", "station", "epoch_hour"
            ),
            ["station", "epoch_hour"],
        )
    )
    # Storms are short, so range-partitioning the edges by time resolves nearly all components in one pass.
    components = connected_components(edges.repartitionByRange("epoch_hour", "station"))
    return (
        spells.join(components, "node", "left")
        .groupBy(coalesce("component", "node").alias("system"))
        .agg(
            F.min(struct("spell_start", "station"))["station"].alias("first_station"),
            F.min("spell_start").alias("system_start"),
            F.max("spell_end").alias("system_end"),
            count("*").alias("spells"),
            count_distinct("station").alias("airports"),
            *totals("departures", "delayed_departures"),
        )
        .drop("system")
    )
