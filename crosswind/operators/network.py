"""Graph analysis of the route network in bad weather: delay sources and the most reliable connections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, desc, lit

from crosswind.functions.delays import (
    bad_weather_flight_count,
    flight_count,
    is_bad_weather,
    is_on_time,
    totals,
)
from crosswind.operators.graphs import find_most_probable_paths, page_rank
from crosswind.sources.workspace import materialize


def rank_delay_sources(flagged: DataFrame) -> DataFrame:
    """Score airports by PageRank over destination-to-origin edges weighted by bad-weather delay counts."""
    routes = materialize(
        flagged.filter(is_bad_weather() & col("delayed"))
        .filter("origin != dest")
        .groupBy("origin", "dest")
        .count()
    )
    scores = page_rank(
        routes.selectExpr("dest AS source", "origin AS target", "count AS weight")
    )
    return (
        routes.selectExpr(
            "stack(2, origin, count, 0L, dest, 0L, count) AS (airport, delays_sent, delays_received)"
        )
        .groupBy("airport")
        .agg(*totals("delays_sent", "delays_received"))
        .join(scores.withColumnRenamed("node", "airport"), "airport")
    )


def find_reliable_connections(flagged: DataFrame) -> DataFrame:
    """Find the path most likely to be on time in bad weather from the busiest origin to each reachable airport.

    A route's probability is its bad-weather on-time rate with Laplace smoothing (one added success and one added
    failure), so that a single on-time flight does not give a probability of 1.
    """
    on_time_count = count_if(is_bad_weather() & is_on_time(col("arr_delay"))).alias(
        "on_time"
    )
    routes = materialize(
        flagged.filter("origin != dest")
        .groupBy("origin", "dest")
        .agg(flight_count(), bad_weather_flight_count(), on_time_count)
    )
    busiest = (
        routes.groupBy("origin")
        .agg(*totals("flights"))
        .orderBy(desc("flights"), "origin")
        .first()
    )
    hub = lit(busiest and busiest.origin).cast("string")
    edges = routes.filter("bad_flights > 0").selectExpr(
        "origin AS source",
        "dest AS target",
        "(on_time + 1) / (bad_flights + 2) AS chance",
    )
    paths = find_most_probable_paths(
        edges, routes.sparkSession.range(1).select(hub.alias("node"))
    )
    return paths.filter(col("node") != hub).select(
        col("node").alias("airport"),
        hub.alias("hub"),
        "chance",
        col("previous").alias("previous_airport"),
    )
