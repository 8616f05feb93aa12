"""Bad-weather impact metrics by airport, route, carrier and scheduled service, computed from flagged flights.

All window functions run over pre-aggregated totals, never over individual flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lit,
    map_from_entries,
    rank,
    sequence,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
)

from crosswind.functions.delays import (
    bad_weather_delayed_count,
    bad_weather_flight_count,
    delay_rate,
    delayed_flight_count,
    flight_count,
    is_bad_weather,
    is_on_time,
)
from crosswind.functions.times import month_start
from crosswind.operators.flights import explode_scored_endpoints
from crosswind.operators.ranking import top_n_per_group
from crosswind.sources.workspace import materialize

ROUTE_KEY = ["origin", "dest"]
_HOURS_PER_WEEK = 7 * 24


def _delay_rate_aggs() -> list[Column]:
    return [
        delay_rate(is_bad_weather()).alias("delay_rate_bad"),
        delay_rate(~is_bad_weather()).alias("delay_rate_good"),
    ]


def compute_airport_impact(flagged: DataFrame) -> DataFrame:
    """Compute delay rates per airport, month and flight endpoint, split by the weather at that airport."""
    score = col("score")
    return (
        explode_scored_endpoints(flagged)
        .filter("airport IS NOT NULL")
        .groupBy("airport", "month", "flight_end")
        .agg(
            flight_count(),
            count_if(score == 1).alias("bad_flights"),
            count_if(score.isNull()).alias("unknown_flights"),
            delay_rate(score == 1).alias("delay_rate_bad"),
            delay_rate(score == 0).alias("delay_rate_good"),
        )
    )


def compute_route_impact(flagged: DataFrame) -> DataFrame:
    """Compute bad-weather counts by endpoint, delay rates and extra delay minutes for each directed route."""
    bad_at_origin = col("origin_score").eqNullSafe(1)
    bad_at_dest = col("dest_score").eqNullSafe(1)
    is_bad = is_bad_weather()
    arr_delay = col("arr_delay")
    return (
        flagged.dropna(subset=ROUTE_KEY)
        .groupBy(ROUTE_KEY)
        .agg(
            flight_count(),
            count_if(bad_at_origin & ~bad_at_dest).alias("origin_only"),
            count_if(bad_at_dest & ~bad_at_origin).alias("dest_only"),
            count_if(bad_at_origin & bad_at_dest).alias("both_ends"),
            *_delay_rate_aggs(),
            (avg(when(is_bad, arr_delay)) - avg(when(~is_bad, arr_delay))).alias(
                "extra_minutes"
            ),
        )
    )


def rank_carriers(flagged: DataFrame) -> DataFrame:
    """Rank carriers by bad-weather delay rate within each month, and include their previous month's rank."""
    carrier_window = Window.partitionBy("carrier").orderBy("month")
    ranked_last_month = lag("month").over(carrier_window) == add_months("month", -1)
    return (
        flagged.filter("carrier IS NOT NULL")
        .groupBy("month", "carrier")
        .agg(flight_count(), bad_weather_flight_count(), *_delay_rate_aggs())
        .filter("bad_flights > 0")
        .withColumn(
            "rank", rank().over(Window.partitionBy("month").orderBy("delay_rate_bad"))
        )
        .withColumn(
            "previous_rank", when(ranked_last_month, lag("rank").over(carrier_window))
        )
    )


def rank_reliable_services(
    flagged: DataFrame, per_origin: int = 5, min_bad_flights: int = 3
) -> DataFrame:
    """Return each origin's top scheduled services by on-time arrival rate in bad weather."""
    service_key = [*ROUTE_KEY, "carrier", "crs_dep_time"]
    services = (
        flagged.filter(is_bad_weather())
        .dropna(subset=service_key)
        .groupBy(service_key)
        .agg(
            count("*").alias("bad_flights"),
            avg(is_on_time(col("arr_delay")).cast("int")).alias("reliability"),
        )
        .filter(col("bad_flights") >= min_bad_flights)
    )
    top_services = top_n_per_group(
        services,
        ["origin"],
        [desc("reliability"), desc("bad_flights"), *service_key[1:]],
        per_origin,
    )
    return top_services.select(
        "origin", "rank", *service_key[1:], "bad_flights", "reliability"
    )


def find_adverse_routes(flagged: DataFrame) -> DataFrame:
    """Count the weeks in which each route's bad-weather share exceeded the network's, and the longest streak."""
    # 1970-01-01 was a Thursday, so a three-day offset makes each week start on a Monday.
    week = floor((unix_date("flight_date") + 3) / 7).alias("week")
    route_weeks = materialize(
        flagged.dropna(subset=ROUTE_KEY)
        .groupBy(*ROUTE_KEY, week)
        .agg(flight_count(), bad_weather_flight_count())
    )
    # Shares are compared by cross-multiplying integer counts, cast to decimal to avoid overflow.
    network_totals = route_weeks.groupBy("week").agg(
        *(
            F.sum(name).cast("decimal(18, 0)").alias(f"all_{name}")
            for name in ("flights", "bad_flights")
        )
    )
    running_adverse_count = count_if("adverse").over(
        Window.partitionBy(ROUTE_KEY).orderBy("week")
    )
    return (
        route_weeks.join(network_totals, "week")
        .withColumn(
            "adverse", expr("bad_flights * all_flights > all_bad_flights * flights")
        )
        .withColumn("run", when(col("adverse"), col("week") - running_adverse_count))
        .groupBy(*ROUTE_KEY, "run")
        .agg(count("*").alias("weeks"), count_if("adverse").alias("adverse_weeks"))
        .groupBy(ROUTE_KEY)
        .agg(
            F.sum("weeks").alias("weeks"),
            F.sum("adverse_weeks").alias("adverse_weeks"),
            F.max("adverse_weeks").alias("longest_run"),
        )
        .withColumn("consistent", 2 * col("adverse_weeks") > col("weeks"))
    )


def build_hourly_heatmap(flagged: DataFrame) -> DataFrame:
    """Compute each origin's bad-weather share and delay rate for all 168 hours of the week. Monday is weekday 1."""
    count_cols = ("flights", "bad_flights", "bad_delayed")
    cells_by_origin = (
        flagged.filter("origin IS NOT NULL AND hour BETWEEN 0 AND 23")
        .groupBy("origin", (weekday("flight_date") * 24 + col("hour")).alias("slot"))
        .agg(flight_count(), bad_weather_flight_count(), bad_weather_delayed_count())
        .groupBy("origin")
        .agg(
            map_from_entries(collect_list(struct("slot", struct(*count_cols)))).alias(
                "cells"
            )
        )
    )
    return (
        cells_by_origin.withColumn(
            "slot", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1)))
        )
        .selectExpr(
            "origin",
            "int(slot div 24) + 1 AS weekday",
            "slot % 24 AS hour",
            *(
                f"zeroifnull(try_element_at(cells, slot).{name}) AS {name}"
                for name in count_cols
            ),
        )
        .withColumn("bad_share", try_divide("bad_flights", "flights"))
        .withColumn("delay_rate_bad", try_divide("bad_delayed", "bad_flights"))
    )


def compute_daily_trend(flagged: DataFrame) -> DataFrame:
    """Compute daily totals per origin, with the rolling bad-weather share and delay rate over seven calendar days."""
    window_7d = (
        Window.partitionBy("origin")
        .orderBy(unix_date("flight_date"))
        .rangeBetween(-6, 0)
    )
    flights_7d, bad_7d, delayed_7d = (
        F.sum(name).over(window_7d)
        for name in ("flights", "bad_flights", "delayed_flights")
    )
    return (
        flagged.filter("origin IS NOT NULL")
        .groupBy("origin", "flight_date")
        .agg(flight_count(), bad_weather_flight_count(), delayed_flight_count())
        .withColumns(
            {
                "flights_7d": flights_7d,
                "bad_share_7d": bad_7d / flights_7d,
                "delay_rate_7d": delayed_7d / flights_7d,
            }
        )
    )


def compute_adjusted_effect(flagged: DataFrame) -> DataFrame:
    """Compare each carrier's observed bad-weather delays with those expected at good-weather delay rates.

    Flights are stratified by carrier, origin, month and hour.
    """
    return (
        flagged.dropna(subset=["carrier", "origin"])
        .groupBy("carrier", "origin", "month", "hour")
        .agg(
            bad_weather_flight_count(),
            bad_weather_delayed_count(),
            delay_rate(~is_bad_weather()).alias("good_rate"),
        )
        .filter("bad_flights > 0 AND good_rate IS NOT NULL")
        .groupBy("carrier")
        .agg(
            count("*").alias("strata"),
            F.sum("bad_flights").alias("bad_flights"),
            F.sum("bad_delayed").alias("observed_delays"),
            F.sum(col("bad_flights") * col("good_rate")).alias("expected_delays"),
        )
        .withColumn("risk_ratio", try_divide("observed_delays", "expected_delays"))
    )


def worst_days(flagged: DataFrame, per_month: int = 10) -> DataFrame:
    """Return each month's top airport-days by total delay minutes of flights departing in bad weather."""
    daily_totals = (
        flagged.filter("origin_score = 1")
        .groupBy("origin", "flight_date")
        .agg(
            count("*").alias("bad_flights"),
            count_if(col("dep_time").isNull()).alias("cancelled_flights"),
            F.sum(greatest("arr_delay", lit(0.0))).alias("delay_minutes"),
        )
        .withColumn("month", month_start(col("flight_date")))
    )
    ranked = top_n_per_group(
        daily_totals,
        ["month"],
        [desc("delay_minutes"), "flight_date", "origin"],
        per_month,
    )
    return ranked.select(
        "month",
        "rank",
        "origin",
        "flight_date",
        "bad_flights",
        "cancelled_flights",
        "delay_minutes",
    )
