"""Weather exposure and reliability by aircraft. Flights are aggregated by tail number before joining the lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    zeroifnull,
)

from crosswind.functions.delays import (
    bad_weather_delayed_count,
    bad_weather_flight_count,
    flight_count,
    is_bad_weather,
    is_on_time,
    totals,
)
from crosswind.operators.aircraft import with_aircraft
from crosswind.sources.workspace import materialize

# HyperLogLog sketches with 2^14 buckets count distinct tail numbers with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def compute_model_exposure(flagged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute bad-weather exposure and delay rate per manufacturer and model, ranked by bad-weather flights."""
    tail_counts = flagged.groupBy("tail_std").agg(
        flight_count(), bad_weather_flight_count(), bad_weather_delayed_count()
    )
    model_counts = materialize(
        with_aircraft(tail_counts, lookup)
        .groupBy("manufacturer", "model")
        .agg(
            count("tail_std").alias("aircraft"),
            *totals("flights", "bad_flights", "bad_delayed"),
        )
    )
    # Rank only the distinct counts. They sum to at most N flights, so the window has under sqrt(2N) + 1 rows.
    higher_counts_window = Window.orderBy(desc("bad_flights")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = (zeroifnull(F.sum("count").over(higher_counts_window)) + 1).cast("int")
    ranks = (
        model_counts.groupBy("bad_flights")
        .count()
        .select("bad_flights", rank.alias("rank"))
    )
    return model_counts.join(ranks, "bad_flights").selectExpr(
        "manufacturer",
        "model",
        "aircraft",
        "flights",
        "bad_flights",
        "bad_flights / flights AS bad_share",
        "try_divide(bad_delayed, bad_flights) AS delay_rate_bad",
        "rank",
    )


def compute_tail_reliability(
    flagged: DataFrame, lookup: DataFrame, min_bad_flights: int = 5
) -> DataFrame:
    """Compute each aircraft's on-time rate in bad weather, alongside its manufacturer's overall rate."""
    arr_delay = col("arr_delay")
    outcome_counts = (
        flagged.filter(is_bad_weather() & col("tail_std").isNotNull())
        .groupBy("tail_std")
        .agg(
            count("*").alias("bad_flights"),
            count_if(is_on_time(arr_delay)).alias("on_time"),
            count_if("delayed").alias("delayed"),
            count_if(arr_delay.isNull()).alias("unfinished"),
        )
    )
    tail_counts = materialize(
        with_aircraft(outcome_counts, lookup).select(
            "tail_std", "manufacturer", *outcome_counts.columns[1:]
        )
    )
    manufacturer_rates = tail_counts.groupBy("manufacturer").agg(
        expr("sum(on_time) / sum(bad_flights) AS maker_reliability")
    )
    return (
        tail_counts.filter(col("bad_flights") >= min_bad_flights)
        .join(manufacturer_rates, "manufacturer")
        .selectExpr(
            *tail_counts.columns,
            "on_time / bad_flights AS reliability",
            "maker_reliability",
        )
    )


def aircraft_sketches(flagged: DataFrame) -> DataFrame:
    """Count bad-weather departures per origin and month, with a mergeable HLL sketch of their tail numbers."""
    return (
        flagged.filter(is_bad_weather())
        .dropna(subset=["origin", "tail_std"])
        .groupBy("origin", "month")
        .agg(
            count("*").alias("bad_flights"),
            hll_sketch_agg("tail_std", _HLL_LG_CONFIG_K).alias("tails"),
        )
    )


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct aircraft per origin, by ``year`` and ``month`` and overall ('all')."""
    periods = explode(array(format_string("%04d-%02d", "year", "month"), lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("origin", "period")
        .agg(
            *totals("bad_flights"),
            hll_sketch_estimate(hll_union_agg("tails")).alias("aircraft"),
        )
    )
