"""Feature table for the delay models. No feature leaks information from after the flight."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    sort_array,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from crosswind.functions.delays import (
    bad_weather_flag,
    delayed_flight_count,
    flight_count,
)
from crosswind.functions.weather import to_knots
from crosswind.operators.aircraft import filter_flown_aircraft, with_aircraft
from crosswind.operators.flights import ENDS
from crosswind.session import run_concurrently
from crosswind.sources.workspace import materialize_lookup, materialize

SCHEDULE_FEATURES = (
    "carrier",
    "origin",
    "dest",
    "weekday",
    "hour",
    "manufacturer",
    "model",
)
CONDITION_FEATURES = (
    "origin_score",
    "dest_score",
    "wind_kt",
    "precip_1hr_mm_tenths",
    "route_delay_rate",
)
FEATURE_COLUMNS = (
    "row_ord",
    "split",
    *SCHEDULE_FEATURES,
    *CONDITION_FEATURES,
    "delayed",
)

ROUTE_HISTORY_DAYS = 28

# Dates are grouped into 64-day buckets (``span``). Each day has one slot per hour, plus one for invalid hours.
_SLOTS_PER_DAY = 25
_WEATHER_FEATURE_SOURCES = {
    "score": "wx_score",
    "wind": "wind_ms_tenths",
    "precip": "precip_1hr_mm_tenths",
}


def with_schedule_features(flights: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the remaining ``SCHEDULE_FEATURES``, all of which are known at scheduling time. Monday is weekday 1."""
    return with_aircraft(flights, lookup).withColumn(
        "weekday", weekday("flight_date") + 1
    )


def _date_bucket() -> Column:
    return expr("shiftright(unix_date(flight_date), 6)")


def _slot_index() -> Column:
    return expr(
        f"smallint((unix_date(flight_date) & 63) * {_SLOTS_PER_DAY} + if(hour BETWEEN 0 AND 23, hour, 24))"
    )


def _build_route_buckets(flights: DataFrame) -> DataFrame:
    """Collect the ``slots`` with flights per route and date bucket, each with the prior 28 days' delay rate."""
    hour_bitmask = expr(
        "bit_or(shiftleft(1, if(hour BETWEEN 0 AND 23, hour, 24))) AS flown"
    )
    daily_counts = flights.groupBy(*ENDS, "flight_date").agg(
        flight_count(), delayed_flight_count(), hour_bitmask
    )
    route_window = Window.partitionBy(*ENDS).orderBy(unix_date("flight_date"))
    prior_window, expired_window = (
        route_window.rangeBetween(Window.unboundedPreceding, -lag)
        for lag in (1, ROUTE_HISTORY_DAYS + 1)
    )

    def rolling_sum(count_col: str) -> Column:
        return F.sum(count_col).over(prior_window) - zeroifnull(
            F.sum(count_col).over(expired_window)
        )

    has_route = expr("origin IS NOT NULL AND dest IS NOT NULL")
    delay_rate = when(
        has_route, try_divide(rolling_sum("delayed_flights"), rolling_sum("flights"))
    )
    hourly_rates = daily_counts.withColumn("rate", delay_rate).withColumn(
        "hour", explode(lit(list(range(_SLOTS_PER_DAY))))
    )
    return (
        hourly_rates.filter("getbit(flown, hour) = 1")
        .groupBy(*ENDS, _date_bucket().alias("span"))
        .agg(collect_list(struct(_slot_index().alias("slot"), "rate")).alias("entries"))
        .selectExpr(
            *ENDS, "span", "entries.slot AS slots", "entries.rate AS route_delay_rate"
        )
    )


def _build_weather_buckets(scored_weather: DataFrame) -> DataFrame:
    """Build slot-indexed arrays of the hourly maximum score, wind and precipitation per airport and date bucket."""
    bucketed = scored_weather.withColumns(
        {"span": _date_bucket(), "slot": _slot_index()}
    )
    hourly_max = bucketed.groupBy("station", "span", "slot").agg(
        *(
            F.max(source).alias(name)
            for name, source in _WEATHER_FEATURE_SOURCES.items()
        )
    )
    null_padding = "array_repeat(if(false, entry, NULL), entry.slot - coalesce(get(entries, at - 1).slot, -1) - 1)"
    return (
        hourly_max.repartition("station", "span")
        .groupBy("station", "span")
        .agg(
            sort_array(collect_list(struct("slot", *_WEATHER_FEATURE_SOURCES))).alias(
                "entries"
            )
        )
        .withColumn(
            "by_slot",
            expr(
                f"flatten(transform(entries, (entry, at) -> concat({null_padding}, array(entry))))"
            ),
        )
        .selectExpr(
            "station",
            "span",
            *(f"by_slot.{name} AS {name}" for name in _WEATHER_FEATURE_SOURCES),
        )
    )


def _join_route_weather(routes: DataFrame, weather: DataFrame) -> DataFrame:
    """Join per-slot weather to ``_build_route_buckets``: both endpoints' scores and their max wind and precipitation."""
    for endpoint in ENDS:
        weather_exprs = (
            f"transform(slots, slot -> get({name}, slot)) AS {endpoint}_{name}"
            for name in _WEATHER_FEATURE_SOURCES
        )
        endpoint_weather = weather.withColumnRenamed("station", endpoint).hint("merge")
        routes = routes.join(endpoint_weather, [endpoint, "span"], "left").selectExpr(
            *routes.columns, *weather_exprs
        )
    max_exprs = (
        f"zip_with(origin_{name}, dest_{name}, (a, b) -> greatest(a, b)) AS {name}"
        for name in ("wind", "precip")
    )
    return routes.selectExpr(
        *ENDS,
        "span",
        "slots",
        "route_delay_rate",
        "origin_score",
        "dest_score",
        *max_exprs,
    )


def _with_condition_features(flights: DataFrame, conditions: DataFrame) -> DataFrame:
    """Add the feature values for each flight's slot from the output of ``_join_route_weather``."""
    route_conditions = conditions.withColumnsRenamed(
        {endpoint: f"route_{endpoint}" for endpoint in ENDS}
    )
    # A sort-merge join sorts by the join keys, so a leading hash key short-circuits nearly every comparison.
    hash_matches = F.hash(*ENDS, _date_bucket()) == F.hash(
        "route_origin", "route_dest", "span"
    )
    keys_match = (_date_bucket() == col("span")) & expr(
        "origin <=> route_origin AND dest <=> route_dest"
    )
    joined = flights.join(
        route_conditions, hash_matches & keys_match, "left"
    ).withColumn("at", array_position("slots", _slot_index()) - 1)
    feature_cols = (
        name for name in conditions.columns if name not in (*ENDS, "span", "slots")
    )
    return joined.select(
        *flights.columns,
        *(get(name, col("at").cast("int")).alias(name) for name in feature_cols),
    )


def delay_features(
    flights: DataFrame,
    scored_weather: DataFrame,
    lookup: DataFrame,
    test_start_date: date,
) -> DataFrame:
    """Return ``FEATURE_COLUMNS`` for each flight, followed by the month, tail number and weather flag for reporting.

    Wind and precipitation are the maximum over the readings at both endpoints. Route history and weather are
    pre-joined into one row per route and date bucket, so adding them shuffles the flights at most once.
    """
    routes, weather, aircraft = run_concurrently(
        flights.sparkSession,
        lambda: materialize(_build_route_buckets(flights)),
        lambda: materialize(_build_weather_buckets(scored_weather)),
        lambda: materialize_lookup(filter_flown_aircraft(lookup, flights)),
    )
    features = with_schedule_features(
        _with_condition_features(
            flights, materialize_lookup(_join_route_weather(routes, weather))
        ),
        aircraft,
    )
    derived_cols = {
        "split": when(col("flight_date") < test_start_date, "train").otherwise("test"),
        "bad_wx_flag": bad_weather_flag(col("origin_score"), col("dest_score")),
        "wind_kt": to_knots(col("wind")),
        "precip_1hr_mm_tenths": col("precip"),
    }
    return features.withColumns(derived_cols).select(
        *FEATURE_COLUMNS, "month", "tail_std", "bad_wx_flag"
    )
