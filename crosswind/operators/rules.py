"""Compare and tune bad-weather rules. Each comparison scans the flights once, regardless of the number of rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    expr,
    inline_outer,
    struct,
    var_pop,
    when,
)

from crosswind.functions.delays import delayed_flight_count, flight_count
from crosswind.functions.weather import CURRENT_RULE, WeatherRule
from crosswind.operators.hour_masks import build_hour_masks, with_endpoint_flags
from crosswind.operators.packed_series import pack_series, with_series_values
from crosswind.operators.weather import aggregate_hourly_max
from crosswind.sources.workspace import materialize_lookup

CORRELATED_MEASURES = (
    "wind_kt",
    "precip_1hr_mm_tenths",
    "sky_cover_code",
    "temp_c_tenths",
)


def _with_condition_flags(
    flights: DataFrame, readings: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    return with_endpoint_flags(
        flights, materialize_lookup(build_hour_masks(readings, conditions))
    )


def compare_rules(
    flights: DataFrame, readings: DataFrame, rules: Mapping[str, WeatherRule]
) -> DataFrame:
    """Count flights and delays for each combination of the 0/1 flags produced by the named rules."""
    flagged = _with_condition_flags(
        flights, readings, {name: rule.is_bad() for name, rule in rules.items()}
    )
    flags = [col(name).cast("int").alias(name) for name in rules]
    return flagged.groupBy(*flags).agg(flight_count(), delayed_flight_count())


def sweep_thresholds(
    flights: DataFrame,
    readings: DataFrame,
    wind_limits: Sequence[int] = (15, 20, 25, 30, 35),
    precip_limits: Sequence[int] = (0, 10, 25),
    sky_limits: Sequence[int] = (7, 8, 9),
) -> DataFrame:
    """Count flights and delays in bad and good weather for every combination of the three thresholds."""
    conditions_by_param = {
        "wind_limit": {
            limit: WeatherRule(wind_limit=limit).windy() for limit in wind_limits
        },
        "precip_limit": {
            limit: WeatherRule(precip_limit=limit).wet() for limit in precip_limits
        },
        "sky_limit": {
            limit: WeatherRule(sky_limit=limit).overcast() for limit in sky_limits
        },
    }
    conditions = {
        f"{name}_{index}": condition
        for name, conditions_by_limit in conditions_by_param.items()
        for index, condition in enumerate(conditions_by_limit.values())
    }
    # Pre-aggregate flights by flag combination (at most 96 by default) before expanding over the threshold grid.
    # Collecting into one row and using inline_outer keeps every grid point in the result even with no flights.
    flag_counts = (
        _with_condition_flags(flights, readings, conditions)
        .groupBy(*conditions)
        .agg(flight_count(), delayed_flight_count())
    )
    grid = flag_counts.agg(
        collect_list(struct(*flag_counts.columns)).alias("all")
    ).select(inline_outer("all"))
    for name, conditions_by_limit in conditions_by_param.items():
        stack_args = ", ".join(
            f"{limit}, {name}_{index}"
            for index, limit in enumerate(conditions_by_limit)
        )
        grid = grid.selectExpr(
            "*",
            f"stack({len(conditions_by_limit)}, {stack_args}) AS ({name}, over_{name})",
        )
    return (
        grid.withColumn(
            "bad", expr("over_wind_limit OR over_precip_limit OR over_sky_limit")
        )
        .groupBy(*conditions_by_param)
        .agg(
            expr("sum(if(bad, flights, 0)) AS bad_flights"),
            expr("sum(if(bad, delayed_flights, 0)) AS bad_delayed"),
            expr("sum(if(bad, 0, zeroifnull(flights))) AS good_flights"),
            expr("sum(if(bad, 0, zeroifnull(delayed_flights))) AS good_delayed"),
        )
    )


def summarize_delays_by_cause(
    flights: DataFrame, readings: DataFrame, rule: WeatherRule = CURRENT_RULE
) -> DataFrame:
    """Summarize flights, delays and cancellations by wind, precipitation and cloud flags at either endpoint."""
    causes = {"windy": rule.windy(), "wet": rule.wet(), "overcast": rule.overcast()}
    return (
        _with_condition_flags(flights, readings, causes)
        .groupBy(*causes)
        .agg(
            flight_count(),
            delayed_flight_count(),
            count_if(col("dep_time").isNull()).alias("cancelled_flights"),
            avg("arr_delay").alias("mean_arr_delay"),
        )
    )


def compute_delay_correlation(flights: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and least-squares slope of departure delay on each measure, per origin."""
    hourly_weather = aggregate_hourly_max(readings).select(
        "station", "epoch_hour", *CORRELATED_MEASURES
    )
    packed = materialize_lookup(pack_series(hourly_weather, ["station"], "epoch_hour"))
    pairs = (
        with_series_values(
            flights.filter("dep_delay IS NOT NULL"),
            packed,
            {"station": "origin"},
            "epoch_hour",
        )
        .unpivot(["origin", "dep_delay"], list(CORRELATED_MEASURES), "measure", "value")
        .filter("value IS NOT NULL")
    )
    moments = pairs.groupBy("origin", "measure").agg(
        count("*").alias("pairs"),
        covar_pop("value", "dep_delay").alias("covariance"),
        # Detect constant columns by comparing min and max, since rounding error can leave a nonzero variance.
        *(
            when(F.min(name) < F.max(name), var_pop(name)).alias(f"{name}_variance")
            for name in ("value", "dep_delay")
        ),
    )
    return moments.selectExpr(
        "origin",
        "measure",
        "pairs",
        "try_divide(covariance, sqrt(value_variance * dep_delay_variance)) AS correlation",
        "try_divide(covariance, value_variance) AS slope",
    )
