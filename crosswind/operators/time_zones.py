"""Join flights to weather on the scheduled departure time in UTC.

Flights use local times and stations report in UTC. The monthly job joins them without conversion, which matches
weather from several hours before departure. These operators convert to UTC first, using user-supplied time zones.
"""

from __future__ import annotations

import zoneinfo
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, expr, getbit, pmod, unix_seconds, when

from crosswind.functions.text import with_pushdown_barrier
from crosswind.functions.times import to_epoch_hour, epoch_hour_to_timestamp
from crosswind.operators.enrich import flag_flights
from crosswind.operators.hour_masks import hours_since_latest, with_lookback_masks


@cache
def _get_iana_zone_names() -> tuple[str, ...]:
    return tuple(sorted(zoneinfo.available_timezones()))


def filter_valid_zones(airport_zones: DataFrame) -> DataFrame:
    """Keep rows whose ``zone_name`` is an IANA zone that Spark supports. Spark alone would also accept offsets."""
    supported_by_spark = (
        "try_make_timestamp(2000, 1, 1, 0, 0, 0, zone_name) IS NOT NULL"
    )
    return airport_zones.filter(
        f"zone_name IN {_get_iana_zone_names()} AND {supported_by_spark}"
    )


def with_origin_zone(flights: DataFrame, airport_zones: DataFrame) -> DataFrame:
    """Add the origin's ``zone_name``, or null if it has no valid time zone."""
    return flights.join(
        filter_valid_zones(airport_zones).selectExpr(
            "iata_code AS origin", "zone_name"
        ),
        "origin",
        "left",
    )


def align_to_utc(flights: DataFrame, airport_zones: DataFrame) -> DataFrame:
    """Add ``sched_utc`` and recompute ``epoch_hour`` from it. Both are null if the time or zone is missing.

    A local time in a DST gap shifts forward by the gap, and an ambiguous one resolves to the earlier instant.
    """
    sched_utc = expr(
        "make_timestamp(year(sched_local), month(sched_local), day(sched_local),"
        " hour(sched_local), minute(sched_local), 0, zone_name)"
    )
    return (
        with_origin_zone(flights, airport_zones)
        .withColumn("sched_utc", with_pushdown_barrier(sched_utc))
        .withColumn("epoch_hour", to_epoch_hour(col("sched_utc")))
    )


def flag_flights_at_utc(
    flights: DataFrame, masks: DataFrame, airport_zones: DataFrame
) -> DataFrame:
    """Flag flights by UTC hour, setting ``flag_changed`` where the result differs from the local-hour join."""
    flagged_local = flag_flights(flights, masks).withColumnRenamed(
        "bad_wx_flag", "local_flag"
    )
    flagged_utc = flag_flights(align_to_utc(flagged_local, airport_zones), masks)
    return flagged_utc.withColumn(
        "flag_changed", col("bad_wx_flag") != col("local_flag")
    )


def join_weather_before_departure(
    flights: DataFrame,
    masks: DataFrame,
    airport_zones: DataFrame,
    lookback_hours: int = 6,
) -> DataFrame:
    """Return each flight's latest origin reading in the lookback window, with counts of observed and bad hours."""
    if not 1 <= lookback_hours <= 63:
        raise ValueError("lookback_hours must be from 1 to 63")
    utc_flights = align_to_utc(flights, airport_zones).filter("sched_utc IS NOT NULL")
    seconds_into_hour = pmod(unix_seconds("sched_utc"), 3600)
    # Both window bounds are inclusive, so a departure exactly on the hour includes one extra reading.
    window_hours = when(seconds_into_hour == 0, lookback_hours + 1).otherwise(
        lookback_hours
    )
    known_mask = col("recent_known")
    bad_mask = col("recent_bad")
    hours_back = col("hours_back")
    return (
        with_lookback_masks(utc_flights, masks, "origin", "epoch_hour", window_hours)
        .withColumn("hours_back", hours_since_latest(known_mask, window_hours))
        .select(
            "row_ord",
            epoch_hour_to_timestamp(col("epoch_hour") - hours_back).alias("reading_ts"),
            (hours_back * 60 + seconds_into_hour / 60).cast("int").alias("age_minutes"),
            getbit(bad_mask, window_hours - 1 - hours_back)
            .cast("int")
            .alias("wx_score"),
            bit_count(known_mask).alias("known_hours"),
            bit_count(bad_mask).alias("bad_hours"),
        )
    )
