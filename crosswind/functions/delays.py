"""Delay and bad-weather predicates, and the aggregate expressions shared by reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

# A flight is delayed when it is strictly more than this many minutes late.
DELAY_THRESHOLD_MINUTES = 30


def is_delayed(minutes: Column) -> Column:
    """Return whether a delay exceeds the threshold; false for null."""
    return coalesce(minutes > DELAY_THRESHOLD_MINUTES, lit(False))


def is_on_time(minutes: Column) -> Column:
    """Return whether a delay is non-null and within the threshold."""
    return coalesce(minutes <= DELAY_THRESHOLD_MINUTES, lit(False))


def bad_weather_flag(origin_score: Column, dest_score: Column) -> Column:
    """Return 1 if the origin or destination scores 1, else 0. Missing weather counts as good."""
    return greatest(origin_score, dest_score, lit(0))


def is_bad_weather() -> Column:
    """Return whether a flight's bad-weather flag is set."""
    return col("bad_wx_flag") == 1


def flight_count() -> Column:
    """Count the flights in a group, aliased as ``flights``."""
    return count("*").alias("flights")


def bad_weather_flight_count() -> Column:
    """Count the bad-weather flights in a group, aliased as ``bad_flights``."""
    return count_if(is_bad_weather()).alias("bad_flights")


def delayed_flight_count() -> Column:
    """Count the delayed flights in a group, aliased as ``delayed_flights``."""
    return count_if("delayed").alias("delayed_flights")


def bad_weather_delayed_count() -> Column:
    """Count the delayed bad-weather flights in a group, aliased as ``bad_delayed``."""
    return count_if(is_bad_weather() & col("delayed")).alias("bad_delayed")


def delay_rate(condition: Column | None = None) -> Column:
    """Compute the delayed fraction of a group's flights, or of those matching ``condition``; null if none match."""
    delayed = col("delayed").cast("int")
    return avg(delayed if condition is None else when(condition, delayed))


def totals(*column_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in column_names]
