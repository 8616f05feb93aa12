"""Derive join and grouping keys from raw flight records, filter flights, and list the airports they use."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import groupby
from operator import attrgetter, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from crosswind.functions import times
from crosswind.functions.delays import is_delayed
from crosswind.functions.text import clean_code, with_pushdown_barrier

ENDS = ("origin", "dest")


def with_flight_keys(records: DataFrame) -> DataFrame:
    """Add the join and grouping keys for flights. No rows are dropped.

    The keys are ``flight_date`` (null if unparseable), ``month``, the scheduled ``hour``, ``sched_local``,
    ``tail_std``, ``carrier``, ``delayed`` and ``epoch_hour``. ``epoch_hour`` treats the local date and hour as
    UTC; see ``time_zones`` for the true UTC hour.
    """
    flight_date = col("flight_date")
    sched_dep_time = col("crs_dep_time")
    hour = times.clock_hour(sched_dep_time)
    return records.withColumn(
        "flight_date", with_pushdown_barrier(times.parse_flight_date(col("fl_date")))
    ).withColumns(
        {
            "month": times.month_start(flight_date),
            "hour": hour,
            "epoch_hour": times.epoch_hour(flight_date, hour),
            "sched_local": times.local_time(flight_date, sched_dep_time),
            "tail_std": clean_code(col("tail_num")),
            "carrier": col("op_unique_carrier"),
            "delayed": is_delayed(col("arr_delay")),
        }
    )


def filter_dated_flights(records: DataFrame) -> DataFrame:
    """Return the records with a parseable date, with flight keys added."""
    return with_flight_keys(records).filter("flight_date IS NOT NULL")


def filter_undated_records(records: DataFrame) -> DataFrame:
    """Return the records with a missing or unparseable date, in their original schema."""
    return (
        with_flight_keys(records).filter("flight_date IS NULL").select(records.columns)
    )


def filter_flights_by_month(records: DataFrame, months: Sequence[date]) -> DataFrame:
    """Return the flights in ``months`` (each given as its first day), with flight keys added."""
    year_predicates = (
        reduce(or_, map(_month_pushdown_predicate, year_months))
        for _, year_months in groupby(sorted(months), attrgetter("year"))
    )
    prefiltered = records.filter(reduce(or_, year_predicates, lit(False)))
    return with_flight_keys(prefiltered).filter(col("month").isin(list(months)))


def _month_pushdown_predicate(month: date) -> Column:
    """Match the raw date string. Unlike a parsed-date filter, this is pushed down so Parquet can skip row groups."""
    raw_date = col("fl_date")
    year = f"{month.year:04d}"
    return raw_date.contains(f"{year}-{month.month:02d}-") | (
        raw_date.contains(f"/{year} ") & raw_date.contains(f"{month.month}/")
    )


def filter_flights_by_airport(flights: DataFrame, airports: Sequence[str]) -> DataFrame:
    """Return the flights whose origin or destination is in ``airports``."""
    return flights.filter(col("origin").isin(*airports) | col("dest").isin(*airports))


def explode_endpoints(flights: DataFrame) -> DataFrame:
    """Unpivot each flight into two rows in one scan, adding ``flight_end`` ('origin' or 'dest') and its ``airport``."""
    return flights.selectExpr(
        "*", "stack(2, 'origin', origin, 'dest', dest) AS (flight_end, airport)"
    )


def explode_scored_endpoints(flagged: DataFrame) -> DataFrame:
    """Apply ``explode_endpoints`` to flagged flights and add each endpoint's weather ``score``."""
    return explode_endpoints(flagged).withColumn(
        "score", expr("if(flight_end = 'origin', origin_score, dest_score)")
    )


def get_flown_airports(flights: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each distinct origin or destination ``airport`` for every combination of the ``per`` columns."""
    return (
        explode_endpoints(flights)
        .filter("airport IS NOT NULL")
        .select(*per, "airport")
        .distinct()
    )
