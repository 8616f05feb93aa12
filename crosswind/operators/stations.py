"""Map airports to weather stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, when

from crosswind.functions.codes import US_ICAO_PREFIX, icao_to_iata
from crosswind.functions.text import to_decimal
from crosswind.functions.times import parse_compact_date
from crosswind.operators.nearest import nearest
from crosswind.operators.periods import (
    TILE_KEY,
    explode_date_tiles,
    explode_period_tiles,
)
from crosswind.sources.workspace import materialize

# Sentinel values that the station history uses for missing ids.
MISSING_USAF = "999999"
MISSING_WBAN = "99999"


def filter_us_airport_stations(history: DataFrame) -> DataFrame:
    """Filter the station history to airports in the contiguous United States and add the ``airport`` code."""
    is_us_airport = (col("ctry") == "US") & col("icao").startswith(US_ICAO_PREFIX)
    return history.filter(is_us_airport).withColumn(
        "airport", icao_to_iata(col("icao"))
    )


def filter_valid_station_ids(history: DataFrame) -> DataFrame:
    """Keep the history rows with valid USAF and WBAN ids, casting both to integers."""
    usaf, wban = col("usaf"), col("wban")
    id_pattern = r"^[0-9]{1,9}\z"
    has_valid_ids = (
        usaf.rlike(id_pattern)
        & wban.rlike(id_pattern)
        & (usaf != MISSING_USAF)
        & (wban != MISSING_WBAN)
    )
    return history.filter(has_valid_ids).withColumns(
        {"usaf": usaf.try_cast("int"), "wban": wban.try_cast("int")}
    )


def get_station_candidates(history: DataFrame) -> DataFrame:
    """Return the history rows that are eligible to be mapped to an airport."""
    return filter_valid_station_ids(filter_us_airport_stations(history))


def _last_value_aggs(*col_names: str) -> list[Column]:
    return [max_by(name, "row_ord").alias(name) for name in col_names]


def _with_coordinates(history: DataFrame) -> DataFrame:
    return history.withColumns(
        {"latitude": to_decimal(col("lat")), "longitude": to_decimal(col("lon"))}
    )


def station_map(history: DataFrame) -> DataFrame:
    """Map each ``airport`` to the ``usaf`` and ``wban`` of its last candidate row, ignoring service dates."""
    return (
        get_station_candidates(history)
        .groupBy("airport")
        .agg(*_last_value_aggs("usaf", "wban"))
    )


def get_airport_coordinates(history: DataFrame) -> DataFrame:
    """Return ``airport``, ``latitude`` and ``longitude`` from the row ``station_map`` selects, if parseable."""
    candidates = _with_coordinates(get_station_candidates(history))
    return (
        candidates.groupBy("airport")
        .agg(*_last_value_aggs("latitude", "longitude"))
        .dropna()
    )


def get_station_coordinates(history: DataFrame) -> DataFrame:
    """Return ``usaf``, ``wban``, ``latitude`` and ``longitude`` from each station's last row with coordinates."""
    id_cols = {
        name: when(col(name).rlike(r"^[0-9]+\z"), col(name).try_cast("int"))
        for name in ("usaf", "wban")
    }
    valid_rows = (
        _with_coordinates(history)
        .withColumns(id_cols)
        .dropna(subset=[*id_cols, "latitude", "longitude"])
    )
    return valid_rows.groupBy(*id_cols).agg(*_last_value_aggs("latitude", "longitude"))


def find_active_stations(airport_days: DataFrame, history: DataFrame) -> DataFrame:
    """Find the active station for each ``airport`` and ``flight_date``, and flag where ``station_map`` differs.

    An invalid begin or end date is treated as unbounded. If several stations are active, the last row is used.
    """
    days = materialize(airport_days.select("airport", "flight_date"))
    candidates = get_station_candidates(history).join(
        days.select("airport").distinct(), "airport"
    )
    begin, end = (parse_compact_date(col(name)) for name in ("begin_date", "end_date"))
    tiles = explode_period_tiles(candidates, begin, end).groupBy("airport", *TILE_KEY)
    active_stations = (
        explode_date_tiles(days, "flight_date")
        .join(
            tiles.agg(*_last_value_aggs("usaf", "wban", "row_ord")),
            ["airport", *TILE_KEY],
            "left",
        )
        .groupBy("airport", "flight_date")
        .agg(*_last_value_aggs("usaf", "wban"))
    )
    mapped_stations = station_map(history).toDF("airport", "mapped_usaf", "mapped_wban")
    differs_sql = "NOT (usaf <=> mapped_usaf AND wban <=> mapped_wban) AS differs"
    return active_stations.join(mapped_stations, "airport", "left").selectExpr(
        *active_stations.columns, differs_sql
    )


def find_substitute_stations(
    flown: DataFrame,
    airport_places: DataFrame,
    reporting: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Find the nearest reporting station for each ``airport`` in ``flown`` that has no readings of its own.

    ``reporting`` lists the ``usaf`` and ``wban`` pairs that have readings. An airport without coordinates
    is returned with nulls.
    """
    covered_airports = station_map(history).join(
        reporting, ["usaf", "wban"], "left_semi"
    )
    uncovered_airports = flown.join(covered_airports, "airport", "left_anti").join(
        airport_places, "airport", "left"
    )
    stations = get_station_coordinates(history).join(
        reporting, ["usaf", "wban"], "left_semi"
    )
    return nearest(uncovered_airports, ["airport"], stations, ["usaf", "wban"], count=1)
