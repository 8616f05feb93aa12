"""Individual steps of the monthly job and the airport search, for debugging unexpected results.

Each query runs the same function the jobs use on the full tables and returns that step's intermediate output.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import split

from crosswind.catalog import Catalog
from crosswind.functions.weather import CURRENT_RULE, LEGACY_RULE, WeatherRule
from crosswind.operators import (
    aircraft,
    airports,
    enrich,
    flights,
    quality,
    stations,
    weather,
)
from crosswind.plans.monthly.queries import DEFAULT_MONTH, DEFAULT_YEAR
from crosswind.sources.archives import audit_archives, unpack_archives
from crosswind.sources.inputs import read_table
from crosswind.sources.schemas import FLIGHT_FIELDS, WEATHER_MEASURES
from crosswind.sources.weather_files import (
    filter_lines_by_file,
    filter_lines_by_month,
    parse_valid_readings,
)
from crosswind.sources.workspace import materialize_lookup

_READING_KEY = ("file_name", "line_no")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_readings(read_table(spark, data_dir, "weather_lines"))


def _read_keyed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.with_flight_keys(read_table(spark, data_dir, "flight_logs"))


# Flight records


def scan_flights_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every valid archive, whether or not it is selected for ingestion."""
    return unpack_archives(read_table(spark, data_dir, "flight_archives")).flights


def canonical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source header mapped to each flight field in each valid archive."""
    valid_archives = audit_archives(
        read_table(spark, data_dir, "flight_archives")
    ).filter("status = 'ok'")
    headers = split("source_headers", ",")
    return valid_archives.select(
        "archive_name",
        *(headers[index].alias(field) for index, field in enumerate(FLIGHT_FIELDS)),
    )


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readable archives that lack required flight fields, along with the missing fields."""
    audit_df = audit_archives(read_table(spark, data_dir, "flight_archives"))
    return audit_df.filter("status = 'missing_fields'").select(
        "archive_name", "missing_fields"
    )


def flight_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw and parsed flight date."""
    return _read_keyed_flights(spark, data_dir).select(
        "row_ord", "fl_date", "flight_date"
    )


def departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's scheduled departure time and the hour used as its weather join key."""
    return _read_keyed_flights(spark, data_dir).select(
        "row_ord", "crs_dep_time", "hour"
    )


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw and normalized tail number."""
    return _read_keyed_flights(spark, data_dir).select(
        "row_ord", "tail_num", "tail_std"
    )


def delayed_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's arrival delay and delayed flag."""
    return _read_keyed_flights(spark, data_dir).select(
        "row_ord", "arr_delay", "delayed"
    )


def union_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each record's origin and destination into separate rows."""
    return flights.explode_endpoints(read_table(spark, data_dir, "flight_logs")).select(
        "row_ord", "flight_end", "airport"
    )


def distinct_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct airports with flights in each month."""
    return flights.get_flown_airports(Catalog(spark, data_dir).flights, per=["month"])


# Stations


def filter_us_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the station history to airports in the contiguous United States."""
    return stations.filter_us_airport_stations(
        read_table(spark, data_dir, "station_history")
    ).drop("airport")


def station_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport code derived for each station history row in the contiguous United States."""
    us_stations = stations.filter_us_airport_stations(
        read_table(spark, data_dir, "station_history")
    )
    return us_stations.select("row_ord", "icao", "airport")


def filter_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station history rows that have both USAF and WBAN IDs, with the IDs cast to numbers."""
    return stations.filter_valid_station_ids(
        read_table(spark, data_dir, "station_history")
    ).select("row_ord", "usaf", "wban")


def station_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station map from the current station history, ignoring any stored copy."""
    return Catalog(spark, data_dir).stations


def airports_with_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's airports that map to a weather station."""
    mapped_airports = distinct_airports(spark, data_dir).join(
        station_keep_last(spark, data_dir), "airport", "left_semi"
    )
    return mapped_airports.select("month", "airport")


# Station files


def weather_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the annual weather files required for each airport with flights."""
    required_files = quality.with_file_name(
        distinct_airports(spark, data_dir), station_keep_last(spark, data_dir)
    )
    return required_files.select("airport", "file_name").dropna().distinct()


def scan_weather_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the required weather files, skipping missing files."""
    return filter_lines_by_file(
        read_table(spark, data_dir, "weather_lines"), weather_manifest(spark, data_dir)
    )


def empty_month_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required files that exist but have no readings for the month. These fail a strict run."""
    catalog = Catalog(spark, data_dir)
    manifest = quality.with_file_status(
        distinct_airports(spark, data_dir),
        catalog.stations,
        catalog.table("weather_lines"),
    )
    return manifest.filter("status = 'empty_month'").select(
        "month", "airport", "file_name"
    )


def filter_month(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Return the readings for one UTC month."""
    lines = filter_lines_by_month(
        read_table(spark, data_dir, "weather_lines"), [date(year, month, 1)]
    )
    return parse_valid_readings(lines).select(*_READING_KEY, "ts_utc")


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's measurements, with missing-value sentinels replaced by null."""
    return _readings(spark, data_dir).select(*_READING_KEY, *WEATHER_MEASURES)


def utc_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's UTC timestamp."""
    return _readings(spark, data_dir).select(*_READING_KEY, "ts_utc")


def weather_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and hour keys used to join each reading to flights."""
    return weather.with_utc_keys(_readings(spark, data_dir)).select(
        *_READING_KEY, "flight_date", "hour"
    )


def wind_to_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's wind speed in tenths of m/s and in knots."""
    return _readings(spark, data_dir).select(*_READING_KEY, "wind_ms_tenths", "wind_kt")


def weather_score(
    spark: SparkSession, data_dir: str, rule: WeatherRule = CURRENT_RULE
) -> DataFrame:
    """Return each reading's weather score."""
    return weather.with_weather_score(_readings(spark, data_dir), rule).select(
        *_READING_KEY, "wx_score"
    )


def weather_score_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's weather score under the legacy rule."""
    return weather_score(spark, data_dir, LEGACY_RULE)


def station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports that each reading maps to."""
    return Catalog(spark, data_dir).readings.select(
        *_READING_KEY, "usaf", "wban", "station"
    )


def union_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored hourly readings from all required files as one DataFrame."""
    readings = weather.parse_airport_readings(
        scan_weather_available(spark, data_dir), station_keep_last(spark, data_dir)
    )
    return weather.with_weather_score(readings).select(*weather.HOURLY_COLUMNS)


def project_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the scored hourly readings to the join keys and the score."""
    return Catalog(spark, data_dir).readings.select(
        "flight_date", "hour", "station", "wx_score"
    )


def sort_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the scored hourly readings by airport and timestamp."""
    return (
        Catalog(spark, data_dir)
        .readings.select(*weather.HOURLY_COLUMNS)
        .orderBy("station", "ts_utc")
    )


# Aircraft


def union_registries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both aircraft registries under a common schema."""
    return Catalog(spark, data_dir).register_entries.select(*aircraft.LOOKUP_COLUMNS)


def aircraft_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the aircraft lookup from the current registries, ignoring any stored copy."""
    return Catalog(spark, data_dir).aircraft


# Joins


def _join_endpoint_readings(
    spark: SparkSession, data_dir: str, endpoint: str
) -> DataFrame:
    catalog = Catalog(spark, data_dir)
    return enrich.join_readings(catalog.flights, catalog.reading_counts, endpoint)


def join_origin_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight with a valid date to all origin readings for its departure hour."""
    return _join_endpoint_readings(spark, data_dir, "origin").select(
        "row_ord", "station", "wx_score"
    )


def join_dest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight with a valid date to all destination readings for its departure hour."""
    return _join_endpoint_readings(spark, data_dir, "dest").select(
        "row_ord", "station_destwx", "wx_score_destwx"
    )


def bad_weather_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin score, destination score and resulting bad-weather flag for each flight with a valid date."""
    return Catalog(spark, data_dir).flagged_flights.select(
        "row_ord", "origin_score", "dest_score", "bad_wx_flag"
    )


def join_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record to the aircraft lookup on tail number."""
    joined_df = aircraft.join_aircraft(
        _read_keyed_flights(spark, data_dir),
        materialize_lookup(aircraft_keep_first(spark, data_dir)),
    )
    return joined_df.select("row_ord", "tail_std", *aircraft.AIRCRAFT_FIELDS)


def fill_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's aircraft details as in the enriched table, with missing manufacturers set to UNKNOWN."""
    joined_df = aircraft.with_aircraft(
        _read_keyed_flights(spark, data_dir),
        materialize_lookup(aircraft_keep_first(spark, data_dir)),
    )
    return joined_df.select("row_ord", "tail_std", *aircraft.AIRCRAFT_FIELDS)


# Airport search


def split_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's raw coordinates and parsed latitude and longitude."""
    airports_df = airports.with_coordinates(
        read_table(spark, data_dir, "airport_codes")
    )
    return airports_df.select("ident", "coordinates", "latitude", "longitude")
