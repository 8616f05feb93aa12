"""Queries for the station map, the airport list and the aircraft lookup."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from crosswind.catalog import Catalog
from crosswind.jobs import lookups
from crosswind.operators import aircraft, airports, stations
from crosswind.operators.enrich import backfill_missing_scores, get_backfilled_flights
from crosswind.operators.flights import get_flown_airports
from crosswind.operators.hour_masks import score_masks
from crosswind.operators.weather import parse_airport_readings, with_weather_score
from crosswind.sources.weather_files import parse_valid_readings
from crosswind.sources.workspace import (
    materialize_lookup,
    materialize,
    new_scratch_path,
)


def build_station_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the stored mapping from airport code to weather station, building it if missing."""
    return lookups.get_or_build_station_map(
        Catalog(spark, data_dir), out_dir or new_scratch_path(spark, "lookups")
    )


def build_airport_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the large and medium airports that have a code and coordinates."""
    return Catalog(spark, data_dir).airports


def build_aircraft_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the stored aircraft lookup (one row per tail number), building it from both registries if missing."""
    lookup_df = lookups.get_or_build_aircraft_lookup(
        Catalog(spark, data_dir), out_dir or new_scratch_path(spark, "lookups")
    )
    return lookup_df.select(*aircraft.LOOKUP_COLUMNS)


def aircraft_lookup_fallback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the fallback aircraft lookup built when the national registry is missing."""
    catalog = Catalog(
        spark,
        data_dir,
        elsewhere={"registry_national": new_scratch_path(spark, "absent")},
    )
    lookup_df = lookups.get_or_build_aircraft_lookup(
        catalog, out_dir or new_scratch_path(spark, "lookups")
    )
    return lookup_df.select("tail_std", *aircraft.AIRCRAFT_FIELDS)


def refresh_aircraft_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    listed_from: date = date(2024, 1, 1),
) -> DataFrame:
    """Build the lookup from entries listed before ``listed_from``, upsert the newer ones, and return the changes."""
    catalog = Catalog(spark, data_dir)
    national_df = catalog.table("registry_national")
    global_df = catalog.table("registry_global")

    def filter_entries(condition: Column) -> DataFrame:
        return aircraft.register_entries(
            national_df.filter(condition), global_df.filter(condition)
        )

    is_new = coalesce(col("listed_on") >= listed_from, lit(False))
    table = lookups.get_aircraft_table(
        catalog, out_dir or new_scratch_path(spark, "lookups")
    )
    table.read_or_build(lambda: aircraft.deduplicate_by_tail(filter_entries(~is_new)))
    return lookups.upsert_registry_entries(table, filter_entries(is_new))


def stations_by_service_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the active station for each airport and flight date, and report mismatches with the station map."""
    catalog = Catalog(spark, data_dir)
    airport_days = get_flown_airports(catalog.flights, per=["flight_date"])
    return stations.find_active_stations(airport_days, catalog.table("station_history"))


def nearest_reporting_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest reporting station for each airport that has flights but no weather match on its code."""
    catalog = Catalog(spark, data_dir)
    return stations.find_substitute_stations(
        flown=get_flown_airports(catalog.table("flight_logs")),
        airport_places=airports.get_coordinates_by_code(catalog.table("airport_codes")),
        reporting=materialize(
            parse_valid_readings(catalog.table("weather_lines"))
            .select("usaf", "wban")
            .distinct()
        ),
        history=catalog.table("station_history"),
    )


def flags_from_substitute_stations(
    spark: SparkSession, data_dir: str, within_km: float = float("inf")
) -> DataFrame:
    """Return flights whose missing scores are backfilled from the nearest station, with the distance to it."""
    catalog = Catalog(spark, data_dir)
    substitutes = materialize_lookup(
        nearest_reporting_station(spark, data_dir).filter(
            col("distance_km") <= within_km
        )
    )
    substitute_readings = with_weather_score(
        parse_airport_readings(catalog.table("weather_lines"), substitutes)
    )
    backfilled_df = backfill_missing_scores(
        catalog.flagged_flights, materialize_lookup(score_masks(substitute_readings))
    )
    for endpoint in ("origin", "dest"):
        backfilled_df = backfilled_df.join(
            substitutes.select("airport", "distance_km").toDF(
                endpoint, f"{endpoint}_km"
            ),
            endpoint,
            "left",
        )
    return get_backfilled_flights(backfilled_df, "origin_km", "dest_km")
