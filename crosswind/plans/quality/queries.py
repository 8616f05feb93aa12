"""Queries that report data quality issues in the inputs and their impact on the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from crosswind.catalog import Catalog
from crosswind.jobs.ingest import validate_logs
from crosswind.operators import aircraft, quality
from crosswind.operators.enrich import flag_flights
from crosswind.operators.flights import get_flown_airports, with_flight_keys
from crosswind.sources.archives import unpack_archives
from crosswind.sources.inputs import read_table
from crosswind.sources.weather_files import parse_valid_readings
from crosswind.sources.workspace import new_scratch_path


def validate_flight_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split flight records into valid and quarantined sets, and return one row per validation failure."""
    quarantined_df = validate_logs(
        read_table(spark, data_dir, "flight_logs"),
        out_dir or new_scratch_path(spark, "validated"),
    )
    return quarantined_df.select("row_ord", explode("faults").alias("fault"))


def weather_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required station file per airport and month with flights, and whether it exists and covers the month."""
    catalog = Catalog(spark, data_dir)
    airport_months = get_flown_airports(catalog.flights, per=["month"])
    return quality.with_file_status(
        airport_months, catalog.stations, catalog.table("weather_lines")
    )


def unmatched_weather_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights with no weather match, which default to good weather, by airport, endpoint and reason."""
    catalog = Catalog(spark, data_dir)
    flagged_df = flag_flights(
        with_flight_keys(catalog.table("flight_logs")), catalog.weather_lookup
    )
    return quality.count_unmatched_reasons(
        flagged_df, catalog.stations, catalog.table("weather_lines")
    )


def weather_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's hourly readings."""
    return quality.find_outages(
        parse_valid_readings(read_table(spark, data_dir, "weather_lines"))
    )


def repeated_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate station-hours and the flights affected by the resulting join fan-out."""
    catalog = Catalog(spark, data_dir)
    return quality.find_duplicate_hours(catalog.readings, catalog.flights)


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tail numbers with conflicting manufacturers in the registries, and the one selected for the lookup."""
    return aircraft.find_manufacturer_conflicts(
        Catalog(spark, data_dir).register_entries
    )


def unregistered_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged tail numbers missing from both registries, noting those that differ only by a leading N."""
    catalog = Catalog(spark, data_dir)
    return aircraft.find_unregistered_tails(
        with_flight_keys(catalog.table("flight_logs")), catalog.aircraft
    )


def reconcile_archive_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record-level changes that falling back to a volume's marketing archive would cause."""
    return quality.reconcile_datasets(
        unpack_archives(read_table(spark, data_dir, "flight_archives"))
    )
