"""Queries that ingest flight archives and weather station files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosswind.catalog import Catalog
from crosswind.jobs import ingest
from crosswind.sources.archives import audit_archives, choose_archives
from crosswind.sources.inputs import read_table
from crosswind.sources.weather_files import READING_COLUMNS
from crosswind.sources.workspace import new_scratch_path
from crosswind.sources.zip_reader import AUDIT_FIELDS


def choose_month_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the reporting archive per month and volume, falling back to the marketing one or marking it missing."""
    return choose_archives(read_table(spark, data_dir, "flight_archives"))


def audit_archive_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archive is readable, which headers map to flight fields, and which fields are missing."""
    return audit_archives(read_table(spark, data_dir, "flight_archives")).select(
        "archive_name", *AUDIT_FIELDS
    )


def ingest_flight_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the selected archives into one typed flight table, normalizing their headers to a common schema."""
    archives = read_table(spark, data_dir, "flight_archives")
    return ingest.ingest_archives(
        archives, out_dir or new_scratch_path(spark, "archives")
    )


def parse_weather_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse station files into typed readings with wind in knots, quarantining invalid lines."""
    lines = read_table(spark, data_dir, "weather_lines")
    return ingest.ingest_weather_lines(
        lines, out_dir or new_scratch_path(spark, "readings")
    ).select(*READING_COLUMNS)


def hourly_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every airport's readings, each scored as good or bad weather."""
    catalog = Catalog(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "weather")
    return ingest.write_hourly_weather(
        catalog.table("weather_lines"), catalog.stations, out_dir
    )
