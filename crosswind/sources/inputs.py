"""Locate and read input tables in a data directory, either as Parquet or in their raw source format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosswind.errors import InputError
from crosswind.sources import csv_files, files
from crosswind.sources.archives import read_archive_folder
from crosswind.sources.schemas import TABLE_SCHEMAS
from crosswind.sources.weather_files import read_weather_folder

# Tables that can also be read from raw files, mapped to (path suffix, reader).
_RAW_FORMATS = {
    "flight_archives": ("", read_archive_folder),
    "flight_logs": (".csv", csv_files.read_flights),
    "weather_lines": ("", read_weather_folder),
    "station_history": (".csv", csv_files.read_station_history),
    "airport_codes": (".csv", csv_files.read_airport_codes),
    "airport_zones": (".csv", csv_files.read_airport_zones),
    "registry_national": (".csv", csv_files.read_national_register),
    "registry_global": (".csv", csv_files.read_global_register),
}


def resolve_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the path to ``<table_name>.parquet``, falling back to the table's raw format."""
    for suffix in (".parquet", *_RAW_FORMATS.get(table_name, ())[:1]):
        if files.exists(spark, path := f"{data_dir}/{table_name}{suffix}"):
            return path
    raise InputError(f"No table {table_name} in {data_dir}")


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, multi_line: bool = False
) -> DataFrame:
    """Read a table with its declared schema. ``multi_line`` allows line breaks in quoted CSV fields."""
    path = resolve_table_path(spark, data_dir, table_name)
    if path.endswith(".parquet"):
        return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)
    suffix, reader = _RAW_FORMATS[table_name]
    return reader(spark, path, multi_line) if suffix == ".csv" else reader(spark, path)


def is_table_error(error: Exception, table_name: str) -> bool:
    """Return whether ``error`` indicates that the table is missing or corrupt, rather than a cluster failure."""
    message = str(error)
    return table_name in message and (
        isinstance(error, InputError) or "FAILED_READ_FILE" in message
    )
