"""Ingest raw archives, station files and flight records into clean Parquet, quarantining invalid input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from crosswind.functions.weather import CURRENT_RULE, WeatherRule
from crosswind.operators.quality import with_validation_errors
from crosswind.operators.weather import (
    HOURLY_COLUMNS,
    join_airports,
    with_weather_score,
)
from crosswind.sources.archives import filter_chosen_archives, unpack_archives
from crosswind.sources.schemas import FLIGHT_FIELDS
from crosswind.sources.storage import PartitionedTable, with_year_month, write_table
from crosswind.sources.weather_files import READING_COLUMNS, validate_lines
from crosswind.sources.workspace import materialize

ARCHIVE_PARTITION_COLUMNS = ("data_year", "data_month")


def ingest_archives(archives: DataFrame, out_dir: str) -> DataFrame:
    """Unpack each volume's selected archive into ``flights``, partitioned by month.

    Rejected archives are listed in ``rejected_archives``. If a reporting archive is rejected, there is no fallback
    to the marketing archive.
    """
    unpacked = unpack_archives(filter_chosen_archives(archives))
    write_table(
        unpacked.rejected,
        f"{out_dir}/rejected_archives",
        partition_by=ARCHIVE_PARTITION_COLUMNS,
    )
    columns = ("archive_name", *ARCHIVE_PARTITION_COLUMNS, *FLIGHT_FIELDS)
    table = PartitionedTable(
        archives.sparkSession, f"{out_dir}/flights", ARCHIVE_PARTITION_COLUMNS
    )
    if table.exists():
        table.clear_unfilled(
            wanted=unpacked.audit, written=unpacked.flights.select(*columns)
        )
    table.replace(unpacked.flights.select(*columns))
    return table.read().select(*columns)


def ingest_weather_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse and write station files in a single pass and return the valid readings. Blank lines are skipped.

    Readings go to ``weather_lines/verdict=valid``. Invalid lines go to ``weather_lines/verdict=quarantined``
    with their file name and rejection reason.
    """
    is_quarantined = col("reason").isNotNull()
    validated = validate_lines(lines).select(
        *READING_COLUMNS,
        "epoch_hour",
        *(when(is_quarantined, col(name)).alias(name) for name in lines.columns),
        "reason",
        when(is_quarantined, "quarantined").otherwise("valid").alias("verdict"),
    )
    written = write_table(
        validated, f"{out_dir}/weather_lines", partition_by=["verdict"]
    )
    return written.filter("verdict = 'valid'").select(*READING_COLUMNS, "epoch_hour")


def write_hourly_weather(
    lines: DataFrame,
    stations: DataFrame,
    out_dir: str,
    rule: WeatherRule = CURRENT_RULE,
) -> DataFrame:
    """Write scored airport readings to ``hourly_weather``, partitioned by month and sorted by station and time."""
    scored = with_weather_score(
        join_airports(ingest_weather_lines(lines, out_dir), stations), rule
    )
    table = PartitionedTable(
        lines.sparkSession, f"{out_dir}/hourly_weather", sort_by=("station", "ts_utc")
    )
    hourly_weather = with_year_month(scored.select(*HOURLY_COLUMNS), col("flight_date"))
    table.replace(hourly_weather.repartition(*table.partition_by, "station"))
    return table.read().select(*HOURLY_COLUMNS)


def validate_logs(logs: DataFrame, out_dir: str) -> DataFrame:
    """Split flight records into clean and quarantined tables and return the quarantined ones with their ``faults``.

    The tables are ``flight_logs/verdict=clean`` and ``flight_logs/verdict=quarantined``. They are written separately
    from one materialized DataFrame, because a partitioned write would make every task buffer and sort all its records.
    """
    validated = materialize(with_validation_errors(logs))
    write_table(
        validated.filter("size(faults) = 0"), f"{out_dir}/flight_logs/verdict=clean"
    )
    return write_table(
        validated.filter("size(faults) > 0"),
        f"{out_dir}/flight_logs/verdict=quarantined",
    )
