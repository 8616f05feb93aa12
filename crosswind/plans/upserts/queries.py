"""Queries that upsert late-arriving and corrected data into stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crosswind.catalog import Catalog
from crosswind.jobs import upserts
from crosswind.sources.storage import PartitionedTable
from crosswind.sources.workspace import materialize, new_scratch_path
from crosswind.streaming.feeds import split_by_time_range
from crosswind.streaming.weather import live_hours, score_reports, standing_reports


def _build_live_hours(catalog: Catalog) -> DataFrame:
    return live_hours(
        standing_reports(score_reports(catalog.table("weather_feed"))), catalog.stations
    )


def merge_flight_loads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    merge_from: date = date(2024, 1, 1),
) -> DataFrame:
    """Write the loads before ``merge_from``, upsert the later ones in two batches, and return one row per flight."""
    out_dir = out_dir or new_scratch_path(spark, "loads")
    logs = Catalog(spark, data_dir).table("flight_logs")
    is_historical = col("loaded_at") < lit(f"{merge_from}T00:00:00Z").cast("timestamp")
    table = upserts.upsert_flight_records(logs.filter(is_historical), out_dir)
    for batch in split_by_time_range(logs.filter(~is_historical), "loaded_at"):
        upserts.upsert_flight_records(batch, out_dir)
    return table.read().select(*upserts.MERGED_COLUMNS)


def upsert_weather_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert one row per airport and hour, with the annual files overriding the provisional live reports."""
    catalog = Catalog(spark, data_dir)
    table = PartitionedTable(
        spark,
        f"{out_dir or new_scratch_path(spark, 'hours')}/weather_hours",
        files_per_partition=2,
    )
    upserts.merge_weather_hours(table, _build_live_hours(catalog), "live")
    upserts.merge_weather_hours(table, catalog.readings, "file")
    return table.read().select("station", "ts_utc", "wx_score", "source", "live_score")


def reflag_after_late_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the flagged flights, backfill missing scores from live reports, and return the updated flights."""
    catalog = Catalog(spark, data_dir)
    table = PartitionedTable(
        spark, f"{out_dir or new_scratch_path(spark, 'flags')}/flagged_flights"
    )
    upserts.write_flagged_flights(table, catalog.flagged_flights)
    return upserts.apply_late_weather(table, materialize(_build_live_hours(catalog)))
