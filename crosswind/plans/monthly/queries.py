"""Queries for the variants of the monthly job and its validation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crosswind.catalog import Catalog
from crosswind.functions.weather import LEGACY_RULE
from crosswind.jobs import backfill, monthly
from crosswind.jobs.upserts import FLAG_COLUMNS
from crosswind.operators import reports, time_zones
from crosswind.operators.flights import with_flight_keys
from crosswind.sources.workspace import new_scratch_path

DEFAULT_YEAR = 2023
DEFAULT_MONTH = 12
DEFAULT_LABEL = "ATL"


def monthly_job_from_raw_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    label: str = DEFAULT_LABEL,
) -> DataFrame:
    """Run the monthly job end to end, from zipped flight records to the stored, enriched output."""
    out_dir = out_dir or new_scratch_path(spark, "month")
    return monthly.run_month_from_archives(
        Catalog(spark, data_dir), year, month, label, out_dir
    ).rows


def enrich_flight_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Write one month of flight logs with origin and destination weather, the bad-weather flag and aircraft details."""
    out_dir = out_dir or new_scratch_path(spark, "month")
    return monthly.run_month_from_logs(
        Catalog(spark, data_dir), year, month, out_dir
    ).rows


def enrich_flight_month_utc(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Write one month of flight logs with origin and destination weather joined on the UTC departure hour."""
    catalog = Catalog(spark, data_dir)
    options = monthly.MonthOptions(align_utc=True)
    return monthly.run_month_from_logs(
        catalog, year, month, out_dir or new_scratch_path(spark, "utc-month"), options
    ).rows


def enrich_flight_month_legacy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Reproduce a month's legacy output: wind scored without unit conversion, and no aircraft details."""
    catalog = Catalog(spark, data_dir, LEGACY_RULE)
    options = monthly.MonthOptions(with_aircraft=False)
    return monthly.run_month_from_logs(
        catalog,
        year,
        month,
        out_dir or new_scratch_path(spark, "legacy-month"),
        options,
    ).rows


def backfill_months_with_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill all months, stopping and resuming after the first, and return monthly totals of the stored output."""
    out_dir = out_dir or new_scratch_path(spark, "backfill")
    catalog = Catalog(spark, data_dir)
    backfill.backfill(catalog, out_dir, stop_after=1)
    backfill.backfill(catalog, out_dir)
    return backfill.compute_monthly_totals(
        monthly.get_enriched_table(catalog, out_dir).read()
    )


def flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's date, departure hour, scheduled local time and normalized tail number."""
    keyed_df = with_flight_keys(Catalog(spark, data_dir).table("flight_logs"))
    return keyed_df.select("row_ord", "flight_date", "hour", "sched_local", "tail_std")


def flag_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flight with a valid date, flagged for bad weather at either airport and for late arrival."""
    return Catalog(spark, data_dir).flagged_flights.select(*FLAG_COLUMNS)


def flag_flights_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag flights with a valid date by their UTC hour, and report whether the local-hour join disagrees."""
    catalog = Catalog(spark, data_dir)
    flagged_df = time_zones.flag_flights_at_utc(
        catalog.flights, catalog.weather_lookup, catalog.table("airport_zones")
    )
    return flagged_df.select(
        "row_ord",
        "sched_utc",
        "origin_score",
        "dest_score",
        "bad_wx_flag",
        "flag_changed",
    )


def weather_before_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's latest known origin weather and the number of bad-weather hours in the last six."""
    catalog = Catalog(spark, data_dir)
    return time_zones.join_weather_before_departure(
        catalog.flights, catalog.weather_lookup, catalog.table("airport_zones")
    )


def delay_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each month's enriched rows by arrival delay (over 30 minutes or not) and good or bad weather."""
    catalog = Catalog(spark, data_dir)
    return reports.build_monthly_crosstab(catalog.flights, catalog.reading_counts)


def bad_weather_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's percentage of enriched rows in bad weather with the winter norm."""
    return reports.compute_bad_weather_share(delay_crosstab(spark, data_dir), "month")


def ingest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights, airports, mapped airports and weather readings per month."""
    catalog = Catalog(spark, data_dir)
    reading_counts = catalog.readings.withColumn("readings", lit(1))
    return reports.compute_ingest_coverage(
        reports.get_airport_months(catalog.flights), catalog.stations, reading_counts
    )
