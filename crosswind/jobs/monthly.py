"""Monthly job: enrich flights with origin and destination weather and aircraft data, then write Parquet and a report."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from crosswind.catalog import Catalog
from crosswind.errors import InputError
from crosswind.jobs.ingest import ARCHIVE_PARTITION_COLUMNS
from crosswind.jobs.lookups import (
    get_or_build_aircraft_lookup,
    get_or_build_station_map,
)
from crosswind.operators import reports
from crosswind.operators.enrich import enrich_flights
from crosswind.operators.flights import (
    filter_flights_by_month,
    filter_flights_by_airport,
    filter_undated_records,
    with_flight_keys,
)
from crosswind.operators.hour_masks import reading_counts, unpack_counts
from crosswind.operators.quality import with_file_name, with_file_status
from crosswind.operators.time_zones import align_to_utc
from crosswind.operators.weather import parse_airport_readings, with_weather_score
from crosswind.session import run_concurrently
from crosswind.sources import files
from crosswind.sources.archives import (
    UnpackResult,
    filter_chosen_archives,
    unpack_archives,
)
from crosswind.sources.storage import PartitionedTable, with_year_month, write_table
from crosswind.sources.weather_files import filter_lines_by_file, filter_lines_by_month
from crosswind.sources.workspace import (
    choose_join_strategy,
    materialize_lookup,
    materialize,
)

log = logging.getLogger(__name__)

# Monthly output name, formatted with the airport label, year and month.
OUTPUT_NAME_TEMPLATE = "joined_sample_%s_%d_%02d.parquet"

_MAX_ERROR_EXAMPLES = 20


@dataclass(frozen=True)
class MonthOptions:
    """Options for a monthly run.

    airports: keep only flights from or to these airports.
    align_utc: join weather on the actual UTC departure hour, using the ``airport_zones`` table.
    with_aircraft: join the aircraft lookup, which legacy outputs omitted.
    strict: fail if the station file of an airport with flights has no readings for the month.
    refresh_lookups: rebuild the persisted station map and aircraft lookup.
    add_prefix: when building the aircraft lookup, add the N prefix to national tail numbers that lack it.
    """

    airports: tuple[str, ...] = ()
    align_utc: bool = False
    with_aircraft: bool = True
    strict: bool = False
    refresh_lookups: bool = False
    add_prefix: bool = False


@dataclass(frozen=True)
class MonthReport:
    """Summary metrics for a run. ``crosstab`` maps each bad-weather flag to (not delayed, delayed) row counts."""

    crosstab: dict[int, tuple[int, int]]
    flights: int = 0
    airports: int = 0
    mapped_airports: int = 0
    airports_with_weather: int = 0
    weather_rows: int = 0

    @property
    def enriched_rows(self) -> int:
        return sum(map(sum, self.crosstab.values()))

    @property
    def bad_weather_pct(self) -> float:
        return 100 * sum(self.crosstab.get(1, ())) / max(self.enriched_rows, 1)

    def __str__(self) -> str:
        min_pct, max_pct = reports.TYPICAL_SHARE_RANGE_PCT
        table_rows = [("weather", "not delayed", "delayed")]
        table_rows += [
            (name, *self.crosstab.get(flag, (0, 0)))
            for flag, name in enumerate(("good", "bad"))
        ]
        return "\n".join(
            [
                f"{self.flights:,} flights gave {self.enriched_rows:,} rows.",
                f"Of {self.airports:,} airports, {self.mapped_airports:,} have a station and"
                f" {self.airports_with_weather:,} have weather, in {self.weather_rows:,} readings.",
                *("{:<8}{:>13}{:>10}".format(*row) for row in table_rows),
                f"In bad weather: {self.bad_weather_pct:.1f}% (usual in winter: {min_pct} to {max_pct}%)",
            ]
        )


@dataclass(frozen=True)
class MonthRun:
    """Result of a monthly run: the written rows, their output path and the report."""

    rows: DataFrame
    path: str
    report: MonthReport


def get_enriched_table(
    catalog: Catalog, out_dir: str, options: MonthOptions = MonthOptions()
) -> PartitionedTable:
    """Return the table of months enriched from ``flight_logs``. Options that change the schema use separate tables."""
    suffix = ("" if options.with_aircraft else "_without_aircraft") + (
        "_utc" if options.align_utc else ""
    )
    return PartitionedTable(catalog.spark, f"{out_dir}/enriched{suffix}")


def quarantine_undated_flights(catalog: Catalog, out_dir: str) -> None:
    """Write flight records without a valid date to ``undated_flights``, so they are not silently dropped.

    This requires a full table scan, so it is repeated only when ``flight_logs`` has changed.
    """
    path = f"{out_dir}/undated_flights"
    fingerprint = catalog.stamp("flight_logs")
    if files.read_text_or_empty(catalog.spark, f"{path}/_taken_from") != fingerprint:
        write_table(filter_undated_records(catalog.table("flight_logs")), path)
        files.write_text(catalog.spark, f"{path}/_taken_from", fingerprint)


def run_month_from_logs(
    catalog: Catalog,
    year: int,
    month: int,
    out_dir: str,
    options: MonthOptions = MonthOptions(),
) -> MonthRun:
    """Enrich one month of ``flight_logs`` and overwrite its partition in the enriched table."""
    first_day = date(year, month, 1)
    flights = filter_flights_by_month(catalog.table("flight_logs"), [first_day])
    inputs, _ = run_concurrently(
        catalog.spark,
        lambda: _load_month_inputs(catalog, flights, first_day, out_dir, options),
        lambda: quarantine_undated_flights(catalog, out_dir),
    )
    table = get_enriched_table(catalog, out_dir, options)
    return _write_and_report(
        inputs,
        table.folder_of(year, month),
        lambda df: table.replace_partition(df, year, month),
    )


def run_month_from_archives(
    catalog: Catalog,
    year: int,
    month: int,
    label: str,
    out_dir: str,
    options: MonthOptions = MonthOptions(),
) -> MonthRun:
    """Unpack and enrich one month of ``flight_archives``. ``label`` only names the output; it does not filter rows.

    Fails before overwriting the output if the month has no archive or no weather data.
    """
    first_day = date(year, month, 1)
    if "/" in label:
        raise ValueError(f"An airport label cannot contain a slash: {label}")
    records = _unpack_month(catalog, first_day, out_dir).flights
    flights = with_flight_keys(records).withColumn("month", lit(first_day))
    inputs = _load_month_inputs(catalog, flights, first_day, out_dir, options)
    if inputs.weather.isEmpty():
        raise InputError(f"No airport flown in {first_day:%Y-%m} has any weather")
    path = f"{out_dir}/{OUTPUT_NAME_TEMPLATE % (label, year, month)}"
    return _write_and_report(inputs, path, lambda df: write_table(df, path))


def enrich_and_write_months(
    catalog: Catalog,
    months: Sequence[date],
    out_dir: str,
    weather: DataFrame | None = None,
) -> PartitionedTable:
    """Enrich several months of ``flight_logs`` in one pass and overwrite their partitions in the enriched table.

    Pass precomputed ``reading_counts`` for these months as ``weather`` to avoid recomputing them.
    """
    if weather is None:
        weather = _build_weather_lookup(
            catalog,
            catalog.table("weather_lines"),
            get_or_build_station_map(catalog, out_dir),
            months,
        )
    flights = filter_flights_by_month(catalog.table("flight_logs"), months)
    enriched = enrich_flights(
        flights, weather, _load_aircraft_lookup(catalog, out_dir, MonthOptions())
    )
    table = get_enriched_table(catalog, out_dir)
    table.replace(with_year_month(enriched, col("flight_date")))
    return table


def _unpack_month(catalog: Catalog, month: date, out_dir: str) -> UnpackResult:
    archives = catalog.table("flight_archives").filter(
        f"data_year = {month.year} AND data_month = {month.month}"
    )
    unpacked = unpack_archives(filter_chosen_archives(archives))
    if unpacked.rows.isEmpty():
        raise InputError(f"Neither dataset has an archive for {month:%Y-%m}")
    quarantine = PartitionedTable(
        catalog.spark, f"{out_dir}/rejected_archives", ARCHIVE_PARTITION_COLUMNS
    )
    rejected = quarantine.replace_partition(
        unpacked.rejected.drop(*ARCHIVE_PARTITION_COLUMNS), month.year, month.month
    )
    for archive in rejected.take(_MAX_ERROR_EXAMPLES):
        reason = " ".join(filter(None, (archive.status, archive.missing_fields)))
        log.warning(
            "Rejected %s (%s); all rejections are in %s",
            archive.archive_name,
            reason,
            quarantine.path,
        )
    return unpacked


@dataclass(frozen=True)
class _MonthInputs:
    flights: DataFrame
    flown: DataFrame
    stations: DataFrame
    weather: DataFrame
    aircraft: DataFrame | None


def _load_month_inputs(
    catalog: Catalog,
    flights: DataFrame,
    month: date,
    out_dir: str,
    options: MonthOptions,
) -> _MonthInputs:
    if options.airports:
        flights = filter_flights_by_airport(flights, options.airports)
    airport_months, stations, aircraft = run_concurrently(
        catalog.spark,
        lambda: materialize(reports.get_airport_months(flights)),
        lambda: get_or_build_station_map(catalog, out_dir, options.refresh_lookups),
        lambda: (
            _load_aircraft_lookup(catalog, out_dir, options)
            if options.with_aircraft
            else None
        ),
    )
    if options.strict:
        _require_readings(
            with_file_status(
                airport_months,
                stations,
                _read_station_lines(catalog, airport_months, stations, [month]),
            ),
            month,
            out_dir,
        )

    months = [month]
    if options.align_utc:
        flights = align_to_utc(flights, catalog.table("airport_zones"))
        months += [month - timedelta(days=1), month + timedelta(days=31)]
    weather = _build_weather_lookup(
        catalog,
        _read_station_lines(catalog, airport_months, stations, months),
        stations,
        months,
    )
    return _MonthInputs(flights, airport_months, stations, weather, aircraft)


def _load_aircraft_lookup(
    catalog: Catalog, out_dir: str, options: MonthOptions
) -> DataFrame:
    lookup = get_or_build_aircraft_lookup(
        catalog, out_dir, options.refresh_lookups, options.add_prefix
    )
    return lookup.hint(choose_join_strategy(lookup))


def _read_station_lines(
    catalog: Catalog,
    airport_months: DataFrame,
    stations: DataFrame,
    months: Sequence[date],
) -> DataFrame:
    """Read lines from only the station files required for the given airports and months."""
    required_airport_months = airport_months.withColumn(
        "month", explode(lit(list(months)))
    )
    return filter_lines_by_file(
        catalog.table("weather_lines"),
        with_file_name(required_airport_months, stations),
    )


def _build_weather_lookup(
    catalog: Catalog, lines: DataFrame, stations: DataFrame, months: Sequence[date]
) -> DataFrame:
    scored = with_weather_score(
        parse_airport_readings(filter_lines_by_month(lines, months), stations),
        catalog.rule,
    )
    return materialize_lookup(reading_counts(scored))


def _require_readings(manifest: DataFrame, month: date, out_dir: str) -> None:
    path = f"{out_dir}/files_without_readings/{month:%Y-%m}"
    files_without_readings = write_table(
        manifest.filter("status = 'empty_month'").select("file_name").distinct(), path
    )
    file_count, example_file = files_without_readings.agg(
        count("*"), F.min("file_name")
    ).first()
    if file_count:
        raise InputError(
            f"Station files without readings in the month: {file_count}, such as {example_file}; all are in {path}"
        )


def _write_and_report(
    inputs: _MonthInputs, path: str, write_fn: Callable[[DataFrame], DataFrame]
) -> MonthRun:
    """Write the enriched month, then log a report on the output and save it alongside the data as ``_report.txt``."""
    spark = inputs.flights.sparkSession
    coverage = reports.compute_ingest_coverage(
        inputs.flown, inputs.stations, unpack_counts(inputs.weather)
    )
    written, coverage_counts = run_concurrently(
        spark,
        lambda: write_fn(
            enrich_flights(inputs.flights, inputs.weather, inputs.aircraft)
        ),
        coverage.drop("month").first,
    )
    crosstab = {
        row.bad_wx_flag: (row.not_delayed, row.delayed)
        for row in reports.crosstab(written).collect()
    }
    report = MonthReport(
        crosstab, **(coverage_counts.asDict() if coverage_counts else {})
    )
    files.write_text(spark, f"{path}/_report.txt", f"{report}\n")
    log.info("Stored %s\n%s", path, report)
    return MonthRun(written, path, report)
