"""Data quality checks for records that the monthly job silently drops, fails to match or double-counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    expr,
    least,
    lit,
    pmod,
    try_element_at,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from crosswind.functions.delays import flight_count, totals
from crosswind.functions.times import (
    epoch_hour_to_date,
    epoch_hour_to_timestamp,
    is_valid_hhmm,
    month_start,
)
from crosswind.functions.weather import station_file_name
from crosswind.operators.flights import (
    explode_endpoints,
    explode_scored_endpoints,
    with_flight_keys,
)
from crosswind.operators.hour_masks import build_hour_masks, find_consecutive_runs
from crosswind.operators.ranking import join_null_safe
from crosswind.sources.archives import DATASETS, VOLUME_KEY, UnpackResult
from crosswind.sources.schemas import FLIGHT_FIELDS
from crosswind.sources.weather_files import parse_lines
from crosswind.sources.workspace import materialize_lookup, materialize

# Target partition size. Nearly all records are distinct, so an aggregating task holds its whole input in memory.
_RECORDS_PER_TASK = 1_000_000
_SALT_BUCKETS = 64


def _find_duplicate_keys(df: DataFrame, key: Sequence[str], count: int) -> DataFrame:
    """Return each duplicated ``key`` with its ``first_ord`` and number of ``copies``.

    Records are repartitioned before grouping, based on the input row ``count``. Keys are salted and aggregated
    in two stages to limit skew.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, -(-count // _RECORDS_PER_TASK)
    )
    return (
        df.select(
            *key, "row_ord", pmod(F.hash("row_ord"), _SALT_BUCKETS).alias("share")
        )
        .repartition(num_partitions, *key, "share")
        .groupBy(*key, "share")
        .agg(F.min("row_ord").alias("first_ord"), F.count("*").alias("copies"))
        .repartition(num_partitions, *key)
        .groupBy(*key)
        .agg(F.min("first_ord").alias("first_ord"), *totals("copies"))
        .filter("copies > 1")
    )


def _with_first_ord(logs: DataFrame) -> DataFrame:
    """Add ``first_ord``, the lowest ``row_ord`` in a record's duplicate group, or null if the record is unique.

    Only records with the same hash fingerprint are compared field by field.
    """
    hashed = logs.withColumn("fingerprint", xxhash64(*FLIGHT_FIELDS))
    duplicate_hashes = materialize_lookup(
        _find_duplicate_keys(hashed, ["fingerprint"], logs.count()).select(
            "fingerprint"
        )
    )
    candidates = materialize(hashed.join(duplicate_hashes, "fingerprint", "left_semi"))
    duplicates = materialize_lookup(
        _find_duplicate_keys(candidates, FLIGHT_FIELDS, candidates.count()).drop(
            "copies"
        )
    )
    joined = join_null_safe(candidates, duplicates, FLIGHT_FIELDS, "left")
    return joined.unionByName(
        hashed.join(duplicate_hashes, "fingerprint", "left_anti"),
        allowMissingColumns=True,
    )


def with_validation_errors(logs: DataFrame) -> DataFrame:
    """Add ``faults``, an array of failed checks (date, time, airport, carrier, tail, repeat); empty if valid."""
    airport_code_pattern = r"^[A-Z]{3}\z"
    checks = {
        "date": col("flight_date").isNotNull(),
        "time": is_valid_hhmm(col("crs_dep_time")),
        "airport": col("origin").rlike(airport_code_pattern)
        & col("dest").rlike(airport_code_pattern),
        "carrier": col("op_unique_carrier") != "",
        "tail": col("tail_std").isNotNull(),
        "repeat": coalesce("first_ord", "row_ord") == col("row_ord"),
    }
    errors = array_remove(
        array(
            *(when(is_valid, "").otherwise(name) for name, is_valid in checks.items())
        ),
        "",
    )
    return with_flight_keys(_with_first_ord(logs)).select(
        *logs.columns, errors.alias("faults")
    )


def with_file_status(
    airport_months: DataFrame, stations: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add the expected ``file_name``, ``readings`` count and ``status`` for each ``airport`` and ``month``.

    The status is no_station, no_file, empty_month or ok.
    """
    counts_by_file = (
        parse_lines(lines)
        .groupBy(
            "file_name",
            month_start(epoch_hour_to_date(col("epoch_hour"))).alias("month"),
        )
        .count()
        .groupBy("file_name")
        .agg(
            expr(
                "map_from_entries(collect_list(if(month IS NULL, NULL, struct(month, count)))) AS per_month"
            )
        )
    )
    status = (
        when(col("file_name").isNull(), "no_station")
        .when(col("per_month").isNull(), "no_file")
        .when(col("readings") == 0, "empty_month")
        .otherwise("ok")
    )
    return (
        with_file_name(airport_months, stations)
        .join(counts_by_file, "file_name", "left")
        .withColumn("readings", zeroifnull(try_element_at("per_month", "month")))
        .select(
            *airport_months.columns, "file_name", "readings", status.alias("status")
        )
    )


def with_file_name(airport_months: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the name of the annual file for each ``airport`` and ``month``; null if the airport has no station."""
    file_name = station_file_name(col("usaf"), col("wban"), year("month")).alias(
        "file_name"
    )
    return airport_months.join(stations, "airport", "left").select(
        *airport_months.columns, file_name
    )


def count_unmatched_reasons(
    flagged: DataFrame, stations: DataFrame, lines: DataFrame
) -> DataFrame:
    """Count flight endpoints per airport by the first reason they have no weather match, or as matched.

    ``flagged`` must include flights with no date.
    """
    grouped_endpoints = explode_scored_endpoints(flagged).groupBy(
        "airport",
        "flight_end",
        "month",
        col("hour").between(0, 23).alias("has_hour"),
        col("score").isNotNull().alias("has_score"),
    )
    reason = (
        when(col("month").isNull(), "no_date")
        .when(col("airport").isNull(), "no_airport")
        .when(~col("has_hour"), "bad_hour")
        .when(col("status") != "ok", col("status"))
        .when(~col("has_score"), "missing_hour")
        .otherwise("matched")
    )
    counts_with_status = with_file_status(
        grouped_endpoints.agg(flight_count()), stations, lines
    )
    return counts_with_status.groupBy(
        "airport", "flight_end", reason.alias("reason")
    ).agg(*totals("flights"))


def find_outages(readings: DataFrame) -> DataFrame:
    """Find gaps in each station's readings, from the first missing hour (inclusive) to the next reading (exclusive)."""
    station_key = ("usaf", "wban")
    runs = find_consecutive_runs(
        build_hour_masks(readings, {"known": lit(True)}, station_key),
        "known",
        station_key,
    )
    gap_start = col("previous_last_hour") + 1
    gap_end = col("first_hour")
    return runs.filter(gap_start.isNotNull()).select(
        *station_key,
        epoch_hour_to_timestamp(gap_start).alias("gap_start"),
        epoch_hour_to_timestamp(gap_end).alias("gap_end"),
        (gap_end - gap_start).cast("bigint").alias("missing_hours"),
    )


def find_duplicate_hours(weather: DataFrame, flights: DataFrame) -> DataFrame:
    """Find station-hours with multiple readings, and count the departures and arrivals affected by join fan-out."""
    duplicates = materialize(
        weather.groupBy("station", "epoch_hour")
        .agg(
            F.count("*").alias("readings"),
            (F.min("wx_score") != F.max("wx_score")).alias("scores_differ"),
        )
        .filter("readings > 1")
    )
    join_key = ["station", "epoch_hour"]
    flight_counts = (
        explode_endpoints(flights)
        .withColumnRenamed("airport", "station")
        .join(duplicates, join_key, "left_semi")
        .groupBy(join_key)
        .agg(
            expr("count_if(flight_end = 'origin') AS departures"),
            expr("count_if(flight_end = 'dest') AS arrivals"),
        )
    )
    return (
        duplicates.join(flight_counts, join_key, "left")
        .fillna(0, ["departures", "arrivals"])
        .withColumn("ts_utc", epoch_hour_to_timestamp(col("epoch_hour")))
        .select(
            "station", "ts_utc", "readings", "scores_differ", "departures", "arrivals"
        )
    )


def reconcile_datasets(unpacked: UnpackResult) -> DataFrame:
    """Count the records found in both datasets or in only one, for each volume where both archives are valid."""
    # Audit rows are in the same DataFrame as the records, so the archives are only unzipped once.
    count_aggs = [
        expr(f"count_if(dataset = '{dataset}' AND {condition}) AS {dataset}{suffix}")
        for dataset in DATASETS
        for condition, suffix in (
            ("status IS NULL", ""),
            ("status = 'ok'", "_is_sound"),
        )
    ]
    flight_key = ("flight_date", "tail_std", "origin", "dest", "crs_dep_time")
    return (
        with_flight_keys(unpacked.rows)
        .groupBy(*VOLUME_KEY, *flight_key)
        .agg(*count_aggs)
        .withColumn("matched", least("reporting", "marketing"))
        .groupBy(*VOLUME_KEY)
        .agg(
            *totals(
                "matched",
                "reporting",
                "marketing",
                "reporting_is_sound",
                "marketing_is_sound",
            )
        )
        .filter("reporting_is_sound > 0 AND marketing_is_sound > 0")
        .selectExpr(
            *VOLUME_KEY,
            "matched",
            "reporting - matched AS only_reporting",
            "marketing - matched AS only_marketing",
        )
    )
