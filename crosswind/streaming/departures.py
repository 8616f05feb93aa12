"""Streaming join of live departures with live weather reports.

A report is valid for 60 minutes after its observation time. Joining departures to individual reports would pair
every departure at an airport with every report near it in time. Instead, reports are aggregated to one row per
airport and hour that holds the coverage bounds, and each departure joins to only that row.

On-time messages from both feeds are logged by day. A departure is written immediately with the weather known so far,
and the days affected by each batch are rejoined, so messages are included however far out of order they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    posexplode,
)
from pyspark.sql.streaming import StreamingQuery

from crosswind.functions.delays import bad_weather_flag, is_bad_weather, is_delayed
from crosswind.functions.times import (
    to_epoch_hour,
    epoch_hour_to_timestamp,
    add_minutes,
    utc_date,
)
from crosswind.functions.weather import CURRENT_RULE, WeatherRule
from crosswind.operators.flights import ENDS
from crosswind.operators.weather import get_airports_by_station_key
from crosswind.sources.storage import PartitionedTable, write_table
from crosswind.sources.workspace import choose_join_strategy
from crosswind.streaming.feeds import Feed, is_within_allowed_lateness
from crosswind.streaming.messages import filter_valid_messages
from crosswind.streaming.sinks import (
    MessageLog,
    start_foreach_batch,
    demultiplex_batch,
    multiplex_streams,
)
from crosswind.streaming.weather import score_reports


def departures_table(spark: SparkSession, out_dir: str) -> PartitionedTable:
    """Return the table of deduplicated, non-late departure messages, with or without weather, partitioned by UTC day."""
    return PartitionedTable(
        spark, f"{out_dir}/departures", ("day",), files_per_partition=1
    )


def impact_table(spark: SparkSession, out_dir: str) -> PartitionedTable:
    """Return the table of ``hourly_impact`` results for all departures so far, partitioned by UTC day."""
    return PartitionedTable(
        spark, f"{out_dir}/hourly_impact", ("day",), files_per_partition=1
    )


def _with_coverage_bounds(reports: DataFrame) -> DataFrame:
    """Explode each report into two rows, with the start and the end of its coverage interval as ``edge``."""
    observed_at = col("observed_at")
    return reports.select(
        "*",
        posexplode(array(observed_at, add_minutes(observed_at, 60))).alias(
            "is_end", "edge"
        ),
    )


def compute_hourly_coverage(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute, per airport and hour, when coverage by that hour's reports starts and by the previous hour's ends."""
    bound_exprs = [
        expr(
            f"{agg_func}(if(is_end = {is_end} AND wx_score >= {min_score}, edge, NULL)) AS {prefix}_{suffix}"
        )
        for prefix, min_score in (("known", 0), ("bad", 1))
        for suffix, agg_func, is_end in (("from", "min", 0), ("until", "max", 1))
    ]
    hourly_bounds = (
        _with_coverage_bounds(reports)
        .groupBy("station_key", to_epoch_hour(col("edge")).alias("epoch_hour"))
        .agg(*bound_exprs)
    )
    return hourly_bounds.join(
        get_airports_by_station_key(stations), "station_key"
    ).drop("station_key")


def with_live_weather(departures: DataFrame, coverage: DataFrame) -> DataFrame:
    """Add each departure's ``epoch_hour``, origin and destination weather scores, and ``bad_wx_flag``."""
    score_expr = (
        "CASE WHEN event_time >= bad_from OR event_time <= bad_until THEN 1"
        " WHEN event_time >= known_from OR event_time <= known_until THEN 0 END"
    )
    df = departures.withColumn("epoch_hour", to_epoch_hour(col("event_time")))
    for airport_col in ENDS:
        joined = df.join(
            coverage.withColumnRenamed("station", airport_col),
            [airport_col, "epoch_hour"],
            "left",
        )
        df = joined.selectExpr(*df.columns, f"{score_expr} AS {airport_col}_score")
    return df.withColumn(
        "bad_wx_flag", bad_weather_flag(col("origin_score"), col("dest_score"))
    )


def hourly_impact(departures: DataFrame) -> DataFrame:
    """Aggregate departure counts, bad-weather exposure and delays per origin and hour."""
    delayed = is_delayed(col("dep_delay"))
    return (
        departures.filter("origin IS NOT NULL")
        .groupBy(
            "origin",
            epoch_hour_to_timestamp(col("epoch_hour")).alias("window_start"),
            "day",
        )
        .agg(
            count("*").alias("departures"),
            count_if(is_bad_weather()).alias("bad_departures"),
            count_if(delayed).alias("delayed_departures"),
            count_if(is_bad_weather() & delayed).alias("bad_delayed"),
            avg("dep_delay").alias("mean_dep_delay"),
        )
    )


def start_departure_weather_join(
    flights: Feed,
    weather: Feed,
    stations: DataFrame,
    publish: Callable[[DataFrame], None],
    out_dir: str,
    every: str | None = None,
    rule: WeatherRule = CURRENT_RULE,
) -> StreamingQuery:
    """Start a query that calls ``publish`` with all joined departures for every ``day`` each batch may have changed."""
    departure_log = MessageLog(flights.spark, f"{out_dir}/departure_log", "event_time")
    report_log = MessageLog(flights.spark, f"{out_dir}/report_log", "observed_at")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_departures = departure_log.add(
            demultiplex_batch(batch, "departure"), batch_id
        )
        new_reports = report_log.add(demultiplex_batch(batch, "report"), batch_id)
        affected_days = new_departures.select("day").union(
            _with_coverage_bounds(new_reports).select(utc_date(col("edge")))
        )
        days_with_lookback = affected_days.select(
            explode(array("day", date_sub("day", 1))).alias("day")
        )
        coverage = write_table(
            compute_hourly_coverage(report_log.of_days(days_with_lookback), stations),
            f"{out_dir}/_batch/cover",
        )
        publish(
            with_live_weather(
                departure_log.of_days(affected_days),
                coverage.hint(choose_join_strategy(coverage)),
            )
        )

    departure_stream = filter_valid_messages(flights.stream(), "departed").filter(
        "NOT late"
    )
    report_stream = score_reports(weather.stream(), rule).filter(
        is_within_allowed_lateness("observed_at")
    )
    multiplexed = multiplex_streams(
        departure=departure_stream.select(
            "message_id", "flight_id", "origin", "dest", "event_time", "dep_delay"
        ),
        report=report_stream.select(
            "message_id", "station_key", "observed_at", "wx_score"
        ),
    )
    return start_foreach_batch(multiplexed, process_batch, out_dir, every)


def start_departure_weather(
    flights: Feed,
    weather: Feed,
    stations: DataFrame,
    out_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that keeps ``departures_table`` up to date."""
    table = departures_table(flights.spark, out_dir)
    columns = [
        "message_id",
        "flight_id",
        "origin",
        "event_time",
        "origin_score",
        "dest_score",
        "bad_wx_flag",
        "day",
    ]
    return start_departure_weather_join(
        flights,
        weather,
        stations,
        lambda df: table.replace(df.select(columns)),
        out_dir,
        every,
    )


def start_hourly_impact(
    flights: Feed,
    weather: Feed,
    stations: DataFrame,
    out_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that keeps ``impact_table`` up to date."""
    table = impact_table(flights.spark, out_dir)
    return start_departure_weather_join(
        flights,
        weather,
        stations,
        lambda df: table.replace(hourly_impact(df)),
        out_dir,
        every,
    )
