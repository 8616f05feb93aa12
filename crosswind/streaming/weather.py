"""Processing of live station reports into hourly scores that reflect corrections, and bad-weather episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    session_window,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from crosswind.functions.times import (
    to_epoch_hour,
    epoch_hour_to_timestamp,
    add_minutes,
    utc_date,
)
from crosswind.functions.weather import CURRENT_RULE, WeatherRule, null_if_missing
from crosswind.operators.hour_masks import with_hour_score
from crosswind.operators.ranking import latest_per_key
from crosswind.operators.weather import get_airports_by_station_key, with_weather_score
from crosswind.sources.storage import PartitionedTable
from crosswind.streaming.feeds import (
    ALLOWED_LATENESS_MINUTES,
    Feed,
    is_within_allowed_lateness,
)
from crosswind.streaming.sinks import (
    MessageLog,
    start_foreach_batch,
    demultiplex_batch,
    multiplex_streams,
)

# Maximum gap between consecutive bad-weather reports from a station within the same episode.
EPISODE_GAP_MINUTES = 90
EPISODE_COLUMNS = (
    "station_key",
    "first_seen",
    "last_seen",
    "reports",
    "max_wind_ms_tenths",
)

# Dynamic session gap, measured from an episode's start: its duration plus the maximum gap.
_SESSION_GAP_EXPR = f"make_interval(0, 0, 0, 0, 0, {EPISODE_GAP_MINUTES}, (unix_micros(last_seen) - unix_micros(first_seen)) * 0.000001)"


def score_reports(reports: DataFrame, rule: WeatherRule = CURRENT_RULE) -> DataFrame:
    """Drop reports without a station or observation time, set missing measurements to null and add ``wx_score``."""
    measurements = {
        name: null_if_missing(col(name))
        for name in ("wind_ms_tenths", "sky_cover_code", "precip_1hr_mm_tenths")
    }
    return with_weather_score(
        reports.dropna(subset=["station_key", "observed_at"]).withColumns(measurements),
        rule,
    )


def standing_reports(scored: DataFrame) -> DataFrame:
    """Return the most recently sent report for each station and observation time, with its UTC ``day``."""
    key_cols = ["station_key", "observed_at"]
    order_cols = ["sent_at", "message_id"]
    latest_reports = latest_per_key(
        scored.select(*key_cols, *order_cols, "wx_score"), key_cols, order_cols
    )
    return latest_reports.withColumn("day", utc_date(col("observed_at")))


def live_hours(latest_reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate the latest reports into a report count and a maximum score per airport and UTC hour."""
    return (
        latest_reports.groupBy(
            "station_key", "day", to_epoch_hour(col("observed_at")).alias("epoch_hour")
        )
        .agg(count("*").alias("reports"), F.max("wx_score").alias("wx_score"))
        .join(get_airports_by_station_key(stations), "station_key")
        .select(
            "station",
            epoch_hour_to_timestamp(col("epoch_hour")).alias("ts_utc"),
            "reports",
            "wx_score",
            "epoch_hour",
            "day",
        )
    )


def compute_live_accuracy(hourly_scores: DataFrame, masks: DataFrame) -> DataFrame:
    """Compare each airport's ``live_hours`` with the ``score_masks`` of the annual files, for hours present in both."""
    return (
        with_hour_score(hourly_scores, masks, "file_score", "station")
        .groupBy("station")
        .agg(
            count("*").alias("live_hours"),
            count("file_score").alias("compared_hours"),
            expr("count_if(wx_score = 1 AND file_score = 1) AS confirmed_bad"),
            expr("count_if(wx_score > file_score) AS false_alarms"),
            expr("count_if(wx_score < file_score) AS missed_bad"),
            expr("avg(int(wx_score != file_score)) AS overturn_rate"),
        )
    )


def hours_table(spark: SparkSession, out_dir: str) -> PartitionedTable:
    """Return the table of ``live_hours`` results for all reports so far, partitioned by UTC day."""
    return PartitionedTable(
        spark,
        f"{out_dir}/weather_hours",
        ("day",),
        sort_by=("station", "ts_utc"),
        files_per_partition=1,
    )


def start_weather_hours(
    feed: Feed,
    stations: DataFrame,
    out_dir: str,
    rule: WeatherRule = CURRENT_RULE,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that keeps ``hours_table`` up to date.

    Corrections apply however late they arrive and may lower a score, so the latest reports are stored as
    well, and the hourly scores of each day affected by a batch are recomputed from them.
    """
    reports_table = PartitionedTable(
        feed.spark, f"{out_dir}/standing_reports", ("day",), files_per_partition=1
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        merged_reports = reports_table.merge(batch, standing_reports)
        hours_table(feed.spark, out_dir).replace(live_hours(merged_reports, stations))

    report_stream = score_reports(feed.stream(), rule).select(
        "station_key",
        "observed_at",
        "sent_at",
        "message_id",
        "wx_score",
        utc_date(col("observed_at")).alias("day"),
    )
    return start_foreach_batch(report_stream, process_batch, out_dir, every)


def _episodes_table(spark: SparkSession, out_dir: str) -> PartitionedTable:
    """Return the episodes table. Each episode is copied to every day it spans, so a report's day locates its episode."""
    return PartitionedTable(
        spark, f"{out_dir}/episodes", ("day",), files_per_partition=1
    )


def _explode_by_day(episodes: DataFrame, margin_minutes: int = 0) -> DataFrame:
    start = add_minutes(col("first_seen"), -margin_minutes)
    end = add_minutes(col("last_seen"), margin_minutes)
    return episodes.withColumn(
        "day", explode(sequence(unix_date(utc_date(start)), unix_date(utc_date(end))))
    )


def merge_episodes(table: PartitionedTable, reports: DataFrame, batch_id: int) -> None:
    """Merge new bad-weather reports into the stored episodes, which they may extend, bridge or precede.

    Each episode records the last batch that updated it, so a retried batch does not double-count reports.
    """
    intervals = reports.selectExpr(
        "station_key",
        "observed_at",
        "observed_at",
        "1L",
        "wind_ms_tenths",
        f"{batch_id}L",
    )
    intervals = intervals.toDF(*EPISODE_COLUMNS, "batch_id").withColumn(
        "is_stored", lit(False)
    )
    affected_days = _explode_by_day(intervals, EPISODE_GAP_MINUTES).select("day")
    if table.exists():
        affected_days = affected_days.union(
            _explode_by_day(table.read_for_update(affected_days)).select("day")
        ).distinct()
        intervals = intervals.unionByName(
            table.read_for_update(affected_days)
            .drop("day")
            .distinct()
            .withColumn("is_stored", lit(True))
        )
    is_retry_expr = f"bool_or(is_stored AND batch_id = {batch_id})"
    episodes = intervals.groupBy(
        "station_key", session_window("first_seen", expr(_SESSION_GAP_EXPR))
    ).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        expr(
            f"if({is_retry_expr}, sum(reports) FILTER (WHERE is_stored), sum(reports)) AS reports"
        ),
        F.max("max_wind_ms_tenths").alias("max_wind_ms_tenths"),
        F.max("batch_id").alias("batch_id"),
    )
    table.rewrite(
        _explode_by_day(episodes.drop("session_window")).join(
            affected_days, "day", "left_semi"
        )
    )


def start_episodes(
    feed: Feed, out_dir: str, rule: WeatherRule = CURRENT_RULE, every: str | None = None
) -> StreamingQuery:
    """Sessionize each station's on-time bad-weather reports and track the feed's clock, for ``read_episodes``."""
    message_log = MessageLog(
        feed.spark, f"{out_dir}/seen_messages", "observed_at", ids_only=True
    )
    clock_table = PartitionedTable(feed.spark, f"{out_dir}/clock", ("feed",))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        merge_episodes(
            _episodes_table(feed.spark, out_dir),
            message_log.add(demultiplex_batch(batch, "report"), batch_id),
            batch_id,
        )
        ticks = demultiplex_batch(batch, "tick").withColumn("feed", lit(feed.table))
        clock_table.merge(
            ticks, lambda df: df.groupBy("feed").agg(F.max("sent_at").alias("sent_at"))
        )

    bad_weather_reports = score_reports(feed.stream(), rule).filter(
        is_within_allowed_lateness("observed_at") & (col("wx_score") == 1)
    )
    bad_weather_reports = bad_weather_reports.select(
        "message_id", "station_key", "observed_at", "wind_ms_tenths"
    )
    return start_foreach_batch(
        multiplex_streams(report=bad_weather_reports, tick=feed.clock()),
        process_batch,
        out_dir,
        every,
    )


def read_episodes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the episodes that have ended, meaning that by the feed's clock no on-time report can still be sent for them.

    A report that was sent on time but is delivered after that point is still included and updates its episode.
    """
    feed_time = (
        PartitionedTable(spark, f"{out_dir}/clock", ("feed",))
        .read()
        .select(F.max("sent_at"))
        .scalar()
    )
    has_ended = (
        add_minutes(col("last_seen"), EPISODE_GAP_MINUTES + ALLOWED_LATENESS_MINUTES)
        < feed_time
    )
    is_first_day = col("day") == unix_date(utc_date(col("first_seen")))
    return (
        _episodes_table(spark, out_dir)
        .read()
        .filter(is_first_day & has_ended)
        .select(*EPISODE_COLUMNS)
    )
