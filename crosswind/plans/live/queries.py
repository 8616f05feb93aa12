"""Queries that run the streaming jobs against recorded feeds.

Each stream query replays a full recorded table in two batches, restarts the job between them, and returns
the job's final stored output. ``out_dir`` must not contain a previous replay.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from crosswind.catalog import Catalog
from crosswind.errors import InputError
from crosswind.functions.delays import flight_count, is_delayed
from crosswind.jobs.lookups import (
    get_aircraft_table,
    get_or_build_aircraft_lookup,
    get_or_build_station_map,
)
from crosswind.models.classifier import SCHEDULE_TERMS, fit_delay_model
from crosswind.models.features import SCHEDULE_FEATURES, with_schedule_features
from crosswind.plans.modelling.queries import DEFAULT_TEST_FROM
from crosswind.sources import files
from crosswind.sources.archives import VOLUME_KEY
from crosswind.sources.storage import VersionedTable
from crosswind.sources.workspace import materialize, new_scratch_path
from crosswind.streaming import (
    archives,
    departures,
    enrich,
    flight_state,
    messages,
    weather,
)
from crosswind.streaming.feeds import Feed, split_by_time_range, replay_deliveries
from crosswind.streaming.sinks import batch_partitioned_table


def _setup(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[Catalog, str]:
    if out_dir and files.exists(spark, f"{out_dir}/feeds"):
        raise InputError(
            f"{out_dir} holds an earlier replay; a second one would deliver every row again"
        )
    return Catalog(spark, data_dir), out_dir or new_scratch_path(spark, "stream")


def _create_feed(catalog: Catalog, out_dir: str, table_name: str) -> Feed:
    return Feed(catalog.spark, f"{out_dir}/feeds/{table_name}", table_name)


def _replay_tables(
    catalog: Catalog,
    out_dir: str,
    table_names: list[str],
    start_query: Callable[..., StreamingQuery],
    time_col: str = "sent_at",
) -> None:
    """Replay recorded tables in time order, passing one feed per table to ``start_query``."""
    batches_by_feed = {
        _create_feed(catalog, out_dir, name): split_by_time_range(
            catalog.table(name), time_col
        )
        for name in table_names
    }
    replay_deliveries(lambda: start_query(*batches_by_feed), batches_by_feed)


def _store_masks(catalog: Catalog, out_dir: str) -> VersionedTable:
    table = VersionedTable(catalog.spark, f"{out_dir}/weather_masks")
    table.publish(catalog.weather_masks)
    return table


def stream_flight_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate flight feed messages, flagging those sent late."""
    catalog, out_dir = _setup(spark, data_dir, out_dir)
    _replay_tables(
        catalog,
        out_dir,
        ["flight_feed"],
        lambda feed: messages.start_message_intake(feed, out_dir),
    )
    return (
        batch_partitioned_table(spark, out_dir, "messages")
        .read()
        .select(*messages.MESSAGE_COLUMNS)
    )


def stream_flight_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the current status of every live flight."""
    catalog, out_dir = _setup(spark, data_dir, out_dir)
    _replay_tables(
        catalog,
        out_dir,
        ["flight_feed"],
        lambda feed: flight_state.start_flight_status(feed, out_dir),
    )
    return (
        flight_state.status_table(spark, out_dir)
        .read()
        .select(*flight_state.STATUS_COLUMNS)
    )


def stream_overdue_flights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return alerts for flights with no final status within eight hours, which would otherwise count as on time."""
    catalog, out_dir = _setup(spark, data_dir, out_dir)
    _replay_tables(
        catalog,
        out_dir,
        ["flight_feed"],
        lambda feed: flight_state.start_overdue_alerts(feed, out_dir),
    )
    return flight_state.read_alerts(spark, out_dir)


def stream_weather_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly weather scores per airport from live reports and their corrections."""
    catalog, out_dir = _setup(spark, data_dir, out_dir)
    stations = get_or_build_station_map(catalog, out_dir)
    _replay_tables(
        catalog,
        out_dir,
        ["weather_feed"],
        lambda feed: weather.start_weather_hours(feed, stations, out_dir),
    )
    return (
        weather.hours_table(spark, out_dir)
        .read()
        .select("station", "ts_utc", "reports", "wx_score")
    )


def live_weather_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the annual files disagree with the provisional live score, per airport."""
    catalog = Catalog(spark, data_dir)
    current_reports = weather.standing_reports(
        weather.score_reports(catalog.table("weather_feed"))
    )
    return weather.compute_live_accuracy(
        weather.live_hours(current_reports, catalog.stations), catalog.weather_lookup
    )


def stream_bad_weather_episodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect bad-weather episodes per station from live reports."""
    catalog, out_dir = _setup(spark, data_dir, out_dir)
    _replay_tables(
        catalog,
        out_dir,
        ["weather_feed"],
        lambda feed: weather.start_episodes(feed, out_dir),
    )
    return weather.read_episodes(spark, out_dir)


def stream_departure_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each live departure to the preceding hour's live weather at its origin and destination."""
    catalog, out_dir = _setup(spark, data_dir, out_dir)
    stations = get_or_build_station_map(catalog, out_dir)
    table_names = ["flight_feed", "weather_feed"]
    _replay_tables(
        catalog,
        out_dir,
        table_names,
        lambda *feeds: departures.start_departure_weather(*feeds, stations, out_dir),
    )
    return departures.departures_table(spark, out_dir).read().drop("day")


def stream_hourly_impact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate live bad-weather departures and their delays by airport and hour."""
    catalog, out_dir = _setup(spark, data_dir, out_dir)
    stations = get_or_build_station_map(catalog, out_dir)
    table_names = ["flight_feed", "weather_feed"]
    _replay_tables(
        catalog,
        out_dir,
        table_names,
        lambda *feeds: departures.start_hourly_impact(*feeds, stations, out_dir),
    )
    return departures.impact_table(spark, out_dir).read().drop("day")


def stream_enrich_arrivals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich live arrivals with stored origin and destination weather and aircraft details."""
    catalog, out_dir = _setup(spark, data_dir, out_dir)
    get_or_build_aircraft_lookup(catalog, out_dir)
    masks_table = _store_masks(catalog, out_dir)
    aircraft_table = get_aircraft_table(catalog, out_dir)
    _replay_tables(
        catalog,
        out_dir,
        ["flight_feed"],
        lambda feed: enrich.start_arrival_enrichment(
            feed, masks_table, aircraft_table, out_dir
        ),
    )
    return batch_partitioned_table(spark, out_dir, "arrivals").read().drop("batch_id")


def stream_running_crosstab(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the weather/delay crosstab as nightly loads arrive."""
    catalog, out_dir = _setup(spark, data_dir, out_dir)
    masks_table = _store_masks(catalog, out_dir)
    _replay_tables(
        catalog,
        out_dir,
        ["flight_logs"],
        lambda feed: enrich.start_running_crosstab(feed, masks_table, out_dir),
        "loaded_at",
    )
    return VersionedTable(spark, f"{out_dir}/crosstab").read()


def stream_new_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the marketing archives followed by the rest, and count the stored flights per volume."""
    catalog, out_dir = _setup(spark, data_dir, out_dir)
    feed = _create_feed(catalog, out_dir, "flight_archives")
    archives_df = catalog.table("flight_archives")
    is_marketing = col("dataset") == "marketing"
    batches = [archives_df.filter(is_marketing), archives_df.filter(~is_marketing)]
    replay_deliveries(
        lambda: archives.start_archive_ingest(feed.stream(), out_dir), {feed: batches}
    )
    by_archive = (
        archives.get_flights_table(spark, out_dir)
        .read()
        .groupBy(*VOLUME_KEY, "archive_name")
    )
    return by_archive.agg(
        flight_count(), count_if(is_delayed(col("arr_delay"))).alias("delayed_flights")
    )


def stream_delay_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: date = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Score the delay risk of newly scheduled live flights with a model trained on the flight logs."""
    catalog, out_dir = _setup(spark, data_dir, out_dir)
    aircraft_lookup = get_or_build_aircraft_lookup(catalog, out_dir)
    zones = catalog.table("airport_zones")
    model_path = f"{out_dir}/model"
    train_df = with_schedule_features(
        catalog.flights.filter(col("flight_date") < train_before), aircraft_lookup
    )
    fit_delay_model(
        materialize(train_df.select(*SCHEDULE_FEATURES, "delayed")), SCHEDULE_TERMS
    ).save(model_path)
    _replay_tables(
        catalog,
        out_dir,
        ["flight_feed"],
        lambda feed: enrich.start_risk_scoring(
            feed, model_path, aircraft_lookup, zones, out_dir
        ),
    )
    return batch_partitioned_table(spark, out_dir, "risks").read().drop("batch_id")
