"""Tests for the streaming jobs: intermediate results, failure recovery and out-of-order delivery."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from crosswind.catalog import Catalog
from crosswind.errors import InputError
from crosswind.plans.live.queries import live_weather_accuracy, stream_running_crosstab
from crosswind.plans.sql import get_sql
from crosswind.sources.archives import stream_archive_folder
from crosswind.sources.storage import PartitionedTable, VersionedTable
from crosswind.streaming import (
    archives,
    departures,
    enrich,
    flight_state,
    messages,
    weather,
)
from crosswind.streaming.feeds import Feed, split_by_time_range, await_termination
from crosswind.streaming.sinks import batch_partitioned_table
from tests.helpers import (
    assert_same_rows,
    list_parquet_files,
    make_df,
    collect_sorted_rows,
    run_sql,
    settings,
    utc,
    write_tables,
    make_zip,
)
from tests.raw_month import FLIGHTS

NOON = utc("2024-01-10 12:00")


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, shuffle_partitions="2"):
        yield


@pytest.fixture
def flight_feed(spark, tmp_path):
    return Feed(spark, str(tmp_path / "flights"), "flight_feed")


@pytest.fixture
def weather_feed(spark, tmp_path):
    return Feed(spark, str(tmp_path / "weather"), "weather_feed")


def at(minutes):
    return NOON + timedelta(minutes=minutes)


def make_flight_message(message_id, flight_id, status, event_minute, sent=None):
    return (
        message_id,
        flight_id,
        status,
        at(event_minute),
        at(event_minute if sent is None else sent),
        "Q0",
        "N1",
        "AAA",
        "BBB",
    )


def make_high_wind_report(message_id, observed_minute, sent=None):
    return (
        message_id,
        "000001-00001",
        at(observed_minute),
        at(observed_minute if sent is None else sent),
        0,
        200,
    )


def deliver(feed, *rows):
    feed.deliver(make_df(feed.spark, feed.table, rows))


def test_partially_failed_batch_is_written_exactly_once(
    spark, flight_feed, out, monkeypatch
):
    deliver(
        flight_feed,
        make_flight_message(1, 7, "departed", 0),
        make_flight_message(1, 7, "departed", 0),
        make_flight_message(2, None, "departed", 0),
    )
    original_replace_partition = PartitionedTable.replace_partition

    def fail_on_quarantine_write(table, *args):
        assert not table.path.endswith("quarantine")
        return original_replace_partition(table, *args)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartitionedTable, "replace_partition", fail_on_quarantine_write)
        await_termination(messages.start_message_intake(flight_feed, out))
    deliver(
        flight_feed,
        make_flight_message(1, 7, "departed", 0),
        make_flight_message(3, 7, "TEST", 5),
        make_flight_message(4, 7, "arrived", -90_000, 9),
    )
    await_termination(messages.start_message_intake(flight_feed, out))

    assert collect_sorted_rows(
        batch_partitioned_table(spark, out, "messages").read(), "message_id", "late"
    ) == [(1, False), (4, True)]
    quarantine_df = batch_partitioned_table(spark, out, "quarantine").read()
    assert collect_sorted_rows(quarantine_df, "message_id", "reason") == [
        (2, "no_flight_id"),
        (3, "unknown_status"),
    ]


def test_far_future_message_does_not_cause_others_to_be_dropped_as_late(
    spark, flight_feed, out
):
    for rows in (
        [make_flight_message(1, None, "departed", 4_000_000)],
        [make_flight_message(2, 7, "departed", 0)],
        [make_flight_message(3, 7, "arrived", 9)],
    ):
        deliver(flight_feed, *rows)
        await_termination(messages.start_message_intake(flight_feed, out))
    assert collect_sorted_rows(
        batch_partitioned_table(spark, out, "messages").read(), "message_id"
    ) == [(2,), (3,)]


def test_replay_rejects_previously_used_output_directory(spark, odd_dir, out):
    deliver(Feed(spark, f"{out}/feeds/flight_logs", "flight_logs"))
    with pytest.raises(InputError, match="earlier replay"):
        stream_running_crosstab(spark, odd_dir, out)


def test_running_query_processes_new_deliveries(spark, flight_feed, out):
    query = flight_state.start_flight_status(flight_feed, out, every="100 milliseconds")
    try:
        for i, status in enumerate(["departed", "arrived"]):
            deliver(flight_feed, make_flight_message(i, 7, status, i))
            query.processAllAvailable()
            assert collect_sorted_rows(
                flight_state.status_table(spark, out).read(), "status"
            ) == [(status,)]
    finally:
        query.stop()


def test_episode_is_emitted_only_after_it_ends(spark, weather_feed, out):
    def run_and_collect():
        await_termination(weather.start_episodes(weather_feed, out))
        return collect_sorted_rows(
            weather.read_episodes(spark, out), "first_seen", "last_seen", "reports"
        )

    deliver(weather_feed, make_high_wind_report(1, 0), make_high_wind_report(2, 180))
    assert run_and_collect() == []
    deliver(
        weather_feed,
        make_high_wind_report(3, 90, sent=210),
        make_high_wind_report(2, 180),
        make_high_wind_report(4, 271),
    )
    weather_feed.heartbeat(lit(at(430)))
    assert run_and_collect() == [(at(0), at(180), 3)]
    weather_feed.close()
    assert run_and_collect() == [(at(0), at(180), 3), (at(271), at(271), 1)]
    deliver(weather_feed, make_high_wind_report(5, 200))
    assert run_and_collect() == [(at(0), at(271), 5)]


def test_episode_merge_spans_days_and_is_idempotent(spark, out):
    table = PartitionedTable(spark, out, ("day",))

    def merge_and_collect(batch_id, *minutes):
        weather.merge_episodes(
            table,
            make_df(
                spark,
                "weather_feed",
                [make_high_wind_report(0, minute) for minute in minutes],
            ),
            batch_id,
        )
        return collect_sorted_rows(
            table.read().drop("day").distinct(), "first_seen", "last_seen", "reports"
        )

    assert merge_and_collect(0, *range(0, 4501, 90), 4680) == [
        (at(0), at(4500), 51),
        (at(4680), at(4680), 1),
    ]
    assert (
        merge_and_collect(1, 4590)
        == merge_and_collect(1, 4590)
        == [(at(0), at(4680), 53)]
    )


def test_departures_are_written_immediately_and_updated_by_later_reports(
    spark, flight_feed, weather_feed, out
):
    stations_df = make_df(spark, "airport string, usaf int, wban int", [("AAA", 1, 1)])

    def run_and_collect():
        await_termination(
            departures.start_departure_weather(
                flight_feed, weather_feed, stations_df, out
            )
        )
        return collect_sorted_rows(
            departures.departures_table(spark, out).read(),
            "message_id",
            "origin_score",
            "dest_score",
        )

    deliver(
        flight_feed,
        make_flight_message(1, 1, "departed", 750),
        make_flight_message(2, 2, "departed", 751),
        make_flight_message(3, 3, "departed", 9000),
    )
    assert run_and_collect() == [(1, None, None), (2, None, None), (3, None, None)]
    files_before = list_parquet_files(f"{out}/departures/day=2024-01-16")
    deliver(
        weather_feed,
        make_high_wind_report(1, 690, sent=810),
        make_high_wind_report(2, 700, sent=821),
        make_high_wind_report(3, 4_000_000),
    )
    deliver(flight_feed, make_flight_message(1, 1, "departed", 750))
    assert run_and_collect() == [(1, 1, None), (2, None, None), (3, None, None)]
    assert (
        files_before
        and list_parquet_files(f"{out}/departures/day=2024-01-16") == files_before
    )


def test_alert_is_raised_closed_and_retracted(spark, flight_feed, out):
    def deliver_and_collect_alerts(*rows):
        deliver(flight_feed, *rows)
        await_termination(flight_state.start_overdue_alerts(flight_feed, out))
        return collect_sorted_rows(
            flight_state.read_alerts(spark, out), "flight_id", "deadline", "closed_at"
        )

    assert (
        deliver_and_collect_alerts(
            make_flight_message(1, 7, "departed", 0),
            make_flight_message(2, 8, "scheduled", 480),
        )
        == []
    )
    assert deliver_and_collect_alerts(make_flight_message(3, 9, "scheduled", 5000)) == [
        (7, at(480), None)
    ]
    assert deliver_and_collect_alerts(
        make_flight_message(4, None, "scheduled", 5500)
    ) == [(7, at(480), None)]
    assert deliver_and_collect_alerts(
        make_flight_message(5, 7, "arrived", 100, sent=6000)
    ) == [(7, at(480), at(6000))]
    assert deliver_and_collect_alerts(make_flight_message(6, 7, "diverted", 480)) == []


@pytest.mark.parametrize("failing_table", ["alerts", "watched_flights"])
def test_no_alert_is_lost_when_batch_fails_between_table_writes(
    spark, out, monkeypatch, failing_table
):
    def process_batch(*rows):
        flight_state.update_alerts(
            messages.filter_valid_messages(make_df(spark, "flight_feed", rows)), out
        )

    def fail_on_table_write(table, df, original_overwrite=PartitionedTable._overwrite):
        assert not table.path.endswith(failing_table)
        original_overwrite(table, df)

    process_batch(make_flight_message(1, 7, "departed", 0))
    with monkeypatch.context() as patch, pytest.raises(AssertionError):
        patch.setattr(PartitionedTable, "_overwrite", fail_on_table_write)
        process_batch(make_flight_message(2, 8, "scheduled", 5000))
    process_batch(make_flight_message(2, 8, "scheduled", 5000))
    assert collect_sorted_rows(flight_state.read_alerts(spark, out), "flight_id") == [
        (7,)
    ]


def test_status_upsert_rewrites_only_affected_partitions(spark, out):
    table = flight_state.status_table(spark, out)

    def upsert(*rows):
        flight_state.upsert_status(
            table, messages.filter_valid_messages(make_df(spark, "flight_feed", rows))
        )

    upsert(
        make_flight_message(1, 7, "scheduled", 0),
        make_flight_message(2, 8, "scheduled", 2000),
    )
    files_before = list_parquet_files(table.folder_of("2024-01-11"))
    # Temporarily corrupt the unaffected partition's file so that the upsert fails if it reads it.
    unaffected_file = Path(files_before[0])
    original_bytes = Path(files_before[0]).read_bytes()
    unaffected_file.write_bytes(b"not to be read")
    upsert(
        make_flight_message(3, 7, "arrived", 9000),
        make_flight_message(4, 9, "scheduled", 9000),
    )
    unaffected_file.write_bytes(original_bytes)
    assert collect_sorted_rows(
        table.read(), "flight_id", "status", "first_event_time"
    ) == [
        (7, "arrived", at(0)),
        (8, "scheduled", at(2000)),
        (9, "scheduled", at(9000)),
    ]
    assert (
        files_before
        and list_parquet_files(table.folder_of("2024-01-11")) == files_before
    )


DELIVERY_ORDERS = {
    "backwards": lambda df: split_by_time_range(df, "sent_at")[::-1],
    "by hash": lambda df: [
        df.filter(f"pmod(hash(message_id), 3) != {excluded_bucket}")
        for excluded_bucket in range(2)
    ],
}


@pytest.mark.parametrize("order", DELIVERY_ORDERS)
def test_final_tables_are_independent_of_delivery_order(
    spark, odd_dir, flight_feed, weather_feed, out, order
):
    catalog = Catalog(spark, odd_dir)
    feeds = (flight_feed, weather_feed)
    masks_table = VersionedTable(spark, f"{out}/masks")
    aircraft_table = VersionedTable(spark, f"{out}/aircraft")
    masks_table.publish(catalog.weather_masks)
    aircraft_table.publish(catalog.aircraft)
    stations_df = VersionedTable(spark, f"{out}/stations").publish(catalog.stations)
    # No message should be dropped as late, even after closing the feed has advanced its event time to the end.
    weather_feed.close()
    for batches in zip(
        *(DELIVERY_ORDERS[order](catalog.table(feed.table)) for feed in feeds)
    ):
        for feed, df in zip(feeds, batches):
            feed.deliver(df)
        queries = [
            messages.start_message_intake(flight_feed, f"{out}/intake"),
            enrich.start_arrival_enrichment(
                flight_feed, masks_table, aircraft_table, f"{out}/arrivals"
            ),
            flight_state.start_flight_status(flight_feed, f"{out}/status"),
            flight_state.start_overdue_alerts(flight_feed, f"{out}/overdue"),
            weather.start_weather_hours(weather_feed, stations_df, f"{out}/hours"),
            weather.start_episodes(weather_feed, f"{out}/episodes"),
            departures.start_departure_weather(
                *feeds, stations_df, f"{out}/departures"
            ),
            departures.start_hourly_impact(*feeds, stations_df, f"{out}/impact"),
        ]
        for query in queries:
            await_termination(query)

    results = {
        "stream_flight_messages": batch_partitioned_table(
            spark, f"{out}/intake", "messages"
        ).read(),
        "stream_enrich_arrivals": batch_partitioned_table(
            spark, f"{out}/arrivals", "arrivals"
        ).read(),
        "stream_flight_status": flight_state.status_table(
            spark, f"{out}/status"
        ).read(),
        "stream_overdue_flights": flight_state.read_alerts(spark, f"{out}/overdue"),
        "stream_weather_hours": weather.hours_table(spark, f"{out}/hours").read(),
        "stream_bad_weather_episodes": weather.read_episodes(spark, f"{out}/episodes"),
        "stream_departure_weather": departures.departures_table(
            spark, f"{out}/departures"
        ).read(),
        "stream_hourly_impact": departures.impact_table(spark, f"{out}/impact").read(),
    }
    for name, df in results.items():
        expected = run_sql(get_sql(name), odd_dir)
        assert_same_rows(df.select(expected.column_names), expected)


def test_live_weather_accuracy_against_annual_files(spark, tmp_path):
    calm_report = (4, "000001-00001", at(120), at(125), 0, 10)
    lines = [
        ("000001-00001-2024.gz", 1, f"2024 1 10 {hour} 0 0 0 0 {wind}")
        for hour, wind in enumerate([200, 0, 200], 12)
    ]
    data_dir = write_tables(
        tmp_path,
        weather_feed=[
            make_high_wind_report(1, 0),
            make_high_wind_report(1, 0),
            make_high_wind_report(2, 60),
            make_high_wind_report(3, 120),
            calm_report,
            make_high_wind_report(5, 180),
        ],
        weather_lines=lines,
        station_history=[
            {
                "row_ord": 1,
                "usaf": "000001",
                "wban": "00001",
                "ctry": "US",
                "icao": "KAAA",
            }
        ],
    )
    assert collect_sorted_rows(live_weather_accuracy(spark, data_dir)) == [
        ("AAA", 4, 3, 1, 1, 1, 2 / 3)
    ]


def test_new_archive_volume_does_not_rewrite_existing_files(spark, out):
    def ingest_volume(volume):
        archive = (
            f"v{volume}.zip",
            "reporting",
            2023,
            12,
            volume,
            make_zip({"a.csv": FLIGHTS}),
        )
        archives.merge_archives(
            make_df(spark, "flight_archives", [archive]), volume, out
        )
        return set(list_parquet_files(f"{out}/flights"))

    assert set() < ingest_volume(1) < ingest_volume(2)


@pytest.mark.parametrize("order", [1, -1], ids=["marketing first", "reporting first"])
def test_reporting_archive_supersedes_marketing_even_if_rejected(
    spark, tmp_path, out, order
):
    valid_zip = make_zip({"a.csv": FLIGHTS})
    marketing_archives = dict.fromkeys(
        ["marketing_2023_11.zip", "marketing_2023_12.zip", "marketing_2023_12_v2.zip"],
        valid_zip,
    )
    # The first archive is deliberately not a valid ZIP file.
    reporting_archives = {
        "reporting_2023_11.zip": b"cut off",
        "reporting_2023_12.zip": valid_zip,
        "reporting_2023_12_v2.zip": b"",
    }
    archive_dir = tmp_path / "published"
    archive_dir.mkdir()
    for delivery in (marketing_archives, reporting_archives)[::order]:
        for name, content in delivery.items():
            (archive_dir / name).write_bytes(content)
        await_termination(
            archives.start_archive_ingest(
                stream_archive_folder(spark, str(archive_dir)), out
            )
        )

    counts_df = (
        archives.get_flights_table(spark, out).read().groupBy("archive_name").count()
    )
    assert collect_sorted_rows(counts_df) == [
        ("marketing_2023_12_v2.zip", 8),
        ("reporting_2023_12.zip", 8),
    ]
    rejected_df = batch_partitioned_table(spark, out, "rejected_archives").read()
    assert collect_sorted_rows(rejected_df, "archive_name", "status") == [
        ("reporting_2023_11.zip", "corrupt")
    ]
