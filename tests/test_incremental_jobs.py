"""Test that incremental jobs produce the same tables after restarts, reruns and out-of-order batches."""

from datetime import date

import pytest

from crosswind.catalog import Catalog
from crosswind.jobs import backfill, monthly, upserts
from crosswind.jobs.ingest import validate_logs
from crosswind.plans.sql import get_sql
from crosswind.sources.storage import PartitionedTable
from tests.helpers import (
    assert_same_rows,
    list_parquet_files,
    make_df,
    collect_sorted_rows,
    run_sql,
    utc,
)


@pytest.fixture
def data(spark, odd_dir):
    return Catalog(spark, odd_dir)


def test_backfill_skips_complete_months_and_overwrites_partial_months(
    data, odd_dir, out
):
    assert backfill.backfill(data, out, months_per_step=1, stop_after=2) == [
        date(1969, 12, 1),
        date(2023, 11, 1),
    ]
    table = monthly.get_enriched_table(data, out)
    november_files = list_parquet_files(table.folder_of(2023, 11))
    table.replace_partition(table.read().drop("year", "month").limit(3), 2023, 12)

    assert backfill.backfill(data, out)[0] == date(2023, 12, 1)
    assert backfill.backfill(data, out) == []
    assert list_parquet_files(table.folder_of(2023, 11)) == november_files
    assert_same_rows(
        backfill.compute_monthly_totals(table.read()),
        run_sql(get_sql("backfill_months_with_restart"), odd_dir),
    )
    assert (
        data.spark.read.parquet(f"{out}/undated_flights").count()
        == data.table("flight_logs").count() - data.flights.count()
    )


def test_month_rerun_leaves_other_partitions_unchanged(data, out):
    january = monthly.run_month_from_logs(data, 2024, 1, out)
    january_files = list_parquet_files(january.path)
    report, rerun_report = (
        monthly.run_month_from_logs(data, 2023, 12, out).report for _ in range(2)
    )
    assert report == rerun_report and list_parquet_files(january.path) == january_files
    assert (
        monthly.get_enriched_table(data, out).read().count()
        == report.enriched_rows + january.report.enriched_rows
    )


def test_flight_upsert_is_idempotent_and_order_independent(data, odd_dir, out):
    logs_df = data.table("flight_logs")
    early_df = logs_df.filter("loaded_at < '2024-01-10'")
    late_df = logs_df.filter("loaded_at >= '2024-01-10'")
    for batch_df in (late_df, early_df, late_df):
        table = upserts.upsert_flight_records(batch_df, out)
    january_files = list_parquet_files(table.folder_of(2024, 1))
    upserts.upsert_flight_records(logs_df.filter("fl_date LIKE '2023-12%'"), out)

    assert list_parquet_files(table.folder_of(2024, 1)) == january_files
    assert_same_rows(
        table.read().select(*upserts.MERGED_COLUMNS),
        run_sql(get_sql("merge_flight_loads"), odd_dir),
    )
    assert (
        data.spark.read.parquet(f"{out}/undated_loads").count()
        == logs_df.count() - data.flights.count()
    )


@pytest.mark.parametrize("order", [("live", "file", "file"), ("file", "live")])
def test_file_source_takes_precedence_over_live_in_either_order(spark, out, order):
    hour_0, hour_1, hour_2 = (utc(f"2024-01-01 0{hour}:00") for hour in range(3))
    batches = {
        "live": [("A", hour_0, 1), ("A", hour_1, 1)],
        "file": [("A", hour_0, 0), ("A", hour_2, 0), ("A", hour_2, 1)],
    }
    table = PartitionedTable(spark, out)
    for source, rows in [
        *((source, batches[source]) for source in order),
        ("live", [("A", hour_1, 0)]),
    ]:
        upserts.merge_weather_hours(
            table,
            make_df(spark, "station string, ts_utc timestamp, wx_score int", rows),
            source,
        )
    assert collect_sorted_rows(
        table.read(), "ts_utc", "wx_score", "source", "live_score", "year"
    ) == [
        (hour_0, 0, "file", 1, 2024),
        (hour_1, 0, "live", 0, 2024),
        (hour_2, 1, "file", None, 2024),
    ]


def test_late_weather_updates_flags_only_in_affected_partition(spark, data, out):
    table = PartitionedTable(spark, out)
    upserts.write_flagged_flights(table, data.flagged_flights)
    flight = (
        table.read()
        .filter(
            "origin = 'NOS' AND bad_wx_flag = 0 AND month = 1 AND epoch_hour IS NOT NULL"
        )
        .first()
    )
    late_df = spark.range(1).selectExpr(
        "'NOS' AS station",
        f"{flight.epoch_hour} AS epoch_hour",
        "timestamp_seconds(epoch_hour * 3600) AS ts_utc",
        "1 AS wx_score",
    )
    december_files = list_parquet_files(table.folder_of(2023, 12))

    assert (flight.row_ord, 0, 1) in collect_sorted_rows(
        upserts.apply_late_weather(table, late_df), "row_ord", "old_flag", "new_flag"
    )
    assert table.read().filter(f"row_ord = {flight.row_ord}").first().bad_wx_flag == 1
    assert upserts.apply_late_weather(table, late_df).isEmpty()
    assert (
        table.read().count() == data.flights.count()
        and list_parquet_files(table.folder_of(2023, 12)) == december_files
    )


def test_every_record_is_either_clean_or_quarantined(spark, data, out):
    logs_df = data.table("flight_logs")
    validate_logs(logs_df, out)
    clean_df, quarantined_df = (
        spark.read.parquet(f"{out}/flight_logs/verdict={name}")
        for name in ("clean", "quarantined")
    )
    assert (
        not clean_df.isEmpty() and quarantined_df.filter("size(faults) = 0").isEmpty()
    )
    assert_same_rows(clean_df.union(quarantined_df).select(logs_df.columns), logs_df)
