"""Test the physical plan properties required to run at scale."""

import re
from datetime import date

import pytest

from crosswind.catalog import WEATHER_STORE_SETTING, Catalog
from crosswind.functions.weather import LEGACY_RULE
from crosswind.jobs.monthly import run_month_from_logs
from crosswind.models.features import delay_features
from crosswind.operators import dashboard, enrich, flights, impact, quality, rotations
from crosswind.operators.aircraft import with_aircraft
from tests.helpers import assert_same_rows, get_query_plan, settings, written_plans


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return Catalog(spark, small_dir)


def test_enrichment_avoids_flight_shuffles_and_python_udfs(data):
    result_dfs = [
        data.flagged_flights,
        delay_features(data.flights, data.readings, data.aircraft, date(2024, 1, 1)),
    ]
    for result_df in result_dfs:
        assert not re.search(
            r"Exchange (hash|range|Single)|Python|Arrow|NestedLoop|Cartesian",
            get_query_plan(result_df, "simple"),
        )


def test_incremental_run_scans_only_target_month_without_shuffling_flights(
    spark, data, out
):
    run_month_from_logs(data, 2023, 12, out)
    with settings(spark, maxMetadataStringLength="9999"), written_plans() as plans:
        january = run_month_from_logs(data, 2024, 1, out)
    scans = re.findall(r"FileScan.*flight_logs.*", "".join(plans.values()))
    assert scans and all("StringContains(fl_date,2024-01-)" in scan for scan in scans)
    assert not re.search(
        r"Exchange (hash|range|Single)|Python|Arrow|NestedLoop|Cartesian",
        plans[january.path],
    )


def test_stored_weather_is_reused_only_for_same_rule(spark, data, small_dir, out):
    expected_df = data.flagged_flights
    spark.conf.set(WEATHER_STORE_SETTING, out)
    try:
        with written_plans() as plans:
            first_df, second_df = (
                Catalog(spark, small_dir).flagged_flights for _ in range(2)
            )
            legacy_df = Catalog(spark, small_dir, LEGACY_RULE).flagged_flights
    finally:
        spark.conf.unset(WEATHER_STORE_SETTING)
    assert len(plans) == 2 and set(first_df.inputFiles()) == set(
        second_df.inputFiles()
    ) != set(legacy_df.inputFiles())
    assert_same_rows(second_df, expected_df)


def test_report_prunes_columns_and_parses_dates_once(data):
    plan = get_query_plan(impact.compute_route_impact(data.flagged_flights))
    assert (
        "struct<fl_date:string,origin:string,dest:string,crs_dep_time:int,arr_delay:double>"
        in plan
    )
    assert plan.count("regexp_replace(fl_date") == 1


def test_weather_lines_are_split_once(data):
    assert get_query_plan(data.weather_masks).count("split(replace(line_text") == 1


def test_month_filter_is_pushed_down_to_parquet_scan(data):
    plan = get_query_plan(
        flights.filter_flights_by_month(data.table("flight_logs"), [date(2023, 12, 1)])
    )
    assert re.search(r"PushedFilters: .*StringContains\(fl_date,2023-12-\)", plan)


@pytest.mark.parametrize(
    "operator", [dashboard.preview_sample, rotations.knock_on_delays, impact.worst_days]
)
def test_window_group_limit_is_applied_before_shuffle(data, operator):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_query_plan(operator(data.flagged_flights), "simple"),
    )


HOT_KEY_JOINS = {
    "weather": lambda catalog, df: enrich.flag_flights(
        flights.filter_dated_flights(df), catalog.weather_lookup
    ),
    "aircraft": lambda catalog, df: with_aircraft(
        flights.filter_dated_flights(df), catalog.aircraft
    ),
    "repeats": lambda catalog, df: quality.with_validation_errors(df),
}


@pytest.mark.parametrize("join", HOT_KEY_JOINS)
def test_skew_join_splits_hot_key_and_preserves_rows_without_broadcast(
    spark, data, small_dir, tmp_path, join
):
    logs_df = data.table("flight_logs")
    hot_key_df = (
        logs_df.dropna()
        .limit(1)
        .selectExpr("explode(sequence(-2500L, -1L)) AS row_ord", *logs_df.columns[1:])
    )
    logs_df.union(hot_key_df).repartition(8).write.parquet(str(tmp_path / "skewed"))
    skewed_df = spark.read.parquet(str(tmp_path / "skewed"))
    expected = HOT_KEY_JOINS[join](data, skewed_df).toArrow()
    with settings(
        spark,
        autoBroadcastJoinThreshold="-1",
        shuffle_partitions="64",
        adaptive_skewJoin_skewedPartitionFactor="2",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="1k",
        adaptive_advisoryPartitionSizeInBytes="1k",
    ):
        result_df = HOT_KEY_JOINS[join](Catalog(spark, small_dir), skewed_df)
        result_df.collect()
        plan = get_query_plan(result_df, "simple")
        assert "skew=true" in plan and "Broadcast" not in plan
        assert_same_rows(result_df, expected)
