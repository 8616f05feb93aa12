"""Test hour masks, packed series, period tiles and banded totals against plain Python across bucket boundaries."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import bit_count, col, floor, lit

from crosswind.operators import hour_masks, periods
from crosswind.operators.packed_series import pack_series, with_series_values
from crosswind.operators.ranking import with_cumulative_weight
from crosswind.sources import weather_files
from tests.helpers import (
    make_df,
    collect_plan_metric,
    get_query_plan,
    collect_sorted_rows,
)

HOURS = sorted(
    {
        -65,
        -64,
        -1,
        0,
        63,
        127,
        128,
        *range(192, 450),
        452,
        511,
        640,
        *random.Random(0).sample(range(700, 900), 99),
    }
)


@pytest.fixture(scope="module")
def masks(spark):
    readings_df = make_df(
        spark, "station string, epoch_hour int", [("A", hour) for hour in HOURS * 2]
    )
    return hour_masks.build_hour_masks(readings_df, {"bad": lit(True)})


@pytest.fixture(scope="module")
def every_hour(spark):
    return make_df(
        spark,
        "airport string, epoch_hour int",
        [("A", hour) for hour in range(-130, 970)],
    )


def test_consecutive_runs_span_multiple_blocks(masks):
    run_starts, run_ends = (
        [hour for hour in HOURS if hour + step not in HOURS] for step in (-1, 1)
    )
    runs_df = hour_masks.find_consecutive_runs(masks, "bad").drop("station")
    assert collect_sorted_rows(runs_df) == list(
        zip(run_starts, run_ends, [None, *run_ends])
    )


@pytest.mark.parametrize("span", [1, 7, 64])
def test_lookback_mask_counts_and_hours_since_latest(masks, every_hour, span):
    lookback_df = hour_masks.with_lookback_masks(
        every_hour, masks, "airport", "epoch_hour", lit(span)
    )
    hours_since_col = hour_masks.hours_since_latest(col("recent_bad"), lit(span))
    for hour, count, hours_since in lookback_df.select(
        "epoch_hour", bit_count("recent_bad"), hours_since_col
    ).collect():
        lags = [hour - bad_hour for bad_hour in HOURS if 0 <= hour - bad_hour < span]
        assert (count, hours_since) == (len(lags), min(lags, default=None))


def test_reading_counts_preserve_duplicate_hours_null_stations_and_null_scores(spark):
    rng = random.Random(1)
    keys = [
        (station, hour)
        for station in ("A", "", None)
        for hour in HOURS
        for _ in range(rng.choice([1, 1, 2, 3]))
    ]
    readings = [
        (*key, rng.choice([0, 0, 1, None])) for key in keys + [("A", 223)] * 5000
    ]
    scored_df = make_df(
        spark, "station string, epoch_hour int, wx_score int", readings
    ).repartition(3)
    totals = Counter(row[:2] for row in readings)
    good_counts = Counter(row[:2] for row in readings if row[2] == 0)

    counts_df = hour_masks.reading_counts(scored_df)
    assert Counter(collect_sorted_rows(hour_masks.unpack_counts(counts_df))) == {
        (*key, totals[key], good_counts[key]): 1 for key in totals
    }
    duplicate_keys = {
        (row.station, hour) for row in counts_df.collect() for hour in row.repeats
    }
    assert duplicate_keys == {key for key in totals if totals[key] > 1}
    assert hour_masks.reading_counts(scored_df.limit(0)).isEmpty()


def test_reading_counts_are_partially_aggregated_before_shuffle(spark):
    scored_df = spark.range(6400, numPartitions=2).selectExpr(
        "'A' AS station", "int(id) AS epoch_hour", "0 AS wx_score"
    )
    shuffle_records = collect_plan_metric(
        hour_masks.reading_counts(scored_df), "Exchange", "shuffleRecordsWritten"
    )
    assert 0 < sum(shuffle_records) <= 6400 / 16


def test_packed_series_round_trip(spark, every_hour):
    values = {hour: hour * 1.5 if hour % 5 else None for hour in HOURS}
    series_df = make_df(
        spark,
        "station string, hour int, value double",
        [("A", *entry) for entry in values.items()],
    )
    packed_df = pack_series(series_df.repartition(3), ["station"], "hour")
    result_df = with_series_values(
        every_hour, packed_df, {"station": "airport"}, "epoch_hour"
    )
    assert collect_sorted_rows(result_df, "epoch_hour", "value") == [
        (hour, values.get(hour)) for hour in range(-130, 970)
    ]


def test_tile_join_matches_range_join(spark):
    rng = random.Random(0)
    days = sorted(
        {
            date(1970, 1, 1) + timedelta(rng.randint(-max_days, max_days))
            for max_days in [20, 300, 9000, 700_000] * 30
        }
    )
    date_ranges = [
        (period_id, rng.choice([None, *days]), rng.choice([None, *days]))
        for period_id in range(150)
    ] + [(-1, None, None)]
    period_tiles_df = periods.explode_period_tiles(
        make_df(spark, "id int, first date, last date", date_ranges),
        col("first"),
        col("last"),
    )
    day_tiles_df = periods.explode_date_tiles(
        make_df(spark, "day date", [(day,) for day in days]), "day"
    )
    expected = [
        (period_id, day)
        for period_id, start, end in date_ranges
        for day in days
        if (start or day) <= day <= (end or day)
    ]
    assert collect_sorted_rows(
        period_tiles_df.join(day_tiles_df, list(periods.TILE_KEY))
        .select("id", "day")
        .distinct()
    ) == sorted(expected)


def test_cumulative_weight_spans_bands_and_preserves_null_groups(spark):
    rows = [(group, value, value + 1) for group in ("a", None) for value in range(50)]
    histogram_df = make_df(spark, "name string, value int, weight int", rows)
    cumulative_df = with_cumulative_weight(
        histogram_df, ["name"], "value", "weight", band=floor(col("value") / 7)
    )
    assert collect_sorted_rows(cumulative_df, "value", "below", "total") == sorted(
        (value, sum(range(value + 1)), 1275) for _, value, _ in rows
    )


def test_large_file_filter_keeps_all_matches_without_join(spark):
    lines_df = make_df(spark, "weather_lines", [(name, 1, "") for name in "abcde"])
    file_names_df = make_df(
        spark,
        "file_name string",
        [(name,) for name in [*"aabcdz", None, *map(str, range(6000))]],
    )
    filtered_df = weather_files.filter_lines_by_file(lines_df, file_names_df)
    assert collect_sorted_rows(filtered_df, "file_name") == [
        (name,) for name in "abcd"
    ] and "Join" not in get_query_plan(filtered_df)
