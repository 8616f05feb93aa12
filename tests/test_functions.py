"""Tests for column expressions against hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from crosswind.functions import codes, delays, geo, text, times, weather
from tests.helpers import make_df, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    def assert_results(column_fn, schema, cases):
        df = make_df(
            spark,
            schema,
            [args if isinstance(args, tuple) else (args,) for args in cases],
        )
        with settings(spark, ansi_enabled=request.param):
            results = df.select(column_fn(*map(col, df.columns))).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_results


def test_parse_flight_date(check):
    expected_date = date(2023, 12, 1)
    valid_cases = dict.fromkeys(
        [
            "2023-12-01",
            " 2023-12-01 ",
            "12/1/2023 12:00:00 AM",
            "12/01/2023 1:00:00 pm",
        ],
        expected_date,
    )
    valid_cases["12/1/2023 99:99:99 AM"] = expected_date
    invalid_dates = [
        "2023-02-29",
        "2023-12-1",
        "2023",
        "12/1/2023",
        "2023-12-01\n",
        "2023-12-01 00:00",
        "0000-01-01",
        "",
        None,
    ]
    check(
        times.parse_flight_date,
        "text string",
        {**valid_cases, **dict.fromkeys(invalid_dates)},
    )


def test_clock_hour_rounds_down(check):
    check(
        times.clock_hour, "hhmm int", {0: 0, 859: 8, 900: 9, 2400: 24, -5: -1, None: -1}
    )


def test_local_time(check):
    day = date(2023, 12, 31)
    cases = {
        (day, 5): datetime(2023, 12, 31, 0, 5),
        (day, 2400): datetime(2024, 1, 1),
        (day, 960): None,
        (None, 5): None,
    }
    check(times.local_time, "day date, hhmm int", cases)


def test_clean_code_uppercases_and_trims_unicode_whitespace(check):
    padded_cases = {
        " n1\t": "N1",
        "\N{NO-BREAK SPACE}N1": "N1",
        "N1\N{IDEOGRAPHIC SPACE}": "N1",
        "~n 1~": "~N 1~",
    }
    check(
        text.clean_code,
        "tail string",
        {**padded_cases, " ": None, "": None, None: None},
    )


def test_numeric_parsing(check):
    invalid_cases = dict.fromkeys(
        ["TBD", "9:30", "1d", "0x1p3", "NaN", "Infinity", "1e999", "", None]
    )
    check(
        text.to_decimal, "text string", {"-4.50": -4.5, " +.5 ": 0.5, **invalid_cases}
    )
    check(
        text.to_whole,
        "text string",
        {"0930": 930, "930.9": 930, "-1.5": -1, "99999999999": None, **invalid_cases},
    )


def test_null_markers_require_exact_match(check):
    check(
        text.missing_to_null,
        "text string",
        {"NA": None, "None": None, "": None, "na": "na", " NA": " NA"},
    )


@pytest.mark.parametrize(
    ("rule", "scores"),
    [
        (weather.CURRENT_RULE, [0, 0, 0, 0, 0, 1, 1, 1, 0]),
        (weather.LEGACY_RULE, [0, 1, 1, 1, 1, 1, 1, 1, 0]),
        (weather.DOCUMENTED_RULE, [0, 0, 0, 1, 1, 1, 1, 0, 0]),
    ],
)
def test_weather_rules_at_threshold_boundaries(check, rule, scores):
    wind_readings = [(wind, -1, 7) for wind in (30, 31, 128, 129, 154, 155)]
    readings = [*wind_readings, (None, 1, None), (None, None, 8), (None, None, None)]
    schema = "wind_ms_tenths int, precip_1hr_mm_tenths int, sky_cover_code int"
    check(lambda *_: rule.score(), schema, dict(zip(readings, scores, strict=True)))


def test_null_weather_is_good_and_null_delay_is_neither_delayed_nor_on_time(check):
    check(
        delays.bad_weather_flag,
        "a int, b int",
        {(None, None): 0, (0, None): 0, (None, 1): 1, (1, 0): 1},
    )
    check(delays.is_delayed, "minutes double", {30.0: False, 30.5: True, None: False})
    check(delays.is_on_time, "minutes double", {30.0: True, 30.5: False, None: False})


def test_station_file_name(check):
    cases = {
        (722590, 3927, 2023): "722590-03927-2023.gz",
        (1234567, 1, 2024): "1234567-00001-2024.gz",
        (None, 1, 1): None,
    }
    check(weather.station_file_name, "usaf int, wban int, year int", cases)


def test_short_words_are_parsed_as_airport_codes(check):
    cases = {
        " jfk ": "JFK",
        "KJFK": "JFK",
        "EGLL": "EGLL",
        "kona": "ONA",
        "koa": "KOA",
        "éze": "ÉZE",
    }
    check(
        codes.typed_code,
        "typed string",
        {**cases, "JF1": None, "new york": None, None: None},
    )


def test_great_circle_distance(check):
    cases = {
        (40.7772, -73.8726, 40.6398, -73.7789): pytest.approx(17.20, abs=0.01),
        (0.0, 179.5, 0.0, -179.5): pytest.approx(111.195, abs=0.001),
        (30.0, 0.0, -30.0, 180.0): pytest.approx(20015.114, abs=0.001),
        (None, 0.0, 0.0, 0.0): None,
    }
    check(geo.great_circle_km, "a double, b double, c double, d double", cases)
