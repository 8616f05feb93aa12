"""Test the monthly job end to end from raw files against hand-computed results."""

import gzip

import pandas as pd
import pytest

from crosswind.__main__ import main
from crosswind.catalog import Catalog
from crosswind.errors import InputError
from crosswind.functions.weather import LEGACY_RULE
from crosswind.jobs.monthly import MonthOptions, MonthReport, run_month_from_archives
from crosswind.operators.enrich import ENRICHED_COLUMNS
from crosswind.plans.ingest.queries import hourly_weather, ingest_flight_archives
from crosswind.plans.monthly.queries import (
    enrich_flight_month_utc,
    monthly_job_from_raw_files,
)
from crosswind.plans.sql import get_sql
from crosswind.sources.schemas import FLIGHT_FIELDS
from tests.helpers import (
    assert_same_rows,
    list_parquet_files,
    make_df,
    collect_sorted_rows,
    run_sql,
    utc,
    make_zip,
)
from tests.raw_month import FLIGHTS, NATIONAL_REGISTER, WEATHER, write_raw_month

NOVEMBER_ONLY = "2023 11 01 00\n"


@pytest.fixture
def raw(tmp_path):
    return write_raw_month(tmp_path / "raw")


def run(spark, raw, out, **options):
    return run_month_from_archives(
        Catalog(spark, str(raw)), 2023, 12, "JFK", out, MonthOptions(**options)
    )


def test_output_rows_and_report_after_rerun(spark, raw, out, caplog):
    # Neither .gz file is valid gzip, so the job only succeeds if it skips them without opening them.
    (raw / "weather_lines/2023/702730-26451-2023.gz").write_bytes(b"not flown")
    (raw / "weather_lines/744860-94789-2022.gz").write_bytes(b"another year")
    (raw / "flight_archives/reporting_2023_12_v2.zip").write_bytes(
        make_zip({"a.csv": "FL_DATE,ORIGIN,DEST,DEP_TIME"})
    )
    run(spark, raw, out)
    result = run(spark, raw, out)

    assert result.path == f"{out}/joined_sample_JFK_2023_12.parquet"
    output_df = spark.read.parquet(result.path)
    assert tuple(output_df.columns) == ENRICHED_COLUMNS
    assert collect_sorted_rows(
        output_df,
        "crs_dep_time",
        "hour",
        "wx_score",
        "wx_score_destwx",
        "bad_wx_flag",
        "manufacturer",
    ) == [
        (None, -1, None, None, 0, "AIRBUS"),
        (830, 8, 0, 1, 1, "BOEING"),
        (859, 8, 0, None, 0, "AIRBUS"),
        (900, 9, 1, 0, 1, "AIRBUS"),
        (1015, 10, 0, 0, 0, "UNKNOWN"),
        (1100, 11, 0, None, 0, "UNKNOWN"),
        (1200, 12, 1, None, 1, "UNKNOWN"),
        (2400, 24, None, None, 0, "AIRBUS"),
    ]
    assert result.report == MonthReport({0: (3, 2), 1: (2, 1)}, 8, 5, 4, 3, 8)
    assert result.report.bad_weather_pct == 37.5
    assert "op_unique_carrier,tail_num,crs_dep_time,dep_delay,arr_delay" in caplog.text


def test_legacy_output_can_be_reproduced(spark, raw, out):
    catalog = Catalog(spark, str(raw), LEGACY_RULE)
    result = run_month_from_archives(
        catalog, 2023, 12, "JFK", out, MonthOptions(with_aircraft=False)
    )
    assert result.report.bad_weather_pct == 62.5
    assert tuple(result.rows.columns) == ENRICHED_COLUMNS[:16]


def test_airport_filter_with_utc_alignment(spark, raw, out):
    (raw / "weather_lines/2023/722190-13874-2023.gz").write_bytes(
        gzip.compress(b"2023 12 01 10 1 1 1 1 200")
    )
    result = run(spark, raw, out, airports=("ATL",), align_utc=True)
    assert collect_sorted_rows(
        result.rows, "crs_dep_time", "wx_score", "wx_score_destwx"
    ) == [(859, 1, None), (900, 0, 1)]


def test_utc_alignment_reads_weather_across_year_boundary(spark, raw, out):
    year_end_csv = (
        ",".join(name.upper() for name in FLIGHT_FIELDS)
        + "\n2023-12-31,AA,N1,JFK,ATL,2330,2330,0,0\n"
    )
    (raw / "flight_archives/reporting_2023_12.zip").write_bytes(
        make_zip({"a.csv": year_end_csv})
    )
    (raw / "weather_lines/744860-94789-2024.gz").write_bytes(
        gzip.compress(b"2024 01 01 00 1 1 1 1 200")
    )
    assert collect_sorted_rows(
        run(spark, raw, out, align_utc=True).rows, "wx_score"
    ) == [(1,)]


def test_month_without_archive_raises(spark, raw, out):
    with pytest.raises(InputError, match="archive for 2023-11"):
        run_month_from_archives(Catalog(spark, str(raw)), 2023, 11, "JFK", out)


def test_month_without_weather_raises(spark, tmp_path, out):
    raw = write_raw_month(tmp_path / "raw", {"744860-94789-2023.gz": NOVEMBER_ONLY})
    with pytest.raises(InputError, match="has any weather"):
        run(spark, raw, out)


def test_weather_file_missing_month_raises_only_in_strict_mode(spark, tmp_path, out):
    raw = write_raw_month(
        tmp_path / "raw", {**WEATHER, "722590-03927-2023.gz": NOVEMBER_ONLY}
    )
    assert run(spark, raw, out).report.airports_with_weather == 3
    with pytest.raises(InputError, match="1, such as 722590-03927-2023.gz"):
        run(spark, raw, out, strict=True)


def test_station_files_are_scored_and_malformed_lines_quarantined(spark, raw, out):
    assert hourly_weather(spark, str(raw), out).count() == 9
    quarantined_df = spark.read.parquet(f"{out}/weather_lines/verdict=quarantined")
    assert collect_sorted_rows(quarantined_df, "file_name", "reason") == [
        ("722190-13874-2023.gz", "bad_fields"),
        ("722950-23174-2023.gz", "bad_time"),
    ]
    assert spark.read.parquet(f"{out}/hourly_weather/year=2023/month=11").count() == 1


def test_stored_weather_is_clustered_by_station_and_sorted_by_time(spark, odd_dir, out):
    hourly_weather(spark, odd_dir, out)
    parts = list(
        map(
            pd.read_parquet,
            list_parquet_files(f"{out}/hourly_weather/year=2023/month=12"),
        )
    )
    assert parts and all(
        part.set_index(["station", "ts_utc"]).index.is_monotonic_increasing
        for part in parts
    )
    assert (
        sum(part.station.nunique() for part in parts)
        == pd.concat(parts).station.nunique()
    )


def test_add_prefix_normalizes_national_tail_numbers(spark, raw, out):
    (raw / "registry_national.csv").write_text(NATIONAL_REGISTER)
    assert collect_sorted_rows(
        run(spark, raw, out, add_prefix=True).rows.where("tail_std = 'N999UA'"),
        "manufacturer",
    ) == [("CESSNA",)]


def test_csv_files_with_different_headers_are_enriched_with_utc_alignment(
    spark, raw, out
):
    logs_dir = raw / "flight_logs.csv"
    logs_dir.mkdir()
    (logs_dir / "a [1] 100%.csv").write_text(FLIGHTS)
    (logs_dir / "b.csv").write_text(
        ",".join(reversed(FLIGHT_FIELDS)) + "\n0,0,1130,1130,LAX,JFK,N1,ZZ,2023-12-01\n"
    )
    logs_df = Catalog(spark, str(raw)).table("flight_logs")
    assert logs_df.dtypes == make_df(spark, "flight_logs", []).dtypes
    dep_times = [
        time for _, time in collect_sorted_rows(logs_df, "row_ord", "crs_dep_time")
    ]
    assert dep_times == [859, 900, 830, 1015, 1200, 1100, 2400, None, 1130]

    output_df = enrich_flight_month_utc(spark, str(raw), out).where(
        "crs_dep_time IN (859, 1015, 1130)"
    )
    assert collect_sorted_rows(
        output_df, "hour", "sched_utc", "wx_score", "wx_score_destwx"
    ) == [
        (8, utc("2023-12-01 09:59"), 1, 0),
        (10, None, None, None),
        (11, utc("2023-12-01 12:30"), 1, None),
    ]


def test_cli_resolves_city_name_to_airport(spark, raw, out, capsys, monkeypatch):
    monkeypatch.setattr("crosswind.__main__.build_session", lambda: spark)
    path_args = ["--data", str(raw), "--out", out]
    main(["month", "2023", "12", "york new", "--pick", "2", *path_args])
    stdout = capsys.readouterr().out
    assert (
        "--pick 1: JFK" in stdout
        and "37.5%" in stdout
        and "joined_sample_LGA_2023_12.parquet" in stdout
    )
    with pytest.raises(SystemExit, match="no candidate 9"):
        main(["month", "2023", "12", "york new", "--pick", "9", *path_args])
    main(["query", "build_station_map", *path_args])
    assert spark.read.parquet(f"{out}/build_station_map/result").count() == 4


def test_sample_archive_enrichment_matches_flight_log_sql(spark, medium_dir, tmp_path):
    records_df = ingest_flight_archives(spark, medium_dir).where(
        "data_year = 2023 AND data_month = 12"
    )
    expected = run_sql(
        get_sql("enrich_flight_month"), medium_dir, flight_logs=records_df.toArrow()
    )
    output_df = monthly_job_from_raw_files(spark, medium_dir)
    assert_same_rows(
        output_df.where("flight_date BETWEEN '2023-12-01' AND '2023-12-31'"), expected
    )
    assert_same_rows(
        output_df.select(*FLIGHT_FIELDS).distinct(),
        records_df.select(*FLIGHT_FIELDS).distinct(),
    )
