"""Test loading the station map, airport list and aircraft lookup from CSV, and lookup caching and refresh."""

import pytest

from crosswind.catalog import Catalog
from crosswind.errors import InputError, MissingFieldsError
from crosswind.jobs import lookups
from crosswind.operators import aircraft
from crosswind.operators.airports import build_airport_list
from crosswind.operators.stations import station_map
from crosswind.plans.lookups.queries import refresh_aircraft_lookup
from crosswind.sources import csv_files
from tests.helpers import make_df, collect_sorted_rows, settings
from tests.raw_month import NATIONAL_REGISTER, write_raw_month

GLOBAL_ONLY = [
    ("N101AA", "AIRBUS", "A321-231", "A321", "global"),
    ("N202DL", "BOEING", "737-932ER", "B739", "global"),
    ("N303DL", None, "757-232", "B752", "global"),
]


@pytest.fixture
def raw(tmp_path):
    return write_raw_month(tmp_path / "raw")


def collect_aircraft_lookup(spark, data_dir, out, **options):
    return collect_sorted_rows(
        lookups.get_or_build_aircraft_lookup(
            Catalog(spark, str(data_dir)), out, **options
        ),
        *aircraft.LOOKUP_COLUMNS,
    )


def test_station_map_is_stored_and_reused(spark, raw, out):
    expected = [
        ("ATL", 722190, 13874),
        ("DFW", 722590, 3927),
        ("JFK", 744860, 94789),
        ("LAX", 722950, 23174),
    ]
    assert (
        collect_sorted_rows(
            lookups.get_or_build_station_map(Catalog(spark, str(raw)), out)
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            lookups.get_or_build_station_map(Catalog(spark, str(raw / "absent")), out)
        )
        == expected
    )


def test_csv_row_order_is_preserved_across_partitions(spark, tmp_path):
    path = tmp_path / "history.csv"
    path.write_text(
        "USAF,WBAN,CTRY,ICAO\n"
        + "".join(f"{9000 - i},1,US,KA{i % 7}\n" for i in range(7000))
    )
    with settings(spark, files_maxPartitionBytes="4096"):
        history_df = csv_files.read_station_history(spark, str(path))
        assert history_df.selectExpr("spark_partition_id()").distinct().count() > 10
        assert collect_sorted_rows(station_map(history_df)) == [
            (f"A{i % 7}", 9000 - i, 1) for i in range(6993, 7000)
        ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_unclosed_quote_raises_instead_of_silently_dropping_rows(
    spark, tmp_path, multi_line
):
    (tmp_path / "zones.csv").write_text(
        'iata_code,zone_name\nAAA,"cut ""off""\nBBB,UTC\n'
    )
    with pytest.raises(InputError, match="zones.csv has an unclosed quote"):
        csv_files.read_airport_zones(spark, str(tmp_path / "zones.csv"), multi_line)


def test_stray_quotes_are_literal_and_multiline_fields_are_opt_in(spark, tmp_path):
    path = tmp_path / "airport_zones.csv"
    path.write_text('iata_code,zone_name\nA"A,"x,""y"""\nBBB,UTC\n')
    assert collect_sorted_rows(
        Catalog(spark, str(tmp_path)).table("airport_zones")
    ) == [('A"A', 'x,"y"'), ("BBB", "UTC")]
    path.write_text('iata_code,zone_name\nAAA,"two\nlines"\nBBB,UTC\n')
    zones_df = Catalog(spark, str(tmp_path), multi_line=["airport_zones"]).table(
        "airport_zones"
    )
    assert collect_sorted_rows(zones_df) == [("AAA", "two\nlines"), ("BBB", "UTC")]


def test_missing_fields_error_lists_all_missing_columns(spark, tmp_path):
    (tmp_path / "history.csv").write_text("usaf,ctry\n1,US\n")
    with pytest.raises(MissingFieldsError) as exc_info:
        csv_files.read_station_history(spark, str(tmp_path / "history.csv"))
    assert exc_info.value.fields == ["wban", "icao"]


def test_airport_list_supports_current_and_legacy_schemas(spark, raw, tmp_path):
    assert collect_sorted_rows(Catalog(spark, str(raw)).airports, "iata_code") == [
        ("EWR",),
        ("JFK",),
        ("LAX",),
        ("LGA",),
        ("NUL",),
    ]
    legacy_path = tmp_path / "older.csv"
    legacy_path.write_text(
        "ident,type,name,latitude_deg,longitude_deg,iso_country,municipality,iata_code\n"
        "I,large_airport,N,1.5,-2,US,M,AAA\n"
    )
    codes_df = csv_files.read_airport_codes(spark, str(legacy_path))
    assert collect_sorted_rows(build_airport_list(codes_df)) == [
        ("I", "AAA", "N", "M", "US", 1.5, -2.0)
    ]
    assert collect_sorted_rows(
        build_airport_list(codes_df, longitude_first=False), "latitude"
    ) == [(-2.0,)]


def test_stored_aircraft_lookup_is_reused_until_refreshed(spark, raw, out, caplog):
    assert collect_aircraft_lookup(spark, raw, out) == GLOBAL_ONLY
    assert "national aircraft register is unreadable" in caplog.text
    (raw / "registry_national.csv").write_text(NATIONAL_REGISTER)
    assert collect_aircraft_lookup(spark, raw / "absent", out) == GLOBAL_ONLY
    national_rows = [
        ("N101AA", "BOEING", "1384001", None, "national"),
        ("N999UA", "CESSNA", "2072701", None, "national"),
    ]
    assert collect_aircraft_lookup(
        spark, raw, out, refresh=True, add_prefix=True
    ) == sorted(national_rows + GLOBAL_ONLY[1:])


@pytest.mark.parametrize("name", ["registry_national.parquet", "registry_national.csv"])
def test_corrupt_national_register_is_skipped(spark, raw, out, name):
    # Simulate a download that returned an HTML error page instead of the data.
    (raw / name).write_text("<html>Service unavailable</html>")
    assert collect_aircraft_lookup(spark, raw, out) == GLOBAL_ONLY


def test_global_register_is_required(spark, tmp_path, out):
    (tmp_path / "registry_national.csv").write_text(NATIONAL_REGISTER)
    with pytest.raises(InputError, match="registry_global"):
        collect_aircraft_lookup(spark, tmp_path, out)


def test_null_safe_tail_join_is_opt_in(spark, raw):
    entries_df = Catalog(spark, str(raw)).register_entries
    flights_df = make_df(spark, "tail_std string", [(None,)])
    lookup_df = aircraft.deduplicate_by_tail(entries_df, keep_null_tail=True)
    assert (
        aircraft.with_aircraft(flights_df, lookup_df).first().manufacturer == "UNKNOWN"
    )
    assert (
        aircraft.with_aircraft(flights_df, lookup_df, match_null_tails=True)
        .first()
        .manufacturer
        == "CESSNA"
    )


def test_aircraft_lookup_refresh_is_idempotent(spark, small_dir, out):
    initial_rows = collect_sorted_rows(refresh_aircraft_lookup(spark, small_dir, out))
    assert collect_sorted_rows(refresh_aircraft_lookup(spark, small_dir, out)) == [
        (*row[:-1], "unchanged") for row in initial_rows
    ]
