"""Tests for selecting, auditing and unpacking flight archives. The corrupt archives are synthetic."""

import io
import zipfile
from collections import Counter

import pandas as pd
import pytest

from crosswind.jobs.ingest import ingest_archives
from crosswind.operators.quality import reconcile_datasets
from crosswind.plans.ingest.queries import ingest_flight_archives
from crosswind.plans.live.queries import stream_new_archives
from crosswind.plans.quality.queries import reconcile_archive_datasets
from crosswind.plans.steps import queries as steps
from crosswind.sources.archives import (
    audit_archives,
    choose_archives,
    read_archive_folder,
    unpack_archives,
)
from crosswind.sources.schemas import FLIGHT_FIELDS, FLIGHT_HEADERS
from tests.helpers import make_df, collect_sorted_rows, write_tables, make_zip

HEADER = "FL_DATE,OP_UNIQUE_CARRIER,TAIL_NUM,ORIGIN,DEST,DEP_TIME,CRS_DEP_TIME,DEP_DELAY,ARR_DELAY"
RECORD = "2023-12-01,Q0,N1,AAA,BBB,0905,0900,5,31"
FLIGHT = ("2023-12-01", "Q0", "N1", "AAA", "BBB", 905, 900, 5.0, 31.0)
VALID_ZIP = make_zip({"a.csv": f"{HEADER}\n{RECORD}\n"})


def archive(content, dataset="reporting", volume=1):
    return f"{dataset}_{volume}", dataset, 2023, 12, volume, content


def unpack_flight_rows(spark, members):
    return collect_sorted_rows(
        unpack_archives(
            make_df(spark, "flight_archives", [archive(make_zip(members))])
        ).flights,
        *FLIGHT_FIELDS,
    )


def test_audit_reports_each_status(spark):
    corrupt_at_end = make_zip(
        {"a.csv": f"{HEADER}\n".encode() + f"{RECORD}\n".encode() * 50_000 + b"\xff"}
    )
    bad_checksum = VALID_ZIP.replace(VALID_ZIP[14:18], b"\0\0\0\0")
    contents = [
        b"",
        VALID_ZIP[:-30],
        corrupt_at_end,
        bad_checksum,
        make_zip({"readme.html": ""}),
        make_zip({"a.csv": ""}),
        VALID_ZIP,
    ]
    archives_df = make_df(
        spark,
        "flight_archives",
        [archive(content, volume=n) for n, content in enumerate(contents)],
    )
    assert collect_sorted_rows(
        audit_archives(archives_df),
        "volume_id",
        "status",
        "member_name",
        "source_headers",
        "missing_fields",
    ) == [
        (0, "empty", None, None, None),
        (1, "corrupt", None, None, None),
        (2, "corrupt", None, None, None),
        (3, "corrupt", None, None, None),
        (4, "no_csv", None, None, None),
        (5, "missing_fields", "a.csv", "", ",".join(FLIGHT_FIELDS)),
        (6, "ok", "a.csv", HEADER, ""),
    ]
    assert collect_sorted_rows(unpack_archives(archives_df).flights, "volume_id") == [
        (6,)
    ]


def test_reads_only_first_csv_member(spark):
    members = {
        "readme.html": "",
        "z.CSV": f"{HEADER}\n{RECORD}",
        "a.csv": f"{HEADER}\n{RECORD}\n{RECORD}",
    }
    assert unpack_flight_rows(spark, members) == [FLIGHT]


def test_uses_preferred_header_regardless_of_column_order(spark):
    header = '\N{ZERO WIDTH NO-BREAK SPACE}"DepTime",Operating_Airline ,marketing_airline_network,ArrDelay,DepDelay,'
    header += "CRSDepTime,WHEELS_OFF,Dest,Dest,Origin,Tail_Number,FlightDate,"
    assert unpack_flight_rows(
        spark,
        {"a.csv": f"{header}\r\n1,XX,Q0,31,5,900.0,905,BBB,XXX,AAA,N1,2023-12-01,\r\n"},
    ) == [FLIGHT]


def test_parses_quotes_blank_lines_and_ragged_records(spark):
    csv_text = (
        f'{HEADER}\n\n"a,\n""b""","NA", n1 ,None,,TBD,N/A,NaN,1.5,extra\n  \nshort,Q0\n'
    )
    assert unpack_flight_rows(spark, {"a.csv": csv_text}) == [
        ('a,\n"b"', None, " n1 ", None, None, None, None, None, 1.5),
        ("short", "Q0", *[None] * 7),
    ]


def test_reads_large_members_and_long_fields_without_truncation(spark):
    csv_text = f"{HEADER},REMARK\n{RECORD},{'x' * 500_000}\n" + f"{RECORD}\n" * 45_000
    assert unpack_flight_rows(spark, {"a.csv": csv_text}) == [FLIGHT] * 45_001


def test_ragged_record_late_in_file_does_not_drop_or_duplicate_rows(spark):
    records = [
        f'2023-12-01,"Q\n0",N5",AAA,BBB,{i},900,5' + ("" if i == 70_000 else ",31")
        for i in range(90_000)
    ]
    flights = unpack_flight_rows(spark, {"a.csv": "\r\n\r\n".join([HEADER, *records])})
    assert flights == [
        (
            "2023-12-01",
            "Q\n0",
            'N5"',
            "AAA",
            "BBB",
            n,
            900,
            5,
            None if n == 70_000 else 31,
        )
        for n in range(90_000)
    ]


def test_invalid_selected_archive_is_quarantined_without_fallback(spark, out):
    missing_fields_zip = make_zip(
        {"a.csv": HEADER.replace("TAIL_NUM", "X").replace("ARR_DELAY", "Y")}
    )
    archives = [
        archive(missing_fields_zip),
        archive(VALID_ZIP, "marketing"),
        archive(b"", volume=2),
        archive(VALID_ZIP, "marketing", 2),
    ]
    assert collect_sorted_rows(
        ingest_archives(make_df(spark, "flight_archives", archives), out)
    ) == [("marketing_2", 2023, 12, *FLIGHT)]
    rejected_df = spark.read.parquet(f"{out}/rejected_archives")
    assert collect_sorted_rows(
        rejected_df, "archive_name", "status", "missing_fields"
    ) == [("reporting_1", "missing_fields", "tail_num,arr_delay")]


def test_header_steps_report_canonical_and_missing_columns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        flight_archives=[
            archive(VALID_ZIP),
            archive(make_zip({"a.csv": HEADER[8:]}), volume=2),
        ],
    )
    assert collect_sorted_rows(steps.canonical_columns(spark, data_dir)) == [
        ("reporting_1", *HEADER.split(","))
    ]
    assert collect_sorted_rows(steps.required_columns(spark, data_dir)) == [
        ("reporting_2", "fl_date")
    ]


def test_reads_zip_directory_as_archive_table(spark, tmp_path):
    file_names = [
        "On_Time_Reporting_(1987_present)_2023_12.zip",
        "Marketing_2018_2023_12.zip",
        "marketing_2024_1_v7.ZIP",
        "notes.txt",
    ]
    for name in file_names:
        (tmp_path / name).write_bytes(VALID_ZIP)
    archives_df = read_archive_folder(spark, str(tmp_path))
    selected_df = choose_archives(archives_df)
    assert collect_sorted_rows(
        selected_df, "data_year", "data_month", "volume_id", "dataset"
    ) == [
        (2023, 12, 1, "reporting"),
        (2024, 1, 7, "marketing"),
    ]
    assert unpack_archives(archives_df).flights.count() == 3


def test_reconciliation_counts_duplicates_and_is_null_safe(spark):
    def zip_records(*records):
        return make_zip({"a.csv": "\n".join([HEADER, *records])})

    reformatted_record = "12/1/2023 12:00:00 AM,ZZ, n1 ,AAA,BBB,1,900.0,0,0"
    null_record = ",,,,,,,,"
    archives = [
        archive(zip_records(RECORD, RECORD, RECORD, null_record)),
        archive(
            zip_records(reformatted_record, null_record, RECORD.replace("BBB", "CCC")),
            "marketing",
        ),
        *(archive(zip_records(), dataset, 2) for dataset in ("reporting", "marketing")),
        archive(VALID_ZIP, "reporting", 3),
        archive(b"damaged", "marketing", 3),
    ]
    result_df = reconcile_datasets(
        unpack_archives(make_df(spark, "flight_archives", archives))
    )
    assert collect_sorted_rows(result_df) == [
        (2023, 12, 1, 2, 2, 1),
        (2023, 12, 2, 0, 0, 0),
    ]


def read_with_pandas(content):
    """Parse an archive's flights with pandas as an independent reference. Return None if the archive is invalid."""
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(content))
        member = [
            name for name in zip_file.namelist() if name.lower().endswith(".csv")
        ][0]
        pdf = pd.read_csv(zip_file.open(member), dtype=str, index_col=False).rename(
            columns=lambda name: name.strip().upper()
        )
        pdf = pdf[
            [
                [name for name in aliases if name in pdf][0]
                for aliases in FLIGHT_HEADERS.values()
            ]
        ].copy()
    except (zipfile.BadZipFile, IndexError):
        return None
    for name in pdf.columns[5:]:
        pdf[name] = pd.to_numeric(pdf[name], errors="coerce")
    return [
        tuple(None if pd.isna(value) else value for value in row)
        for row in pdf.itertuples(index=False)
    ]


@pytest.fixture(scope="module")
def sample(medium_dir):
    pdf = pd.read_parquet(f"{medium_dir}/flight_archives.parquet")
    pdf = pdf[pdf.zip_bytes.map(len) > 0].sort_values("dataset", ascending=False)
    is_selected = ~pdf.duplicated(["data_year", "data_month", "volume_id"])
    return pdf.assign(
        chosen=is_selected, flights=pdf.zip_bytes.map(read_with_pandas)
    ).dropna(subset="flights")


def test_parsed_sample_archives_match_pandas(spark, medium_dir, sample):
    actual = collect_sorted_rows(
        steps.scan_flights_zip(spark, medium_dir), "archive_name", *FLIGHT_FIELDS
    )
    assert Counter(actual) == Counter(
        (row.archive_name, *flight)
        for row in sample.itertuples()
        for flight in row.flights
    )


def test_batch_and_streaming_ingest_selected_sample_archives(spark, medium_dir, sample):
    expected = sorted(
        (row.archive_name, len(row.flights))
        for row in sample.itertuples()
        if row.chosen and row.flights
    )
    assert (
        collect_sorted_rows(
            ingest_flight_archives(spark, medium_dir).groupBy("archive_name").count()
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            stream_new_archives(spark, medium_dir), "archive_name", "flights"
        )
        == expected
    )


def test_reconciliation_totals_match_sample_row_counts(spark, medium_dir, sample):
    row_counts = sample.assign(size=sample.flights.map(len))
    row_counts = row_counts.pivot(
        index=["data_year", "data_month", "volume_id"], columns="dataset", values="size"
    ).dropna()
    result_df = reconcile_archive_datasets(spark, medium_dir)
    totals_df = result_df.selectExpr(
        *row_counts.index.names, "matched + only_marketing", "matched + only_reporting"
    )
    assert collect_sorted_rows(totals_df) == [
        (*volume_key, marketing, reporting)
        for volume_key, marketing, reporting in row_counts.itertuples()
    ]
