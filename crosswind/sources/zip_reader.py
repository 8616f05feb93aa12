"""Unzip flight archives inside executor tasks, since Spark has no built-in ZIP reader."""

from __future__ import annotations

import csv
import io
import itertools
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyspark import cloudpickle

from crosswind.sources.schemas import FLIGHT_FIELDS, FLIGHT_HEADERS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AUDIT_FIELDS = ("status", "member_name", "source_headers", "missing_fields")

_RECORDS_PER_BATCH = 20_000
_CHARACTERS_PER_READ = 1 << 20
_UNPACK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


class Header(NamedTuple):
    name: str
    position: int


def match_headers(
    header_row: Sequence[str], header_aliases: Mapping[str, Sequence[str]]
) -> dict[str, Header]:
    """Map each field found in ``header_row`` to its highest-priority header, using the leftmost if duplicated."""
    names = [
        name.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}").strip().upper()
        for name in header_row
    ]
    matches_by_field = {
        field: [name for name in aliases if name in names]
        for field, aliases in header_aliases.items()
    }
    return {
        field: Header(matches[0], names.index(matches[0]))
        for field, matches in matches_by_field.items()
        if matches
    }


def unpack(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, with_records: bool
) -> Iterator[pa.RecordBatch]:
    """For each archive, yield its raw records if requested and the header is valid, then always one audit row.

    Members are decompressed in one streaming pass, so a task holds one compressed archive and one record batch at a
    time. Checksum or UTF-8 errors may only surface at the end, so records from corrupt archives must be filtered
    out downstream.
    """
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        for index in range(batch.num_rows):
            metadata = batch.slice(index, 1).to_pylist()[0]
            zip_bytes = metadata.pop("zip_bytes")
            try:
                audit, header_row = _audit_header(zip_bytes)
                if with_records and audit["status"] == "ok":
                    for columns in _iter_flight_batches(
                        zip_bytes, audit["member_name"], header_row
                    ):
                        yield _build_record_batch(
                            schema,
                            metadata,
                            dict(zip(FLIGHT_FIELDS, columns)),
                            len(columns[0]),
                        )
                elif "member_name" in audit:
                    with _open_member(zip_bytes, audit["member_name"]) as stream:
                        while stream.read(_CHARACTERS_PER_READ):
                            pass
            except _UNPACK_ERRORS:
                audit = {"status": "corrupt"}
            yield _build_record_batch(schema, {**metadata, **audit}, {}, 1)


def _audit_header(zip_bytes: bytes) -> tuple[dict[str, str], list[str]]:
    if not zip_bytes:
        return {"status": "empty"}, []
    csv_members = [
        name
        for name in zipfile.ZipFile(io.BytesIO(zip_bytes)).namelist()
        if name.lower().endswith(".csv")
    ]
    if not csv_members:
        return {"status": "no_csv"}, []
    with _open_member(zip_bytes, csv_members[0]) as stream:
        header_row = next(_iter_csv_records(stream), [])
    matched_headers = match_headers(header_row, FLIGHT_HEADERS)
    missing_fields = [field for field in FLIGHT_FIELDS if field not in matched_headers]
    audit = {
        "status": "missing_fields" if missing_fields else "ok",
        "member_name": csv_members[0],
        "source_headers": ",".join(header.name for header in matched_headers.values()),
        "missing_fields": ",".join(missing_fields),
    }
    return audit, header_row


def _open_member(zip_bytes: bytes, member_name: str) -> io.TextIOWrapper:
    archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
    first_match = archive.infolist()[archive.namelist().index(member_name)]
    return io.TextIOWrapper(archive.open(first_match), encoding="utf-8-sig", newline="")


def _iter_csv_records(stream: io.TextIOWrapper) -> Iterator[list[str]]:
    return (
        record
        for record in csv.reader(stream)
        if len(record) > 1 or (record and not record[0].isspace())
    )


def _iter_flight_batches(
    zip_bytes: bytes, member_name: str, header_row: list[str]
) -> Iterator[list[pa.Array]]:
    """Yield the flight fields as batches of Arrow arrays.

    Arrow's CSV reader is several times faster than Python's, but fails on ragged or very long records. In that
    case, fall back to Python's reader and resume from the first record not yet yielded.
    """
    positions = [
        header.position for header in match_headers(header_row, FLIGHT_HEADERS).values()
    ]
    records_read = 0
    try:
        with _open_member(zip_bytes, member_name) as stream, _open_arrow_reader(
            stream, len(header_row), positions
        ) as reader:
            for batch in reader:
                yield batch.slice(0 if records_read else 1).columns
                records_read += batch.num_rows
    except pa.ArrowInvalid:
        with _open_member(zip_bytes, member_name) as stream:
            records = itertools.islice(
                _iter_csv_records(stream), max(records_read, 1), None
            )
            projected_records = (
                [record[i] if i < len(record) else None for i in positions]
                for record in records
            )
            while chunk := list(
                itertools.islice(projected_records, _RECORDS_PER_BATCH)
            ):
                yield [pa.array(column, pa.string()) for column in zip(*chunk)]


def _open_arrow_reader(
    stream: io.TextIOWrapper, num_columns: int, positions: list[int]
) -> pa.RecordBatchReader:
    column_types = {str(position): pa.string() for position in positions}
    return arrow_csv.open_csv(
        # Transcode to validate the whole stream, as Arrow only checks the encoding of the columns it returns.
        pa.transcoding_input_stream(
            pa.PythonFile(stream.buffer, "r"), "utf-8-sig", "utf-8"
        ),
        arrow_csv.ReadOptions(
            column_names=list(map(str, range(num_columns))), use_threads=False
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            include_columns=list(column_types), column_types=column_types
        ),
    )


def _build_record_batch(
    schema: pa.Schema, constants: dict, columns: dict[str, pa.Array], num_rows: int
) -> pa.RecordBatch:
    arrays = [
        (
            columns[field.name].cast(field.type)
            if field.name in columns
            else pa.repeat(pa.scalar(constants.get(field.name), field.type), num_rows)
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
