"""Readers for datasets published as CSV. Each returns the columns of the corresponding input table."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    struct,
    unix_micros,
)

from crosswind.errors import InputError, MissingFieldsError
from crosswind.functions.text import missing_to_null
from crosswind.sources.archives import cast_flight_fields
from crosswind.sources.schemas import FLIGHT_HEADERS
from crosswind.sources.zip_reader import match_headers

# Per dataset, map each output column to its accepted source headers (after trimming and upper-casing).
STATION_HEADERS = {
    "usaf": ("USAF",),
    "wban": ("WBAN",),
    "station_name": ("STATION NAME", "STATION_NAME"),
    "ctry": ("CTRY",),
    "state_code": ("STATE", "STATE_CODE"),
    "icao": ("ICAO",),
    "lat": ("LAT",),
    "lon": ("LON",),
    "elev_m": ("ELEV(M)", "ELEV_M"),
    "begin_date": ("BEGIN", "BEGIN_DATE"),
    "end_date": ("END", "END_DATE"),
}
AIRPORT_HEADERS = {
    "ident": ("IDENT",),
    "airport_type": ("TYPE", "AIRPORT_TYPE"),
    "airport_name": ("NAME", "AIRPORT_NAME"),
    "municipality": ("MUNICIPALITY",),
    "iso_country": ("ISO_COUNTRY",),
    "iata_code": ("IATA_CODE",),
    "coordinates": ("COORDINATES",),
}
DEGREE_HEADERS = {"longitude": ("LONGITUDE_DEG",), "latitude": ("LATITUDE_DEG",)}
ZONE_HEADERS = {"iata_code": ("IATA_CODE",), "zone_name": ("ZONE_NAME",)}
NATIONAL_REGISTER_HEADERS = {
    "n_number": ("N-NUMBER", "N_NUMBER"),
    "mfr_mdl_code": ("MFR MDL CODE", "MFR_MDL_CODE"),
    "mfr_name": ("MFR NAME", "MFR_NAME"),
    "listed_on": ("LISTED_ON",),
}
GLOBAL_REGISTER_HEADERS = {
    "registration": ("REGISTRATION",),
    "manufacturericao": ("MANUFACTURERICAO",),
    "model": ("MODEL",),
    "typecode": ("TYPECODE",),
    "listed_on": ("LISTED_ON",),
}

# Matches zero or more complete fields followed by a field with an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = (
    r'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?+,)*+"(?:[^"]++|"")*+\z'
)


def scan_csv(
    spark: SparkSession, path: str | list[str], multi_line: bool = False
) -> DataFrame:
    """Scan CSV files with one header as text columns, and fail if one has an unclosed quote.

    Such a quote would swallow the records after it. Only with ``multi_line`` may a quoted field span lines, which
    makes each file one task; the file's quotes must then pair up.
    """
    lines_df = (
        spark.read.text(path)
        .select("value", "_metadata.file_path")
        .filter(col("value").contains('"'))
    )
    if multi_line:
        quote_count = length("value") - length(replace("value", lit('"')))
        malformed_row = (
            lines_df.groupBy("file_path")
            .agg(F.sum(quote_count).alias("quotes"))
            .filter("quotes % 2 = 1")
            .first()
        )
    else:
        malformed_row = lines_df.filter(
            col("value").rlike(_UNCLOSED_QUOTE_PATTERN)
        ).first()
    if malformed_row:
        error_detail = (
            ""
            if multi_line
            else f" in {malformed_row.value[:200]!r}; read it as multi-line if its fields span lines"
        )
        raise InputError(
            f"{malformed_row.file_path} has an unclosed quote{error_detail}"
        )
    return spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, multiLine=multi_line
    )


def select_by_header(
    df: DataFrame,
    header_aliases: Mapping[str, Sequence[str]],
    source: str,
    optional: Collection[str] = (),
) -> DataFrame:
    """Select each field by its highest-priority header, raising one error that lists all missing required fields.

    ``row_ord`` records the source row order: by file path, then by position within the file.
    """
    matched_headers = match_headers(df.columns, header_aliases)
    missing_fields = [
        field
        for field in header_aliases
        if field not in matched_headers and field not in optional
    ]
    if missing_fields:
        raise MissingFieldsError(source, missing_fields)
    row_ord = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    positional_df = df.select("*", row_ord).toDF(
        *(f"c{i}" for i in range(len(df.columns))), "row_ord"
    )
    field_cols = {
        field: missing_to_null(col(f"c{header.position}"))
        for field, header in matched_headers.items()
    }
    null_col = lit(None).cast("string")
    return positional_df.select(
        "row_ord",
        *(field_cols.get(field, null_col).alias(field) for field in header_aliases),
    )


def read_station_history(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read the station history. Only the station ID, country and ICAO code columns are required."""
    optional = set(STATION_HEADERS) - {"usaf", "wban", "ctry", "icao"}
    return select_by_header(
        scan_csv(spark, path, multi_line), STATION_HEADERS, path, optional
    )


def read_airport_codes(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read airport codes with either one ``coordinates`` column or separate longitude and latitude columns."""
    raw_df = scan_csv(spark, path, multi_line)
    has_degrees = len(match_headers(raw_df.columns, DEGREE_HEADERS)) == len(
        DEGREE_HEADERS
    )
    optional = {"ident", "coordinates"} if has_degrees else {"ident", *DEGREE_HEADERS}
    airports_df = select_by_header(
        raw_df, {**AIRPORT_HEADERS, **DEGREE_HEADERS}, path, optional
    )
    filled_df = airports_df.withColumns(
        {
            "ident": coalesce("ident", "iata_code"),
            "coordinates": coalesce(
                "coordinates", concat("longitude", lit(", "), "latitude")
            ),
        }
    )
    return filled_df.select(*AIRPORT_HEADERS)


def read_airport_zones(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read the airport time zone lookup table."""
    return select_by_header(scan_csv(spark, path, multi_line), ZONE_HEADERS, path).drop(
        "row_ord"
    )


def read_national_register(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read tail number, model code and manufacturer from the national aircraft register, in any column order."""
    return _parse_register(
        scan_csv(spark, path, multi_line), NATIONAL_REGISTER_HEADERS, path
    )


def read_global_register(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read tail number, manufacturer, model and type code from the global aircraft register, in any column order."""
    return _parse_register(
        scan_csv(spark, path, multi_line), GLOBAL_REGISTER_HEADERS, path
    )


def _parse_register(
    df: DataFrame, header_aliases: Mapping[str, Sequence[str]], source: str
) -> DataFrame:
    register_df = select_by_header(df, header_aliases, source, optional={"listed_on"})
    return register_df.withColumn("listed_on", col("listed_on").try_cast("date"))


def read_flights(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read unzipped flight files into the ``flight_logs`` schema, allowing headers to differ between files.

    Files with the same header are scanned together. ``row_ord`` orders rows by file path and then by line, and
    ``loaded_at`` is the file's modification time.
    """
    first_block_df = spark.read.text(path).filter(
        "_metadata.file_block_start = 0 AND trim(value) != ''"
    )
    first_block_df = first_block_df.selectExpr(
        "value",
        "_metadata.file_path",
        "_metadata.file_modification_time",
        "monotonically_increasing_id() AS line",
    )
    file_headers = first_block_df.groupBy(
        "file_path", unix_micros("file_modification_time")
    ).agg(min_by("value", "line"))
    file_headers = sorted(file_headers.collect())
    if not file_headers:
        raise InputError(f"{path} holds no flight file")

    paths_by_header = defaultdict(list)
    for file_path, _, header in file_headers:
        paths_by_header[header].append(
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file_path))
        )
    flight_dfs = (
        select_by_header(scan_csv(spark, paths, multi_line), FLIGHT_HEADERS, paths[0])
        for paths in paths_by_header.values()
    )
    file_metadata = [
        (file_path, mtime, file_number)
        for file_number, (file_path, mtime, _) in enumerate(file_headers)
    ]
    file_metadata = spark.createDataFrame(
        pa.table(list(zip(*file_metadata)), ["file_path", "changed", "file_number"])
    )
    records_df = (
        reduce(DataFrame.union, flight_dfs)
        .select("row_ord.*", *FLIGHT_HEADERS)
        .join(file_metadata, "file_path")
    )
    # The low 33 bits of ``row`` are the row index within a partition, and a block has fewer rows than bytes.
    row_ord = f"file_number * {1 << 42} + file_block_start + row % {1 << 33} AS row_ord"
    return cast_flight_fields(
        records_df.selectExpr(
            row_ord, *FLIGHT_HEADERS, "timestamp_micros(changed) AS loaded_at"
        )
    )
