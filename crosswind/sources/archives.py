"""Select, audit and unpack zipped monthly flight records from the two source datasets."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    length,
    lit,
    lower,
    min_by,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from crosswind.functions.text import missing_to_null, to_decimal, to_whole
from crosswind.sources import zip_reader
from crosswind.sources.schemas import FLIGHT_FIELDS
from crosswind.sources.workspace import (
    choose_join_strategy,
    materialize_lookup,
    materialize,
)

# Source datasets for monthly flight records, in priority order.
DATASETS = ("reporting", "marketing")

VOLUME_KEY = ("data_year", "data_month", "volume_id")
_METADATA_COLUMNS = ("archive_name", "dataset", *VOLUME_KEY)

# File names contain the dataset and end with year, month and an optional volume, e.g. reporting_2023_12_v3.zip.
_ARCHIVE_NAME_PATTERN = (
    r"(?i)(reporting|marketing).*_([0-9]{4})_([0-9]{1,2})(?:_v([0-9]{1,18}))?\.zip\z"
)


def read_archive_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of ZIP files as an archive table. Files are opened only when a job unpacks them."""
    return _parse_archive_listing(
        spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    )


def stream_archive_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of ZIP files as a stream. Files must be added atomically, e.g. by moving them in."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return _parse_archive_listing(
        spark.readStream.load(path, "binaryFile", schema, recursiveFileLookup=True)
    )


def _parse_archive_listing(listing_df: DataFrame) -> DataFrame:
    file_name = col("_metadata.file_name")
    dataset, year, month, volume = (
        regexp_extract(file_name, _ARCHIVE_NAME_PATTERN, group) for group in range(1, 5)
    )
    return listing_df.where(file_name.rlike(_ARCHIVE_NAME_PATTERN)).select(
        file_name.alias("archive_name"),
        lower(dataset).alias("dataset"),
        year.try_cast("int").alias("data_year"),
        month.try_cast("int").alias("data_month"),
        coalesce(volume.try_cast("bigint"), lit(1)).alias("volume_id"),
        col("content").alias("zip_bytes"),
        col("length").alias("size_bytes"),
    )


def archive_priority(archives_df: DataFrame) -> Column:
    """Return 1 for the preferred dataset, 2 for the fallback, and null for an empty archive or unknown dataset."""
    position = array_position(lit(list(DATASETS)), col("dataset"))
    return when((_archive_size(archives_df) > 0) & (position > 0), position)


def _archive_size(archives_df: DataFrame) -> Column:
    return (
        col("size_bytes")
        if "size_bytes" in archives_df.columns
        else length("zip_bytes").cast("bigint")
    )


def choose_archives(archives_df: DataFrame) -> DataFrame:
    """Select one archive per volume, preferring reporting over marketing. Set ``missing`` if neither is available.

    Contents are not validated, so a corrupt reporting archive still takes priority.
    """
    candidate = struct(
        "archive_name", "dataset", _archive_size(archives_df).alias("size_bytes")
    )
    selected_df = archives_df.groupBy(*VOLUME_KEY).agg(
        min_by(candidate, archive_priority(archives_df)).alias("pick")
    )
    return selected_df.select(
        *VOLUME_KEY, "pick.*", col("pick").isNull().alias("missing")
    )


def filter_chosen_archives(archives_df: DataFrame) -> DataFrame:
    """Filter ``archives_df`` to the archives selected by ``choose_archives``."""
    selected_df = materialize_lookup(
        choose_archives(archives_df).select("archive_name")
    )
    return archives_df.join(selected_df, "archive_name", "left_semi")


def cast_flight_fields(df: DataFrame) -> DataFrame:
    """Cast the nine flight fields from raw strings to their target types. Unparseable values become null."""
    parsers = {
        "dep_time": to_whole,
        "crs_dep_time": to_whole,
        "dep_delay": to_decimal,
        "arr_delay": to_decimal,
    }
    return df.withColumns(
        {
            field: parsers.get(field, missing_to_null)(col(field))
            for field in FLIGHT_FIELDS
        }
    )


@dataclass(frozen=True)
class UnpackResult:
    """Result of unpacking archives: one audit row per archive, plus the flight records of the valid archives."""

    rows: DataFrame

    @property
    def audit(self) -> DataFrame:
        return self.rows.where(col("status").isNotNull()).select(
            *_METADATA_COLUMNS, *zip_reader.AUDIT_FIELDS
        )

    @property
    def rejected(self) -> DataFrame:
        return self.audit.where(col("status") != "ok")

    @cached_property
    def flights(self) -> DataFrame:
        corrupt_df = self.rows.where(col("status") == "corrupt").select("archive_name")
        records_df = self.rows.where(col("status").isNull()).select(
            *_METADATA_COLUMNS, *FLIGHT_FIELDS
        )
        return records_df.join(
            corrupt_df.hint(choose_join_strategy(corrupt_df)),
            "archive_name",
            "left_anti",
        )


def unpack_archives(
    archives_df: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> UnpackResult:
    """Audit every archive and read the first CSV member of each valid one as typed flight records.

    ``materialize_fn`` writes the rows and reads them back, so downstream actions share one pass over the archives.
    """
    return UnpackResult(
        materialize_fn(cast_flight_fields(_open(archives_df, with_records=True)))
    )


def audit_archives(archives_df: DataFrame) -> DataFrame:
    """Return one row per archive with its status, the headers matched to flight fields, and any missing fields."""
    return UnpackResult(_open(archives_df, with_records=False)).audit


def _open(archives_df: DataFrame, with_records: bool) -> DataFrame:
    string_fields = [
        StructField(name, StringType())
        for name in (*zip_reader.AUDIT_FIELDS, *FLIGHT_FIELDS)
    ]
    schema = StructType(
        [
            *archives_df.select(*_METADATA_COLUMNS).schema.toNullable().fields,
            *string_fields,
        ]
    )
    unpack_fn = partial(
        zip_reader.unpack, schema=to_arrow_schema(schema), with_records=with_records
    )
    return archives_df.select(*_METADATA_COLUMNS, "zip_bytes").mapInArrow(
        unpack_fn, schema
    )
