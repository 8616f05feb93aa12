"""Read annual weather station files: gzipped lines of up to twelve integers, with station IDs only in the file name."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_extract, when

from crosswind.functions.text import with_pushdown_barrier, strip
from crosswind.functions.times import epoch_hour, epoch_hour_to_timestamp
from crosswind.functions.weather import MISSING_VALUE_SENTINEL, to_knots
from crosswind.sources.schemas import WEATHER_MEASURES

READING_COLUMNS = ("usaf", "wban", "ts_utc", *WEATHER_MEASURES, "wind_kt")

_FILE_NAME_PATTERN = r"^[0-9]{6}-[0-9]{5}-(?!0000)[0-9]{4}\.gz\z"
_LINE_PATTERN = r"^[ \t]*+-?[0-9]{1,9}+(?:[ \t]++-?[0-9]{1,9}+){3,11}+[ \t]*+\z"
_FIXED_WIDTHS = (4, 3, 3, 3, *[6] * len(WEATHER_MEASURES))
_FIXED_WIDTH_LINE_PATTERN = (
    "^[0-9]{4}"
    + "".join(f" [ 0-9-]{{{width - 1}}}" for width in _FIXED_WIDTHS[1:])
    + r"\z"
)

_FILE_NAME_PARTITION_PATTERN = r"/file_name=([^/]+)/[^/]+\z"


def read_weather_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all ``.gz`` files as lines. Spark does not provide line numbers, so ``line_no`` is null.

    A station file may also be stored as part files in a ``file_name=NAME`` partition directory.
    """
    text_df = spark.read.text(path, pathGlobFilter="*.gz", recursiveFileLookup=True)
    partition_value = regexp_extract(
        "_metadata.file_path", _FILE_NAME_PARTITION_PATTERN, 1
    )
    file_name = when(partition_value != "", partition_value).otherwise(
        col("_metadata.file_name")
    )
    return text_df.select(
        file_name.alias("file_name"),
        expr("bigint(NULL) AS line_no"),
        col("value").alias("line_text"),
    )


def filter_lines_by_file(lines_df: DataFrame, file_names_df: DataFrame) -> DataFrame:
    """Filter to lines from the files in ``file_names_df.file_name``. Names with no matching file are ignored.

    There is one name per station and year. Spark uses the names to prune its file listing and opens no other files.
    """
    file_names = [
        row.file_name
        for row in file_names_df.select("file_name").dropna().distinct().collect()
    ]
    return lines_df.filter(col("file_name").isin(file_names))


def filter_lines_by_month(lines_df: DataFrame, months: Sequence[date]) -> DataFrame:
    """Filter lines to the given UTC months by date prefix, without parsing them. Files for other years are pruned."""
    year_filters = [
        col("file_name").endswith(f"-{year:04d}.gz")
        for year in sorted({month.year for month in months})
    ]
    prefix_pattern = "|".join(
        rf"{month.year}[ \t]++0*+{month.month}" for month in months
    )
    month_filter = col("line_text").rlike(rf"^[ \t]*+0*+(?:{prefix_pattern})[ \t]")
    return lines_df.filter(reduce(or_, year_filters, lit(False)) & month_filter)


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Add ``fields``, an array of the line's integers, or null if the line is malformed.

    Nearly all lines are fixed-width, and parsing them with substrings takes half the time of splitting.
    """
    offsets = accumulate(_FIXED_WIDTHS, initial=1)
    substr_exprs = (
        f"try_cast(string(substr(binary(line_text), {s}, {w})) AS int)"
        for s, w in zip(offsets, _FIXED_WIDTHS)
    )
    split_expr = r"array_remove(split(replace(line_text, '\t', ' '), ' '), '')"
    # The search value is too wide for any field, so array_contains returns null if and only if a field is null.
    return (
        lines_df.selectExpr(
            "*",
            f"if(line_text RLIKE r'{_FIXED_WIDTH_LINE_PATTERN}', array({', '.join(substr_exprs)}), NULL) AS cut",
        )
        .selectExpr(
            "*",
            f"CASE WHEN NOT array_contains(cut, {10**9}) THEN cut"
            f" WHEN line_text RLIKE r'{_LINE_PATTERN}' THEN cast({split_expr} AS array<int>) END AS fields",
        )
        .drop("cut")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``READING_COLUMNS`` and ``epoch_hour`` to every line. ``epoch_hour`` is null if the line is invalid."""
    utc_date = expr(
        f"CASE WHEN file_name RLIKE r'{_FILE_NAME_PATTERN}' AND fields[0] = try_cast(substr(file_name, 14, 4) AS int)"
        " THEN date(try_make_timestamp_ntz(fields[0], fields[1], fields[2], 0, 0, 0)) END"
    )
    measure_exprs = (
        f"bigint(nullif(get(fields, {position}), {MISSING_VALUE_SENTINEL})) AS {measure}"
        for position, measure in enumerate(WEATHER_MEASURES, start=4)
    )
    return (
        _with_fields(lines_df)
        .withColumn(
            "epoch_hour", with_pushdown_barrier(epoch_hour(utc_date, expr("fields[3]")))
        )
        .selectExpr(
            "*",
            "try_cast(substr(file_name, 1, 6) AS int) AS usaf",
            "try_cast(substr(file_name, 8, 5) AS int) AS wban",
            *measure_exprs,
        )
        .withColumns(
            {
                "ts_utc": epoch_hour_to_timestamp(col("epoch_hour")),
                "wind_kt": to_knots(col("wind_ms_tenths")),
            }
        )
        .drop("fields")
    )


def parse_valid_readings(lines_df: DataFrame) -> DataFrame:
    """Return one typed reading per valid line, without deduplicating repeated lines or hours."""
    return parse_lines(lines_df).filter("epoch_hour IS NOT NULL").drop("line_text")


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-blank lines and flag invalid ones with a ``reason``: bad_file_name, bad_fields or bad_time."""
    is_valid = col("epoch_hour").isNotNull()
    reason = (
        when(is_valid, None)
        .when(~col("file_name").rlike(_FILE_NAME_PATTERN), "bad_file_name")
        .when(~col("line_text").rlike(_LINE_PATTERN), "bad_fields")
        .otherwise("bad_time")
    )
    return (
        parse_lines(lines_df)
        .filter(is_valid | (strip(col("line_text")) != ""))
        .withColumn("reason", reason)
    )
