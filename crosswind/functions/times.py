"""Expressions for dates, HHMM times and epoch hours (whole hours since 1970, the join key for weather)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

# The two flight date formats: 2023-12-01 and 12/1/2023 12:00:00 AM.
_ISO_DATE_PATTERN = r"^ *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *+\z"
_US_DATE_PATTERN = r"^ *+([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AaPp][Mm] *+\z"
_COMPACT_DATE_PATTERN = r"^(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"

UNKNOWN_HOUR = -1


def parse_flight_date(text: Column) -> Column:
    """Parse a flight date in ISO or US format; null for other formats and invalid dates.

    The time component of the US format carries no information, so only its syntax is checked.
    """
    reordered = regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2")
    return (
        when(text.rlike(_ISO_DATE_PATTERN), text)
        .when(text.rlike(_US_DATE_PATTERN), reordered)
        .try_cast("date")
    )


def parse_compact_date(text: Column) -> Column:
    """Parse a YYYYMMDD date; null for anything else."""
    return when(
        text.rlike(_COMPACT_DATE_PATTERN),
        regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3"),
    ).try_cast("date")


def clock_hour(hhmm: Column) -> Column:
    """Extract the hour from an HHMM time, rounding down: 859 gives 8, 2400 gives 24 and null gives -1."""
    return coalesce(floor(hhmm / 100).cast("int"), lit(UNKNOWN_HOUR))


def is_valid_hhmm(hhmm: Column) -> Column:
    """Return whether an HHMM value is a valid time, accepting 2400 as end-of-day midnight."""
    return hhmm.between(0, 2400) & (hhmm % 100 < 60)


def local_time(date: Column, hhmm: Column) -> Column:
    """Combine a date and an HHMM time into a ``timestamp_ntz``; null if the time is invalid."""
    minutes = when(is_valid_hhmm(hhmm), floor(hhmm / 100) * 60 + hhmm % 100)
    return timestamp_add("MINUTE", minutes, date.cast("timestamp_ntz"))


def epoch_hour(date: Column, hour: Column) -> Column:
    """Return the epoch hour of a date and hour interpreted as UTC; null for hours outside 0 to 23."""
    return when(hour.between(0, 23), unix_date(date) * 24 + hour)


def to_epoch_hour(timestamp: Column) -> Column:
    """Return the epoch hour that contains a timestamp."""
    return floor(unix_seconds(timestamp) / 3600).try_cast("int")


def epoch_hour_to_timestamp(hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp_seconds(hour.cast("long") * 3600)


def epoch_hour_to_date(hour: Column) -> Column:
    """Return the UTC date of an epoch hour."""
    return date_from_unix_date(floor(hour / 24).cast("int"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_hour_to_date(to_epoch_hour(timestamp))


def month_start(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def add_minutes(timestamp: Column, minutes: int) -> Column:
    """Add elapsed minutes to a timestamp, unaffected by daylight saving time in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + minutes * 60_000_000)
