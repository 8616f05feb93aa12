"""Weather unit conversions, station identifiers and bad-weather classification rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    nullif,
    when,
)

# The sentinel that stations report for a missing measurement, and the conversion factor from m/s to knots.
MISSING_VALUE_SENTINEL = -9999
KNOTS_PER_METRE_PER_SECOND = 1.94384


def null_if_missing(value: Column) -> Column:
    """Replace the missing-value sentinel with null."""
    return nullif(value, lit(MISSING_VALUE_SENTINEL))


def to_knots(wind_ms_tenths: Column) -> Column:
    """Convert tenths of a metre per second to knots."""
    return wind_ms_tenths / 10 * KNOTS_PER_METRE_PER_SECOND


def station_key(usaf: Column, wban: Column) -> Column:
    """Format the USAF and WBAN ids as the station key used in file names and live reports: ``722590-03927``."""
    return when(
        usaf.isNotNull() & wban.isNotNull(), format_string("%06d-%05d", usaf, wban)
    )


def station_file_name(usaf: Column, wban: Column, year: Column) -> Column:
    """Return the name of a station's annual file; null if either station id is null."""
    return concat(station_key(usaf, wban), format_string("-%d.gz", year))


@dataclass(frozen=True)
class WeatherRule:
    """Thresholds for classifying a reading as bad weather. A null measurement skips only its own check.

    The checks use the columns ``wind_ms_tenths``, ``precip_1hr_mm_tenths`` and ``sky_cover_code``.
    """

    wind_limit: float = 30
    precip_limit: int = 0
    sky_limit: int | None = 8
    wind_in_knots: bool = True
    wind_limit_is_bad: bool = False

    def windy(self) -> Column:
        raw_wind = col("wind_ms_tenths")
        wind = to_knots(raw_wind) if self.wind_in_knots else raw_wind
        return (
            wind >= self.wind_limit
            if self.wind_limit_is_bad
            else wind > self.wind_limit
        )

    def wet(self) -> Column:
        return col("precip_1hr_mm_tenths") > self.precip_limit

    def overcast(self) -> Column:
        return (
            lit(False)
            if self.sky_limit is None
            else col("sky_cover_code") >= self.sky_limit
        )

    def is_bad(self) -> Column:
        return coalesce(self.windy() | self.wet() | self.overcast(), lit(False))

    def score(self) -> Column:
        """Return 1 for a bad-weather reading, else 0."""
        return self.is_bad().cast("int")


# Wind over 30 knots, any precipitation, or an overcast sky.
CURRENT_RULE = WeatherRule()
# Legacy outputs compared the unconverted wind speed with 30, so anything over 3 m/s counted as bad weather.
LEGACY_RULE = WeatherRule(wind_in_knots=False)
# The rule as documented for users: wind of 25 knots or more, or any precipitation.
DOCUMENTED_RULE = WeatherRule(wind_limit=25, sky_limit=None, wind_limit_is_bad=True)
