"""Join station readings to airports, then score and aggregate them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, pmod, substring, when

from crosswind.functions.times import epoch_hour_to_date, month_start
from crosswind.functions.weather import CURRENT_RULE, WeatherRule, station_key
from crosswind.sources.weather_files import parse_valid_readings

HOURLY_COLUMNS = ("flight_date", "hour", "station", "wx_score", "ts_utc")

_HOURLY_MEASURES = (
    "temp_c_tenths",
    "wind_ms_tenths",
    "wind_kt",
    "sky_cover_code",
    "precip_1hr_mm_tenths",
)


def get_airports_by_station_key(stations: DataFrame) -> DataFrame:
    """Return the station map as a lookup from ``station_key`` to ``station``, the airport code."""
    key = station_key(col("usaf"), col("wban"))
    return stations.select(key.alias("station_key"), col("airport").alias("station"))


def with_utc_keys(readings: DataFrame) -> DataFrame:
    """Add each reading's UTC ``flight_date``, ``month`` and ``hour``, named to match the flight columns."""
    epoch_hour = col("epoch_hour")
    utc_date = epoch_hour_to_date(epoch_hour)
    return readings.withColumns(
        {
            "flight_date": utc_date,
            "month": month_start(utc_date),
            "hour": pmod(epoch_hour, 24),
        }
    )


def join_airports(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Join each reading to every airport mapped to its station, with the airport code as ``station``."""
    return with_utc_keys(
        readings.join(
            stations.withColumnRenamed("airport", "station"), ["usaf", "wban"]
        )
    )


def parse_airport_readings(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Like ``join_airports``, but for raw lines. Joins first so that unmapped stations are never parsed."""
    keyed_lines = lines.withColumn("station_key", substring("file_name", 1, 12))
    return with_utc_keys(
        parse_valid_readings(
            keyed_lines.join(get_airports_by_station_key(stations), "station_key")
        )
    )


def with_weather_score(
    readings: DataFrame, rule: WeatherRule = CURRENT_RULE
) -> DataFrame:
    """Add ``wx_score``: 1 for a bad-weather reading, otherwise 0."""
    return readings.withColumn("wx_score", rule.score())


def aggregate_hourly_max(readings: DataFrame) -> DataFrame:
    """Return the maximum reported value of each measure per ``station`` and ``epoch_hour``."""
    return readings.groupBy("station", "epoch_hour").agg(
        *(expr(f"max({m}) AS {m}") for m in _HOURLY_MEASURES)
    )


def compute_monthly_climate(
    readings: DataFrame, rule: WeatherRule = CURRENT_RULE
) -> DataFrame:
    """Summarize bad-weather hours by cause, temperature, wind and precipitation per airport and UTC month."""
    precipitation = col("precip_1hr_mm_tenths")
    return (
        aggregate_hourly_max(readings)
        .groupBy(
            "station", month_start(epoch_hour_to_date(col("epoch_hour"))).alias("month")
        )
        .agg(
            count("*").alias("hours"),
            count_if(rule.windy()).alias("windy_hours"),
            count_if(rule.wet()).alias("wet_hours"),
            count_if(rule.overcast()).alias("overcast_hours"),
            count_if(rule.is_bad()).alias("bad_hours"),
            (avg("temp_c_tenths") / 10).alias("mean_temp_c"),
            F.max("wind_kt").alias("max_wind_kt"),
            (F.sum(when(precipitation < 0, 0).otherwise(precipitation)) / 10).alias(
                "precip_mm"
            ),
        )
    )
