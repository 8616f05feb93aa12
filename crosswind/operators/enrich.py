"""Enrich flights with origin and destination weather and with aircraft details.

Both endpoints are joined on the scheduled departure hour, which is the flight's ``epoch_hour``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from crosswind.functions.delays import bad_weather_flag
from crosswind.operators.aircraft import AIRCRAFT_FIELDS, with_aircraft
from crosswind.operators.flights import ENDS
from crosswind.operators.hour_masks import with_hour_score, with_reading_counts
from crosswind.sources.schemas import FLIGHT_FIELDS

WEATHER_ENRICHED_COLUMNS = (
    *FLIGHT_FIELDS,
    "flight_date",
    "hour",
    "station",
    "wx_score",
    "station_destwx",
    "wx_score_destwx",
    "bad_wx_flag",
)
ENRICHED_COLUMNS = (*WEATHER_ENRICHED_COLUMNS, "tail_std", *AIRCRAFT_FIELDS)

_ENDPOINT_SUFFIXES = {"origin": "", "dest": "_destwx"}


def join_readings(flights: DataFrame, counts: DataFrame, endpoint: str) -> DataFrame:
    """Add ``station`` and ``wx_score`` for every reading at one endpoint, suffixed ``_destwx`` for the destination.

    ``counts`` comes from ``reading_counts``. As in a left join, duplicate station-hours produce one row each, and
    flights without a reading are kept with nulls.
    """
    readings_col = f"{endpoint}_readings"
    good_col = f"{endpoint}_good"
    station_col, score_col = (
        name + _ENDPOINT_SUFFIXES[endpoint] for name in ("station", "wx_score")
    )
    return (
        with_reading_counts(flights, counts, endpoint)
        .withColumn(
            "nth", expr(f"explode(sequence(least({readings_col}, 1), {readings_col}))")
        )
        .selectExpr(
            "*",
            f"if(nth > 0, {endpoint}, NULL) AS {station_col}",
            f"if(nth > 0, int(nth > {good_col}), NULL) AS {score_col}",
        )
        .drop(readings_col, good_col, "nth")
    )


def enrich_flights(
    flights: DataFrame, counts: DataFrame, aircraft: DataFrame | None = None
) -> DataFrame:
    """Build the monthly job's output: one row per flight and pair of readings, with aircraft if a lookup is given.

    UTC-aligned flights keep ``sched_utc`` as the last column.
    """
    utc_cols = {"sched_utc"}.intersection(flights.columns)
    joined = join_readings(join_readings(flights, counts, "origin"), counts, "dest")
    flagged = joined.withColumn(
        "bad_wx_flag", bad_weather_flag(col("wx_score"), col("wx_score_destwx"))
    )
    if aircraft is None:
        return flagged.select(*WEATHER_ENRICHED_COLUMNS, *utc_cols)
    return with_aircraft(flagged, aircraft).select(*ENRICHED_COLUMNS, *utc_cols)


def flag_flights(
    flights: DataFrame, masks: DataFrame, hour_col: str = "epoch_hour"
) -> DataFrame:
    """Add ``origin_score``, ``dest_score`` and ``bad_wx_flag`` from ``score_masks``. No rows are added or dropped."""
    for endpoint in ENDS:
        flights = with_hour_score(
            flights, masks, f"{endpoint}_score", endpoint, hour_col
        )
    return flights.withColumn(
        "bad_wx_flag", bad_weather_flag(col("origin_score"), col("dest_score"))
    )


def backfill_missing_scores(flagged: DataFrame, masks: DataFrame) -> DataFrame:
    """Backfill null scores from late-arriving weather data and recompute ``bad_wx_flag``.

    Existing scores are never overwritten. ``filled`` marks the flights that gained a score, and ``old_flag`` holds
    the previous flag.
    """
    previous = flagged.withColumnsRenamed(
        {
            "bad_wx_flag": "old_flag",
            **{f"{endpoint}_score": f"old_{endpoint}" for endpoint in ENDS},
        }
    )
    is_backfilled = " OR ".join(
        f"(old_{endpoint} IS NULL AND {endpoint}_score IS NOT NULL)"
        for endpoint in ENDS
    )
    return (
        flag_flights(previous, masks)
        .withColumn("filled", expr(is_backfilled))
        .withColumns(
            {
                f"{endpoint}_score": coalesce(f"old_{endpoint}", f"{endpoint}_score")
                for endpoint in ENDS
            }
        )
        .withColumn(
            "bad_wx_flag", bad_weather_flag(col("origin_score"), col("dest_score"))
        )
        .drop("old_origin", "old_dest")
    )


def get_backfilled_flights(backfilled: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the flights that gained a score in ``backfill_missing_scores``, with their old and new flags."""
    output_exprs = ("old_flag", "bad_wx_flag AS new_flag", *extra_cols)
    return backfilled.filter("filled").selectExpr(
        "row_ord", "flight_date", "origin_score", "dest_score", *output_exprs
    )
