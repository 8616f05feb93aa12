"""Validation reports for a monthly run: delay-by-weather crosstabs and ingest coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when, zeroifnull

from crosswind.functions.delays import is_delayed
from crosswind.functions.times import epoch_hour_to_date, month_start
from crosswind.operators.flights import ENDS, explode_endpoints
from crosswind.operators.hour_masks import with_reading_counts

# Typical range for the percentage of flights in bad weather during winter.
TYPICAL_SHARE_RANGE_PCT = (10, 15)


def crosstab(flagged: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows as ``not_delayed`` and ``delayed`` for each ``bad_wx_flag``. An empty cell is 0."""
    delayed = is_delayed(col("arr_delay"))
    return flagged.groupBy(*group_cols, "bad_wx_flag").agg(
        count_if(~delayed).alias("not_delayed"), count_if(delayed).alias("delayed")
    )


def build_monthly_crosstab(flights: DataFrame, reading_counts: DataFrame) -> DataFrame:
    """Compute the ``crosstab`` of each month's enriched rows from ``reading_counts``, without building those rows.

    Each flight fans out to (origin readings * destination readings) enriched rows, of which
    (good origin readings * good destination readings) are in good weather.
    """
    for endpoint in ENDS:
        flights = with_reading_counts(flights, reading_counts, endpoint)
    # An endpoint with no readings counts as one good-weather reading.
    pair_count_sql = " * ".join(
        f"greatest({endpoint}_readings, 1)" for endpoint in ENDS
    )
    good_count_sql = " * ".join(
        f"if({endpoint}_readings = 0, 1, {endpoint}_good)" for endpoint in ENDS
    )
    by_month = flights.selectExpr(
        "month", "delayed", f"{pair_count_sql} AS pairs", f"{good_count_sql} AS good"
    ).groupBy("month")
    return (
        by_month.agg(
            expr("sum(if(delayed, 0, good)) AS good_not_delayed"),
            expr("sum(if(delayed, good, 0)) AS good_delayed"),
            expr("sum(if(delayed, 0, pairs - good)) AS bad_not_delayed"),
            expr("sum(if(delayed, pairs - good, 0)) AS bad_delayed"),
        )
        .selectExpr(
            "month",
            "stack(2, 0, good_not_delayed, good_delayed, 1, bad_not_delayed, bad_delayed)"
            " AS (bad_wx_flag, not_delayed, delayed)",
        )
        .filter("not_delayed + delayed > 0")
    )


def compute_bad_weather_share(crosstab_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the bad-weather percentage from ``crosstab`` rows and classify it as low, usual or high for winter."""
    row_count = col("not_delayed") + col("delayed")
    share, (lower_bound, upper_bound) = col("share_pct"), TYPICAL_SHARE_RANGE_PCT
    return (
        crosstab_df.groupBy(*group_cols)
        .agg(
            F.sum(row_count).alias("enriched_rows"),
            F.sum(row_count * col("bad_wx_flag")).alias("bad_rows"),
        )
        .withColumn("share_pct", 100 * col("bad_rows") / col("enriched_rows"))
        .withColumn(
            "verdict",
            when(share < lower_bound, "low")
            .when(share > upper_bound, "high")
            .otherwise("usual"),
        )
    )


def get_airport_months(flights: DataFrame) -> DataFrame:
    """Count ``departures`` per ``month`` and ``airport``, for every origin and destination including null."""
    return (
        explode_endpoints(flights)
        .groupBy("month", "airport")
        .agg(expr("count_if(flight_end = 'origin') AS departures"))
    )


def compute_ingest_coverage(
    airport_months: DataFrame, stations: DataFrame, hourly_counts: DataFrame
) -> DataFrame:
    """Count each month's flights, airports, airports with a station, airports with weather, and readings.

    ``airport_months`` comes from ``get_airport_months``. Each row of ``hourly_counts`` has a ``station``, an
    ``epoch_hour`` and a ``readings`` count.
    """
    mapped_airports = stations.selectExpr("airport", "true AS mapped")
    month = month_start(epoch_hour_to_date(col("epoch_hour"))).alias("month")
    monthly_counts = hourly_counts.groupBy(month, col("station").alias("airport")).agg(
        F.sum("readings").alias("readings")
    )
    return (
        airport_months.join(mapped_airports, "airport", "left")
        .join(monthly_counts, ["month", "airport"], "left")
        .groupBy("month")
        .agg(
            F.sum("departures").alias("flights"),
            count("airport").alias("airports"),
            count("mapped").alias("mapped_airports"),
            count("readings").alias("airports_with_weather"),
            zeroifnull(F.sum("readings")).alias("weather_rows"),
        )
    )
