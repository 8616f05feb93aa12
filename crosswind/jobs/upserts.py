"""Upsert late-arriving, duplicate and corrected data into the flight, weather and flag tables.

Each function is idempotent and rewrites only the monthly partitions affected by its batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from crosswind.functions.times import utc_date
from crosswind.operators.enrich import backfill_missing_scores, get_backfilled_flights
from crosswind.operators.flights import filter_dated_flights, filter_undated_records
from crosswind.operators.hour_masks import score_masks
from crosswind.operators.ranking import latest_per_key
from crosswind.session import run_concurrently
from crosswind.sources.storage import YEAR_MONTH, PartitionedTable, with_year_month
from crosswind.sources.workspace import materialize_lookup, materialize

# Flights have no id, so these columns form the natural key. They are compared with null-safe equality.
FLIGHT_KEY_COLUMNS = (
    "flight_date",
    "op_unique_carrier",
    "tail_std",
    "origin",
    "dest",
    "crs_dep_time",
)
MERGED_COLUMNS = (
    "row_ord",
    *FLIGHT_KEY_COLUMNS,
    "dep_time",
    "dep_delay",
    "arr_delay",
    "loaded_at",
    "first_loaded_at",
)

FLAG_COLUMNS = (
    "row_ord",
    "flight_date",
    "hour",
    "origin_score",
    "dest_score",
    "bad_wx_flag",
    "delayed",
)


def upsert_flight_records(batch_df: DataFrame, out_dir: str) -> PartitionedTable:
    """Upsert a batch of flight records into ``merged_flights``, keeping the most recently loaded record per flight.

    Records without a parseable date are quarantined in ``undated_loads``, partitioned by load month.
    """
    spark = batch_df.sparkSession
    undated_df = with_year_month(
        filter_undated_records(batch_df), utc_date(col("loaded_at"))
    )
    dated_df = (
        filter_dated_flights(batch_df)
        .withColumn("first_loaded_at", col("loaded_at"))
        .select(*MERGED_COLUMNS)
    )
    flights_table = PartitionedTable(
        spark, f"{out_dir}/merged_flights", files_per_partition=4
    )
    quarantine_table = PartitionedTable(
        spark, f"{out_dir}/undated_loads", files_per_partition=1
    )
    run_concurrently(
        spark,
        lambda: flights_table.merge(
            with_year_month(dated_df, col("flight_date")), _get_latest_records
        ),
        lambda: quarantine_table.merge(undated_df, DataFrame.distinct),
    )
    return flights_table


def _get_latest_records(rows: DataFrame) -> DataFrame:
    return latest_per_key(
        rows,
        [*YEAR_MONTH, *FLIGHT_KEY_COLUMNS],
        ["loaded_at", "row_ord"],
        lowest=["first_loaded_at"],
    )


def merge_weather_hours(
    table: PartitionedTable, weather_df: DataFrame, source: str
) -> None:
    """Upsert ``station``, ``ts_utc`` and ``wx_score`` rows, keeping one row per station and hour.

    ``source`` is 'file' or 'live'. The batch's maximum score for an hour overwrites the previous score from the same
    source. Annual files take precedence over live reports, whose score is retained in ``live_score``.
    """
    sources = ("file", "live")
    if source not in sources:
        raise ValueError(f"source must be one of {sources}")
    score_exprs = [
        f"{'wx_score' if name == source else 'int(NULL)'} AS {name}_score"
        for name in sources
    ]
    df = with_year_month(
        weather_df.selectExpr("station", "ts_utc", *score_exprs),
        utc_date(col("ts_utc")),
    )
    df = df.withColumn("is_new", lit(True))
    if table.exists():
        df = materialize(df)
        df = df.unionByName(
            table.read_for_update(df)
            .withColumn("is_new", lit(False))
            .select(df.columns)
        )
    merged_df = df.groupBy(*YEAR_MONTH, "station", "ts_utc").agg(
        *(
            expr(
                f"coalesce(max(if(is_new, {s}_score, NULL)), max({s}_score)) AS {s}_score"
            )
            for s in sources
        )
    )
    table.rewrite(
        merged_df.selectExpr(
            "*",
            "coalesce(file_score, live_score) AS wx_score",
            "if(file_score IS NULL, 'live', 'file') AS source",
        )
    )


def write_flagged_flights(table: PartitionedTable, flagged_df: DataFrame) -> None:
    """Write flagged flights partitioned by month, with the airport and hour columns ``apply_late_weather`` needs."""
    table.replace(
        with_year_month(
            flagged_df.select(*FLAG_COLUMNS, "origin", "dest", "epoch_hour"),
            col("flight_date"),
        )
    )


def apply_late_weather(
    table: PartitionedTable, late_weather_df: DataFrame
) -> DataFrame:
    """Backfill missing scores of stored flights from late-arriving weather, and return the updated flights.

    Reads only the monthly partitions covered by ``late_weather_df``, and rewrites only those with an updated flight.
    """
    existing_df = table.read_for_update(
        with_year_month(late_weather_df, utc_date(col("ts_utc")))
    )
    backfilled_df = backfill_missing_scores(
        existing_df, materialize_lookup(score_masks(late_weather_df))
    )
    updated_df = materialize(get_backfilled_flights(backfilled_df))
    partition_filter = table.in_partitions_of(
        with_year_month(updated_df, col("flight_date"))
    )
    table.rewrite(backfilled_df.filter(partition_filter).select(existing_df.columns))
    return updated_df
