"""Aircraft rotations: how delays and weather effects propagate across an aircraft's legs within a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    last,
    least,
    lit,
    struct,
    when,
)

from crosswind.operators.ranking import top_n_per_group

_AIRCRAFT_DAY_KEY = ("tail_std", "flight_date")


def _aircraft_day_window() -> WindowSpec:
    return Window.partitionBy(*_AIRCRAFT_DAY_KEY).orderBy("crs_dep_time")


def link_consecutive_legs(flagged: DataFrame) -> DataFrame:
    """Add ``linked``, true when a leg's origin is the destination of the aircraft's previous leg that day.

    Legs are first deduplicated by tail number and scheduled time, keeping the last record. This bounds each
    window partition to one leg per minute of the day, however many records share a tail number.
    """
    scheduled_flights = flagged.filter(
        "tail_std IS NOT NULL AND sched_local IS NOT NULL"
    )
    legs = top_n_per_group(
        scheduled_flights, [*_AIRCRAFT_DAY_KEY, "crs_dep_time"], [desc("row_ord")], 1
    ).drop("rank")
    return legs.withColumn(
        "linked",
        coalesce(lag("dest").over(_aircraft_day_window()) == col("origin"), lit(False)),
    )


def knock_on_delays(flagged: DataFrame) -> DataFrame:
    """Return each linked leg with its previous leg and the minutes of departure delay inherited from it."""
    window = _aircraft_day_window()
    prev_arr_delay = lag("arr_delay").over(window)
    dep_delay = col("dep_delay")
    both_not_null = prev_arr_delay.isNotNull() & dep_delay.isNotNull()
    return (
        link_consecutive_legs(flagged)
        .select(
            "row_ord",
            "tail_std",
            lag("row_ord").over(window).alias("previous_row_ord"),
            lag("bad_wx_flag").over(window).alias("previous_flag"),
            "bad_wx_flag",
            when(
                both_not_null, greatest(least(prev_arr_delay, dep_delay), lit(0.0))
            ).alias("inherited_minutes"),
            "linked",
        )
        .filter("linked")
        .drop("linked")
    )


def find_delay_chains(flagged: DataFrame) -> DataFrame:
    """Summarize each chain of linked delayed legs, counting good-weather legs whose delay began in bad weather."""
    window = _aircraft_day_window()
    continues_chain = col("linked") & lag("delayed").over(window)
    root_leg = when(~col("continues_chain"), struct("row_ord", "origin", "bad_wx_flag"))
    return (
        link_consecutive_legs(flagged)
        .withColumn("continues_chain", continues_chain)
        .filter("delayed")
        .withColumn("root", last(root_leg, ignorenulls=True).over(window))
        .groupBy(
            col("root.row_ord").alias("root_row_ord"),
            *_AIRCRAFT_DAY_KEY,
            col("root.origin").alias("root_origin"),
            col("root.bad_wx_flag").alias("root_flag"),
        )
        .agg(
            count("*").alias("legs"),
            F.sum("arr_delay").alias("delay_minutes"),
            expr(
                "count_if(root.bad_wx_flag = 1 AND bad_wx_flag = 0) AS hidden_weather_legs"
            ),
        )
    )
