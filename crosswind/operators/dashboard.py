"""Flight summaries for dashboards: an aggregate cube, delay percentiles and a preview sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    ceil,
    col,
    concat_ws,
    count,
    expr,
    floor,
    grouping,
    least,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from crosswind.functions.delays import (
    bad_weather_delayed_count,
    bad_weather_flight_count,
    delayed_flight_count,
    flight_count,
    totals,
)
from crosswind.operators.ranking import (
    join_null_safe,
    top_n_per_group,
    with_cumulative_weight,
)
from crosswind.sources.workspace import materialize

DIMENSIONS = ("month", "origin", "carrier", "manufacturer")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_summary_cube(flights_with_aircraft: DataFrame) -> DataFrame:
    """Aggregate all 16 grouping sets of ``DIMENSIONS``. ``grouped_by`` distinguishes rollup nulls from real ones."""
    count_cols = ("flights", "bad_flights", "delayed_flights", "bad_delayed")
    # The cube expands each input row 16 times, so pre-aggregate to the finest grain first.
    pre_aggregated = flights_with_aircraft.groupBy(*DIMENSIONS).agg(
        flight_count(),
        bad_weather_flight_count(),
        delayed_flight_count(),
        bad_weather_delayed_count(),
        F.sum("arr_delay").alias("minutes"),
        count("arr_delay").alias("arrivals"),
    )
    grouping_set = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in DIMENSIONS)
    )
    return (
        pre_aggregated.cube(*DIMENSIONS)
        .agg(grouping_set.alias("subset"), *totals(*count_cols, "minutes", "arrivals"))
        .selectExpr(
            "if(subset = '', 'all', subset) AS grouped_by",
            *DIMENSIONS,
            *count_cols,
            "try_divide(minutes, arrivals) AS mean_arr_delay",
        )
    )


def exact_delay_percentiles(flagged: DataFrame, *group_cols: str) -> DataFrame:
    """Compute exact, linearly interpolated ``QUANTILES`` of arrival delay per group.

    Values are looked up by position in a cumulative histogram, so no task has to hold all of a group's delays.
    """
    arr_delay = col("arr_delay")
    histogram = materialize(
        flagged.filter(arr_delay.isNotNull()).groupBy(*group_cols, "arr_delay").count()
    )
    cumulative = with_cumulative_weight(
        histogram, group_cols, "arr_delay", "count", band=floor(asinh(arr_delay) * 16)
    )

    def value_at(position: Column) -> Column:
        return F.max(when(col("below") <= position, arr_delay))

    def quantile(probability: float) -> Column:
        position = probability * (col("total") - 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative.groupBy(*group_cols).agg(
        F.sum("count").alias("flights"),
        *(quantile(probability).alias(name) for name, probability in QUANTILES.items()),
        F.max(arr_delay).alias("max_delay"),
    )


def approximate_delay_quantiles(
    flagged: DataFrame, *group_cols: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate ``QUANTILES`` of arrival delay per group with mergeable sketches. Each is an observed value."""
    estimates = percentile_approx(
        "arr_delay", list(QUANTILES.values()), int(1 / rank_error)
    )
    return (
        flagged.filter("arr_delay IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            flight_count(),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def preview_sample(
    flagged: DataFrame, per_stratum: int = 200, seed: int = 0
) -> DataFrame:
    """Return a deterministic, weighted stratified sample of up to ``per_stratum`` flights per origin and weather flag.

    Each stratum's sample is allocated proportionally between delayed and non-delayed flights, with randomised
    rounding. Every flight in a stratum therefore has the same inclusion probability, and the sampled delay
    count is off by less than one row.
    """
    stratum_cols = ["origin", "bad_wx_flag"]
    quotas = (
        flagged.groupBy(stratum_cols)
        .agg(flight_count(), delayed_flight_count())
        .withColumn("draws", least("flights", lit(per_stratum)))
        .withColumn("lot", pmod(xxhash64(lit(seed), *stratum_cols), col("flights")))
        .withColumn(
            "delayed_draws", expr("(draws * delayed_flights + lot) div flights")
        )
    )
    hashed = flagged.select(
        "row_ord",
        *stratum_cols,
        "delayed",
        xxhash64(lit(seed), "row_ord").alias("ticket"),
    )
    candidates = top_n_per_group(
        hashed, [*stratum_cols, "delayed"], ["ticket", "row_ord"], per_stratum
    )
    return (
        join_null_safe(candidates, quotas, stratum_cols)
        .filter("rank <= if(delayed, delayed_draws, draws - delayed_draws)")
        .selectExpr("row_ord", *stratum_cols, "delayed", "flights / draws AS weight")
    )
