"""Queries on the impact of bad weather on airports, routes, carriers and aircraft."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crosswind.catalog import Catalog
from crosswind.operators import dashboard, fleet, impact
from crosswind.operators.aircraft import with_aircraft
from crosswind.sources.storage import PartitionedTable, with_year_month, write_table
from crosswind.sources.workspace import materialize_lookup, new_scratch_path


def airport_weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of local weather on each airport's departure and arrival delay rates, per month."""
    return impact.compute_airport_impact(Catalog(spark, data_dir).flagged_flights)


def route_weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each route's bad weather by endpoint and compute the delay it adds."""
    return impact.compute_route_impact(Catalog(spark, data_dir).flagged_flights)


def carrier_weather_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers within each month by bad-weather delay rate, lowest first."""
    return impact.rank_carriers(Catalog(spark, data_dir).flagged_flights)


def reliable_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five scheduled flights from each airport that are most reliable in bad weather."""
    return impact.rank_reliable_services(Catalog(spark, data_dir).flagged_flights)


def consistently_adverse_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes whose weekly bad-weather exposure is consistently above that of the whole network."""
    return impact.find_adverse_routes(Catalog(spark, data_dir).flagged_flights)


def airport_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather exposure and delay by airport, weekday and hour."""
    return impact.build_hourly_heatmap(Catalog(spark, data_dir).flagged_flights)


def daily_airport_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily bad-weather and delay metrics per airport, with a trailing seven-day window."""
    return impact.compute_daily_trend(Catalog(spark, data_dir).flagged_flights)


def adjusted_weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's excess delays in bad weather, stratified by airport, month and hour."""
    return impact.compute_adjusted_effect(Catalog(spark, data_dir).flagged_flights)


def worst_airport_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten airport-days with the most delay in bad weather."""
    return impact.worst_days(Catalog(spark, data_dir).flagged_flights)


def aircraft_model_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bad-weather exposure and the bad-weather delay rate for each aircraft model."""
    catalog = Catalog(spark, data_dir)
    return fleet.compute_model_exposure(catalog.flagged_flights, catalog.aircraft)


def tail_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each aircraft's arrival reliability in bad weather with others from the same manufacturer."""
    catalog = Catalog(spark, data_dir)
    return fleet.compute_tail_reliability(catalog.flagged_flights, catalog.aircraft)


def approx_distinct_aircraft(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct aircraft departing each airport in bad weather, monthly and overall, from stored sketches."""
    sketches = fleet.aircraft_sketches(Catalog(spark, data_dir).flagged_flights)
    table = PartitionedTable(
        spark,
        f"{out_dir or new_scratch_path(spark, 'sketches')}/aircraft_sketches",
        files_per_partition=1,
    )
    table.replace(with_year_month(sketches, col("month")))
    return fleet.estimate_distinct_aircraft(table.read())


def dashboard_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a summary cube over month, airport, carrier and manufacturer for dashboard drill-down."""
    catalog = Catalog(spark, data_dir)
    cube = dashboard.build_summary_cube(
        with_aircraft(catalog.flagged_flights, materialize_lookup(catalog.aircraft))
    )
    return write_table(
        cube, f"{out_dir or new_scratch_path(spark, 'dashboard')}/summary"
    )


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact arrival delay percentiles per carrier, in good and bad weather."""
    return dashboard.exact_delay_percentiles(
        Catalog(spark, data_dir).flagged_flights, "carrier", "bad_wx_flag"
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate arrival delay percentiles per origin airport, in good and bad weather."""
    flagged = Catalog(spark, data_dir).flagged_flights.filter("origin IS NOT NULL")
    return dashboard.approximate_delay_quantiles(flagged, "origin", "bad_wx_flag")


def dashboard_preview_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small weighted sample of flights that keeps small airports and rare bad weather represented."""
    return dashboard.preview_sample(Catalog(spark, data_dir).flagged_flights)
