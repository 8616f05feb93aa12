"""Queries for weather scoring rules, airport climate and bad-weather spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosswind.catalog import Catalog
from crosswind.functions.weather import CURRENT_RULE, DOCUMENTED_RULE, LEGACY_RULE
from crosswind.operators import rules, spells
from crosswind.operators.stations import get_airport_coordinates
from crosswind.operators.weather import compute_monthly_climate
from crosswind.sources.workspace import materialize


def compare_weather_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current, legacy and documented bad-weather rules and the delays that each one flags."""
    catalog = Catalog(spark, data_dir)
    rules_by_column = {
        "current_flag": CURRENT_RULE,
        "legacy_flag": LEGACY_RULE,
        "documented_flag": DOCUMENTED_RULE,
    }
    return rules.compare_rules(catalog.flights, catalog.readings, rules_by_column)


def weather_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weather/delay crosstab for 45 combinations of wind, precipitation and sky cover thresholds."""
    catalog = Catalog(spark, data_dir)
    return rules.sweep_thresholds(catalog.flights, catalog.readings)


def delay_by_weather_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delays and cancellations by wind, precipitation and cloud, individually and in combination."""
    catalog = Catalog(spark, data_dir)
    return rules.summarize_delays_by_cause(catalog.flights, catalog.readings)


def weather_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each airport's departure delay with wind, precipitation, cloud and temperature."""
    catalog = Catalog(spark, data_dir)
    return rules.compute_delay_correlation(catalog.flights, catalog.readings)


def airport_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and causes of bad weather per airport and month."""
    return compute_monthly_climate(Catalog(spark, data_dir).readings)


def bad_weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's spells of consecutive bad-weather hours and count the departures during them."""
    catalog = Catalog(spark, data_dir)
    spells_df = spells.find_bad_weather_spells(
        catalog.flights, materialize(catalog.weather_masks)
    )
    return spells_df.select(
        "station",
        "spell_start",
        "spell_end",
        "hours",
        "departures",
        "delayed_departures",
    )


def recovery_after_bad_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly each airport's departures recover in the twelve hours after bad weather."""
    catalog = Catalog(spark, data_dir)
    return spells.compute_delay_recovery(catalog.flights, catalog.weather_lookup)


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bad-weather spells at neighbouring airports into storm systems and report the flights each affected."""
    catalog = Catalog(spark, data_dir)
    masks = materialize(catalog.weather_masks)
    airports_with_weather = masks.selectExpr("station AS airport").distinct()
    coordinates = get_airport_coordinates(catalog.table("station_history")).join(
        airports_with_weather, "airport"
    )
    return spells.find_storm_systems(
        spells.find_bad_weather_spells(catalog.flights, masks), coordinates
    )
