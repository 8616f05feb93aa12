"""Queries that train and evaluate flight delay models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crosswind.catalog import Catalog
from crosswind.jobs import training
from crosswind.models import classifier, clusters, effects, features, odds
from crosswind.operators.weather import compute_monthly_climate
from crosswind.sources.storage import write_table
from crosswind.sources.workspace import new_scratch_path

# Train/test split date: earlier flights form the training set and the rest form the test set.
DEFAULT_TEST_FROM = date(2024, 1, 1)


def _features(spark: SparkSession, data_dir: str, test_from: date) -> DataFrame:
    catalog = Catalog(spark, data_dir)
    return features.delay_features(
        catalog.flights, catalog.readings, catalog.aircraft, test_from
    )


def delay_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: date = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Write the feature table for delay models: each flight's weather, carrier, route, aircraft and label."""
    features_df = _features(spark, data_dir, test_from).select(
        *features.FEATURE_COLUMNS
    )
    return write_table(
        features_df, f"{out_dir or new_scratch_path(spark, 'model')}/features"
    )


def delay_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: date = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Train a classifier for arrival delays over 30 minutes and return each test flight's predicted probability."""
    out_dir = out_dir or new_scratch_path(spark, "model")
    predictions = training.train_and_score(
        _features(spark, data_dir, test_from), out_dir
    )
    training.report_auc(predictions, out_dir)
    return predictions.select("row_ord", "delayed", "risk")


def delay_risk_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: date = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Write the predicted delay risk of each aircraft, route and carrier."""
    out_dir = out_dir or new_scratch_path(spark, "model")
    predictions = training.train_and_score(
        _features(spark, data_dir, test_from), out_dir
    )
    return write_table(classifier.risk_scores(predictions), f"{out_dir}/risk_scores")


def delay_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the delay model against a constant baseline, predicting each month from the preceding months."""
    return classifier.backtest(_features(spark, data_dir, DEFAULT_TEST_FROM))


def weather_delay_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the odds ratios of a late arrival for bad weather at the origin and destination."""
    return odds.fit_delay_odds_ratios(Catalog(spark, data_dir).flagged_flights)


def bad_weather_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the minutes of bad-weather delay attributable to each carrier, airport and individual aircraft."""
    return effects.fit_delay_effects(Catalog(spark, data_dir).flagged_flights)


def airport_weather_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by their wind, precipitation and cloud profiles."""
    return clusters.cluster_airports(
        compute_monthly_climate(Catalog(spark, data_dir).readings)
    )
