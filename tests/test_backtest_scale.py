"""Tests that the backtest trains the models for all months in shared passes over the data, using synthetic flights."""

import random
from datetime import date

import pytest

from crosswind.models import classifier
from tests.helpers import make_df, collect_sorted_rows

SCHEMA = (
    "month date, carrier string, origin string, dest string, manufacturer string, model string, weekday int, hour int,"
    " origin_score int, dest_score int, wind_kt double, precip_1hr_mm_tenths bigint, route_delay_rate double, late int"
)


def make_features_df(spark, flights):
    return (
        make_df(spark, SCHEMA, flights)
        .selectExpr("*", "late = 1 AS delayed")
        .coalesce(1)
    )


def test_backtest_shares_jobs_across_months_and_matches_standalone_fit(spark, out):
    rng = random.Random(0)

    def generate_flight(month):
        carrier = rng.choice(["Q", "R", None])
        wind_kt = rng.choice([None, 0.0, 1.0, 20.0, 45.0])
        is_late = (
            rng.random() < 0.1 + 0.03 * month * (carrier == "Q") + (wind_kt or 0) / 100
        )
        return {
            "month": date(2023, month, 1),
            "carrier": carrier,
            "wind_kt": wind_kt,
            "hour": 7,
            "late": int(is_late),
        }

    features_df = make_features_df(
        spark, [generate_flight(month) for month in range(1, 13) for _ in range(100)]
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "backtest")
    try:
        last_fold = max(classifier.backtest(features_df).collect())
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("backtest")) < 50
    )

    model = classifier.save_and_reload_model(
        classifier.fit_delay_model(
            features_df.filter(features_df.month < last_fold.month)
        ),
        out,
    )
    scored_df = classifier.with_risk(
        features_df.filter(features_df.month == last_fold.month), model
    )
    assert last_fold.brier == pytest.approx(
        scored_df.selectExpr("avg(pow(risk - int(delayed), 2))").first()[0], abs=1e-4
    )
    assert (last_fold.train_flights, last_fold.test_flights) == (1100, 100)


def test_single_class_training_data_predicts_that_class(spark):
    flights = [
        {"month": date(2023, month, 1), "late": late}
        for month, late in [(1, 0), (1, 0), (2, 1), (2, 0)]
    ]
    assert collect_sorted_rows(
        classifier.backtest(make_features_df(spark, flights)), "brier", "auc"
    ) == [(0.5, 0.5)]
