"""Test the models against exact solutions where available, and on held-out flights otherwise."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from crosswind.catalog import Catalog
from crosswind.errors import InputError
from crosswind.models import classifier, clusters, effects, odds
from crosswind.plans.live.queries import stream_delay_risk
from crosswind.plans.modelling import queries
from crosswind.plans.sql import get_sql
from tests.helpers import make_df, collect_sorted_rows, run_sql, written_plans


def rank_auc(risk, delayed):
    n_positive = delayed.sum()
    n_negative = (~delayed).sum()
    return (risk.rank()[delayed].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


@pytest.fixture(scope="module")
def features(medium_dir):
    return run_sql(get_sql("delay_features"), medium_dir).to_pandas()


def test_classifier_on_held_out_flights(spark, medium_dir, features, out):
    scored = queries.delay_classifier(spark, medium_dir, out).toPandas()
    assert sorted(scored.row_ord) == sorted(features.row_ord[features.split == "test"])
    assert rank_auc(scored.risk, scored.delayed) >= 0.60
    assert scored.risk.mean() == pytest.approx(scored.delayed.mean(), abs=0.03)
    assert spark.read.parquet(f"{out}/model_quality").first().auc == pytest.approx(
        rank_auc(scored.risk, scored.delayed)
    )

    schema = spark.read.parquet(f"{out}/features").schema
    unseen_rows = [
        {},
        {
            "carrier": "new",
            "origin": "new",
            "hour": 2**31 - 1,
            "wind_kt": 1e9,
            "precip_1hr_mm_tenths": -7,
        },
    ]
    risks_df = classifier.with_risk(
        spark.createDataFrame(unseen_rows, schema), PipelineModel.load(f"{out}/model")
    )
    assert [0 < row.risk < 1 for row in risks_df.collect()] == [True, True]


def test_fit_rejects_empty_training_set(spark):
    with pytest.raises(InputError):
        classifier.fit_delay_model(spark.range(0))


def test_fit_does_not_write_training_data(spark, out):
    flights_df = spark.range(20, numPartitions=1).selectExpr(
        "string(id % 2) AS carrier", "id % 4 = 0 AS delayed"
    )
    with written_plans() as plans:
        model = classifier.save_and_reload_model(
            classifier.fit_delay_model(flights_df, {"by_carrier": "carrier"}), out
        )
    risks = dict(
        collect_sorted_rows(classifier.with_risk(flights_df, model), "carrier", "risk")
    )
    assert not plans and risks["0"] > 0.25 > risks["1"]


def test_carrier_risk_scores_correlate_with_observed_delay_rates(
    spark, medium_dir, features
):
    scores = queries.delay_risk_scores(spark, medium_dir).toPandas()
    carriers = scores[scores.level == "carrier"].set_index("member")
    observed_rates = (
        features[features.split == "test"].groupby("carrier").delayed.mean()
    )
    assert carriers.observed_rate.to_dict() == pytest.approx(observed_rates.to_dict())
    assert carriers.risk.corr(carriers.observed_rate) >= 0.7
    assert (
        set(scores.level) == {"tail", "route", "carrier"}
        and scores.risk.between(0, 1).all()
    )


def test_risk_scores_match_expected_values_in_all_columns(spark):
    schema = "tail_std string, origin string, dest string, carrier string, bad_wx_flag int, delayed boolean, risk double"
    rows = [
        ("N1", "A", "B", "Q", 1, True, 0.75),
        ("N1", "A", None, "Q", 0, False, 0.25),
    ]
    scored_df = spark.createDataFrame(
        [*rows, (None, "A", "B", "R", 0, True, 0.5)], schema
    )
    assert collect_sorted_rows(classifier.risk_scores(scored_df)) == [
        ("carrier", "Q", 2, 0.5, 0.5, 0.75),
        ("carrier", "R", 1, 1.0, 0.5, None),
        ("route", "A-B", 2, 1.0, 0.625, 0.75),
        ("tail", "N1", 2, 0.5, 0.5, 0.75),
    ]


def test_backtest_beats_constant_baseline(spark, medium_dir, features):
    (metrics,) = queries.delay_model_backtest(spark, medium_dir).collect()
    train_labels, test_labels = (
        features.delayed[features.split == split] for split in ("train", "test")
    )
    assert (metrics.train_flights, metrics.test_flights) == (
        len(train_labels),
        len(test_labels),
    )
    assert metrics.baseline_brier == pytest.approx(
        ((test_labels - train_labels.mean()) ** 2).mean()
    )
    assert metrics.auc >= 0.58 and metrics.brier <= metrics.baseline_brier


def test_backtest_handles_sparse_and_edge_case_months(spark, odd_dir):
    metrics = queries.delay_model_backtest(spark, odd_dir).orderBy("month").toPandas()
    assert len(metrics) == 5 and metrics.brier.between(0, 1).all()
    assert list(metrics.train_flights.diff()[1:]) == list(metrics.test_flights[:-1])


def test_streaming_risk_predicts_late_arrivals(spark, medium_dir):
    risks = stream_delay_risk(spark, medium_dir).toPandas()
    messages, final_status = (
        run_sql(get_sql(name), medium_dir).to_pandas()
        for name in ("stream_flight_messages", "stream_flight_status")
    )
    assert sorted(risks.message_id) == sorted(
        messages.message_id[messages.status == "scheduled"]
    )
    arrived = risks.merge(
        final_status[final_status.status == "arrived"], on="flight_id"
    )
    assert (
        risks.risk.between(0, 1).all()
        and rank_auc(arrived.risk, arrived.arr_delay > 30) >= 0.55
    )


def test_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    rows = [
        ("a", 0.1, 0),
        ("a", 0.5, 0),
        ("a", 0.5, 1),
        ("a", 0.50001, 1),
        ("b", 0.3, 1),
    ]
    scored_df = make_df(spark, "part string, risk double, late int", rows).selectExpr(
        "*", "late = 1 AS delayed"
    )
    assert collect_sorted_rows(classifier.area_under_roc(scored_df, "part")) == [
        ("a", 0.875),
        ("b", None),
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_effects_match_closed_form_ridge_solution(spark, request, folder):
    flagged_df = Catalog(spark, request.getfixturevalue(folder)).flagged_flights
    flights = (
        flagged_df.where("bad_wx_flag = 1")
        .selectExpr("carrier", "origin", "tail_std AS tail", "arr_delay")
        .toPandas()
        .dropna()
    )
    design = pd.get_dummies(
        flights[["carrier", "origin", "tail"]], prefix_sep=":", dtype=float
    )
    expected = np.linalg.solve(
        design.T @ design + 50 * np.eye(design.shape[1]),
        design.T @ (flights.arr_delay - flights.arr_delay.mean()),
    )
    actual = {
        f"{row.factor}:{row.member}": row
        for row in effects.fit_delay_effects(flagged_df).collect()
    }
    assert {name: row.effect_minutes for name, row in actual.items()} == pytest.approx(
        dict(zip(design, expected)), abs=0.04
    )
    assert {name: row.flights for name, row in actual.items()} == design.sum().to_dict()


def test_log_likelihood_gradient_is_zero_at_fitted_odds_ratios(spark, small_dir):
    flagged_df = Catalog(spark, small_dir).flagged_flights
    flights = (
        flagged_df.where("hour BETWEEN 0 AND 23")
        .select("origin_score", "dest_score", "hour", "delayed")
        .toPandas()
        .fillna(0)
    )
    design = np.column_stack(
        [np.ones(len(flights)), flights.origin_score, flights.dest_score, flights.hour]
    )
    fitted = odds.fit_delay_odds_ratios(flagged_df).collect()
    predicted = 1 / (1 + np.exp(-design @ [math.log(row.odds_ratio) for row in fitted]))
    assert design.T @ (flights.delayed - predicted) == pytest.approx(
        np.zeros(4), abs=1e-6
    )
    assert {row.flights for row in fitted} == {len(flights)}


@pytest.mark.parametrize(
    ("keep", "has_fit"),
    [
        ("true", True),
        ("hour != 7 OR delayed", True),
        ("dest_score = 0", False),
        ("origin_score = dest_score", False),
        ("origin_score = 0 OR delayed", False),
        ("hour = 7 OR delayed = (hour > 7)", False),
        ("NOT delayed", False),
        ("false", False),
    ],
)
def test_odds_ratios_are_null_without_unique_finite_fit(spark, keep, has_fit):
    rows = [
        (origin, dest, hour, late)
        for origin in (0, 1)
        for dest in (0, 1)
        for hour in (6, 7, 8)
        for late in (0, 1)
    ]
    flights_df = make_df(
        spark, "origin_score int, dest_score int, hour int, late int", rows
    ).selectExpr("*", "late = 1 AS delayed")
    assert [
        row.odds_ratio is not None
        for row in odds.fit_delay_odds_ratios(flights_df.where(keep)).collect()
    ] == [has_fit] * 4


def test_clusters_converge_with_low_inertia(spark, medium_dir):
    airports = queries.airport_weather_clusters(spark, medium_dir).toPandas()
    shares = airports.filter(like="_share")
    points = (shares - shares.mean()) / shares.std(ddof=0)
    centroids = points.groupby(airports.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and (distances.argmin(axis=1) == airports.cluster).all()
    )
    assert distances.min(axis=1).sum() <= 0.6 * (points**2).to_numpy().sum()


@pytest.mark.parametrize("wet_hours", [[], [3, 3], [1, 1, 9], [0] * 30 + [1, 2, 90]])
def test_few_distinct_points_get_one_cluster_each(spark, wet_hours):
    schema = (
        "station string, hours int, windy_hours int, wet_hours int, overcast_hours int"
    )
    climate_df = make_df(
        spark, schema, [(f"A{n}", 100, 7, wet, 0) for n, wet in enumerate(wet_hours)]
    )
    assignments = set(
        collect_sorted_rows(
            clusters.cluster_airports(climate_df), "cluster", "wet_share"
        )
    )
    assert sorted(cluster for cluster, _ in assignments) == list(
        range(len(set(wet_hours)))
    )
