"""Training, evaluation, persistence and scoring of a logistic regression model for arrival delays."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, floor, when

from crosswind.errors import InputError
from crosswind.functions.delays import delay_rate, flight_count, is_bad_weather, totals
from crosswind.models.monthly_fits import (
    fit_expanding_window,
    build_month_blocks,
    predict_months,
)
from crosswind.operators.ranking import with_cumulative_weight
from crosswind.sources.workspace import materialize

# Model terms as SQL expressions over the feature columns. String terms are categorical, and null values are ignored.
SCHEDULE_TERMS = {
    "by_carrier": "carrier",
    "by_origin": "origin",
    "by_dest": "dest",
    "by_maker": "manufacturer",
    "by_model": "model",
    "by_weekday": "string(weekday)",
    "by_hour": "string(hour)",
    # Delays accumulate from the first departures, at about 04:00, until after midnight.
    "day_progress": "if(hour BETWEEN 0 AND 24, pmod(hour - 4, 24) - 10, 0)",
}
ALL_FEATURES = {
    **SCHEDULE_TERMS,
    "origin_weather": "string(origin_score)",
    "dest_weather": "string(dest_score)",
    "wind_known": "wind_kt IS NOT NULL",
    "wind": "least(greatest(wind_kt, 0), 60)",
    "precipitation": "log1p(greatest(precip_1hr_mm_tenths, 0))",
    "route_history_known": "route_delay_rate IS NOT NULL",
    "route_history": "route_delay_rate",
}

# Categories are hashed into a fixed number of buckets, so the model size does not grow with the data.
_NUM_HASH_FEATURES = 1 << 14
# L2 (ridge) penalty on standardised features, to avoid overfitting to rare airports and aircraft.
_REG_PARAM = 0.02
_TOLERANCE = 1e-4


def _build_feature_encoder(feature_exprs: Mapping[str, str]) -> PipelineModel:
    """Build a pipeline that encodes feature rows as vectors. It is stateless, so it cannot leak test data."""
    select_list = ", ".join(f"{sql} AS {name}" for name, sql in feature_exprs.items())
    hasher = FeatureHasher(
        inputCols=list(feature_exprs),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"), hasher]
    )


def _fit_logistic_regression(encoded: DataFrame) -> LogisticRegressionModel:
    regression = LogisticRegression(
        family="binomial", regParam=_REG_PARAM, tol=_TOLERANCE
    )
    return regression.fit(encoded.withColumn("label", col("delayed").cast("double")))


def fit_delay_model(
    train_df: DataFrame, feature_exprs: Mapping[str, str] = ALL_FEATURES
) -> PipelineModel:
    """Fit a pipeline that predicts ``delayed`` from ``feature_exprs`` and accepts unencoded feature rows.

    ``train_df`` is scanned more than once, so materialize it first. The encoded vectors are not materialized because
    they are larger than the input rows.
    """
    if train_df.isEmpty():
        raise InputError("There are no flights to learn from")
    encoder = _build_feature_encoder(feature_exprs)
    encoded = encoder.transform(train_df).select("features", "delayed")
    return PipelineModel([*encoder.stages, _fit_logistic_regression(encoded)])


def save_and_reload_model(model: Model, path: str) -> Model:
    """Save a model and reload it. The reloaded copy holds no references to its training data or session."""
    model.write().overwrite().save(path)
    return type(model).load(path)


def with_risk(features: DataFrame, model: Model) -> DataFrame:
    """Add ``risk``, the predicted delay probability. Supports streaming input, nulls and unseen categories."""
    return model.transform(features).select(
        *features.columns, vector_to_array("probability")[1].alias("risk")
    )


def area_under_roc(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the exact ``auc`` of ``risk`` against ``delayed`` per group.

    Ties count as half. The result is null for a group with only one class.
    """
    histogram = materialize(
        scored.groupBy(*group_cols, "risk").agg(
            count_if("delayed").alias("late"), expr("count_if(NOT delayed) AS fine")
        )
    )
    cumulative = with_cumulative_weight(
        histogram, group_cols, "risk", "fine", band=floor(col("risk") * 4096)
    )
    return cumulative.groupBy(*group_cols).agg(
        expr(
            "try_divide(sum(late * (below + fine / 2)), double(sum(late)) * sum(fine)) AS auc"
        )
    )


def risk_scores(scored: DataFrame) -> DataFrame:
    """Aggregate the observed delay rate and predicted risk (overall and in bad weather) by tail, route and carrier."""
    unpivot_expr = "stack(3, 'tail', tail_std, 'route', concat(origin, '-', dest), 'carrier', carrier) AS (level, member)"
    return (
        scored.selectExpr("*", unpivot_expr)
        .filter("member IS NOT NULL")
        .groupBy("level", "member")
        .agg(
            flight_count(),
            delay_rate().alias("observed_rate"),
            avg("risk").alias("risk"),
            avg(when(is_bad_weather(), col("risk"))).alias("bad_weather_risk"),
        )
    )


def backtest(features: DataFrame) -> DataFrame:
    """Evaluate each month with a model trained on all prior months, using their delay rate as the baseline."""
    blocks = build_month_blocks(
        _build_feature_encoder(ALL_FEATURES).transform(features), _NUM_HASH_FEATURES
    )
    month = col("month")
    prior_months = Window.orderBy(month).rowsBetween(Window.unboundedPreceding, -1)
    monthly_stats = materialize(
        blocks.groupBy(month)
        .agg(*totals("flights", "delayed_flights"))
        .select(
            month,
            F.sum("flights").over(prior_months).alias("train_flights"),
            col("flights").alias("test_flights"),
            expr("delayed_flights / flights AS delay_rate"),
            (
                F.sum("delayed_flights").over(prior_months)
                / F.sum("flights").over(prior_months)
            ).alias("past_rate"),
        )
        .filter("train_flights IS NOT NULL")
    )
    scored = materialize(
        predict_months(
            blocks,
            fit_expanding_window(blocks, _NUM_HASH_FEATURES, _REG_PARAM, _TOLERANCE),
        )
    )
    brier_scores = scored.groupBy(month).agg(
        expr("avg(pow(risk - int(delayed), 2)) AS brier")
    )
    return (
        monthly_stats.join(brier_scores, "month")
        .join(area_under_roc(scored, "month"), "month")
        .selectExpr(
            "month",
            "train_flights",
            "test_flights",
            "delay_rate",
            "delay_rate * pow(1 - past_rate, 2) + (1 - delay_rate) * pow(past_rate, 2) AS baseline_brier",
            "brier",
            "auc",
        )
    )
