"""K-means clustering of airports by their bad-weather profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    lit,
    stddev_pop,
    struct,
    when,
)

from crosswind.sources.workspace import materialize

WEATHER_CONDITIONS = ("windy", "wet", "overcast")

_NUM_RESTARTS = 10


def _mean_and_stddev(name: str) -> Column:
    stddev = when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(1.0)
    return struct(avg(name).alias("mean"), stddev.alias("spread")).alias(name)


def cluster_airports(
    climate: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Return each station's shares of windy, wet and overcast hours, and its k-means ``cluster``.

    Shares are standardised before clustering. Fewer than ``num_clusters`` clusters are returned only if there are
    fewer distinct points.
    """
    share_cols = [f"{condition}_share" for condition in WEATHER_CONDITIONS]
    share_exprs = [
        (F.sum(f"{condition}_hours") / F.sum("hours")).alias(name)
        for condition, name in zip(WEATHER_CONDITIONS, share_cols)
    ]
    shares = materialize(climate.groupBy("station").agg(*share_exprs))
    summary = shares.agg(
        count_distinct(*share_cols).alias("points"), *map(_mean_and_stddev, share_cols)
    ).first()
    num_clusters = min(num_clusters, summary.points)
    if num_clusters < 2:
        return shares.withColumn("cluster", lit(0))

    scaled = array(
        *(
            (col(name) - summary[name].mean) / summary[name].spread
            for name in share_cols
        )
    )
    points = shares.withColumn("features", array_to_vector(scaled))
    # A poor initialisation can leave a cluster empty, so retry with the next seed.
    for attempt_seed in range(seed, seed + _NUM_RESTARTS):
        model = KMeans(
            k=num_clusters,
            seed=attempt_seed,
            initSteps=3,
            maxIter=300,
            tol=1e-9,
            predictionCol="cluster",
        ).fit(points)
        if min(model.summary.clusterSizes) > 0:
            return model.transform(points).drop("features")
    raise RuntimeError(
        f"No start out of {_NUM_RESTARTS} gave {num_clusters} non-empty clusters"
    )
