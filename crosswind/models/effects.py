"""Estimates of the carrier, origin airport and individual aircraft effects on bad-weather delay."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr

from crosswind.functions.delays import flight_count, is_bad_weather, totals
from crosswind.operators.graphs import solve_conjugate_gradient
from crosswind.sources.workspace import materialize

FACTORS = {"carrier": "carrier", "origin": "origin", "tail": "tail_std"}


def fit_delay_effects(
    flagged_flights: DataFrame, penalty: float = 50, tolerance_minutes: float = 0.04
) -> DataFrame:
    """Fit one ridge-regression effect per ``factor`` and ``member``, in minutes above the mean bad-weather delay.

    The normal equations have one unknown per tail number, so they are stored and solved as a DataFrame. All their
    eigenvalues are at least ``penalty``, so the residual bounds the error: every effect is within
    ``tolerance_minutes`` of the exact minimiser.
    """
    group_totals = materialize(
        flagged_flights.filter(is_bad_weather())
        .dropna(subset=["arr_delay", *FACTORS.values()])
        .groupBy(*FACTORS.values())
        .agg(flight_count(), F.sum("arr_delay").alias("minutes"))
        .selectExpr(
            *(
                f"concat('{factor}:', {column}) AS {factor}"
                for factor, column in FACTORS.items()
            ),
            "flights",
            "minutes",
        )
    )
    mean_delay = group_totals.agg(expr("sum(minutes) / sum(flights)")).first()[0] or 0.0
    member_totals = (
        group_totals.withColumn("node", explode(array(*FACTORS)))
        .groupBy("node")
        .agg(
            *totals("flights"),
            F.sum(col("minutes") - mean_delay * col("flights")).alias("value"),
        )
    )
    factor_pairs = [
        f"{source}, {target}" for source, target in itertools.product(FACTORS, repeat=2)
    ]
    normal_matrix = (
        group_totals.selectExpr(
            "flights",
            f"stack({len(factor_pairs)}, {', '.join(factor_pairs)}) AS (source, target)",
        )
        .groupBy("source", "target")
        .agg(
            expr(f"sum(flights) + if(source = target, {float(penalty)}D, 0) AS weight")
        )
    )
    effects = solve_conjugate_gradient(
        normal_matrix,
        member_totals.select("node", "value"),
        penalty * tolerance_minutes,
    )
    return member_totals.join(effects, "node").selectExpr(
        "split(node, ':', 2)[0] AS factor",
        "split(node, ':', 2)[1] AS member",
        "flights",
        "solution AS effect_minutes",
    )
