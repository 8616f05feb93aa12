"""Train and persist the delay model, and score the held-out flights."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from crosswind.models.classifier import (
    area_under_roc,
    fit_delay_model,
    save_and_reload_model,
    with_risk,
)
from crosswind.sources.storage import write_table

log = logging.getLogger(__name__)

SCORED_COLUMNS = (
    "row_ord",
    "carrier",
    "origin",
    "dest",
    "tail_std",
    "bad_wx_flag",
    "delayed",
    "risk",
)


def train_and_score(features_df: DataFrame, out_dir: str) -> DataFrame:
    """Fit on the 'train' split and return the 'test' split with the ``risk`` predicted by the saved model.

    Writes ``features``, ``model`` and ``scored_flights`` to ``out_dir``.
    """
    features_df = write_table(features_df, f"{out_dir}/features")
    model = save_and_reload_model(
        fit_delay_model(features_df.filter("split = 'train'")), f"{out_dir}/model"
    )
    scored_df = with_risk(features_df.filter("split = 'test'"), model).select(
        *SCORED_COLUMNS
    )
    return write_table(scored_df, f"{out_dir}/scored_flights")


def report_auc(scored_df: DataFrame, out_dir: str) -> float | None:
    """Write, log and return the area under the ROC curve for the scored flights."""
    auc = write_table(area_under_roc(scored_df), f"{out_dir}/model_quality").first().auc
    log.info("Area under the ROC curve on the test flights: %s", auc)
    return auc
