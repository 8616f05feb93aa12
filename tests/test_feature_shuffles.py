"""Tests for shuffles in the feature query when its lookup tables are too large to broadcast."""

import re
from datetime import date

from crosswind.catalog import Catalog
from crosswind.models.features import FEATURE_COLUMNS, delay_features
from crosswind.plans.sql import get_sql
from tests.helpers import assert_same_rows, get_query_plan, run_sql, settings


def test_flights_are_shuffled_once_for_route_and_weather_and_once_for_aircraft(
    spark, odd_dir
):
    catalog = Catalog(spark, odd_dir)
    with settings(spark, autoBroadcastJoinThreshold="-1"):
        features_df = delay_features(
            catalog.flights, catalog.readings, catalog.aircraft, date(2024, 1, 1)
        )
        assert (
            len(
                re.findall(r"\) Exchange\nInput .*row_ord", get_query_plan(features_df))
            )
            == 2
        )
        assert_same_rows(
            features_df.select(*FEATURE_COLUMNS),
            run_sql(get_sql("delay_features"), odd_dir),
        )
