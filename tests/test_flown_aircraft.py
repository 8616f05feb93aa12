"""Tests that registry aircraft with no flights do not force a shuffle of the flights table, using synthetic rows."""

from datetime import date

from crosswind.catalog import Catalog
from crosswind.models.features import delay_features
from crosswind.sources import workspace
from tests.helpers import get_query_plan, collect_sorted_rows, write_tables


def test_large_registry_does_not_shuffle_features(spark, tmp_path, monkeypatch):
    registry = [
        {"row_ord": n, "registration": f"N{n}", "manufacturericao": f"M{n}"}
        for n in range(1000)
    ]
    flight_logs = [
        {"row_ord": n, "fl_date": "2023-12-01", "tail_num": tail}
        for n, tail in enumerate([" n7", "X", None])
    ]
    catalog = Catalog(
        spark, write_tables(tmp_path, flight_logs=flight_logs, registry_global=registry)
    )
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", 10_000)
    features_df = delay_features(
        catalog.flights, catalog.readings, catalog.aircraft, date(2024, 1, 1)
    )
    assert "Exchange hash" not in get_query_plan(features_df, "simple")
    assert collect_sorted_rows(features_df, "row_ord", "manufacturer") == [
        (0, "M7"),
        (1, "UNKNOWN"),
        (2, "UNKNOWN"),
    ]
