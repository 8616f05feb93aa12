"""Test the operators against independently computed results, using inputs derived from the sample order tables."""

import os
from pathlib import Path

import pytest

from crosswind.operators import (
    aircraft,
    enrich,
    flights,
    hour_masks,
    reports,
    stations,
    weather,
)
from tests.helpers import collect_sorted_rows

VIEWS = {
    path.stem: path.read_text()
    for path in (Path(__file__).parent / "derived_inputs").glob("*.sql")
}


@pytest.mark.parametrize(
    ("scale", "crosstab", "unknown_makers"),
    [
        ("sf0.001", [(0, 5354, 571), (1, 68, 7)], 804),
        ("sf0.01", [(0, 48427, 5287), (1, 5712, 574)], 7882),
    ],
)
def test_crosstab_and_unknown_manufacturer_count(
    spark, scale, crosstab, unknown_makers
):
    for table in ("lineitem", "nation", "events", "part"):
        spark.read.parquet(
            f"{os.environ['TEST_DATA_DIR']}/{scale}/{table}.parquet"
        ).createOrReplaceTempView(table)
    inputs = {name: spark.sql(statement) for name, statement in VIEWS.items()}
    lines_df = inputs["readings"].selectExpr(
        "format_string('%06d-%05d-%d.gz', usaf, wban, year) AS file_name",
        f"concat_ws(' ', {', '.join(inputs['readings'].columns[2:])}) AS line_text",
    )
    scored_df = weather.with_weather_score(
        weather.parse_airport_readings(
            lines_df, stations.station_map(inputs["stations"])
        )
    )
    lookup_df = aircraft.deduplicate_by_tail(
        aircraft.register_entries(
            inputs["national_register"], inputs["global_register"]
        )
    )
    enriched_df = enrich.enrich_flights(
        flights.filter_dated_flights(inputs["flights"]),
        hour_masks.reading_counts(scored_df),
        lookup_df,
    )
    assert collect_sorted_rows(reports.crosstab(enriched_df)) == crosstab
    assert enriched_df.filter("manufacturer = 'UNKNOWN'").count() == unknown_makers
