"""Tests that compare sketch-based estimates and stratified samples with exact results."""

import pytest

from crosswind.catalog import Catalog
from crosswind.operators.dashboard import QUANTILES, preview_sample
from crosswind.plans.impact import queries
from crosswind.plans.sql import get_sql
from tests.helpers import collect_sorted_rows, run_sql


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def flights(folder):
    return run_sql(get_sql("flagged_flights"), folder).to_pandas(date_as_object=False)


def test_approx_distinct_aircraft_is_within_tolerance(spark, folder, flights):
    bad_weather_pdf = flights[flights.bad_wx_flag == 1].dropna(
        subset=["origin", "tail_std"]
    )
    periods = (
        bad_weather_pdf.month.dt.strftime("%Y-%m"),
        bad_weather_pdf.month.dt.strftime("all"),
    )
    tails_by_group = {
        key: tails
        for period in periods
        for key, tails in bad_weather_pdf.groupby(["origin", period]).tail_std
    }
    estimates = queries.approx_distinct_aircraft(spark, folder).collect()
    assert sorted((row.origin, row.period) for row in estimates) == sorted(
        tails_by_group
    )
    for row in estimates:
        tails = tails_by_group[row.origin, row.period]
        assert row.bad_flights == len(tails) and row.aircraft == pytest.approx(
            tails.nunique(), rel=0.03
        )


def test_approx_delay_quantiles_are_within_rank_error(spark, folder, flights):
    delays_by_group = dict(
        list(
            flights.dropna(subset="arr_delay")
            .groupby(["origin", "bad_wx_flag"])
            .arr_delay
        )
    )
    estimates = queries.approx_delay_quantiles(spark, folder).collect()
    assert len(estimates) == len(delays_by_group)
    for row in estimates:
        delays = delays_by_group[row.origin, row.bad_wx_flag]
        assert row.flights == len(delays)
        for name, quantile in QUANTILES.items():
            assert (delays == row[name]).any()
            assert (delays < row[name]).sum() <= (quantile + 0.002) * len(delays) + 1
            assert (delays <= row[name]).sum() >= (quantile - 0.002) * len(delays) - 1


def test_sample_is_representative_of_each_stratum(spark, folder, flights):
    sample_pdf = queries.dashboard_preview_sample(spark, folder).toPandas()
    assert sample_pdf.row_ord.is_unique and len(
        sample_pdf.merge(flights[sample_pdf.columns[:-1]])
    ) == len(sample_pdf)
    sample_strata, population_strata = (
        pdf.groupby(["origin", "bad_wx_flag"], dropna=False)
        for pdf in (sample_pdf, flights)
    )
    assert list(sample_strata.size()) == list(population_strata.size().clip(upper=200))
    assert list(sample_strata.weight.sum()) == pytest.approx(
        list(population_strata.size())
    )
    assert list(sample_strata.delayed.mean()) == pytest.approx(
        list(population_strata.delayed.mean()), abs=1 / 200
    )


def test_sample_is_independent_of_input_partitioning(spark, small_dir):
    flagged_df = Catalog(spark, small_dir).flagged_flights
    sample = collect_sorted_rows(preview_sample(flagged_df, 20))
    assert (
        sample
        == collect_sorted_rows(preview_sample(flagged_df.repartition(7), 20))
        != collect_sorted_rows(preview_sample(flagged_df, 20, seed=1))
    )


def test_sampling_probability_is_independent_of_delay_status(spark):
    flights_df = spark.range(40_000).selectExpr(
        "id AS row_ord",
        "string(id div 10) AS origin",
        "0 AS bad_wx_flag",
        "id % 10 = 0 AS delayed",
    )
    counts_df = (
        preview_sample(flights_df, per_stratum=3)
        .selectExpr("row_ord % 10 AS place")
        .groupBy("place")
        .count()
    )
    assert [count for _, count in collect_sorted_rows(counts_df)] == pytest.approx(
        [1200] * 10, rel=0.1
    )
