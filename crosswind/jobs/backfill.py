"""Resumable backfill that enriches the full history in batches of months, so an interrupted run loses little work."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, make_date

from crosswind.catalog import Catalog
from crosswind.functions.delays import is_bad_weather, is_delayed
from crosswind.jobs.monthly import (
    get_enriched_table,
    quarantine_undated_flights,
    enrich_and_write_months,
)
from crosswind.operators.aircraft import UNKNOWN_MAKER
from crosswind.session import run_concurrently
from crosswind.sources import files

log = logging.getLogger(__name__)


def completed_months(catalog: Catalog, out_dir: str) -> set[date]:
    """Return the months that have a completion marker."""
    markers = files.glob_paths(catalog.spark, f"{out_dir}/completed_months/[0-9]*")
    return {date.fromisoformat(marker.rsplit("/", 1)[1]) for marker in markers}


def backfill(
    catalog: Catalog,
    out_dir: str,
    months_per_step: int = 12,
    stop_after: int | None = None,
) -> list[date]:
    """Enrich and write the pending months, oldest first, and return them.

    A month is marked complete only after its rows are written, so the next run overwrites a partially written
    month. ``stop_after`` limits the number of months processed, leaving the rest for a later run.
    """
    months = catalog.flights.select("month").distinct()
    month_rows, _ = run_concurrently(
        catalog.spark,
        months.collect,
        lambda: quarantine_undated_flights(catalog, out_dir),
    )
    pending_months = sorted(
        {row.month for row in month_rows} - completed_months(catalog, out_dir)
    )[:stop_after]
    for start in range(0, len(pending_months), months_per_step):
        batch = pending_months[start : start + months_per_step]
        enrich_and_write_months(catalog, batch, out_dir)
        for month in batch:
            files.write_text(catalog.spark, f"{out_dir}/completed_months/{month}", "")
        log.info("Stored the months from %s to %s", batch[0], batch[-1])
    if not get_enriched_table(catalog, out_dir).exists():
        enrich_and_write_months(catalog, [], out_dir)
    return pending_months


def compute_monthly_totals(enriched: DataFrame) -> DataFrame:
    """Count the total, bad-weather, delayed and unknown-manufacturer rows for each month."""
    return enriched.groupBy(make_date("year", "month", lit(1)).alias("month")).agg(
        count("*").alias("enriched_rows"),
        count_if(is_bad_weather()).alias("bad_rows"),
        count_if(is_delayed(col("arr_delay"))).alias("delayed_rows"),
        count_if(col("manufacturer") == UNKNOWN_MAKER).alias("unknown_maker_rows"),
    )
