"""Test that the number of records per validation task stays bounded as the log grows. All records are synthetic."""

import re

from crosswind.jobs.ingest import validate_logs
from crosswind.operators import quality
from tests.helpers import make_df, collect_sorted_rows, written_plans


def test_shuffle_partitions_scale_with_record_count(spark, out, monkeypatch):
    monkeypatch.setattr(quality, "_RECORDS_PER_TASK", 10)
    num_tasks = spark.sparkContext.defaultParallelism + 9
    records = [{"row_ord": n, "dep_time": max(n, 1)} for n in range(10 * num_tasks)]
    with written_plans() as plans:
        quarantined_df = validate_logs(make_df(spark, "flight_logs", records), out)
    assert collect_sorted_rows(
        quarantined_df.filter("array_contains(faults, 'repeat')"), "row_ord"
    ) == [(1,)]
    grouping_plan = next(iter(plans.values()))
    assert set(
        re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", grouping_plan)
    ) == {str(num_tasks)}
    assert "Aggregate" not in grouping_plan.rpartition("Exchange")[2]


def test_duplicate_detection_compares_fields_on_hash_collision(spark):
    # Hashing skips nulls, so all three records have the same hash.
    records = [
        {"row_ord": 1, "origin": "AAA"},
        {"row_ord": 2, "dest": "AAA"},
        {"row_ord": 3, "dest": "AAA"},
    ]
    validated_df = quality.with_validation_errors(
        make_df(spark, "flight_logs", records)
    )
    assert collect_sorted_rows(
        validated_df.selectExpr("row_ord", "array_contains(faults, 'repeat')")
    ) == [(1, False), (2, False), (3, True)]
