"""Test output tables and the shared workspace, including recovery from mid-write failures."""

import shutil
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, raise_error, when

from crosswind.sources import workspace
from crosswind.sources.storage import PartitionedTable, VersionedTable
from tests.helpers import (
    list_parquet_files,
    make_df,
    get_query_plan,
    collect_sorted_rows,
)


def make_monthly_df(spark, *rows):
    return make_df(spark, "value int, year int, month int", rows)


def test_failed_publish_preserves_previous_version(spark, out):
    table = VersionedTable(spark, out)
    failing_df = spark.range(9).select(
        when(col("id") < 8, col("id")).otherwise(raise_error("stop")).alias("id")
    )
    with pytest.raises(Exception, match="stop"):
        table.publish(failing_df)
    assert not table.exists()
    assert table.read_or_build(lambda: spark.range(2)).count() == 2
    with pytest.raises(Exception, match="stop"):
        table.publish(failing_df)
    assert table.read().count() == 2
    assert table.publish(table.read().union(spark.range(1))).count() == 3


def test_only_affected_partitions_are_written(spark, out):
    table = PartitionedTable(spark, out)
    table.replace(make_monthly_df(spark, (1, 2023, 12), (2, 2024, 1)))
    december_files = list_parquet_files(table.folder_of(2023, 12))
    table.merge(make_monthly_df(spark, (3, 2024, 1)), DataFrame.distinct)
    table.replace_partition(make_df(spark, "value int", [(4,)]), 2024, 2)
    assert collect_sorted_rows(spark.read.parquet(out)) == [
        (1, 2023, 12),
        (2, 2024, 1),
        (3, 2024, 1),
        (4, 2024, 2),
    ]
    assert list_parquet_files(table.folder_of(2023, 12)) == december_files


def test_merge_recovers_from_interrupted_partition_overwrite(spark, out, monkeypatch):
    table = PartitionedTable(spark, out)
    table.replace(make_monthly_df(spark, (1, 2024, 1)))

    def fail_between_delete_and_rename(*_):
        shutil.rmtree(table.folder_of(2024, 1))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_overwrite", fail_between_delete_and_rename)
        table.merge(make_monthly_df(spark, (2, 2024, 1)), DataFrame.distinct)
    table.merge(make_monthly_df(spark, (2, 2024, 1)), DataFrame.distinct)
    assert collect_sorted_rows(table.read(), "value") == [(1,), (2,)]


def test_materialized_tables_are_written_under_shared_root(spark):
    shared_root = urlparse(workspace.get_shared_root(spark)).path
    assert all(
        urlparse(uri).path.startswith(shared_root)
        for uri in workspace.materialize(spark.range(3)).inputFiles()
    )


def test_shared_root_falls_back_to_temp_dir_only_in_local_mode(tmp_path, monkeypatch):
    def resolve_root(master, conf):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return workspace.get_shared_root(
            SimpleNamespace(sparkContext=context, conf=conf)
        )

    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        resolve_root("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        == "hdfs:///shared"
    )
    assert resolve_root("local[2]", {}).startswith(str(tmp_path))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_root("yarn", {})


def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", 50_000)

    def get_join_plan(text_length):
        lookup_df = workspace.materialize_lookup(
            spark.range(100).withColumn("text", lit("x" * text_length))
        )
        return get_query_plan(spark.range(1000).join(lookup_df, "id", "left"))

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(1000)
