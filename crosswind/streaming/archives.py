"""Incremental ingestion of flight archives as they are published, in any order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit
from pyspark.sql.streaming import StreamingQuery

from crosswind.errors import InputError
from crosswind.jobs.ingest import ARCHIVE_PARTITION_COLUMNS
from crosswind.operators.ranking import join_null_safe
from crosswind.sources.archives import (
    VOLUME_KEY,
    UnpackResult,
    choose_archives,
    unpack_archives,
)
from crosswind.sources.storage import PartitionedTable, write_table
from crosswind.streaming.sinks import batch_partitioned_table, start_foreach_batch


def get_flights_table(spark: SparkSession, out_dir: str) -> PartitionedTable:
    """Return the table of flights from each volume's selected archive, partitioned by year, month and batch ID."""
    return PartitionedTable(
        spark, f"{out_dir}/flights", (*ARCHIVE_PARTITION_COLUMNS, "batch_id")
    )


def merge_archives(arrived: DataFrame, batch_id: int, out_dir: str) -> None:
    """Unpack the incoming archives that are now selected for their volume, and replace those volumes' flights.

    As in the batch ingest, a newly selected archive supersedes the previous one's flights even if it is then rejected.
    The ``offers`` table records every archive seen, so an archive that is not selected is never unzipped.
    """
    spark = arrived.sparkSession
    table = get_flights_table(spark, out_dir)
    if (
        table.exists()
        and "batch_id" not in table.read_for_update(arrived.limit(0)).columns
    ):
        raise InputError(
            f"{table.path} is stored by volume, not by batch; ingest the archives into a new folder"
        )
    archive_log = PartitionedTable(
        spark,
        f"{out_dir}/offers",
        (*ARCHIVE_PARTITION_COLUMNS, "batch_id"),
        files_per_partition=1,
    )
    size_bytes = length("zip_bytes").alias("size_bytes")
    archive_log.replace(
        arrived.select(
            "archive_name",
            "dataset",
            *VOLUME_KEY,
            size_bytes,
            lit(batch_id).alias("batch_id"),
        )
    )
    candidates = archive_log.read_for_update(arrived)
    newly_selected = choose_archives(candidates).join(
        candidates.filter(col("batch_id") < batch_id), "archive_name", "left_anti"
    )
    archives_to_unpack = arrived.join(newly_selected, "archive_name", "left_semi")
    unpacked = unpack_archives(
        archives_to_unpack, partial(write_table, path=f"{out_dir}/_batch/rows")
    )
    batch_partitioned_table(spark, out_dir, "rejected_archives").replace_partition(
        unpacked.rejected, batch_id
    )

    if table.exists():
        _delete_superseded_flights(
            table, unpacked.audit.select(*VOLUME_KEY), batch_id, out_dir
        )
    table.replace(unpacked.flights.withColumn("batch_id", lit(batch_id)))


def _delete_superseded_flights(
    table: PartitionedTable, volumes: DataFrame, batch_id: int, out_dir: str
) -> None:
    """Delete the flights that earlier batches wrote for ``volumes``, rewriting only the affected partitions."""
    existing = table.read_for_update(volumes).filter(col("batch_id") < batch_id)
    superseded = join_null_safe(existing, volumes, VOLUME_KEY, "left_semi")
    affected_partitions = write_table(
        superseded.select(*table.partition_by).distinct(), f"{out_dir}/_batch/touched"
    )
    if not affected_partitions.isEmpty():
        retained = join_null_safe(
            existing.filter(table.in_partitions_of(affected_partitions)),
            volumes,
            VOLUME_KEY,
            "left_anti",
        )
        table.clear_unfilled(
            wanted=affected_partitions, written=table.rewrite(retained)
        )


def start_archive_ingest(
    archives: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that keeps ``get_flights_table`` equal to a batch ingest of all archives published so far.

    ``archives`` is a streaming DataFrame, from a feed or from ``stream_archive_folder``.
    """
    return start_foreach_batch(
        archives, partial(merge_archives, out_dir=out_dir), out_dir, every
    )
