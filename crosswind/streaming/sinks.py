"""Streaming sink utilities for exactly-once writes across restarts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from crosswind.functions.times import utc_date
from crosswind.sources.storage import PartitionedTable, write_table


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each batch and its ID. A restart may retry the last batch."""
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union named streams so that each batch holds new rows from all. Split them again with ``demultiplex_batch``."""
    tagged_streams = (
        stream.select(struct("*").alias(name)) for name, stream in streams.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
    )


def demultiplex_batch(batch: DataFrame, stream_name: str) -> DataFrame:
    return batch.filter(col(stream_name).isNotNull()).select(f"{stream_name}.*")


def batch_partitioned_table(
    spark: SparkSession, out_dir: str, table_name: str
) -> PartitionedTable:
    """Return a table partitioned by batch ID, so that a retried batch overwrites its own rows."""
    return PartitionedTable(spark, f"{out_dir}/{table_name}", ("batch_id",))


@dataclass(frozen=True)
class MessageLog:
    """A deduplicated log of the messages a job has processed, partitioned by the UTC day of the column ``filed_by``.

    Duplicates are identical, so a batch is only compared with the partitions of its own messages. Entries never expire,
    so messages can arrive in any order and arbitrarily late. With ``ids_only``, only the message IDs are stored.
    """

    spark: SparkSession
    path: str
    filed_by: str
    ids_only: bool = False

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.path, ("day", "batch_id"), files_per_partition=1
        )

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Log the messages not seen in earlier batches and return them with their ``day``. Idempotent on retry."""
        batch = batch.withColumn("day", utc_date(col(self.filed_by)))
        new_messages = batch.dropDuplicates(["message_id"])
        if self._table.exists():
            seen_messages = self._table.read_for_update(batch).filter(
                col("batch_id") < batch_id
            )
            new_messages = new_messages.join(seen_messages, "message_id", "left_anti")
        new_messages = write_table(new_messages, f"{self.path}/_batch/rows")
        self._table.replace(
            (
                new_messages.select("message_id", "day")
                if self.ids_only
                else new_messages
            ).withColumn("batch_id", lit(batch_id))
        )
        return new_messages

    def of_days(self, days: DataFrame) -> DataFrame:
        """Return all logged messages for each ``day`` in ``days``."""
        return self._table.read_for_update(days.select("day")).drop("batch_id")
