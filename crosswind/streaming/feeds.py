"""Feeds backed by append-only Parquet directories, with progress tracking and replay of recorded data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from crosswind.functions.times import add_minutes
from crosswind.sources import files
from crosswind.sources.schemas import TABLE_SCHEMAS

# A message is on time if it was sent at most this long after its event time.
ALLOWED_LATENESS_MINUTES = 120

_MAX_EPOCH_SECONDS = 10**12


@dataclass(frozen=True)
class Feed:
    """A directory that receives rows of the input table ``table``."""

    spark: SparkSession
    path: str
    table: str

    def stream(self) -> DataFrame:
        """Read the delivered rows as a stream with the table's declared schema.

        Each batch reads all available files. A rate limit would let heartbeats be processed before earlier messages.
        """
        return self.spark.readStream.schema(TABLE_SCHEMAS[self.table]).parquet(
            self._folder("messages")
        )

    def clock(self) -> DataFrame:
        """Return a stream of ``sent_at`` values from messages and heartbeats, which tracks the feed's progress."""
        sent_times = self.stream().select("sent_at")
        return sent_times.union(
            self.spark.readStream.schema(sent_times.schema).parquet(
                self._folder("heartbeats")
            )
        )

    def deliver(self, df: DataFrame) -> None:
        df.write.parquet(self._folder("messages"), mode="append")

    def heartbeat(self, now: Column) -> None:
        """Signal that all messages sent before ``now`` are delivered, so that an idle feed does not block progress."""
        heartbeat_df = self.spark.range(1, numPartitions=1).select(now.alias("sent_at"))
        heartbeat_df.write.parquet(self._folder("heartbeats"), mode="append")

    def close(self) -> None:
        """Signal the end of the stream, so that jobs finalize all pending results."""
        self.heartbeat(timestamp_seconds(lit(_MAX_EPOCH_SECONDS)))

    def _folder(self, name: str) -> str:
        return files.make_directory(self.spark, f"{self.path}/{name}")


def is_within_allowed_lateness(event_time_col: str) -> Column:
    """Return whether a message was sent at most ``ALLOWED_LATENESS_MINUTES`` after ``event_time_col``."""
    return col("sent_at") <= add_minutes(col(event_time_col), ALLOWED_LATENESS_MINUTES)


def split_by_time_range(
    df: DataFrame, timestamp_col: str, num_splits: int = 2
) -> list[DataFrame]:
    """Split ``df`` into DataFrames that cover equal ranges of ``timestamp_col``."""
    seconds = unix_seconds(timestamp_col)
    min_seconds, max_seconds = (
        value or 0 for value in df.agg(F.min(seconds), F.max(seconds)).first()
    )
    boundaries = [
        timestamp_seconds(
            lit(min_seconds + (max_seconds + 1 - min_seconds) * i // num_splits)
        )
        for i in range(num_splits + 1)
    ]
    return [
        df.filter((col(timestamp_col) >= start) & (col(timestamp_col) < end))
        for start, end in pairwise(boundaries)
    ]


def replay_deliveries(
    start_query: Callable[[], StreamingQuery],
    deliveries: Mapping[Feed, Sequence[DataFrame]],
) -> None:
    """Replay recorded deliveries in order, restarting the query for each step and closing the feeds on the last."""
    steps = list(zip_longest(*deliveries.values()))
    for step_number, step in enumerate(steps, start=1):
        for feed, df in zip(deliveries, step):
            if df is not None:
                feed.deliver(df)
            if step_number == len(steps):
                feed.close()
        await_termination(start_query())


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
