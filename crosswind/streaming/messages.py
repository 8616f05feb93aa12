"""Ingestion of the live flight feed: validation, deduplication and late-message flagging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from crosswind.functions.text import clean_code, normalize_text
from crosswind.streaming.feeds import Feed, is_within_allowed_lateness
from crosswind.streaming.sinks import (
    MessageLog,
    batch_partitioned_table,
    start_foreach_batch,
)

STATUSES = ("scheduled", "delayed", "departed", "arrived", "cancelled", "diverted")
MESSAGE_COLUMNS = (
    "message_id",
    "flight_id",
    "status",
    "event_time",
    "late",
    "carrier",
    "tail_std",
    "origin",
    "dest",
    "sched_dep",
    "dep_delay",
    "arr_delay",
)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add normalized ``status`` and ``tail_std``, the ``late`` flag, and a rejection ``reason`` (null if valid)."""
    rejection_reason = (
        when(col("flight_id").isNull(), "no_flight_id")
        .when(col("event_time").isNull(), "no_event_time")
        .when(col("status").isin(*STATUSES), None)
        .otherwise("unknown_status")
    )
    return messages.withColumn(
        "status", normalize_text(col("flight_status"))
    ).withColumns(
        {
            "tail_std": clean_code(col("tail_num")),
            "late": ~is_within_allowed_lateness("event_time"),
            "reason": rejection_reason,
        }
    )


def filter_valid_messages(messages: DataFrame, status: str | None = None) -> DataFrame:
    """Return valid messages, including late and duplicate ones, optionally filtered by ``status``."""
    valid_messages = (
        validate_messages(messages)
        .filter("reason IS NULL")
        .select(*MESSAGE_COLUMNS, "sent_at")
    )
    return valid_messages.filter(col("status") == status) if status else valid_messages


def deduplicate_messages(batch: DataFrame, batch_id: int, out_dir: str) -> DataFrame:
    """Deduplicate messages within the batch and against earlier batches of the job in ``out_dir``."""
    message_log = MessageLog(
        batch.sparkSession, f"{out_dir}/seen_messages", "sent_at", ids_only=True
    )
    return message_log.add(batch, batch_id).select(batch.columns)


def start_message_intake(
    feed: Feed, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the feed, appending valid messages to ``messages`` and invalid ones to ``quarantine`` with a reason."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_messages = deduplicate_messages(batch, batch_id, out_dir)
        invalid_messages = (
            validate_messages(new_messages)
            .filter("reason IS NOT NULL")
            .select(*batch.columns, "reason")
        )
        batch_partitioned_table(feed.spark, out_dir, "messages").replace_partition(
            filter_valid_messages(new_messages), batch_id
        )
        batch_partitioned_table(feed.spark, out_dir, "quarantine").replace_partition(
            invalid_messages, batch_id
        )

    return start_foreach_batch(feed.stream(), process_batch, out_dir, every)
