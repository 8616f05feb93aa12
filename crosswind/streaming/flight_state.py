"""Per-flight state for the live feed: current status and overdue alerts.

A message may update a flight at any later time, so streaming state could never be evicted.
The state is therefore kept in tables. Each flight stays in the partition of the day it was first seen,
and a batch rewrites only the partitions of the flights it contains. It looks them up in an ID-to-day index
that is partitioned by ID range, so updating an old flight touches only one extra range and one extra day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from crosswind.functions.times import add_minutes, utc_date
from crosswind.operators.ranking import latest_per_key
from crosswind.sources.storage import PartitionedTable, write_table
from crosswind.streaming.feeds import Feed
from crosswind.streaming.messages import filter_valid_messages
from crosswind.streaming.sinks import start_foreach_batch

STATUS_COLUMNS = (
    "flight_id",
    "message_id",
    "status",
    "event_time",
    "first_event_time",
    "tail_std",
    "origin",
    "dest",
    "dep_delay",
    "arr_delay",
)
ALERT_COLUMNS = ("flight_id", "departed_at", "deadline", "closed_at")
CLOSING_STATUSES = ("arrived", "diverted", "cancelled")
OVERDUE_AFTER_MINUTES = 8 * 60

# The ranges wrap around, which bounds the number of index partitions even if IDs are random.
_IDS_PER_RANGE = 1 << 20
_ID_RANGES = 4096


def _day_partitioned_table(
    spark: SparkSession, out_dir: str, table_name: str
) -> PartitionedTable:
    return PartitionedTable(
        spark,
        f"{out_dir}/{table_name}",
        ("day",),
        sort_by=("flight_id",),
        files_per_partition=1,
    )


def _reduce_and_assign_partition(
    updates: DataFrame,
    table: PartitionedTable,
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Reduce a batch to one row per flight, reusing the existing ``day`` partition of flights already stored."""
    index = PartitionedTable(
        table.spark,
        f"{table.path}_days",
        ("id_range",),
        ("flight_id",),
        files_per_partition=1,
    )
    id_range = pmod(expr(f"flight_id div {_IDS_PER_RANGE}"), lit(_ID_RANGES)).alias(
        "id_range"
    )
    flights = reduce_fn(updates).select("*", id_range)
    if index.exists():
        indexed_days = index.read_for_update(updates.select(id_range)).selectExpr(
            "flight_id", "day AS filed_day"
        )
        flights = flights.join(indexed_days, "flight_id", "left").withColumn(
            "day", coalesce("filed_day", "day")
        )
    flights = write_table(flights.drop("filed_day"), f"{table.path}/_batch/rows")
    index.merge(flights.select("flight_id", "day", "id_range"), DataFrame.distinct)
    return flights.drop("id_range")


def status_table(spark: SparkSession, out_dir: str) -> PartitionedTable:
    """Return the table that holds the latest message for each flight."""
    return _day_partitioned_table(spark, out_dir, "flight_status")


def _get_latest_status(rows: DataFrame) -> DataFrame:
    return latest_per_key(
        rows,
        ["flight_id"],
        ["event_time", "message_id"],
        lowest=["first_event_time", "day"],
    )


def upsert_status(table: PartitionedTable, messages: DataFrame) -> None:
    """Upsert each flight's latest valid message by event time. Idempotent and independent of batch order."""
    updates = messages.withColumns(
        {"first_event_time": col("event_time"), "day": utc_date(col("sent_at"))}
    )
    table.merge(
        _reduce_and_assign_partition(
            updates.select(*STATUS_COLUMNS, "day"), table, _get_latest_status
        ),
        _get_latest_status,
    )


def start_flight_status(
    feed: Feed, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that keeps ``status_table`` up to date."""
    table = status_table(feed.spark, out_dir)
    return start_foreach_batch(
        filter_valid_messages(feed.stream()),
        lambda batch, _: upsert_status(table, batch),
        out_dir,
        every,
    )


def _extract_milestones(messages: DataFrame) -> DataFrame:
    """Extract flight milestones from each message. ``heard_at`` is in microseconds to allow Parquet filter pushdown."""
    status = col("status")
    return messages.select(
        "flight_id",
        when((status == "departed") & ~col("late"), col("event_time")).alias(
            "departed_at"
        ),
        when(status.isin(*CLOSING_STATUSES), col("sent_at")).alias("closed_at"),
        utc_date(col("sent_at")).alias("day"),
        unix_micros("sent_at").alias("heard_at"),
        lit(False).alias("alerted"),
    )


def _aggregate_milestones(milestones: DataFrame) -> DataFrame:
    min_exprs = (
        F.min(name).alias(name) for name in ("departed_at", "closed_at", "day")
    )
    max_exprs = (F.max(name).alias(name) for name in ("heard_at", "alerted"))
    return milestones.groupBy("flight_id").agg(*min_exprs, *max_exprs)


def _with_overdue_status(flights: DataFrame, now_micros: int | None) -> DataFrame:
    """Add ``deadline``, the ``overdue`` flag, and ``due_at`` for flights that may still become overdue."""
    deadline = add_minutes(col("departed_at"), OVERDUE_AFTER_MINUTES)
    open_deadline = when(col("closed_at") <= deadline, None).otherwise(
        unix_micros(deadline)
    )
    overdue = coalesce(open_deadline < now_micros, lit(False))
    return flights.withColumns(
        {
            "deadline": deadline,
            "overdue": overdue,
            "alerted": col("alerted") | overdue,
            "due_at": when(~overdue, open_deadline),
        }
    )


def update_alerts(messages: DataFrame, out_dir: str) -> None:
    """Merge a batch of valid messages into the watchlist, and raise, close or retract alerts accordingly.

    The current time is the latest ``sent_at`` seen so far, never the wall clock, so a replay gives the same alerts.
    """
    watchlist, alerts = (
        _day_partitioned_table(messages.sparkSession, out_dir, name)
        for name in ("watched_flights", "alerts")
    )
    milestones = _reduce_and_assign_partition(
        _extract_milestones(messages), watchlist, _aggregate_milestones
    )
    now_micros = milestones.agg(F.max("heard_at")).first()[0]
    if watchlist.exists():
        # Both filters are pushed down to the Parquet reader, which skips all but the most recent row groups.
        existing = watchlist.read_for_update()
        now_micros = (
            existing.filter(col("heard_at") > now_micros)
            .agg(F.max("heard_at"))
            .first()[0]
            or now_micros
        )
        milestones = milestones.unionByName(
            existing.filter(col("due_at") < now_micros).select(milestones.columns)
        )
        milestones = milestones.unionByName(
            watchlist.read_for_update(milestones).select(milestones.columns)
        )
    flight_states = _with_overdue_status(_aggregate_milestones(milestones), now_micros)
    # Write alerts first: once the watchlist is written, a retried batch no longer finds these flights due.
    alerts.replace(
        flight_states.filter("alerted").select(*ALERT_COLUMNS, "overdue", "day")
    )
    watchlist.rewrite(flight_states)


def start_overdue_alerts(
    feed: Feed, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that alerts on flights with no closing status reported within eight hours of departure."""
    return start_foreach_batch(
        filter_valid_messages(feed.stream()),
        lambda batch, _: update_alerts(batch, out_dir),
        out_dir,
        every,
    )


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all unretracted alerts. One is retracted if a closing message sent before the deadline arrives after it."""
    return (
        _day_partitioned_table(spark, out_dir, "alerts")
        .read()
        .filter("overdue")
        .select(*ALERT_COLUMNS)
    )
