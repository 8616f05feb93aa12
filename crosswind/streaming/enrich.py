"""Enrichment of flight streams with stored weather, aircraft data and model predictions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, convert_timezone, count_if, expr, hour, lit
from pyspark.sql.streaming import StreamingQuery

from crosswind.functions.delays import is_delayed
from crosswind.functions.times import to_epoch_hour
from crosswind.models.classifier import with_risk
from crosswind.models.features import with_schedule_features
from crosswind.operators.aircraft import with_aircraft
from crosswind.operators.enrich import flag_flights
from crosswind.operators.flights import filter_dated_flights
from crosswind.operators.hour_masks import with_hour_score
from crosswind.operators.time_zones import with_origin_zone
from crosswind.sources.storage import VersionedTable
from crosswind.streaming.feeds import Feed
from crosswind.streaming.messages import deduplicate_messages, filter_valid_messages
from crosswind.streaming.sinks import batch_partitioned_table, start_foreach_batch


def enrich_arrivals(
    arrivals: DataFrame, masks: DataFrame, aircraft_lookup: DataFrame
) -> DataFrame:
    """Add the bad-weather flag at scheduled departure, the weather score at landing and aircraft details."""
    arrivals_with_hours = arrivals.withColumns(
        {
            "epoch_hour": to_epoch_hour(col("sched_dep")),
            "landing_hour": to_epoch_hour(col("event_time")),
            "delayed": is_delayed(col("arr_delay")),
        }
    )
    scored = with_hour_score(
        flag_flights(arrivals_with_hours, masks),
        masks,
        "landing_score",
        "dest",
        "landing_hour",
    )
    weather_cols = ("origin_score", "dest_score", "bad_wx_flag", "landing_score")
    return with_aircraft(scored, aircraft_lookup).select(
        "message_id", "flight_id", *weather_cols, "delayed", "manufacturer", "model"
    )


def start_arrival_enrichment(
    feed: Feed,
    masks: VersionedTable,
    aircraft: VersionedTable,
    out_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append deduplicated arrivals to ``arrivals``. Each batch reads the latest weather and aircraft versions."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        enriched = enrich_arrivals(
            deduplicate_messages(batch, batch_id, out_dir),
            masks.read(),
            aircraft.read(),
        )
        batch_partitioned_table(feed.spark, out_dir, "arrivals").replace_partition(
            enriched, batch_id
        )

    return start_foreach_batch(
        filter_valid_messages(feed.stream(), "arrived"), process_batch, out_dir, every
    )


def start_running_crosstab(
    feed: Feed, masks: VersionedTable, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Publish a new version of ``crosstab`` after each batch of flight records.

    The state is two rows per month and needs no watermark, so records are counted however late they are loaded.
    """
    crosstab = (
        flag_flights(filter_dated_flights(feed.stream()), masks.read())
        .groupBy("month", "bad_wx_flag")
        .agg(
            count_if(~col("delayed")).alias("not_delayed"),
            count_if("delayed").alias("delayed"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )

    def publish_batch(batch: DataFrame, _: int) -> None:
        VersionedTable(feed.spark, f"{out_dir}/crosstab").publish(batch)

    return start_foreach_batch(crosstab, publish_batch, out_dir, every, mode="complete")


def start_risk_scoring(
    feed: Feed,
    model_path: str,
    lookup: DataFrame,
    airport_zones: DataFrame,
    out_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each newly scheduled flight's delay ``risk`` to ``risks``, using a saved model of schedule features.

    The model was trained on local hours and weekdays, so both are unknown for airports without a valid time zone.
    """
    model = PipelineModel.load(model_path)
    sched_dep_utc = expr(
        "timestampadd(SECOND, unix_seconds(sched_dep), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    sched_dep_local = convert_timezone(lit("UTC"), col("zone_name"), sched_dep_utc)
    flights_with_zone = with_origin_zone(
        filter_valid_messages(feed.stream(), "scheduled"), airport_zones
    )
    flights = flights_with_zone.withColumns(
        {"flight_date": sched_dep_local.cast("date"), "hour": hour(sched_dep_local)}
    )
    scored = with_risk(with_schedule_features(flights, lookup), model)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_messages = deduplicate_messages(batch, batch_id, out_dir)
        batch_partitioned_table(feed.spark, out_dir, "risks").replace_partition(
            new_messages.drop("sent_at"), batch_id
        )

    return start_foreach_batch(
        scored.select("message_id", "flight_id", "risk", "sent_at"),
        process_batch,
        out_dir,
        every,
    )
