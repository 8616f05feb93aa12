"""Queries for delay propagation across aircraft rotations and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosswind.catalog import Catalog
from crosswind.operators import network, rotations


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight with its aircraft's previous leg and the delay propagated from that leg."""
    return rotations.knock_on_delays(Catalog(spark, data_dir).flagged_flights)


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each aircraft's consecutive delayed legs to the first one to find delays that began in bad weather."""
    return rotations.find_delay_chains(Catalog(spark, data_dir).flagged_flights)


def delay_source_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by their direct and indirect contribution to the network's bad-weather delay."""
    return network.rank_delay_sources(Catalog(spark, data_dir).flagged_flights)


def most_reliable_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the path from the main hub to each airport with the highest on-time probability in bad weather."""
    return network.find_reliable_connections(Catalog(spark, data_dir).flagged_flights)
