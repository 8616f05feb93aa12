"""Access to the input tables in a data directory and to the derived datasets shared by most jobs."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crosswind.errors import InputError
from crosswind.functions.weather import CURRENT_RULE, WeatherRule
from crosswind.operators import (
    aircraft,
    airports,
    enrich,
    flights,
    hour_masks,
    stations,
    weather,
)
from crosswind.sources import files
from crosswind.sources.inputs import read_table, resolve_table_path
from crosswind.sources.storage import VersionedTable
from crosswind.sources.workspace import choose_join_strategy, materialize_lookup

log = logging.getLogger(__name__)

# Config key for an optional cache directory. Weather lookups cached there are reused until their inputs or rule change.
WEATHER_STORE_SETTING = "spark.crosswind.weather.store"


@dataclass(frozen=True)
class Catalog:
    """Input tables under ``data_dir``, with weather scored by ``rule``.

    ``elsewhere`` overrides the directory of individual tables. ``multi_line`` lists the CSV tables whose quoted fields
    may span lines, and ``longitude_first`` sets the order of the airport coordinates.
    """

    spark: SparkSession
    data_dir: str
    rule: WeatherRule = CURRENT_RULE
    elsewhere: Mapping[str, str] = field(default_factory=dict)
    multi_line: Collection[str] = ()
    longitude_first: bool = True

    def table(self, name: str) -> DataFrame:
        return read_table(
            self.spark,
            self.elsewhere.get(name, self.data_dir),
            name,
            name in self.multi_line,
        )

    def stamp(self, name: str) -> str:
        """Return a fingerprint that changes whenever the table is reloaded."""
        return files.stamp(
            self.spark,
            resolve_table_path(
                self.spark, self.elsewhere.get(name, self.data_dir), name
            ),
        )

    @cached_property
    def airports(self) -> DataFrame:
        """The airports that a search by city can return."""
        return airports.build_airport_list(
            self.table("airport_codes"), self.longitude_first
        )

    @cached_property
    def stations(self) -> DataFrame:
        """The mapping from airport to weather station."""
        return stations.station_map(self.table("station_history"))

    @cached_property
    def register_entries(self) -> DataFrame:
        """Entries from both aircraft registries, or only the global one if the national one is unavailable."""
        try:
            national_registry = self.table("registry_national")
        except InputError as error:
            log.warning("Going on with the global aircraft register alone: %s", error)
            national_registry = None
        return aircraft.register_entries(
            national_registry, self.table("registry_global")
        )

    @cached_property
    def aircraft(self) -> DataFrame:
        """Manufacturer, model and type code for each tail number."""
        return aircraft.deduplicate_by_tail(self.register_entries).select(
            "tail_std", *aircraft.AIRCRAFT_FIELDS
        )

    @cached_property
    def readings(self) -> DataFrame:
        """All scored weather readings for airports mapped to a station."""
        return weather.with_weather_score(
            weather.parse_airport_readings(self.table("weather_lines"), self.stations),
            self.rule,
        )

    @cached_property
    def weather_masks(self) -> DataFrame:
        """Bitmasks of each airport's observed hours and bad-weather hours, for use in joins."""
        return hour_masks.score_masks(self.readings)

    @cached_property
    def weather_lookup(self) -> DataFrame:
        """``weather_masks``, eagerly materialized for joining to flights."""
        return self._packed_weather("masks", hour_masks.score_masks)

    @cached_property
    def reading_counts(self) -> DataFrame:
        """Like ``weather_lookup``, but with the number of readings in each hour."""
        return self._packed_weather("counts", hour_masks.reading_counts)

    def _packed_weather(
        self, kind: str, build_lookup: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        cache_dir = self.spark.conf.get(WEATHER_STORE_SETTING, None)
        if not cache_dir:
            return materialize_lookup(build_lookup(self.readings))
        cache_key = repr(
            (self.stamp("weather_lines"), self.stamp("station_history"), self.rule)
        )
        table = VersionedTable(
            self.spark,
            f"{cache_dir}/{kind}-{hashlib.sha256(cache_key.encode()).hexdigest()[:32]}",
        )
        lookup = table.read_or_build(lambda: build_lookup(self.readings))
        return lookup.hint(choose_join_strategy(lookup))

    @cached_property
    def flights(self) -> DataFrame:
        """Flights with a valid date, with their join keys."""
        return flights.filter_dated_flights(self.table("flight_logs"))

    @cached_property
    def flagged_flights(self) -> DataFrame:
        """One row per dated flight, with origin and destination weather scores and a bad-weather flag."""
        return enrich.flag_flights(self.flights, self.weather_lookup)
