"""Persisted station map and aircraft lookup tables, reused across runs."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from crosswind.catalog import Catalog
from crosswind.errors import InputError
from crosswind.operators.aircraft import (
    AIRCRAFT_FIELDS,
    LOOKUP_COLUMNS,
    deduplicate_by_tail,
    register_entries,
)
from crosswind.sources.inputs import is_table_error
from crosswind.sources.storage import VersionedTable

log = logging.getLogger(__name__)


def get_or_build_station_map(
    data: Catalog, out_dir: str, refresh: bool = False
) -> DataFrame:
    """Return the persisted station map, building it from the station history only if missing or on ``refresh``."""
    return VersionedTable(data.spark, f"{out_dir}/station_map").read_or_build(
        lambda: data.stations, refresh
    )


def get_aircraft_table(data: Catalog, out_dir: str) -> VersionedTable:
    """Return the versioned table that stores the aircraft lookup."""
    return VersionedTable(data.spark, f"{out_dir}/aircraft_lookup")


def get_or_build_aircraft_lookup(
    data: Catalog, out_dir: str, refresh: bool = False, add_prefix: bool = False
) -> DataFrame:
    """Return the persisted aircraft lookup, building it from the registries only if missing or on ``refresh``.

    An unreadable national registry is skipped with a warning. An unreadable global registry raises an error.
    """
    table = get_aircraft_table(data, out_dir)
    if table.exists() and not refresh:
        return table.read()
    global_registry = data.table("registry_global")
    try:
        national_registry = data.table("registry_national")
        return table.publish(
            deduplicate_by_tail(
                register_entries(national_registry, global_registry, add_prefix)
            )
        )
    except (InputError, PySparkException, Py4JJavaError) as error:
        if not is_table_error(error, "registry_national"):
            raise
        log.warning(
            "The national aircraft register is unreadable; going on with the global one: %.300s",
            error,
        )
    return table.publish(deduplicate_by_tail(register_entries(None, global_registry)))


def upsert_registry_entries(table: VersionedTable, entries: DataFrame) -> DataFrame:
    """Upsert new registry entries into the persisted lookup and return it with a ``change`` for each tail number.

    Persisted rows retain their precedence, so the result matches a full rebuild from all entries. ``change``
    is ``inserted``, ``updated`` or ``unchanged``.
    """
    existing = table.read()
    merged = table.publish(deduplicate_by_tail(existing.unionByName(entries)))
    values = struct(*AIRCRAFT_FIELDS)
    previous_values = col("earlier")
    change_type = (
        when(previous_values.isNull(), "inserted")
        .when(previous_values != values, "updated")
        .otherwise("unchanged")
    )
    joined = merged.join(
        existing.select("tail_std", values.alias("earlier")), "tail_std", "left"
    )
    return joined.select(*LOOKUP_COLUMNS, change_type.alias("change"))
