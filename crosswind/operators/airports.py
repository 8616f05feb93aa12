"""Airport reference data, cleaned for search and mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct

from crosswind.functions.geo import split_coordinates

# Airport types that a search by municipality can return.
SEARCHABLE_TYPES = ("large_airport", "medium_airport")


def with_coordinates(
    airport_codes: DataFrame, longitude_first: bool = True
) -> DataFrame:
    """Parse the ``coordinates`` string into ``latitude`` and ``longitude``; both are null if it is malformed."""
    first, second = split_coordinates(col("coordinates"))
    latitude, longitude = (second, first) if longitude_first else (first, second)
    return airport_codes.withColumns({"latitude": latitude, "longitude": longitude})


def build_airport_list(
    airport_codes: DataFrame, longitude_first: bool = True
) -> DataFrame:
    """Return large and medium airports with an IATA code and coordinates. Duplicate codes and towns are kept."""
    return (
        with_coordinates(
            airport_codes.filter(col("airport_type").isin(*SEARCHABLE_TYPES)),
            longitude_first,
        )
        .filter("iata_code IS NOT NULL AND latitude IS NOT NULL")
        .select(
            "ident",
            "iata_code",
            "airport_name",
            "municipality",
            "iso_country",
            "latitude",
            "longitude",
        )
    )


def get_coordinates_by_code(airport_codes: DataFrame) -> DataFrame:
    """Return one coordinate pair per ``airport`` code, of any airport type, from the lowest ``ident`` that has one."""
    geocoded = with_coordinates(airport_codes).filter(
        "iata_code IS NOT NULL AND latitude IS NOT NULL"
    )
    first_coordinates = min_by(struct("latitude", "longitude"), "ident").alias("place")
    return (
        geocoded.groupBy(col("iata_code").alias("airport"))
        .agg(first_coordinates)
        .select("airport", "place.*")
    )
