"""Normalization of airport codes from station metadata and user input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, substr, upper, when

from crosswind.functions.text import strip

# ICAO codes in the contiguous United States are this prefix followed by the airport's three-letter code.
US_ICAO_PREFIX = "K"


def icao_to_iata(icao: Column) -> Column:
    """Strip the US prefix, so ``KJFK`` becomes ``JFK``. Codes without the prefix are unchanged."""
    return when(icao.startswith(US_ICAO_PREFIX), substr(icao, lit(2))).otherwise(icao)


def classify_airport_input(text: Column) -> Column:
    """Return ``icao`` for four letters, ``iata`` for three, and ``text`` for anything else, including null."""
    stripped = strip(text)
    return (
        when(stripped.rlike(r"^\p{L}{4}\z"), "icao")
        .when(stripped.rlike(r"^\p{L}{3}\z"), "iata")
        .otherwise("text")
    )


def typed_code(text: Column) -> Column:
    """Parse an airport code from user input without checking that it exists; null for free text."""
    input_type = classify_airport_input(text)
    code = upper(strip(text))
    return when(input_type == "icao", icao_to_iata(code)).when(
        input_type == "iata", code
    )
