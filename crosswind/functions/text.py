"""String cleaning: whitespace trimming, case normalization, null tokens and numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    explode,
    lit,
    lower,
    nullif,
    substring,
    upper,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = "".join(
    map(
        chr,
        [
            *range(0x09, 0x0E),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Strings that represent a missing value in CSV files.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "None")

_DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including tabs and non-breaking spaces."""
    # Fast path: trimming with a large character set is slow, and most values start and end with visible ASCII.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def clean_code(text: Column) -> Column:
    """Trim and uppercase a tail number or manufacturer; null if the result is empty."""
    return nullif(upper(strip(text)), lit(""))


def normalize_text(text: Column) -> Column:
    """Trim and lowercase free text; null if the result is empty."""
    return nullif(lower(strip(text)), lit(""))


def missing_to_null(text: Column) -> Column:
    """Replace values in ``NULL_TOKENS`` with null and leave other values unchanged."""
    return when(~text.isin(*NULL_TOKENS), text)


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def to_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double. A plain cast would also accept ``1d`` and ``Infinity``."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def to_whole(text: Column) -> Column:
    """Parse a decimal number and truncate it to an int, so ``0930`` and ``930.0`` both become 930."""
    return to_decimal(text).try_cast("int")


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown, so filters test the parsed result.

    Otherwise Catalyst pushes each filter below the projection and re-evaluates the parsing expression inside it.
    """
    return explode(array(value))
