"""The aircraft lookup: two registers merged and deduplicated by tail number, plus data quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from crosswind.functions.text import clean_code
from crosswind.operators.ranking import join_null_safe

AIRCRAFT_FIELDS = ("manufacturer", "model", "typecode")
LOOKUP_COLUMNS = ("tail_std", *AIRCRAFT_FIELDS, "registry")

# Placeholder for a missing manufacturer, and the prefix of national tail numbers.
UNKNOWN_MAKER = "UNKNOWN"
NATIONAL_PREFIX = "N"


def normalize_national_register(
    register: DataFrame, add_prefix: bool = False
) -> DataFrame:
    """Map the national register to the lookup schema. Set ``add_prefix`` for exports that omit the leading N."""
    tail = clean_code(col("n_number"))
    if add_prefix:
        tail = when(tail.startswith(NATIONAL_PREFIX), tail).otherwise(
            concat(lit(NATIONAL_PREFIX), tail)
        )
    return register.withColumn("tail_std", tail).selectExpr(
        "tail_std",
        "mfr_name AS manufacturer",
        "mfr_mdl_code AS model",
        "string(NULL) AS typecode",
        "'national' AS registry",
        "row_ord AS national_ord",
    )


def normalize_global_register(register: DataFrame) -> DataFrame:
    """Map the global register to the lookup schema."""
    return register.withColumn("tail_std", clean_code(col("registration"))).selectExpr(
        "tail_std",
        "manufacturericao AS manufacturer",
        "model",
        "typecode",
        "'global' AS registry",
        "row_ord AS global_ord",
    )


def register_entries(
    national_register: DataFrame | None,
    global_register: DataFrame,
    add_prefix: bool = False,
) -> DataFrame:
    """Union both registers and add a ``precedence`` sort key: national before global, then file order."""
    entries = normalize_global_register(global_register)
    if national_register is None:
        entries = entries.withColumn(
            "national_ord", when(lit(False), col("global_ord"))
        )
    else:
        entries = normalize_national_register(
            national_register, add_prefix
        ).unionByName(entries, allowMissingColumns=True)
    precedence = expr(
        "struct(registry = 'global' AS is_global, national_ord, global_ord) AS precedence"
    )
    return entries.select(*LOOKUP_COLUMNS, precedence)


def deduplicate_by_tail(entries: DataFrame, keep_null_tail: bool = False) -> DataFrame:
    """Keep the first entry by ``precedence`` for each tail number. Its nulls are never filled from later entries.

    The result retains ``precedence``, so it can be unioned with new entries and deduplicated again.
    """
    if not keep_null_tail:
        entries = entries.filter("tail_std IS NOT NULL")
    first_entry = F.min(struct("precedence", *LOOKUP_COLUMNS)).alias("first")
    return (
        entries.groupBy("tail_std")
        .agg(first_entry)
        .select("first.*")
        .select(*LOOKUP_COLUMNS, "precedence")
    )


def filter_flown_aircraft(lookup: DataFrame, flights: DataFrame) -> DataFrame:
    """Filter the lookup to tail numbers in ``flights``. It shrinks greatly, as most registered aircraft never appear."""
    flown_tails = flights.select("tail_std").distinct()
    return lookup.select("tail_std", *AIRCRAFT_FIELDS).join(
        flown_tails, "tail_std", "left_semi"
    )


def join_aircraft(
    flights: DataFrame, lookup: DataFrame, match_null_tails: bool = False
) -> DataFrame:
    """Left join manufacturer, model and type code on ``tail_std``; they are null for unmatched tail numbers."""
    aircraft = lookup.select("tail_std", *AIRCRAFT_FIELDS)
    if match_null_tails:
        return join_null_safe(flights, aircraft, ["tail_std"], "left")
    return flights.join(aircraft, "tail_std", "left")


def with_aircraft(
    flights: DataFrame, lookup: DataFrame, match_null_tails: bool = False
) -> DataFrame:
    """Apply ``join_aircraft`` and fill null manufacturers with ``UNKNOWN``. Model and type code stay null."""
    return join_aircraft(flights, lookup, match_null_tails).fillna(
        UNKNOWN_MAKER, ["manufacturer"]
    )


def find_manufacturer_conflicts(entries: DataFrame) -> DataFrame:
    """Return tail numbers with conflicting manufacturers (ignoring case and padding) and the one taking precedence."""
    per_manufacturer = (
        entries.filter("tail_std IS NOT NULL")
        .groupBy("tail_std", clean_code(col("manufacturer")).alias("maker"))
        .agg(
            count("precedence.national_ord").alias("national_rows"),
            count("precedence.global_ord").alias("global_rows"),
            F.min(struct("precedence", "manufacturer")).alias("first"),
        )
    )
    per_tail = per_manufacturer.groupBy("tail_std").agg(
        sort_array(collect_list("maker")).alias("makers"),
        F.sum("national_rows").alias("national_rows"),
        F.sum("global_rows").alias("global_rows"),
        F.min("first")["manufacturer"].alias("chosen"),
    )
    return per_tail.filter(size("makers") > 1).withColumn(
        "makers", array_join("makers", "|")
    )


def _toggle_national_prefix(tail: Column) -> Column:
    without_prefix = substr(tail, lit(len(NATIONAL_PREFIX) + 1))
    return when(tail.startswith(NATIONAL_PREFIX), without_prefix).otherwise(
        concat(lit(NATIONAL_PREFIX), tail)
    )


def find_unregistered_tails(flights: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return flown tail numbers missing from the lookup, with a suggested match if only a leading N differs."""
    flown_tails = (
        flights.groupBy("tail_std")
        .agg(
            count("*").alias("flights"),
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
        )
        .filter("tail_std IS NOT NULL")
    )
    suggestions = lookup.select(col("tail_std").alias("suggested_tail"))
    return flown_tails.join(lookup, "tail_std", "left_anti").join(
        suggestions,
        _toggle_national_prefix(col("tail_std")) == col("suggested_tail"),
        "left",
    )
