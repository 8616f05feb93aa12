"""Boolean flags per station-hour, packed into bitmasks of 64 hours per row.

Hourly weather for years of flights is too large to broadcast, and joining it on both origin and destination would
shuffle every flight twice. Bitmasks are 64 times smaller: a thousand airports over ten years take 1.4 million rows.
Packing also deduplicates hours before the shuffle.

A mask table has key columns, ``block`` (the epoch hour divided by 64) and one bigint per flag, in which bit
``n`` represents hour ``n`` of the block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lag,
    lead,
    length,
    lit,
    map_from_entries,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    zeroifnull,
)

from crosswind.operators.flights import ENDS

_MASK_KEY = ("station", "block")

# Half a block. Two counters per hour for a full block would exceed the column limit for whole-stage codegen.
_HOURS_PER_COUNT_GROUP = 32


def hour_block_index(hour: Column | str) -> Column:
    """Return the index of the 64-hour block that contains an epoch hour."""
    return shiftright(hour, 6)


def hour_mask_agg(condition: Column) -> Column:
    """Return an aggregate that builds the bitmask of hours in which any row satisfies ``condition``."""
    return bit_or(when(condition, expr("shiftleft(1L, epoch_hour & 63)")).otherwise(0))


def build_hour_masks(
    readings: DataFrame, flags: Mapping[str, Column], key: Sequence[str] = ("station",)
) -> DataFrame:
    """Build a mask table in which a flag is set for an hour if any reading in that hour satisfies its condition."""
    blocks = readings.groupBy(*key, hour_block_index("epoch_hour").alias("block"))
    return blocks.agg(
        *(hour_mask_agg(condition).alias(flag) for flag, condition in flags.items())
    )


def score_masks(scored: DataFrame) -> DataFrame:
    """Build a mask table of the hours that have a reading (``known``) and those with bad weather (``bad``)."""
    return build_hour_masks(scored, {"known": lit(True), "bad": col("wx_score") == 1})


def reading_counts(scored: DataFrame) -> DataFrame:
    """Build a lossless variant of ``score_masks``, where ``repeats`` maps each duplicated hour to its counts.

    Station files are clustered by hour, so pivoting the counts into columns leaves only one row per half block
    to shuffle. That row has a fixed size regardless of the number of duplicates.
    """
    hour_offset = pmod("epoch_hour", _HOURS_PER_COUNT_GROUP)
    with_offsets = scored.withColumns(
        {
            "place": hour_offset,
            "first_hour": col("epoch_hour") - hour_offset,
            "is_good": col("wx_score").eqNullSafe(0),
        }
    )

    def build_hour_counts_sql(offset: int) -> str:
        counts = f"count_if(place = {offset}) AS readings, count_if(place = {offset} AND is_good) AS good"
        return (
            f"struct(first_hour + {offset} AS epoch_hour, struct({counts}) AS counts)"
        )

    hour_structs = ", ".join(map(build_hour_counts_sql, range(_HOURS_PER_COUNT_GROUP)))
    half_blocks = with_offsets.groupBy("station", "first_hour").agg(
        hour_mask_agg(lit(True)).alias("known"),
        hour_mask_agg(~col("is_good")).alias("bad"),
        expr(
            f"filter(array({hour_structs}), entry -> entry.counts.readings > 1) AS repeats"
        ),
    )
    return half_blocks.groupBy(
        "station", hour_block_index("first_hour").alias("block")
    ).agg(
        bit_or("known").alias("known"),
        bit_or("bad").alias("bad"),
        map_from_entries(flatten(collect_list("repeats"))).alias("repeats"),
    )


def _hourly_count_columns(prefix: str = "") -> dict[str, Column]:
    duplicate_counts = f"try_element_at({prefix}repeats, epoch_hour)"
    fallback_masks = {
        "readings": f"{prefix}known",
        "good": f"{prefix}known & ~{prefix}bad",
    }
    return {
        prefix
        + name: expr(
            f"coalesce({duplicate_counts}.{name}, getbit({mask}, epoch_hour & 63), 0)"
        )
        for name, mask in fallback_masks.items()
    }


def unpack_counts(counts: DataFrame) -> DataFrame:
    """Unpack ``reading_counts`` to ``readings`` and ``good`` counts per ``station`` and ``epoch_hour``."""
    hours = counts.withColumn(
        "epoch_hour", expr("explode(sequence(block * 64, block * 64 + 63))")
    )
    hourly_counts = hours.withColumns(_hourly_count_columns()).filter("readings > 0")
    return hourly_counts.select("station", "epoch_hour", "readings", "good")


def _get_mask_columns(masks: DataFrame) -> list[str]:
    return [name for name in masks.columns if name not in _MASK_KEY]


def join_mask_block(
    df: DataFrame, masks: DataFrame, airport_col: str, block: Column, prefix: str
) -> DataFrame:
    """Left join one block of the airport's masks to each row as ``PREFIX_FLAG``; null if the block is missing."""
    prefixed_masks = masks.toDF(*(f"{prefix}_{name}" for name in masks.columns))
    join_condition = (col(airport_col) == col(f"{prefix}_station")) & (
        block == col(f"{prefix}_block")
    )
    return df.join(prefixed_masks, join_condition, "left").drop(
        f"{prefix}_station", f"{prefix}_block"
    )


def with_hour_score(
    df: DataFrame,
    masks: DataFrame,
    output_col: str,
    airport_col: str,
    hour_col: str = "epoch_hour",
) -> DataFrame:
    """Add ``output_col`` with the airport's highest score in the given hour, or null if it has no reading."""
    score = expr(
        f"if(getbit(at_known, {hour_col} & 63) = 1, int(getbit(at_bad, {hour_col} & 63)), NULL)"
    )
    return (
        join_mask_block(df, masks, airport_col, hour_block_index(hour_col), "at")
        .withColumn(output_col, score)
        .drop("at_known", "at_bad")
    )


def with_reading_counts(
    flights: DataFrame, counts: DataFrame, endpoint: str
) -> DataFrame:
    """Add ``ENDPOINT_readings`` and ``ENDPOINT_good``, the total and good reading counts in the flight's hour."""
    joined = join_mask_block(
        flights, counts, endpoint, hour_block_index("epoch_hour"), endpoint
    )
    return joined.withColumns(_hourly_count_columns(f"{endpoint}_")).drop(
        *(f"{endpoint}_{name}" for name in _get_mask_columns(counts))
    )


def with_endpoint_flags(flights: DataFrame, masks: DataFrame) -> DataFrame:
    """Add one boolean column per flag, true if it is set at the origin or destination in the flight's hour."""
    for endpoint in ENDS:
        flights = join_mask_block(
            flights, masks, endpoint, hour_block_index("epoch_hour"), endpoint
        )
    flags = _get_mask_columns(masks)
    is_set_template = (
        "getbit(zeroifnull(origin_{0}) | zeroifnull(dest_{0}), epoch_hour & 63) <=> 1"
    )
    return flights.withColumns(
        {flag: expr(is_set_template.format(flag)) for flag in flags}
    ).drop(*(f"{endpoint}_{flag}" for endpoint in ENDS for flag in flags))


def with_lookback_masks(
    df: DataFrame,
    masks: DataFrame,
    airport_col: str,
    hour_col: str,
    lookback_hours: Column,
) -> DataFrame:
    """Add ``recent_FLAG``, a bitmask of the ``lookback_hours`` hours up to and including ``hour_col``.

    The oldest hour is the least significant bit. ``lookback_hours`` must be at most 64.
    """
    df = join_mask_block(df, masks, airport_col, hour_block_index(hour_col), "this")
    df = join_mask_block(
        df, masks, airport_col, hour_block_index(hour_col) - 1, "last"
    ).withColumn("span", lookback_hours)
    trailing_mask_template = (
        "shiftleft(zeroifnull(this_{fact}), 63 - ({hour} & 63))"
        " | shiftrightunsigned(shiftrightunsigned(zeroifnull(last_{fact}), 1), {hour} & 63)"
    )
    flags = _get_mask_columns(masks)
    lookback_masks = {
        f"recent_{flag}": expr(
            f"shiftrightunsigned({trailing_mask_template.format(fact=flag, hour=hour_col)}, 64 - span)"
        )
        for flag in flags
    }
    return df.withColumns(lookback_masks).drop(
        "span", *(f"{prefix}_{flag}" for prefix in ("this", "last") for flag in flags)
    )


def hours_since_latest(lookback_mask: Column, lookback_hours: Column) -> Column:
    """Return the hours since the latest set bit of a ``with_lookback_masks`` mask, or null if no bit is set."""
    return when(lookback_mask != 0, lookback_hours - length(F.bin(lookback_mask)))


def find_consecutive_runs(
    masks: DataFrame, flag: str, key: Sequence[str] = ("station",)
) -> DataFrame:
    """Return ``first_hour``, ``last_hour`` and ``previous_last_hour`` for each maximal run of hours with ``flag`` set.

    The window over blocks processes 137 rows per station and year, regardless of the number of readings.
    """
    block_window = Window.partitionBy(*key).orderBy("block")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    block, mask = col("block"), col(flag)
    prev_block_bit = when(
        lag(block).over(block_window) == block - 1,
        shiftrightunsigned(lag(mask).over(block_window), 63),
    )
    next_block_bit = when(
        lead(block).over(block_window) == block + 1,
        shiftleft(lead(mask).over(block_window), 63),
    )
    prev_hour_mask = shiftleft(mask, 1).bitwiseOR(zeroifnull(prev_block_bit))
    next_hour_mask = shiftrightunsigned(mask, 1).bitwiseOR(zeroifnull(next_block_bit))
    mask_to_hours_template = "filter(sequence(block * 64, block * 64 + 63), hour -> getbit({}, hour & 63) = 1)"
    return (
        masks.filter(mask != 0)
        .withColumns(
            {
                "firsts": mask.bitwiseAND(bitwise_not(prev_hour_mask)),
                "lasts": mask.bitwiseAND(bitwise_not(next_hour_mask)),
            }
        )
        .withColumns(
            {
                name: expr(mask_to_hours_template.format(name))
                for name in ("firsts", "lasts")
            }
        )
        .withColumns(
            {
                f"earlier_{boundary}": F.max(array_max(f"{boundary}s")).over(
                    preceding_window
                )
                for boundary in ("first", "last")
            }
        )
        .withColumn("last_hour", explode("lasts"))
        .selectExpr(
            *key,
            "coalesce(array_max(filter(firsts, hour -> hour <= last_hour)), earlier_first) AS first_hour",
            "last_hour",
            "coalesce(array_max(filter(lasts, hour -> hour < last_hour)), earlier_last) AS previous_last_hour",
        )
    )
