"""Gap detection in integer sequences without a global sort."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    call_function,
    col,
    getbit,
    inline,
    lead,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    transform,
)

_WORD_BITS = 6

# Number of low-order bits covered by a block at each level; the last level covers all 64.
# This limits each block to 2**21 rows.
_BLOCK_BITS = (22, 43, 64)


def missing_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return `gap_start`, `gap_end` and `missing_ids` for each gap between integers in `column`.

    Values are first packed into 64-bit bitmaps, which deduplicates them and shrinks the only large
    shuffle by up to 64x. Gaps are detected within each bitmap, then between the bitmaps of a block,
    then between progressively larger blocks.
    """
    value = col(column).cast("bigint")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
    bitmaps = (
        df.filter(value.isNotNull())
        .groupBy(shiftleft(shiftright(value, _WORD_BITS), _WORD_BITS).alias("base"))
        .agg(bit_or(bit_mask).alias("bits"))
    )
    bits = col("bits")
    run_starts = _decode_bitmap(bits.bitwiseAND(bitwise_not(shiftleft(bits, 1))))
    run_ends = _decode_bitmap(bits.bitwiseAND(bitwise_not(shiftrightunsigned(bits, 1))))
    ranges = bitmaps.select(
        inline(arrays_zip(run_starts, run_ends)).alias("low", "high")
    )

    gap_candidates = []
    for block_bits in _BLOCK_BITS:
        block_keys = [shiftright("low", block_bits)] if block_bits < 64 else []
        next_low = lead("low").over(Window.partitionBy(*block_keys).orderBy("low"))
        gap_candidates.append(ranges.select("high", next_low.alias("following")))
        ranges = ranges.groupBy(*block_keys).agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return (
        reduce(DataFrame.union, gap_candidates)
        .filter("following - 1 > high")
        .selectExpr("high + 1 AS gap_start", "following - 1 AS gap_end")
        .selectExpr("*", "try_add(try_subtract(gap_end, gap_start), 1) AS missing_ids")
    )


def _decode_bitmap(bits: Column) -> Column:
    """Return the integers encoded by a bitmap's set bits, in ascending order."""
    offsets = F.filter(
        sequence(lit(0), lit(63)), lambda offset: getbit(bits, offset) == 1
    )
    return transform(offsets, lambda offset: col("base") + offset)
