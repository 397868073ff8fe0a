"""Exact quantiles computed without collecting a whole column or group into a single task.

Uses the nearest-rank method: the p-quantile of n values is the value at ascending rank ceil(p * n),
with no interpolation. Spark's exact percentile functions hold all distinct values of a group in
one buffer, so these operators work on a table of value counts instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log,
    signum,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from salesflow.functions.money import to_decimal
from salesflow.operators.windows import (
    SLICE,
    SlicedFunction,
    group_sum,
    running_sum,
    slice_by_range,
    sliced_window,
)
from salesflow.storage.scratch import stage

Number = int | float | Decimal

# Bins per power of e in the first pass. Even the full double range needs fewer than 50,000 bins.
_BINS_PER_MAGNITUDE = 16
# Number of sub-bins each bin is split into in later passes.
_BINS_PER_PASS = 4096
# Decimals up to this precision use fixed-width slices: a million slices of a million values each.
_MAX_SLICEABLE_PRECISION = 12


@dataclass(frozen=True)
class _Bin:
    """A histogram bin covering values in [`low`, `high`] and ranks in (`below`, `through`]."""

    low: Number
    high: Number
    below: int
    through: int


def filter_finite(df: DataFrame, value_col: str) -> DataFrame:
    """Drop rows whose value is null, NaN or infinite."""
    if _is_floating(df, value_col):
        return df.filter(F.abs(value_col) < float("inf"))
    return df.filter(col(value_col).isNotNull())


def value_counts(
    df: DataFrame, value_col: str, keys: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute each finite value's `frequency` per non-null key, optionally weighted by `weight`."""
    frequency = count("*") if weight is None else F.sum(weight)
    for key in keys:
        df = df.filter(col(key).isNotNull())
    return (
        filter_finite(df, value_col)
        .groupBy(*keys, value_col)
        .agg(frequency.alias("frequency"))
    )


def value_frequencies(df: DataFrame, value_col: str) -> DataFrame:
    """Return a column's finite values with a `frequency`, in a form that is cheap to rescan.

    Monetary amounts have low cardinality, so they are aggregated and staged. Floating-point values
    are mostly unique and stay unaggregated, since a few scans cost less than one shuffle.
    """
    if _is_floating(df, value_col):
        return filter_finite(df, value_col).select(value_col, lit(1).alias("frequency"))
    return stage(value_counts(df, value_col))


def exact_quantiles(
    counts: DataFrame, value_col: str, probabilities: Sequence[float]
) -> list[Number]:
    """Return exact quantiles of finite values with a `frequency`, or an empty list for empty input.

    Each pass builds a histogram of bounded size and refines the bins containing a target rank,
    until each holds a single distinct value. Monetary amounts typically take two passes.
    """
    value = col(value_col)
    magnitude = floor(log(F.abs(value.cast("double"))) * _BINS_PER_MAGNITUDE)
    bins = _count_bins(counts, value_col, lit(0), struct(signum(value), magnitude))
    if not bins:
        return []
    ranks = [max(1, ceil(to_decimal(p) * bins[-1].through)) for p in probabilities]
    while True:
        target_bins = [
            next(bin for bin in bins if bin.below < rank <= bin.through)
            for rank in ranks
        ]
        resolved_bins = [bin for bin in target_bins if bin.low == bin.high]
        if len(resolved_bins) == len(target_bins):
            return [bin.low for bin in target_bins]
        bins = resolved_bins + _split_bins(
            counts, value_col, set(target_bins) - set(resolved_bins)
        )


def slice_by_value(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Assign slices for a `sliced_window` ordered by value. Expects one row per key and value."""
    data_type = counts.schema[value_col].dataType
    if (
        isinstance(data_type, DecimalType)
        and data_type.precision <= _MAX_SLICEABLE_PRECISION
    ):
        # The leading half of the digits is the slice ID; the rest is the offset within the slice.
        width = 10.0 ** (data_type.precision // 2 - data_type.scale)
        # A nullable slice column would add a filter that stops its two consumers sharing a scan.
        return counts.withColumn(
            SLICE, zeroifnull(floor(col(value_col).cast("double") / width))
        )
    return slice_by_range(counts, [*keys, value_col])


def ranked_values(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **extra_functions: SlicedFunction
) -> DataFrame:
    """Add `last_rank` (cumulative frequency) and `group_size` to grouped `value_counts` output."""
    rank_functions = {
        "last_rank": running_sum("frequency"),
        "group_size": group_sum("frequency"),
    }
    sliced = slice_by_value(counts, keys, value_col)
    return sliced_window(
        sliced, keys, [value_col], **rank_functions, **extra_functions
    ).drop(SLICE)


def quantile(value_col: str, probability: float, size: str = "group_size") -> Column:
    """Build a quantile aggregate over the `size` smallest values of each `ranked_values` group."""
    return F.min(
        when(col("last_rank") >= col(size) * to_decimal(probability), col(value_col))
    )


def _is_floating(df: DataFrame, value_col: str) -> bool:
    return isinstance(df.schema[value_col].dataType, (DoubleType, FloatType))


def _split_bins(counts: DataFrame, value_col: str, bins: set[_Bin]) -> list[_Bin]:
    value = col(value_col)
    rank_offsets, bin_ids = [], []
    for bin in bins:
        in_bin = value.between(bin.low, bin.high)
        position = (value - bin.low).cast("double") / float(bin.high - bin.low)
        rank_offsets.append(when(in_bin, bin.below))
        bin_ids.append(when(in_bin, floor(position * _BINS_PER_PASS)))
    return _count_bins(counts, value_col, coalesce(*rank_offsets), coalesce(*bin_ids))


def _count_bins(
    counts: DataFrame, value_col: str, rank_offset: Column, bin_id: Column
) -> list[_Bin]:
    """Compute histogram bins within one or more value ranges.

    `rank_offset` is the number of values below the range that a row belongs to.
    """
    histogram = (
        counts.filter(rank_offset.isNotNull())
        .groupBy(rank_offset.alias("offset"), bin_id.alias("part"))
        .agg(
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
            F.sum("frequency").alias("n"),
        )
        .drop("part")
    )
    bins, last_rank = [], 0
    for row in sorted(histogram.collect(), key=lambda row: row.low):
        count_below = max(last_rank, row.offset)
        last_rank = count_below + row.n
        bins.append(_Bin(row.low, row.high, count_below, last_rank))
    return bins
