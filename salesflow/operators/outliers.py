"""Outlier detection using Tukey's fences, based on the interquartile range (IQR).

An outlier lies strictly more than a multiple of the IQR below Q1 or above Q3. Unlike the mean and
standard deviation, quartiles are robust to outliers. The check is skipped when the IQR is zero,
since the rule would then flag every value that differs from the quartiles.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from salesflow.functions.money import to_decimal
from salesflow.operators.joins import lookup_join
from salesflow.operators.quantiles import (
    Number,
    value_frequencies,
    exact_quantiles,
    filter_finite,
    quantile,
    ranked_values,
    value_counts,
)
from salesflow.operators.sketches import build_quantile_sketch, estimate_quantiles
from salesflow.storage.scratch import stage

DEFAULT_MULTIPLIER = 1.5
QUARTILES = (0.25, 0.75)


@dataclass(frozen=True)
class Fence:
    """A column's quartiles (None if it has no values) and the upper fence derived from them."""

    q1: Number | None
    q3: Number | None
    multiplier: float

    @property
    def skipped(self) -> bool:
        """Whether the check is skipped because there are no values or the IQR is zero."""
        return self.q1 == self.q3

    @property
    def limit(self) -> Number | None:
        """The upper fence, Q3 + multiplier * IQR; exact for decimal columns."""
        if self.skipped:
            return None
        multiplier = (
            self.multiplier
            if isinstance(self.q3, float)
            else to_decimal(self.multiplier)
        )
        return self.q3 + multiplier * (self.q3 - self.q1)

    def exceeded_by(self, value_col: str) -> Column:
        """Return a predicate for values above the fence; never true for null, NaN or infinity."""
        if self.skipped:
            return lit(False)
        value, limit = col(value_col), self.limit
        if isinstance(self.q3, float):
            return (value > limit) & (value < float("inf"))
        if isinstance(self.q3, Decimal):
            # Match the column's scale to allow Parquet predicate pushdown.
            limit = limit.quantize(self.q3, rounding="ROUND_FLOOR")
        return value > limit


def compute_fence(
    df: DataFrame,
    value_col: str = "valor",
    multiplier: float = DEFAULT_MULTIPLIER,
    rank_error: float = 0.0,
) -> Fence:
    """Compute a column's upper fence, using exact quartiles when `rank_error` is zero."""
    if rank_error == 0:
        return compute_fence_from_counts(
            value_frequencies(df, value_col), value_col, multiplier
        )
    sketch = build_quantile_sketch(
        filter_finite(df, value_col), [], value_col, rank_error
    )
    estimate = estimate_quantiles(
        sketch, [], value_col, q1=QUARTILES[0], q3=QUARTILES[1]
    ).first()
    return Fence(estimate.q1, estimate.q3, multiplier)


def compute_fence_from_counts(
    counts: DataFrame, value_col: str, multiplier: float
) -> Fence:
    """Compute the exact upper fence from the output of `value_frequencies`."""
    return Fence(
        *(exact_quantiles(counts, value_col, QUARTILES) or (None, None)), multiplier
    )


def filter_above_fence(df: DataFrame, value_col: str, fence: Fence) -> DataFrame:
    """Return the rows above the upper fence, adding `q1`, `q3` and `fence` columns."""
    stats = {"q1": fence.q1, "q3": fence.q3, "fence": fence.limit}
    return df.filter(fence.exceeded_by(value_col)).withColumns(
        {name: lit(stat).cast("double") for name, stat in stats.items()}
    )


def upper_fence(q1: Column, q3: Column, multiplier: float) -> Column:
    """Return the upper fence for two quartile columns, or null when they are equal."""
    return when(q1 != q3, q3 + (q3 - q1) * to_decimal(multiplier))


def group_fences(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    multiplier: float = DEFAULT_MULTIPLIER,
) -> DataFrame:
    """Compute `low_fence` and `high_fence` for each `value_counts` group with a non-zero IQR."""
    q1, q3 = col("q1"), col("q3")
    scaled_iqr = (q3 - q1) * to_decimal(multiplier)
    return (
        ranked_values(counts, keys, value_col)
        .groupBy(*keys)
        .agg(
            quantile(value_col, 0.25).alias("q1"), quantile(value_col, 0.75).alias("q3")
        )
        .filter(q1 != q3)
        .select(
            *keys,
            (q1 - scaled_iqr).alias("low_fence"),
            (q3 + scaled_iqr).alias("high_fence"),
        )
    )


def group_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "valor",
    multiplier: float = DEFAULT_MULTIPLIER,
) -> DataFrame:
    """Return each group's outliers with their `side` (high or low) and the `fence` they crossed."""
    fences = stage(
        group_fences(value_counts(df, value_col, keys), keys, value_col, multiplier)
    )
    is_high = col(value_col) > col("high_fence")
    return (
        lookup_join(filter_finite(df, value_col), fences, keys, "inner")
        .filter(is_high | (col(value_col) < col("low_fence")))
        .select(
            *df.columns,
            when(is_high, "high").otherwise("low").alias("side"),
            when(is_high, col("high_fence")).otherwise(col("low_fence")).alias("fence"),
        )
    )


def box_plot_stats(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "valor",
    multiplier: float = DEFAULT_MULTIPLIER,
) -> DataFrame:
    """Compute each group's value count, five-number summary, upper fence and high outlier count."""
    counts = stage(value_counts(df, value_col, keys))
    stats = stage(
        ranked_values(counts, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("amounts"),
            F.min(value_col).alias(f"min_{value_col}"),
            quantile(value_col, 0.25).alias("q1"),
            quantile(value_col, 0.5).alias(f"median_{value_col}"),
            quantile(value_col, 0.75).alias("q3"),
            F.max(value_col).alias(f"max_{value_col}"),
        )
        .withColumn("fence", upper_fence(col("q1"), col("q3"), multiplier))
    )
    groups_with_outliers = stats.filter(col(f"max_{value_col}") > col("fence")).select(
        *keys, "fence"
    )
    outlier_counts = (
        lookup_join(counts, groups_with_outliers, keys, "inner")
        .filter(col(value_col) > col("fence"))
        .groupBy(*keys)
        .agg(F.sum("frequency").alias("outlier_sales"))
    )
    return stats.join(outlier_counts, list(keys), "left").fillna({"outlier_sales": 0})
