"""Per-group deduplication, ranking and top-N selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct

from salesflow.operators.windows import SLICE, row_number, slice_by_range, sliced_window


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted by `order_by`.

    Partial aggregation reduces hot keys before the shuffle.
    """
    return _select_row_per_key(df, keys, max_by, order_by)


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key when sorted by `order_by`, with nulls first."""
    return _select_row_per_key(df, keys, min_by, order_by)


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `place`, the 1-based row number within each group.

    Keys must be non-null, and `order_by` must be ascending with no ties.
    """
    sliced = slice_by_range(df, [*keys, *order_by])
    return sliced_window(sliced, keys, order_by, place=row_number()).drop(SLICE)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, ranked as in `with_rank`.

    Up to the window group limit threshold, Spark applies the limit in each task before the shuffle,
    so no task receives a large group in full. Larger limits fall back to a sliced window.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > threshold:
        return with_rank(df, keys, order_by).filter(col("place") <= n)
    return (
        df.withColumn(
            "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter(col("place") <= n)
        .withColumn("place", col("place").cast("bigint"))
    )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_fn, order_by
) -> DataFrame:
    non_key_cols = struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(non_key_cols, struct(*order_by)).alias("picked")
    )
    return deduplicated.select(*keys, "picked.*")
