"""Window functions over groups that are too large for one task.

A standard window sorts each group in a single task. This module splits each group into ordered
slices and evaluates the window on each slice independently. One summary row per slice provides
the contribution of the preceding and following slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from salesflow.storage.scratch import stage

SLICE = "_slice"


@dataclass(frozen=True)
class SlicedFunction:
    """A window function evaluated in three steps.

    `summarize` aggregates a slice to one value, given the rows' sort key. `carry` applies a window
    to these partial aggregates across the slices of a group. `finish` combines that result with a
    window over the rows within the slice.
    """

    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def running_sum(value: Column | str) -> SlicedFunction:
    """Build a cumulative sum through the current row of the group. `value` must be non-null."""
    return SlicedFunction(
        lambda _: F.sum(value),
        lambda slice_sum, window: F.sum(slice_sum).over(_cumulative_frame(window))
        - slice_sum,
        lambda offset, window: offset + F.sum(value).over(_cumulative_frame(window)),
    )


def group_sum(value: Column | str) -> SlicedFunction:
    """Build a sum of `value` over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SlicedFunction(
        lambda _: F.sum(value),
        lambda slice_sum, window: F.sum(slice_sum).over(
            window.rowsBetween(*unbounded_frame)
        ),
        lambda total, _: total,
    )


def row_number() -> SlicedFunction:
    """Build a 1-based row number within the group."""
    return running_sum(lit(1))


def previous_value(column: str) -> SlicedFunction:
    """Build a one-row lag of `column`, which is null for the group's first row."""
    return _offset_function(column, max_by, lag)


def next_value(column: str) -> SlicedFunction:
    """Build a one-row lead of `column`, which is null for the group's last row."""
    return _offset_function(column, min_by, lead)


def slice_by_range(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order_by` into similarly sized slices and add an ascending slice id.

    Range boundaries are sampled, so the result is staged to ensure that downstream readers and
    retried tasks all see the same slices.
    """
    return stage(
        rows.repartitionByRange(*order_by).withColumn(SLICE, spark_partition_id())
    )


def sliced_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **columns: SlicedFunction
) -> DataFrame:
    """Add window `columns`, partitioned by non-null `keys` and sorted ascending by `order_by`.

    `rows` must have a SLICE column that is non-decreasing in the sort order, either from
    `slice_by_range` or computed from the sort key. The sort key must be unique within a group.
    """
    slice_keys = [*keys, SLICE]
    sort_key = struct(*order_by)
    group_window = Window.partitionBy(*keys).orderBy(SLICE)
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    carry_df = (
        rows.groupBy(*slice_keys)
        .agg(*(func.summarize(sort_key).alias(name) for name, func in columns.items()))
        .withColumns(
            {
                name: func.carry(col(name), group_window)
                for name, func in columns.items()
            }
        )
    )
    return rows.join(carry_df, slice_keys).withColumns(
        {name: func.finish(col(name), slice_window) for name, func in columns.items()}
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _offset_function(
    column: str, boundary_agg: Callable, offset_func: Callable
) -> SlicedFunction:
    # Wrap in a struct to distinguish a null value from a missing adjacent row in the slice.
    wrapped = struct(column)
    return SlicedFunction(
        lambda sort_key: boundary_agg(wrapped, sort_key),
        lambda boundary, window: offset_func(boundary).over(window),
        lambda boundary, window: coalesce(offset_func(wrapped).over(window), boundary)[
            column
        ],
    )
