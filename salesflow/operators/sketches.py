"""Single-pass approximate aggregations with error bounds and bounded memory per group.

Spark would merge all partial sketches in a single task. These operators merge them per partition
bucket instead, then combine only a short list of values from each bucket.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    from_json,
    inline,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from salesflow.functions.money import sum_or_zero
from salesflow.storage.scratch import stage_and_measure

_NUM_PARTITION_BUCKETS = 1024


def build_quantile_sketch(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_error: float
) -> DataFrame:
    """Summarize each group's non-null values as sample points with a `weight`.

    Weighted ranks are within `rank_error` of the true ranks, including for any union of groups.
    The `rows` column sums to the number of input values.
    """
    if not 0 < rank_error < 1:
        raise ValueError("rank_error must lie between 0 and 1")
    # The sketch and point spacing each use a quarter of the error budget; merging may use the rest.
    num_points = ceil(2 / rank_error)
    midpoints = from_json(
        lit(str([(n + 0.5) / num_points for n in range(num_points)])), "array<double>"
    )
    percentiles = percentile_approx(value_col, midpoints, 2 * num_points)
    return (
        df.groupBy(*keys, _partition_bucket())
        .agg(percentiles.alias("values"), count(value_col).alias("weight"))
        .select(*keys, posexplode("values").alias("place", value_col), "weight")
        .select(*keys, value_col, "weight", expr("if(place = 0, weight, 0) AS rows"))
    )


def estimate_quantiles(
    sketch: DataFrame, keys: Sequence[str], value_col: str, **probabilities: float
) -> DataFrame:
    """Return each group's `rows` count and named quantiles from `build_quantile_sketch` output."""
    window = Window.partitionBy(struct(isnull(value_col), *keys))
    cumulative_share = F.sum("weight").over(window.orderBy(value_col)) / F.sum(
        "weight"
    ).over(window)
    quantiles = (
        F.min(when(col("reached") >= probability, col(value_col))).alias(name)
        for name, probability in probabilities.items()
    )
    ranked = sketch.withColumn("reached", cumulative_share)
    return ranked.groupBy(*keys).agg(F.sum("rows").alias("rows"), *quantiles)


def frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Find the approximate heavy hitters in `column`, ignoring rows where it is null.

    Every value with at least `share` of the rows is returned, and none with less than
    `share - error`. The error in `estimated_rows` is less than `error * all_rows`. Each task
    shuffles one frequent-items sketch, regardless of the column's cardinality.
    """
    if not 0 < error < share <= 1:
        raise ValueError("expected 0 < error < share <= 1")
    # A sketch with m counters is off by at most 3.5 / m of the rows, and a value outside the top k
    # accounts for at most 1 / k of them. Combined, this is less than half of `error`.
    max_items_tracked = lit(ceil(16 / error))
    k = lit(ceil(4 / error))
    top_k = call_function("approx_top_k", col(column), k, max_items_tracked)
    buckets = df.dropna(subset=column).groupBy(_partition_bucket())
    buckets, metrics = stage_and_measure(
        buckets.agg(top_k.alias("top"), count("*").alias("rows")),
        all_rows=sum_or_zero("rows"),
    )
    return (
        buckets.select(inline("top").alias(column, "estimated_rows"))
        .groupBy(column)
        .agg(F.sum("estimated_rows").alias("estimated_rows"))
        .withColumn("all_rows", lit(metrics["all_rows"]).cast("bigint"))
        .filter(col("estimated_rows") >= col("all_rows") * (share - error / 2))
    )


def _partition_bucket() -> Column:
    return (spark_partition_id() % _NUM_PARTITION_BUCKETS).alias("part")
