"""Iteratively remove high outliers until no value exceeds its group's upper fence.

Trimming only removes the highest values, so values are ranked once and the only state needed per
group is its retained row count.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    collect_list,
    inline,
    least,
    lit,
    struct,
    transform,
    when,
)

from salesflow.functions.money import mean_amount
from salesflow.operators.joins import lookup_join
from salesflow.operators.outliers import DEFAULT_MULTIPLIER, QUARTILES, upper_fence
from salesflow.operators.quantiles import quantile, ranked_values, value_counts
from salesflow.operators.windows import group_sum, running_sum
from salesflow.storage.scratch import release, stage

MAX_VALUES_PER_TASK = 100_000


def trim_outliers(
    df: DataFrame,
    key: str,
    value: str = "valor",
    multiplier: float = DEFAULT_MULTIPLIER,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Trim high outliers and return passes, removed_rows, kept_rows, max_kept and mean_kept.

    The result has one row per group. `passes` counts only the passes that removed rows.

    Groups with at most `max_values_per_task` distinct values run all passes on a single array.
    Larger groups run one distributed step per pass. Both paths are exact and have no pass limit.
    """
    ranked_df = stage(
        ranked_values(
            value_counts(df, value, [key]).withColumnRenamed(value, "value"),
            [key],
            "value",
            distinct_values=group_sum(lit(1)),
            sum_so_far=running_sum(col("value") * col("frequency")),
        )
    )
    is_small_group = col("distinct_values") <= max_values_per_task
    results = [
        _trim_in_arrays(ranked_df.filter(is_small_group), key, multiplier),
        *_trim_iteratively(ranked_df.filter(~is_small_group), key, multiplier),
    ]
    cutoffs_df = reduce(DataFrame.unionByName, results).withColumnRenamed(
        "kept", "last_rank"
    )
    return cutoffs_df.join(ranked_df, [key, "last_rank"]).select(
        key,
        "passes",
        (col("group_size") - col("last_rank")).alias("removed_rows"),
        col("last_rank").alias("kept_rows"),
        col("value").alias("max_kept"),
        mean_amount(col("sum_so_far"), col("last_rank")).alias("mean_kept"),
    )


def _trim_in_arrays(ranked_df: DataFrame, key: str, multiplier: float) -> DataFrame:
    values = col("values")

    def get_quartile(kept: Column, fraction: float) -> Column:
        return array_min(
            F.filter(values, lambda v: v["last_rank"] >= kept * fraction)["value"]
        )

    def count_within_fence(fence: Column) -> Column:
        return array_max(F.filter(values, lambda v: v["value"] <= fence)["last_rank"])

    def make_state(kept: Column, passes: Column, done: bool) -> Column:
        return struct(
            kept.alias("kept"), passes.alias("passes"), lit(done).alias("done")
        )

    def run_pass(acc: Column, _: Column) -> Column:
        kept, passes = acc["kept"], acc["passes"]
        fence = upper_fence(
            *(get_quartile(kept, fraction) for fraction in QUARTILES), multiplier
        )

        def update_state(remaining: Column) -> Column:
            final_state = make_state(kept, passes, done=True)
            return when(
                remaining < kept, make_state(remaining, passes + 1, done=False)
            ).otherwise(final_state)

        return when(acc["done"], acc).otherwise(
            _evaluate_once(_evaluate_once(fence, count_within_fence), update_state)
        )

    # Each pass removes at least one distinct value, so one pass per array element is enough.
    result = aggregate(values, make_state(col("size"), lit(0), done=False), run_pass)
    return (
        ranked_df.groupBy(key)
        .agg(
            collect_list(struct("value", "last_rank")).alias("values"),
            F.max("last_rank").alias("size"),
        )
        .select(key, inline(array(result)))
        .drop("done")
    )


def _trim_iteratively(
    ranked_df: DataFrame, key: str, multiplier: float
) -> list[DataFrame]:
    if ranked_df.isEmpty():
        return []
    active_df = ranked_df.groupBy(key).agg(F.max("last_rank").alias("kept"))
    fence = upper_fence(
        *(quantile("value", q, size="kept") for q in QUARTILES), multiplier
    )
    rank_within_fence = when(col("value") <= col("fence"), col("last_rank"))
    results = []
    while True:
        fences_df = stage(
            lookup_join(ranked_df, active_df, [key], "inner")
            .groupBy(key, "kept")
            .agg(fence.alias("fence"))
        )
        counts_df = stage(
            lookup_join(ranked_df, fences_df, [key], "inner")
            .groupBy(key, "kept")
            .agg(least(F.max(rank_within_fence), col("kept")).alias("remaining"))
        )
        release(fences_df)
        converged_df = counts_df.filter("remaining = kept")
        results.append(
            converged_df.select(key, "kept", lit(len(results)).alias("passes"))
        )
        active_df = counts_df.filter("remaining < kept").select(
            key, col("remaining").alias("kept")
        )
        if active_df.isEmpty():
            return results


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`.

    Inside a lambda, Spark would otherwise re-evaluate the expression at every reference.
    """
    return transform(array(value), lambda x: func(x))[0]
