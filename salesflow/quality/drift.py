"""Detect drift in the distribution of sale amounts, which monthly totals can hide."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag, min_by, struct

from salesflow.functions.dates import format_month, truncate_to_month
from salesflow.operators.quantiles import slice_by_value, value_counts
from salesflow.operators.windows import running_sum, sliced_window
from salesflow.storage.scratch import stage


def distribution_drift(sales: DataFrame) -> DataFrame:
    """Compute each month's Kolmogorov-Smirnov distance from the previous month with data.

    `at_valor` is the smallest amount at which the two empirical CDFs differ most. The CDFs are
    compared as integers over a common denominator, so ties are exact.
    """
    sales_with_month = sales.withColumn("month", truncate_to_month("data_venda"))
    counts = stage(value_counts(sales_with_month, "valor", ["month"]))
    # One row per calendar month, so an unpartitioned window and a broadcast are both safe.
    month_window = Window.orderBy("month")
    month_pairs = (
        counts.groupBy("month")
        .agg(F.sum("frequency").alias("amounts"))
        .select(
            col("month").alias("current"),
            lag("month").over(month_window).alias("previous"),
            "amounts",
            lag("amounts").over(month_window).alias("previous_amounts"),
        )
        .filter(col("previous").isNotNull())
    )
    month_weights = month_pairs.selectExpr(
        "current",
        "stack(2, current, previous_amounts, previous, -amounts) AS (month, weight)",
    )
    steps = (
        counts.join(broadcast(month_weights), "month")
        .groupBy("current", "valor")
        .agg(
            F.sum(col("frequency").cast("decimal(18,0)") * col("weight")).alias("step")
        )
    )
    cdf_diffs = sliced_window(
        slice_by_value(steps, ["current"], "valor"),
        ["current"],
        ["valor"],
        gap=running_sum("step"),
    )
    max_diffs = cdf_diffs.groupBy("current").agg(
        F.max(F.abs("gap")).alias("gap"),
        min_by("valor", struct(-F.abs("gap"), "valor")).alias("at_valor"),
    )
    denominator = col("amounts").cast("double") * col("previous_amounts")
    return max_diffs.join(broadcast(month_pairs), "current").select(
        format_month("current").alias("mes"),
        format_month("previous").alias("previous_mes"),
        "amounts",
        "previous_amounts",
        (col("gap").cast("double") / denominator).alias("distance"),
        "at_valor",
    )
