"""Publish the product balance while holding outlier sales for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from salesflow.concurrency import run_concurrently
from salesflow.functions.money import sum_or_zero
from salesflow.jobs.etl import PRODUCT_BALANCE
from salesflow.operators.outliers import (
    DEFAULT_MULTIPLIER,
    compute_fence,
    filter_above_fence,
)
from salesflow.operators.totals import measure_columns, subtotal_columns
from salesflow.reports.products import BALANCE_SUFFIX
from salesflow.sinks.folders import OutputFolder

HELD_SALES = "vendas_em_revisao"


def publish_balance_without_outliers(
    sales: DataFrame, output: OutputFolder, multiplier: float = DEFAULT_MULTIPLIER
) -> None:
    """Write high-value outliers to a review folder and publish the product balance without them.

    The balance includes held_rows and held_total, so its amounts reconcile with the input.
    """
    fence = compute_fence(sales, "valor", multiplier)
    is_held = fence.exceeded_by("valor").eqNullSafe(True)
    amount = col("valor")
    balance = (
        sales.groupBy("produto_id")
        .agg(
            *subtotal_columns(when(~is_held, amount), when(~is_held, col("venda_id"))),
            count_if(is_held).alias("held_rows"),
            sum_or_zero(when(is_held, amount)).alias("held_total"),
        )
        .select(
            "produto_id", *measure_columns(BALANCE_SUFFIX), "held_rows", "held_total"
        )
    )
    run_concurrently(
        sales.sparkSession,
        lambda: output.write(HELD_SALES, filter_above_fence(sales, "valor", fence)),
        lambda: output.write(PRODUCT_BALANCE, balance),
    )
