"""Detect refunds not covered by a purchase: a missing sale, mistyped id, duplicate or fraud."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, lit, when

from salesflow.functions.money import sum_or_zero
from salesflow.operators.joins import prefilter
from salesflow.storage.scratch import stage

_ACCOUNT_KEYS = ["cliente_id", "produto_id"]


def uncovered_refunds(sales: DataFrame) -> DataFrame:
    """Return the `refunded` amount and its `uncovered` portion per customer, product and day.

    A purchase covers same-day or later refunds for the same customer and product, up to the
    purchase amount. Days whose refunds are fully covered are excluded.

    The windows run over daily totals, so even a hot key, such as a walk-in account's best seller,
    has at most one row per calendar day.
    """
    amount = col("valor")
    valid_sales = sales.dropna(subset=[*_ACCOUNT_KEYS, "valor", "data_venda"])
    refund_keys = stage(
        valid_sales.filter(amount < 0).select(*_ACCOUNT_KEYS).distinct()
    )
    window = Window.partitionBy(*_ACCOUNT_KEYS).orderBy("data_venda")
    # The cumulative uncovered amount is the largest deficit in the running balance so far.
    shortfall = greatest(-F.min("balance").over(window), lit(0))
    return (
        prefilter(valid_sales, refund_keys, _ACCOUNT_KEYS)
        .groupBy(*_ACCOUNT_KEYS, "data_venda")
        .agg(
            F.sum(amount).alias("net"),
            sum_or_zero(when(amount < 0, -amount)).alias("refunded"),
        )
        .withColumn("balance", F.sum("net").over(window))
        .withColumn("shortfall", shortfall)
        .withColumn(
            "uncovered", col("shortfall") - lag("shortfall", default=0).over(window)
        )
        .filter("uncovered > 0")
        .select(*_ACCOUNT_KEYS, "data_venda", "refunded", "uncovered")
    )
