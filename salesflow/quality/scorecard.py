"""Data quality scorecard for sales, by arrival date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnull,
    to_date,
    zeroifnull,
)

from salesflow.columns import SALE_FIELDS
from salesflow.operators.joins import lookup_join
from salesflow.operators.outliers import DEFAULT_MULTIPLIER, compute_fence
from salesflow.quality.keys import registered_ids


def daily_scorecard(
    sales: DataFrame,
    customers: DataFrame,
    late_after_days: int = 7,
    multiplier: float = DEFAULT_MULTIPLIER,
) -> DataFrame:
    """Count the rows flagged by each check per received_on. A row can match multiple checks."""
    sales = sales.withColumn("received_on", to_date("received_at"))
    delay_days = datediff("received_on", "data_venda")
    checks = {
        "incomplete_rows": greatest(*map(isnull, SALE_FIELDS)),
        "orphan_rows": isnull("register_rows"),
        "refund_rows": col("valor") < 0,
        "late_rows": delay_days > late_after_days,
        "future_rows": delay_days < 0,
        "outlier_rows": compute_fence(sales, "valor", multiplier).exceeded_by("valor"),
    }
    counts = [count_if(check).alias(name) for name, check in checks.items()]
    return (
        lookup_join(sales, registered_ids(customers), ["cliente_id"])
        .groupBy("received_on")
        .agg(count("*").alias("sale_rows"), *counts)
        .join(_count_duplicates_by_day(sales), "received_on", "left")
        .select(
            "received_on",
            "sale_rows",
            "incomplete_rows",
            "orphan_rows",
            zeroifnull("repeated_rows").alias("repeated_rows"),
            "refund_rows",
            "late_rows",
            "future_rows",
            "outlier_rows",
        )
    )


def _count_duplicates_by_day(sales: DataFrame) -> DataFrame:
    # Pre-aggregate so the window sees at most one row per id and day, however often it was resent.
    counts = (
        sales.filter(col("venda_id").isNotNull())
        .groupBy("venda_id", "received_on")
        .count()
    )
    return (
        counts.withColumn("copies", F.sum("count").over(Window.partitionBy("venda_id")))
        .filter("copies > 1")
        .groupBy("received_on")
        .agg(F.sum("count").alias("repeated_rows"))
    )
