"""Approximate reports that scan the sales once and shuffle only sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from salesflow.functions.dates import format_month, truncate_to_month
from salesflow.operators.sketches import (
    frequent_values,
    build_quantile_sketch,
    estimate_quantiles,
)
from salesflow.operators.totals import aggregate_levels

# The `mes` label for rows aggregated over all months.
ALL_MONTHS = "all"


def ticket_quartiles(sales: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute the count and approximate quartiles of sale amounts, per month and overall."""
    valid_sales = sales.dropna(subset="valor").withColumn(
        "month", truncate_to_month("data_venda")
    )
    labels = explode(array(format_month("month"), lit(ALL_MONTHS)))
    sketch = build_quantile_sketch(
        valid_sales, ["month"], "valor", rank_error
    ).withColumn("mes", labels)
    quartiles = estimate_quantiles(
        sketch, ["mes"], "valor", q1=0.25, median_valor=0.5, q3=0.75
    )
    return quartiles.withColumnRenamed("rows", "amounts")


def distinct_buyers(sales: DataFrame, log2_entries: int = 13) -> DataFrame:
    """Count rows and estimate distinct buyers for each product, per month and overall.

    A theta sketch keeps the k smallest buyer hashes. It is small and exact for the many products
    with fewer than k buyers, and otherwise has a standard error of 1/sqrt(k) (1.1% by default).
    It depends only on the set of buyers, not on row order or duplicates.
    """
    valid_sales = sales.dropna(subset=["produto_id", "cliente_id", "data_venda"])
    sketches = valid_sales.groupBy(
        "produto_id", truncate_to_month("data_venda").alias("month")
    ).agg(
        count("*").alias("sale_rows"),
        theta_sketch_agg("cliente_id", log2_entries).alias("sketch"),
    )
    estimated_buyers = theta_sketch_estimate(theta_union_agg("sketch", log2_entries))
    rollup = aggregate_levels(
        sketches,
        {"month": ["produto_id", "month"], ALL_MONTHS: ["produto_id"]},
        [F.sum("sale_rows").alias("sale_rows"), estimated_buyers.alias("buyers")],
    )
    return rollup.select("produto_id", _month_label_or_all(), "sale_rows", "buyers")


def frequent_customers(
    sales: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find customer ids with at least `min_share` of the sales, such as shared walk-in accounts."""
    return frequent_values(sales, "cliente_id", min_share, error)


def _month_label_or_all() -> Column:
    is_all_months = col("level") == ALL_MONTHS
    return when(is_all_months, ALL_MONTHS).otherwise(format_month("month")).alias("mes")
