"""Product-level reports. They use only sales, so errors in the customer table do not affect them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from salesflow.concurrency import run_concurrently
from salesflow.functions.dates import format_month, truncate_to_month
from salesflow.functions.money import percent_of
from salesflow.operators.cooccurrence import ORDINARY_BASKET_SIZE, repeated_pairs
from salesflow.operators.joins import lookup_join
from salesflow.operators.ranking import top_n_per_group
from salesflow.operators.totals import (
    aggregate_levels,
    measure_columns,
    merged_subtotal_columns,
    subtotals,
    summarize,
)
from salesflow.operators.variation import monthly_totals
from salesflow.settings import shuffle_partitions
from salesflow.storage.scratch import stage, stage_and_measure

# Suffix for the measure columns in the product balance.
BALANCE_SUFFIX = "_produto"

_ROLLUP_LEVELS = {
    "product_month": ["produto_id", "month"],
    "product": ["produto_id"],
    "month": ["month"],
    "all": [],
}


def product_balance(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute revenue, sales count and average ticket, grouped by `by` and produto_id."""
    return summarize(sales, [*by, "produto_id"], suffix=BALANCE_SUFFIX)


def month_rollup(sales: DataFrame) -> DataFrame:
    """Roll up measures and exact distinct buyers by product-month, product, month and overall.

    Amounts are summed once per product and month, then rolled up. Buyers are counted in a second
    scan of the key columns only, so no task holds sums for every buyer at every level.
    """
    sales = sales.withColumn("month", truncate_to_month("data_venda"))
    partial_aggs = subtotals(sales, ["produto_id", "month"]).unionByName(
        _additive_buyer_counts(sales), allowMissingColumns=True
    )
    buyer_counts = [
        F.sum(f"{level}_buyers").alias(f"{level}_buyers") for level in _ROLLUP_LEVELS
    ]
    buyers = (
        when(col("level") == level, col(f"{level}_buyers")) for level in _ROLLUP_LEVELS
    )
    return (
        aggregate_levels(
            partial_aggs, _ROLLUP_LEVELS, [*merged_subtotal_columns(), *buyer_counts]
        )
        # Drop null-product groups that contain only the all-product buyer counts and no sales.
        .filter(col("row_count") > 0)
        .withColumns(
            {"mes": format_month("month"), "buyers": coalesce(*buyers, lit(0))}
        )
        .select("level", "produto_id", "mes", *measure_columns(), "buyers")
    )


def _additive_buyer_counts(sales: DataFrame) -> DataFrame:
    """Return partial counts per produto_id and month that sum to the distinct `<level>_buyers`.

    At levels not grouped by month, a buyer counts only in their first month. Counts for levels not
    grouped by product are stored under a null produto_id.
    """
    levels = {
        name: [*_ROLLUP_LEVELS[name], "cliente_id"]
        for name in ("product_month", "month")
    }
    buyers = aggregate_levels(sales.filter(isnotnull("cliente_id")), levels, [])
    buyer_keys = ["of_product", "produto_id", "cliente_id"]
    buyer_window = Window.partitionBy(*buyer_keys).orderBy("month")
    is_product_level = col("of_product")
    is_first_month = col("is_first")
    return (
        buyers.withColumn("of_product", col("level") == "product_month")
        # AQE coalesces partitions by byte size, which leaves too many narrow rows in each sort.
        .repartition(shuffle_partitions(sales.sparkSession), *buyer_keys)
        .withColumn("is_first", row_number().over(buyer_window) == 1)
        .groupBy("produto_id", "month")
        .agg(
            count_if(is_product_level).alias("product_month_buyers"),
            count_if(is_product_level & is_first_month).alias("product_buyers"),
            count_if(~is_product_level).alias("month_buyers"),
            count_if(~is_product_level & is_first_month).alias("all_buyers"),
        )
    )


def top_products_by_month(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top products by revenue, with their share and previous month's rank.

    Avoids fully sorting any month: a top product's previous rank is one plus the number of
    products that ranked above it in that month.
    """
    valid_sales = sales.dropna(subset=["produto_id", "valor", "data_venda"])
    totals = stage(monthly_totals(valid_sales, by=["produto_id"]).drop("row_count"))
    top_products = top_n_per_group(
        totals, ["month"], [-col("total_vendas"), "produto_id"], top_n
    )
    revenue = totals.groupBy("month").agg(F.sum("total_vendas").alias("revenue"))

    prev_totals = totals.select(
        add_months("month", 1).alias("month"),
        "produto_id",
        struct(-col("total_vendas"), "produto_id").alias("standing"),
    )
    # Safe to broadcast: at most `top_n` rows per calendar month, regardless of sales volume.
    top_prev_totals = prev_totals.join(
        broadcast(top_products), ["month", "produto_id"], "left_semi"
    )
    prev_ranks = (
        prev_totals.select("month", col("standing").alias("rival"))
        .join(broadcast(top_prev_totals), "month")
        .filter("rival <= standing")
        .groupBy("month", "produto_id")
        .agg(count("*").alias("previous_place"))
    )
    return (
        top_products.join(revenue, "month")
        .join(prev_ranks, ["month", "produto_id"], "left")
        .select(
            format_month("month").alias("mes"),
            "place",
            "produto_id",
            "total_vendas",
            percent_of(col("total_vendas"), col("revenue")).alias("share_percent"),
            "previous_place",
        )
    )


def rolling_revenue(sales: DataFrame, periods: Sequence[int] = (7, 28)) -> DataFrame:
    """Compute each product's daily, rolling and month-to-date revenue.

    `periods` gives the rolling window lengths in calendar days. The windows run over daily totals,
    so even a best seller has at most one row per day. All windows share one sort.
    """
    window = Window.partitionBy("produto_id").orderBy(unix_date("data_venda"))
    mtd_window = Window.partitionBy(
        "produto_id", truncate_to_month("data_venda")
    ).orderBy("data_venda")

    def rolling_sum(days: int) -> Column:
        return (
            F.sum("day_total")
            .over(window.rangeBetween(1 - days, 0))
            .alias(f"total_{days}d")
        )

    return (
        sales.dropna(subset=["produto_id", "data_venda", "valor"])
        .groupBy("produto_id", "data_venda")
        .agg(F.sum("valor").alias("day_total"))
        .select(
            "*",
            *map(rolling_sum, periods),
            F.sum("day_total").over(mtd_window).alias("month_to_date"),
        )
    )


def bought_together(
    sales: DataFrame, size_threshold: int = ORDINARY_BASKET_SIZE
) -> DataFrame:
    """Find product pairs that co-occur in at least two checkouts, and compute their lift.

    A checkout (basket) is the set of sales with the same customer, sale date and arrival timestamp.
    """
    items = stage(
        sales.dropna(subset=["cliente_id", "produto_id", "data_venda"])
        .select("cliente_id", "data_venda", "received_at", "produto_id")
        .distinct()
        .selectExpr(
            "struct(cliente_id, data_venda, received_at) AS basket",
            "produto_id AS item",
        )
    )
    basket_sizes = items.groupBy("basket").agg(count("*").alias("size"))
    (basket_sizes, metrics), item_counts = run_concurrently(
        sales.sparkSession,
        partial(stage_and_measure, basket_sizes, checkouts=count("*")),
        partial(stage, items.groupBy("item").count()),
    )

    pairs = stage(repeated_pairs(items, basket_sizes, size_threshold))
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, item_counts.toDF(side, f"checkouts_{side}"), [side], "inner"
        )
    lift_denominator = col("checkouts_a").cast("double") * col("checkouts_b")
    return pairs.select(
        col("a").alias("produto_a"),
        col("b").alias("produto_b"),
        "together",
        "checkouts_a",
        "checkouts_b",
        (
            col("together").cast("double") * metrics["checkouts"] / lift_denominator
        ).alias("lift"),
    )
