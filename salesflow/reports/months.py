"""Reports that explain the monthly revenue series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    datediff,
    greatest,
    last_day,
    lit,
    posexplode,
    to_date,
    when,
    zeroifnull,
)

from salesflow.functions.dates import format_month, truncate_to_month
from salesflow.functions.money import mean_amount, percent_of, sum_or_zero
from salesflow.operators.quantiles import quantile, value_counts
from salesflow.operators.variation import (
    DEFAULT_LIMIT_PERCENT,
    month_over_month,
    monthly_totals,
)
from salesflow.storage.scratch import stage

_DELAY_FRACTIONS = {
    "median_days": 0.5,
    "p95_days": 0.95,
    "p99_days": 0.99,
    "max_days": 1,
}


def flagged_month_contributions(
    sales: DataFrame, limit_percent: float = DEFAULT_LIMIT_PERCENT
) -> DataFrame:
    """Compute each product's contribution to the revenue change in each flagged month.

    A month's contribution_points sum to its percent change.
    """
    totals = stage(monthly_totals(sales.dropna(subset="data_venda"), by=["produto_id"]))
    series = month_over_month(
        monthly_totals(totals, "month", "total_vendas"), limit_percent
    )
    change = col("total_vendas") - col("total_mes_anterior")
    return _with_previous_month_totals(totals, series.filter("flagged")).select(
        "mes",
        "produto_id",
        "previous_mes",
        "total_vendas",
        "total_mes_anterior",
        change.alias("total_change"),
        percent_of(change, col("base")).alias("contribution_points"),
    )


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each month's total_change from the previous month with data into four components.

    new_products and lost_products cover products sold in only one of the two months. For the other
    products, volume_effect is the change in sales count times the previous average ticket, rounded
    to the cent, and ticket_effect is the remainder. The components sum exactly to total_change.
    """
    totals = stage(
        monthly_totals(sales.dropna(subset=["data_venda", "valor"]), by=["produto_id"])
    )
    series = month_over_month(monthly_totals(totals, "month", "total_vendas"))
    count = col("row_count")
    prev_count = col("previous_row_count")
    change = col("total_vendas") - col("total_mes_anterior")
    volume_effect = mean_amount(
        col("total_mes_anterior") * (count - prev_count), prev_count
    )
    sold_in_both_months = (count > 0) & (prev_count > 0)
    components = {
        "total_change": change,
        "volume_effect": when(sold_in_both_months, volume_effect),
        "ticket_effect": when(sold_in_both_months, change - volume_effect),
        "new_products": when(prev_count == 0, change),
        "lost_products": when(count == 0, change),
    }
    return (
        _with_previous_month_totals(totals, series.dropna(subset="previous_month"))
        .groupBy("mes", "previous_mes")
        .agg(
            *(
                sum_or_zero(component).alias(name)
                for name, component in components.items()
            )
        )
    )


def arrival_delays(sales: DataFrame) -> DataFrame:
    """Compute the median, p95, p99 and maximum arrival delay in days per sale month.

    Use these to choose a streaming watermark or schedule the month-end close. The windows run over
    one row per month and distinct delay, so their size is bounded by the date range.
    """
    delays = sales.select(
        truncate_to_month("data_venda").alias("month"),
        datediff(to_date("received_at"), "data_venda").alias("delay"),
    )
    month_window = Window.partitionBy("month")
    rank_cols = {
        "last_rank": F.sum("frequency").over(month_window.orderBy("delay")),
        "group_size": F.sum("frequency").over(month_window),
    }
    quantiles = (
        quantile("delay", q).alias(name) for name, q in _DELAY_FRACTIONS.items()
    )
    return (
        value_counts(delays, "delay", ["month"])
        .withColumns(rank_cols)
        .groupBy("month")
        .agg(
            format_month("month").alias("mes"),
            F.sum("frequency").alias("sale_rows"),
            *quantiles
        )
        .drop("month")
    )


def late_sales_restatement(sales: DataFrame) -> DataFrame:
    """Return each month's revenue at month-end and the adjustment from late-arriving sales."""
    days_late = datediff(to_date("received_at"), last_day("data_venda"))
    is_late, amount = days_late > 0, col("valor")
    return (
        sales.filter(col("data_venda").isNotNull())
        .groupBy(truncate_to_month("data_venda").alias("month"))
        .agg(
            sum_or_zero(when(~is_late, amount)).alias("closing_total"),
            count_if(is_late).alias("late_rows"),
            sum_or_zero(when(is_late, amount)).alias("late_total"),
            greatest(F.max(days_late), lit(0)).alias("days_to_complete"),
        )
        .select(
            format_month("month").alias("mes"),
            "closing_total",
            "late_rows",
            "late_total",
            (col("closing_total") + col("late_total")).alias("final_total"),
            percent_of(col("late_total"), col("closing_total")).alias(
                "restated_percent"
            ),
            "days_to_complete",
        )
    )


def _with_previous_month_totals(totals: DataFrame, series: DataFrame) -> DataFrame:
    """Return each product's current and previous `monthly_totals` for every month in `series`.

    Missing totals default to zero. `base` is the previous month's total across all products.
    """
    # Safe to broadcast: two rows per calendar month in the series.
    month_lookup = series.select(
        "mes",
        format_month("previous_month").alias("previous_mes"),
        col("total_mes_anterior").alias("base"),
        posexplode(array("month", "previous_month")).alias("steps_back", "month"),
    )

    def get_measure(name: str, lag: int) -> Column:
        return zeroifnull(F.max(when(col("steps_back") == lag, col(name))))

    return (
        totals.join(broadcast(month_lookup), "month")
        .groupBy("mes", "produto_id", "previous_mes", "base")
        .agg(
            get_measure("total_vendas", 0).alias("total_vendas"),
            get_measure("total_vendas", 1).alias("total_mes_anterior"),
            get_measure("row_count", 0).alias("row_count"),
            get_measure("row_count", 1).alias("previous_row_count"),
        )
    )
