"""Forecast next month's revenue per product.

Monthly product revenue is mostly noise around two stable factors: overall sales volume, and the
product's revenue divided by that volume. The latter is estimated with a trimmed mean across
months, which excludes months inflated by data entry errors. The trim fraction is tuned by holding
out the last month of the history and forecasting it from the earlier months.
"""

from calendar import monthrange
from datetime import date
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    col,
    collect_list,
    last_day,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from salesflow.functions.money import sum_or_zero
from salesflow.operators.variation import monthly_totals
from salesflow.storage.scratch import stage

# Candidate fractions of months to trim from each tail, ranging from the mean to the median.
_TRIM_CHOICES = (0.25, 0.0, 0.125, 0.49)


def forecast_revenue(
    sales: DataFrame, first_month: date, target_month: date
) -> DataFrame:
    """Return last_month_total, actual_total and forecast_total for each product in the history.

    Months are identified by their first day. Forecasts use only the history from `first_month`
    (inclusive) to `target_month` (exclusive).
    """
    month = col("month")
    total = col("total_vendas")
    in_period = col("data_venda").between(first_month, last_day(lit(target_month)))
    valid_sales = sales.dropna(subset=["produto_id", "valor"]).filter(in_period)
    totals = stage(monthly_totals(valid_sales, by=["produto_id"]))

    # Both the collected rows and each product's list are bounded by the number of history months.
    is_history = month < target_month
    volumes = dict(
        totals.filter(is_history).groupBy("month").agg(F.sum("row_count")).collect()
    )
    products = (
        totals.groupBy("produto_id")
        .agg(
            map_from_entries(
                collect_list(when(is_history, struct(month, total)))
            ).alias("history"),
            sum_or_zero(when(add_months(month, 1) == target_month, total)).alias(
                "last_month_total"
            ),
            sum_or_zero(when(month == target_month, total)).alias("actual_total"),
        )
        .filter(size("history") > 0)
    )
    forecast = _forecast(volumes, target_month, _select_best_trim(products, volumes))
    return products.withColumn("forecast_total", forecast).drop("history")


def _select_best_trim(products: DataFrame, volumes: dict[date, int]) -> float:
    if len(volumes) < 2:
        return _TRIM_CHOICES[0]
    holdout_month = max(volumes)
    train_volumes = {
        month: count for month, count in volumes.items() if month < holdout_month
    }

    def total_error(trim: float) -> Column:
        error = F.abs(
            _forecast(train_volumes, holdout_month, trim) - _revenue_in(holdout_month)
        )
        return F.sum(error.cast("decimal(28,2)"))

    errors = dict(
        zip(_TRIM_CHOICES, products.agg(*map(total_error, _TRIM_CHOICES)).first())
    )
    return min(errors, key=errors.get)


def _forecast(volumes: dict[date, int], target_month: date, trim: float) -> Column:
    """Build the forecast column. `volumes` maps each training month to its overall sales count."""
    if not volumes:
        return lit(0.0)
    median_daily_sales = median(
        count / _days_in(month) for month, count in volumes.items()
    )
    rates = sort_array(
        array(*(_revenue_in(month) / count for month, count in volumes.items()))
    )
    n_trim = int(trim * len(volumes))
    n_keep = len(volumes) - 2 * n_trim
    rate = (
        aggregate(F.slice(rates, n_trim + 1, n_keep), lit(0.0), lambda a, b: a + b)
        / n_keep
    )
    return F.round(rate * median_daily_sales * _days_in(target_month), 2)


def _revenue_in(month: date) -> Column:
    return zeroifnull(try_element_at("history", lit(month))).cast("double")


def _days_in(month: date) -> int:
    return monthrange(month.year, month.month)[1]
