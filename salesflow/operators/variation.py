"""Revenue totals and period-over-period change.

Data is aggregated to one row per period before windowing, so the size of a window partition is
bounded by the number of periods, regardless of sales volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    inline,
    isnull,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from salesflow.functions.dates import (
    format_month,
    truncate_to_month,
    calendar_months_between,
)
from salesflow.functions.money import change_exceeds_limit, percent_of
from salesflow.operators.quantiles import filter_finite

DEFAULT_LIMIT_PERCENT = 50.0

# Date format of the period label for each grain.
GRAIN_PATTERNS = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}


def monthly_totals(
    df: DataFrame,
    date: str = "data_venda",
    value: str = "valor",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return total_vendas and row_count per `month` (its first day, or null for undated rows)."""
    return df.groupBy(*by, truncate_to_month(date).alias("month")).agg(
        F.sum(value).alias("total_vendas"), count("*").alias("row_count")
    )


def month_over_month(
    totals_df: DataFrame,
    limit_percent: float = DEFAULT_LIMIT_PERCENT,
    by: Sequence[str] = (),
    *,
    bridge_gaps: bool = True,
    keep_undated: bool = False,
) -> DataFrame:
    """Compare each dated row of `monthly_totals` with the previous available month.

    Adds mes, previous_month, gap_months, total_mes_anterior, variacao_percentual and flagged.
    If `bridge_gaps` is false, a month that follows a gap has no baseline. The row for undated
    sales never has a baseline and is retained only if `keep_undated` is true.
    """
    if not keep_undated:
        totals_df = totals_df.filter(col("month").isNotNull())
    month_window = Window.partitionBy(*by, isnull("month")).orderBy("month")
    previous_month = lag("month").over(month_window)
    gap_months = calendar_months_between(previous_month, "month") - 1
    previous_total = lag("total_vendas").over(month_window)
    if not bridge_gaps:
        previous_total = when(gap_months == 0, previous_total)
    lagged_df = totals_df.withColumns(
        {
            "mes": format_month("month"),
            "previous_month": previous_month,
            "gap_months": gap_months,
            "total_mes_anterior": previous_total,
        }
    )
    return lagged_df.select(
        "*", *_change_columns(col("total_mes_anterior"), limit_percent)
    )


def period_variation(
    df: DataFrame,
    date: str,
    value: str,
    grains: Sequence[str] = tuple(GRAIN_PATTERNS),
    limit_percent: float = DEFAULT_LIMIT_PERCENT,
) -> DataFrame:
    """Return grain, period, total_vendas, variacao_percentual and flagged for multiple grains.

    Rows without a date or a finite value are excluded. Daily totals are computed in a single scan
    and rolled up to the coarser grains.
    """
    daily_df = (
        filter_finite(df, value)
        .filter(col(date).isNotNull())
        .groupBy(to_date(date).alias("day"))
        .agg(F.sum(value).alias("total_vendas"))
    )
    periods = [
        struct(
            lit(grain).alias("grain"),
            date_format("day", GRAIN_PATTERNS[grain]).alias("period"),
        )
        for grain in grains
    ]
    totals_df = (
        daily_df.select("*", inline(array(*periods)))
        .groupBy("grain", "period")
        .agg(
            F.sum("total_vendas").alias("total_vendas"), F.min("day").alias("first_day")
        )
    )
    previous_total = lag("total_vendas").over(
        Window.partitionBy("grain").orderBy("first_day")
    )
    change_cols = _change_columns(previous_total, limit_percent)
    return totals_df.select("grain", "period", "total_vendas", *change_cols)


def _change_columns(previous_total: Column, limit_percent: float) -> list[Column]:
    total = col("total_vendas")
    return [
        percent_of(total - previous_total, previous_total).alias("variacao_percentual"),
        change_exceeds_limit(total, previous_total, limit_percent).alias("flagged"),
    ]
