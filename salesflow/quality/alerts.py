"""Statistical checks that detect and log high outliers and large month-over-month changes."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, isnull, struct, when

from salesflow.functions.money import sum_or_zero
from salesflow.operators.outliers import (
    DEFAULT_MULTIPLIER,
    Fence,
    compute_fence_from_counts,
    compute_fence,
    filter_above_fence,
)
from salesflow.operators.quantiles import value_frequencies
from salesflow.operators.variation import (
    DEFAULT_LIMIT_PERCENT,
    month_over_month,
    monthly_totals,
)
from salesflow.storage.scratch import stage_and_measure

log = logging.getLogger(__name__)


def check_outliers(
    df: DataFrame,
    value: str = "valor",
    multiplier: float = DEFAULT_MULTIPLIER,
    rank_error: float = 0.0,
) -> DataFrame:
    """Return rows whose value exceeds the upper IQR fence, with q1, q3 and fence columns.

    If `rank_error` is positive, the quartiles are estimated from a sketch with at most that
    relative rank error. Filtering against the resulting fence is always exact.
    """
    if rank_error:
        fence = compute_fence(df, value, multiplier, rank_error)
        log.info("approximate fence of %s: %s", value, fence.limit)
    else:
        fence, _ = report_outliers(value_frequencies(df, value), value, multiplier)
    return filter_above_fence(df, value, fence)


def report_outliers(
    counts_df: DataFrame, value: str, multiplier: float
) -> tuple[Fence, int]:
    """Log and return the exact fence and outlier count, given `value_frequencies` output."""
    fence = compute_fence_from_counts(counts_df, value, multiplier)
    if fence.skipped:
        log.info("outlier check skipped: %s has no values or equal quartiles", value)
        return fence, 0
    outlier_count = (
        counts_df.filter(fence.exceeded_by(value))
        .agg(sum_or_zero("frequency"))
        .first()[0]
    )
    log.log(
        logging.WARNING if outlier_count else logging.INFO,
        "%d rows have %s above %s (Q3 %s plus %s times the quartile range %s)",
        *(outlier_count, value, fence.limit, fence.q3, multiplier, fence.q3 - fence.q1),
    )
    return fence, outlier_count


def check_monthly_variation(
    df: DataFrame,
    date: str = "data_venda",
    value: str = "valor",
    limit_percent: float = DEFAULT_LIMIT_PERCENT,
) -> DataFrame:
    """Return mes, total_vendas, total_mes_anterior, variacao_percentual and flagged per month."""
    monthly_df, _ = report_months(monthly_totals(df, date, value), limit_percent)
    return monthly_df


def report_months(totals_df: DataFrame, limit_percent: float) -> tuple[DataFrame, int]:
    """Log the flagged months and undated row count, given `monthly_totals` output.

    Returns the monthly series and the number of flagged months.
    """
    monthly_df, metrics = stage_and_measure(
        month_over_month(totals_df, limit_percent, keep_undated=True),
        undated=sum_or_zero(when(isnull("mes"), col("row_count"))),
        # Safe to collect: at most one entry per calendar month.
        flagged=collect_list(
            when(col("flagged"), struct("mes", "variacao_percentual"))
        ),
    )
    log.info("%d undated rows belong to no month", metrics["undated"])
    flagged = [
        f"{month} ({change:+.1f}%)" for month, change in sorted(metrics["flagged"])
    ]
    level = logging.WARNING if flagged else logging.INFO
    log.log(
        level,
        "%d months moved by more than %s%%: %s",
        len(flagged),
        limit_percent,
        flagged,
    )
    columns = (
        "mes",
        "total_vendas",
        "total_mes_anterior",
        "variacao_percentual",
        "flagged",
    )
    return monthly_df.dropna(subset="mes").select(*columns), len(flagged)
