"""Split a table into batches by `received_at`, oldest first.

Each batch is a range filter, which enables file and row-group pruning on tables stored in arrival
order.
"""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, to_date, trunc


def received_before(cutoff_date: date | Column) -> Column:
    """Return a predicate for rows received before the start of `cutoff_date`."""
    return col("received_at") < lit(cutoff_date).cast("timestamp_ntz")


def split_by_equal_intervals(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split into `num_batches` equal date ranges; return an empty list for empty input."""
    min_date, max_date = df.agg(
        to_date(F.min("received_at")), to_date(F.max("received_at"))
    ).first()
    if min_date is None:
        return []
    span = max_date - min_date + timedelta(days=1)
    boundaries = [
        min_date + span * index / num_batches for index in range(num_batches + 1)
    ]
    return [
        _filter_received_between(df, start, end) for start, end in pairwise(boundaries)
    ]


def split_by_quarter(df: DataFrame) -> dict[str, DataFrame]:
    """Return one batch per non-empty calendar quarter, with keys such as 2024-Q1."""
    periods = _split_by_period(df, "quarter", 3)
    return {
        f"{start.year}-Q{(start.month + 2) // 3}": batch for start, batch in periods
    }


def months(df: DataFrame) -> dict[str, DataFrame]:
    """Return one batch per non-empty calendar month, with keys such as 2024-01."""
    return {
        f"{start:%Y-%m}": batch for start, batch in _split_by_period(df, "month", 1)
    }


def _split_by_period(
    df: DataFrame, unit: str, period_months: int
) -> list[tuple[date, DataFrame]]:
    period_starts = df.select(trunc(to_date("received_at"), unit)).distinct().collect()
    return [
        (
            start,
            _filter_received_between(df, start, add_months(lit(start), period_months)),
        )
        for (start,) in sorted(period_starts)
    ]


def _filter_received_between(
    df: DataFrame, start: date, end: date | Column
) -> DataFrame:
    return df.filter(~received_before(start) & received_before(end))
