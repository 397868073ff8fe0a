"""Streaming alerts for sales whose amount is unusually high for their product."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, to_date

from salesflow.columns import SALE_SCHEMA
from salesflow.concurrency import run_concurrently
from salesflow.functions.dates import truncate_to_month
from salesflow.operators.joins import lookup_join
from salesflow.operators.outliers import DEFAULT_MULTIPLIER, group_fences
from salesflow.operators.quantiles import value_counts
from salesflow.streaming.runner import BatchLog, StreamJob

_KEYS = ["month", "produto_id"]


class OutlierAlerts(StreamJob):
    """Flags outliers using exact quartiles of each product's sales received the previous month.

    The stream must be ordered by received_at. A month is then complete as soon as a sale from the
    next one arrives, and its outlier fences are computed once. History is stored as counts per
    amount rather than per-key state, which would send all of a hot product's amounts to one task.
    """

    def __init__(
        self, spark: SparkSession, path: str, multiplier: float = DEFAULT_MULTIPLIER
    ):
        super().__init__(spark, path)
        self.multiplier = multiplier
        key_schema = "month date, produto_id bigint"
        # In both tables, `month` is the month the fences apply to, not the month of the data.
        self.history = BatchLog(
            spark,
            f"{path}/history",
            f"{key_schema}, valor decimal(10,2), frequency bigint",
        )
        self.fences = BatchLog(
            spark, f"{path}/fences", f"{key_schema}, fence decimal(28,10)"
        )
        self.alerts = BatchLog(
            spark,
            f"{path}/alerts",
            f"{SALE_SCHEMA}, received_at timestamp_ntz, fence decimal(28,10)",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.dropna(subset=["produto_id", "valor"])
        return valid_df.withColumn("month", truncate_to_month(to_date("received_at")))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        counts = value_counts(batch, "valor", _KEYS).withColumn(
            "month", add_months("month", 1)
        )
        _, batch_months, computed_months = run_concurrently(
            self.spark,
            lambda: self.history.write(counts, batch_id),
            lambda: _distinct_months(batch),
            lambda: _distinct_months(self.fences.read(before=batch_id)),
        )
        if batch_months - computed_months:
            history = self.history.read().filter(
                col("month").isin(batch_months - computed_months)
            )
            merged_counts = value_counts(history, "valor", _KEYS, weight="frequency")
            fences = group_fences(merged_counts, _KEYS, "valor", self.multiplier)
            self.fences.write(fences.withColumnRenamed("high_fence", "fence"), batch_id)

        current_fences = self.fences.read().filter(col("month").isin(batch_months))
        sales_with_fences = lookup_join(batch, current_fences, _KEYS, "inner")
        self.alerts.write(sales_with_fences.filter("valor > fence"), batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read()


def _distinct_months(df: DataFrame) -> set[date]:
    return {row.month for row in df.select("month").distinct().collect()}
