"""Streaming jobs that incrementally maintain report tables.

When running subtotals are kept in Spark's state store, each batch contains updated totals rather
than deltas, so writes are idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, datediff, to_date, when

from salesflow.columns import SALE_SCHEMA
from salesflow.concurrency import run_concurrently
from salesflow.operators.joins import prefilter
from salesflow.operators.totals import (
    SUBTOTAL_SCHEMA,
    measure_columns,
    merged_subtotal_columns,
    subtotals,
)
from salesflow.operators.variation import (
    DEFAULT_LIMIT_PERCENT,
    month_over_month,
    monthly_totals,
)
from salesflow.reports.customers import customer_summary_from_subtotals
from salesflow.reports.products import BALANCE_SUFFIX
from salesflow.sinks.snapshots import SnapshotTable
from salesflow.sources.fixed_width import parse_lines, select_valid_records
from salesflow.storage.scratch import cached, release, stage_and_measure
from salesflow.streaming.runner import BatchLog, StreamJob

DEFAULT_WAIT_DAYS = 7


class LiveCustomerSummary(StreamJob):
    """Summarizes streaming sales against a static customer table. Late sales are never dropped."""

    output_mode = "update"
    has_large_state = True

    def __init__(self, spark: SparkSession, path: str, customers: DataFrame):
        super().__init__(spark, path)
        self.customers = customers
        self.summary = SnapshotTable(
            spark,
            f"{path}/summary",
            "cliente_id bigint, nome string, total_vendas decimal(28,2), quantidade_vendas bigint, "
            "ticket_medio decimal(19,2)",
            keys=["cliente_id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return subtotals(stream, ["cliente_id"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if not batch_df.count():
                return
            batch_customers = prefilter(self.customers, batch_df, ["cliente_id"])
            self.summary.upsert(
                customer_summary_from_subtotals(batch_df, batch_customers)
            )

    def read(self) -> DataFrame:
        return self.summary.read()


class LiveDailyBalance(StreamJob):
    """Maintains the balance per sale date and product from a sales stream.

    A sale is included if it was received on its sale date or up to `wait_days` later. All others
    are quarantined in `set_aside` with a reason: undated, future or late. The stored subtotals
    serve as the job's state, and each batch reads only the partitions for its own dates. There is
    no watermark, so an on-time sale is included no matter how long its file was delayed.
    """

    def __init__(
        self, spark: SparkSession, path: str, wait_days: int = DEFAULT_WAIT_DAYS
    ):
        super().__init__(spark, path)
        self.wait_days = wait_days
        self.balance = SnapshotTable(
            spark,
            f"{path}/balance",
            f"data_venda date, produto_id bigint, {SUBTOTAL_SCHEMA}",
            keys=["data_venda", "produto_id"],
            partition_by="data_venda",
        )
        self.set_aside = BatchLog(
            spark,
            f"{path}/set_aside",
            f"{SALE_SCHEMA}, received_at timestamp_ntz, reason string",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("reason", _exclusion_reason(self.wait_days))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._add(
                batch_df.filter("reason IS NULL"), load=f"batch {batch_id}"
            ),
            lambda: self.set_aside.write(
                batch_df.filter("reason IS NOT NULL"), batch_id
            ),
        )

    def read(self) -> DataFrame:
        return self.balance.read().select(
            *self.balance.keys, *measure_columns(BALANCE_SUFFIX)
        )

    def _add(self, sales: DataFrame, load: str) -> None:
        """Merge on-time sales into the balance, skipping a load that was already applied.

        Only the latest batch can be replayed, so only its load ID is retained.
        """
        if load in self.balance.snapshot().loads:
            return
        keys = self.balance.keys
        delta, metrics = stage_and_measure(
            subtotals(sales, keys), days=collect_set("data_venda")
        )
        existing = self.balance.rows_of(
            delta, where=col("data_venda").isin(metrics["days"])
        )
        totals = (
            existing.unionByName(delta).groupBy(*keys).agg(*merged_subtotal_columns())
        )
        self.balance.upsert(totals, loads=[load])
        release(delta)


class LiveMonthlyVariation(StreamJob):
    """Maintains monthly totals and variation flags from a stream of fixed-width store sales.

    A late sale updates its own month and the following month's variation. The state has only one
    row per calendar month, so the whole series is overwritten after each batch.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        limit_percent: float = DEFAULT_LIMIT_PERCENT,
    ):
        super().__init__(spark, path)
        self.limit_percent = limit_percent
        self.series = SnapshotTable(
            spark,
            f"{path}/series",
            "mes string, total_vendas decimal(28,2), variacao_percentual double, flagged boolean",
            keys=["mes"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return monthly_totals(select_valid_records(parse_lines(stream)))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.series.overwrite(month_over_month(batch_df, self.limit_percent))

    def read(self) -> DataFrame:
        return self.series.read()


def _exclusion_reason(wait_days: int) -> Column:
    delay = datediff(to_date("received_at"), "data_venda")
    return (
        when(delay.isNull(), "undated")
        .when(delay < 0, "future")
        .when(delay > wait_days, "late")
    )
