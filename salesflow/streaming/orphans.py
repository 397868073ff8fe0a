"""Streaming orphan detection with a grace period for late-arriving customer registrations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, make_dt_interval, when

from salesflow.columns import SALE_FIELDS, SALE_SCHEMA
from salesflow.concurrency import run_concurrently
from salesflow.operators.joins import lookup_join
from salesflow.operators.ranking import get_earliest_per_key
from salesflow.quality.keys import orphan_sales
from salesflow.storage.scratch import release, stage
from salesflow.streaming.runner import BatchLog, RangePartitionedLog, StreamJob

_SALE_COLUMNS = [*SALE_FIELDS, "received_at"]
_REGISTRATION_ORDER = ["registered_at", "update_id"]


def union_sales_and_updates(sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Union both streams into the input for `OrphanResolution`. Only updates have an update_id."""
    updates = updates.select(
        "update_id", "cliente_id", "is_deleted", "nome", "received_at"
    )
    return sales.select(*_SALE_COLUMNS).unionByName(updates, allowMissingColumns=True)


class OrphanResolution(StreamJob):
    """Assigns one final status, resolved or orphan, to each sale with no match in `customers`.

    A sale is resolved if the customer's first non-delete update was received at most `wait_hours`
    after it. Updates must arrive in received_at order. The latest update, including deletes, sets
    the watermark (`clock`), so the outcome does not depend on which stream is ahead.

    Pending sales are stored in a table and carried over between batches. A stream-stream join
    would skew the state, putting all sales of an unknown walk-in account in a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        customers: DataFrame,
        wait_hours: int = 168,
    ):
        super().__init__(spark, path)
        self.customers = customers
        self.wait_hours = wait_hours
        self.registrations = RangePartitionedLog(
            spark,
            f"{path}/registrations",
            "cliente_id bigint, registered_at timestamp_ntz, update_id bigint, nome string",
            "cliente_id",
        )
        self.clock = BatchLog(spark, f"{path}/clock", "received_at timestamp_ntz")
        outcome_schema = (
            f"{SALE_SCHEMA}, received_at timestamp_ntz, status string, nome string"
        )
        self.outcomes = BatchLog(spark, f"{path}/outcomes", outcome_schema)
        self.closings = BatchLog(spark, f"{path}/closings", outcome_schema)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        registrations = batch_df.filter("NOT is_deleted").selectExpr(
            "cliente_id", "received_at AS registered_at", "update_id", "nome"
        )
        first_in_batch = get_earliest_per_key(
            registrations, ["cliente_id"], _REGISTRATION_ORDER
        )
        update_times = batch_df.filter("update_id IS NOT NULL").select("received_at")
        latest = update_times.union(self.clock.read_batch(batch_id - 1)).agg(
            F.max("received_at")
        )
        sales = batch_df.filter("update_id IS NULL AND cliente_id IS NOT NULL")
        unmatched_sales = orphan_sales(sales, self.customers).select(*_SALE_COLUMNS)
        pending_sales, *_ = run_concurrently(
            self.spark,
            lambda: stage(
                unmatched_sales.unionByName(self._waiting_after(batch_id - 1))
            ),
            lambda: self.registrations.write(first_in_batch, batch_id),
            lambda: self.clock.write(latest.toDF("received_at"), batch_id),
        )

        watermark = self.clock.read_batch(batch_id).scalar()
        # Strict inequality: the next batch may contain more updates with the watermark's timestamp.
        is_due = least("registered_at", self._deadline()) < watermark
        self.outcomes.write(self._decide(pending_sales, is_due), batch_id)
        release(pending_sales)

    def close(self) -> None:
        """Finalize all pending sales. Call only after the job has caught up and stopped."""
        for batch_id in self.outcomes.batch_ids()[-1:]:
            if not self.closings.is_complete(batch_id):
                finalized = self._decide(
                    self._waiting_after(batch_id), is_due=lit(True)
                )
                self.closings.write(finalized, batch_id)

    def read(self) -> DataFrame:
        finalized = (
            self.outcomes.read()
            .filter("status <> 'waiting'")
            .union(self.closings.read())
        )
        return finalized.drop("received_at")

    def _deadline(self) -> Column:
        return col("received_at") + make_dt_interval(hours=lit(self.wait_hours))

    def _waiting_after(self, batch_id: int) -> DataFrame:
        pending = (
            self.outcomes.read_batch(batch_id)
            .filter("status = 'waiting'")
            .select(*_SALE_COLUMNS)
        )
        return pending.limit(0) if self.closings.is_complete(batch_id) else pending

    def _decide(self, sales: DataFrame, is_due: Column) -> DataFrame:
        registrations = self.registrations.near(sales)
        earliest = get_earliest_per_key(
            registrations, ["cliente_id"], _REGISTRATION_ORDER
        )
        is_resolved = is_due & (col("registered_at") <= self._deadline())
        status = (
            when(is_resolved, "resolved").when(is_due, "orphan").otherwise("waiting")
        )
        return lookup_join(sales, earliest, ["cliente_id"]).select(
            *_SALE_COLUMNS,
            status.alias("status"),
            when(is_resolved, col("nome")).alias("nome"),
        )
