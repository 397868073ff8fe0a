"""Streaming jobs that ingest and deduplicate sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from salesflow.columns import SALE_FIELDS, SALE_SCHEMA
from salesflow.concurrency import run_concurrently
from salesflow.quality.lines import rejection_reason
from salesflow.reports.customers import with_customer
from salesflow.sources.fixed_width import is_record, parse_lines, select_valid_records
from salesflow.streaming.runner import BatchLog, RangePartitionedLog, StreamJob


class SalesIngest(StreamJob):
    """Parses store sale lines, enriches them with customer data and quarantines rejected lines."""

    def __init__(self, spark: SparkSession, path: str, customers: DataFrame):
        super().__init__(spark, path)
        self.customers = customers
        self.detail = BatchLog(
            spark,
            f"{path}/detail",
            "cliente_id int, venda_id int, produto_id int, valor decimal(8,2), data_venda date, "
            "nome string, data_nascimento date",
        )
        self.quarantine = BatchLog(
            spark, f"{path}/quarantine", "line_text string, reason string"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Parse here rather than in the stream so that the quarantine write skips field parsing.
        parsed_df = parse_lines(batch)
        rejected_df = parsed_df.filter(~is_record()).withColumn(
            "reason", rejection_reason()
        )
        run_concurrently(
            self.spark,
            lambda: self.detail.write(
                with_customer(select_valid_records(parsed_df), self.customers), batch_id
            ),
            lambda: self.quarantine.write(rejected_df, batch_id),
        )

    def read(self) -> DataFrame:
        return self.detail.read()


class SalesDeduplication(StreamJob):
    """Deduplicates sales, no matter how late a duplicate arrives.

    Rows are duplicates when all five fields match. Rows with a null id cannot be identified and
    are always kept. Batches are checked against the stored sales, because unbounded streaming state
    would store them twice and send all duplicates of a sale to one task. Sale ids are sequential,
    so each batch reads only the few id range partitions it overlaps.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.sales = RangePartitionedLog(
            spark, f"{path}/sales", SALE_SCHEMA, "venda_id"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*SALE_FIELDS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        sale_id = col("venda_id")
        incoming_df = batch.filter(sale_id.isNotNull())
        existing_df = self.sales.near(incoming_df, before=batch_id).withColumn(
            "seen", lit(True)
        )
        new_df = (
            incoming_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*SALE_FIELDS)
            .agg(count("seen").alias("times_seen"))
            .filter("times_seen = 0")
            .drop("times_seen")
        )
        self.sales.write(new_df.unionByName(batch.filter(sale_id.isNull())), batch_id)

    def read(self) -> DataFrame:
        return self.sales.read()
