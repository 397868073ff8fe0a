"""Incrementally load sales files, replacing the earlier version of any redelivered file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from salesflow.operators.joins import lookup_join
from salesflow.operators.ranking import get_latest_per_key
from salesflow.sinks.snapshots import SnapshotTable
from salesflow.sources.fixed_width import parse_lines, select_valid_records
from salesflow.storage.scratch import stage, stage_and_measure

_DELIVERY_COLUMNS = ("file_id", "file_name", "received_at")


class DeliveryLoader:
    """Load store sales and track each delivery as loaded, superseded or refused.

    Deliveries with no valid sales are refused. Of the rest, the latest per file name is kept, with
    ties broken by highest id. The result does not depend on load order or batching.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.sales = SnapshotTable(
            spark,
            f"{path}/sales",
            "file_name string, file_id bigint, line_no bigint, venda_id int, cliente_id int, "
            "produto_id int, valor decimal(8,2), data_venda date",
            keys=["file_name"],
        )
        self.record = SnapshotTable(
            spark,
            f"{path}/deliveries",
            "file_id bigint, file_name string, received_at timestamp_ntz, status string",
            keys=["file_id"],
        )

    def load(self, deliveries: DataFrame, lines: DataFrame) -> None:
        """Load the `deliveries` not yet in the delivery log, reading their contents from `lines`.

        Sales are committed before the delivery log. If the job fails between the two writes, the
        next run idempotently upserts the same rows for the same file names.
        """
        processed_df = self.record.read()
        unprocessed_df = lookup_join(
            deliveries, processed_df, ["file_id"], "left_anti", even_keys=True
        )
        new_deliveries, id_bounds = stage_and_measure(
            unprocessed_df.select(*_DELIVERY_COLUMNS),
            lowest=F.min("file_id"),
            highest=F.max("file_id"),
        )
        if id_bounds["lowest"] is None:
            return
        # The id range filter is pushed down to the scan, which can skip lines from earlier runs.
        in_range = col("file_id").between(id_bounds["lowest"], id_bounds["highest"])
        sales = select_valid_records(parse_lines(lines.filter(in_range)))

        status_df = stage(self._judge(new_deliveries, sales))
        files_to_load = status_df.filter("is_new AND status = 'loaded'").select(
            "file_id", "file_name"
        )
        sales_to_load = lookup_join(sales, files_to_load, ["file_id"], "inner")
        self.sales.upsert(sales_to_load)
        self.record.upsert(status_df)

    def _judge(self, new_deliveries: DataFrame, sales: DataFrame) -> DataFrame:
        """Assign a status to each new delivery and any loaded delivery with the same file name."""
        usable_files = sales.selectExpr("file_id", "true AS usable").distinct()
        loaded_df = self.record.read().filter("status = 'loaded'")
        existing_versions = lookup_join(
            loaded_df, new_deliveries, ["file_name"], "left_semi", even_keys=True
        )
        candidates = (
            new_deliveries.join(usable_files, "file_id", "left")
            .selectExpr(*_DELIVERY_COLUMNS, "usable", "true AS is_new")
            .union(
                existing_versions.selectExpr(
                    *_DELIVERY_COLUMNS, "true AS usable", "false AS is_new"
                )
            )
        )
        order_by = ["received_at", "file_id"]
        latest_df = get_latest_per_key(
            candidates.filter("usable"), ["file_name"], order_by
        )
        flagged_df = candidates.join(
            latest_df.selectExpr("file_id", "true AS wins"), "file_id", "left"
        )
        status = when(col("wins"), "loaded").when(col("usable"), "superseded")
        return flagged_df.withColumn("status", status.otherwise("refused"))
