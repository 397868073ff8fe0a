"""Materialized reports that are updated incrementally.

They store exact subtotals rather than derived measures, so rounding errors do not accumulate.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, struct, zeroifnull

from salesflow.jobs.merges import SALE_FIXES
from salesflow.operators.joins import lookup_join
from salesflow.operators.totals import (
    SUBTOTAL_SCHEMA,
    SUBTOTALS,
    measure_columns,
    merged_subtotal_columns,
    scale_subtotals,
    subtotal_columns,
    subtotals,
)
from salesflow.reports.products import BALANCE_SUFFIX
from salesflow.sinks.snapshots import SnapshotTable
from salesflow.storage.scratch import release, stage

log = logging.getLogger(__name__)


class CustomerTotals:
    """Totals per customer id, updated idempotently from named loads of sales."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(
            spark,
            path,
            f"cliente_id bigint, {SUBTOTAL_SCHEMA}, loads bigint, last_received_at timestamp_ntz",
            keys=["cliente_id"],
        )

    def applied_loads(self) -> list[str]:
        """Return the names of the loads already included in the totals."""
        return self.table.snapshot().loads

    def add_load(self, name: str, sales: DataFrame) -> bool:
        """Apply a load unless its name is already recorded, and return whether it was applied.

        The totals and the name are committed atomically, so a failure never leaves a partial load.
        """
        applied = self.applied_loads()
        if name in applied:
            log.info("load %s is applied already", name)
            return False
        load_totals = stage(
            sales.groupBy("cliente_id").agg(
                *subtotal_columns(),
                lit(1).alias("loads"),
                F.max("received_at").alias("last_received_at"),
            )
        )
        combined = self.table.rows_of(load_totals).unionByName(load_totals)
        totals = combined.groupBy("cliente_id").agg(
            *merged_subtotal_columns(),
            F.sum("loads").alias("loads"),
            F.max("last_received_at").alias("last_received_at"),
        )
        self.table.upsert(totals, loads=[*applied, name])
        release(load_totals)
        log.info("load %s applied", name)
        return True

    def read(self) -> DataFrame:
        """Return each customer's measures, load count and latest `received_at` timestamp."""
        columns = ["cliente_id", *measure_columns(), "loads", "last_received_at"]
        return self.table.read().select(*columns)


class RestatedBalance:
    """A materialized product balance that applies corrections and keeps its `original` figures."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"produto_id bigint, {SUBTOTAL_SCHEMA}, original struct<{SUBTOTAL_SCHEMA}>"
        )
        self.table = SnapshotTable(spark, path, schema, keys=["produto_id"])

    def store(self, sales: DataFrame) -> None:
        """Overwrite the table with the balance of the uncorrected sales."""
        balance = subtotals(sales, ["produto_id"])
        self.table.overwrite(balance.withColumn("original", struct(*SUBTOTALS)))

    def restate(self, sales: DataFrame, fixes: DataFrame) -> None:
        """Update the stored balance to reflect the full log of `fixes` to these sales.

        Only the affected sales are aggregated: their old values are subtracted from the original
        figures and their corrected values are added. Restating with the same log is idempotent.
        """
        stored = self.table.read().filter(isnotnull("original"))
        replaced = lookup_join(sales, fixes, ["venda_id"], "left_semi")
        corrected = SALE_FIXES.winners(fixes).filter("NOT removed")
        reversals = scale_subtotals(subtotals(replaced, ["produto_id"]), -1)
        adjustments = reversals.unionByName(subtotals(corrected, ["produto_id"]))
        self.table.overwrite(
            stored.select("produto_id", "original.*", "original")
            .unionByName(adjustments, allowMissingColumns=True)
            .groupBy("produto_id")
            .agg(*merged_subtotal_columns(), F.max("original").alias("original"))
        )

    def read(self) -> DataFrame:
        """Return the restated measures, with total_change and quantity_change."""

        def diff_from_original(subtotal: str) -> Column:
            return zeroifnull(subtotal) - zeroifnull(f"original.{subtotal}")

        return self.table.read().select(
            "produto_id",
            *measure_columns(BALANCE_SUFFIX),
            diff_from_original("amount_sum").alias("total_change"),
            diff_from_original("id_count").alias("quantity_change"),
        )
