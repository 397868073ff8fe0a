"""Sales detail: sales enriched with customer data and partitioned by sale date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from salesflow.columns import SALE_FIELDS, SALE_SCHEMA
from salesflow.jobs.etl import read_inputs
from salesflow.jobs.extract import log_orphan_count
from salesflow.operators.joins import HotKeys, fits_broadcast
from salesflow.quality.keys import count_orphans
from salesflow.reports.customers import with_customer
from salesflow.sinks.dated import DatePartitionedTable
from salesflow.sinks.folders import OutputFolder
from salesflow.sources.fixed_width import select_valid_records
from salesflow.storage.scratch import release, stage

SALES_DETAIL = "vendas_detalhado"
LEDGER_DETAIL = "razao_detalhado"


def enrich_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Log the number of orphan sales, then enrich typed sales with customer data."""
    log_orphan_count(count_orphans(sales, customers))
    return with_customer(sales, customers)


def run_sales_detail(
    spark: SparkSession, customers_path: str, sales_path: str, output: OutputFolder
) -> None:
    """Rebuild the sales detail table from the raw files."""
    customers, lines = read_inputs(spark, customers_path, sales_path)
    sales = select_valid_records(lines)
    if not fits_broadcast(customers):
        # Stage the sales so hot key detection scans one column instead of reparsing the text.
        sales = stage(sales)
    write_detail(sales, customers, output)
    release(sales)


def write_detail(sales: DataFrame, customers: DataFrame, output: OutputFolder) -> None:
    """Overwrite the entire sales detail table."""
    # A broadcast join can run after the shuffle by date, which avoids shuffling customer names.
    can_broadcast = fits_broadcast(customers)
    output.write_partitioned(
        SALES_DETAIL,
        with_customer(
            sales.hint("rebalance", "data_venda") if can_broadcast else sales, customers
        ),
        "data_venda",
        rebalance=not can_broadcast,
    )


class SalesDetailTable(DatePartitionedTable):
    """Incrementally loaded ledger detail table. Amounts are stored as exact decimals.

    Each row records its `load` name and whether its customer was `erased`.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        schema = f"{SALE_SCHEMA}, nome string, data_nascimento date, erased boolean, load string"
        super().__init__(spark, f"{base_path}/{LEDGER_DETAIL}", schema, "data_venda")

    def append_load(
        self,
        load_name: str,
        sales: DataFrame,
        customers: DataFrame,
        hot_keys: HotKeys | None = None,
    ) -> None:
        """Append enriched sales as new files without reading existing data.

        Multiple loads can reuse `hot_keys` computed by `find_hot_customer_keys` over their
        combined sales.
        """
        self.append(self._detail(load_name, sales, customers, hot_keys))

    def reload(
        self, load_name: str, sales: DataFrame, customers: DataFrame
    ) -> dict[date | None, str]:
        """Overwrite the date partitions in a load, preserving rows from other loads.

        Idempotent. Returns a mapping from each date written to 'added' or 'rewritten'.
        """
        # Safe to collect: at most one row per calendar day.
        affected_dates = {
            row.data_venda for row in sales.select("data_venda").distinct().collect()
        }
        existing_dates = self.days()
        if affected_dates:
            other_loads_df = self.read(affected_dates).filter(col("load") != load_name)
            self.replace_days(
                other_loads_df.unionByName(self._detail(load_name, sales, customers))
            )
        return {
            day: "rewritten" if day in existing_dates else "added"
            for day in affected_dates
        }

    @staticmethod
    def _detail(
        load_name: str,
        sales: DataFrame,
        customers: DataFrame,
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        detail_df = with_customer(sales.select(*SALE_FIELDS), customers, hot_keys)
        return detail_df.withColumns({"erased": lit(False), "load": lit(load_name)})
