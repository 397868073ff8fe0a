"""Queries that apply updates, corrections, late-arriving sales and redeliveries to stored tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from salesflow.columns import SALE_FIELDS
from salesflow.functions.money import cast_decimals_to_double
from salesflow.jobs import batches
from salesflow.jobs.closing import close_ledger
from salesflow.jobs.deliveries import DeliveryLoader
from salesflow.jobs.detail import SalesDetailTable
from salesflow.jobs.erasure import erase_customers, publish_summary
from salesflow.jobs.etl import CUSTOMER_SUMMARY, PRODUCT_BALANCE
from salesflow.jobs.incremental import CustomerTotals, RestatedBalance
from salesflow.jobs.merges import CUSTOMER_UPDATES, SALE_FIXES, MergedTable
from salesflow.reports import history
from salesflow.reports.customers import find_hot_customer_keys
from salesflow.sinks.folders import OutputFolder
from salesflow.sources.tables import read_ledger, read_customer_master, read_table
from salesflow.storage.scratch import scratch_folder, stage

SECOND_LOAD_FROM = date(2024, 12, 1)


def customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the customer master, upsert updates in two batches by arrival time and return it."""
    customers_table = MergedTable(spark, scratch_folder(spark), CUSTOMER_UPDATES)
    customers_table.store(read_customer_master(spark, data_dir))
    for batch_df in batches.split_by_equal_intervals(
        read_table(spark, data_dir, "clientes_updates"), 2
    ):
        customers_table.merge(batch_df)
    return customers_table.read()


def sales_merge_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sales, merge in corrections and cancellations, and return the result."""
    sales_table = MergedTable(spark, scratch_folder(spark), SALE_FIXES)
    sales_table.store(read_ledger(spark, data_dir))
    sales_table.merge(read_table(spark, data_dir, "vendas_fixes"))
    return cast_decimals_to_double(sales_table.read())


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every customer version with its validity interval (SCD Type 2)."""
    updates_df = read_table(spark, data_dir, "clientes_updates")
    versions_df = history.customer_versions(
        read_customer_master(spark, data_dir), updates_df
    )
    output = OutputFolder(scratch_folder(spark), "parquet")
    output.write("historico_clientes", versions_df)
    return output.read(spark, "historico_clientes", versions_df.schema.toDDL())


def sales_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with its customer's name as of the sale date."""
    enriched_df = history.with_customer_as_of(
        read_ledger(spark, data_dir).select(*SALE_FIELDS),
        read_customer_master(spark, data_dir),
        read_table(spark, data_dir, "clientes_updates"),
    )
    return cast_decimals_to_double(enriched_df)


def incremental_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored customer totals with one batch per arrival quarter and return them."""
    totals_table = CustomerTotals(spark, scratch_folder(spark))
    for load_name, batch_df in batches.split_by_quarter(
        read_ledger(spark, data_dir)
    ).items():
        totals_table.add_load(load_name, batch_df)
    return cast_decimals_to_double(totals_table.read())


def product_balance_after_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the product balance, restate it for corrections and return it with the changes."""
    sales_df = read_ledger(spark, data_dir)
    balance_table = RestatedBalance(spark, scratch_folder(spark))
    balance_table.store(sales_df)
    balance_table.restate(sales_df, read_table(spark, data_dir, "vendas_fixes"))
    return cast_decimals_to_double(balance_table.read())


def detail_partition_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales detail in two loads and return totals and reload action per date partition."""
    sales_df = read_ledger(spark, data_dir)
    customers_df = read_customer_master(spark, data_dir)
    detail_table = SalesDetailTable(spark, scratch_folder(spark))
    in_first_load = batches.received_before(SECOND_LOAD_FROM)
    detail_table.append_load("first", sales_df.filter(in_first_load), customers_df)
    actions_by_date = detail_table.reload(
        "second", sales_df.filter(~in_first_load), customers_df
    )

    def has_action(action: str) -> Column:
        days = [day for day in actions_by_date if actions_by_date[day] == action]
        matches_date = col("data_venda").isin(list(filter(None, days)))
        return when(isnull("data_venda"), None in days).otherwise(matches_date)

    action_col = when(has_action("added"), "added").when(
        has_action("rewritten"), "rewritten"
    )
    return _summarize_by_date(detail_table).withColumn(
        "action", action_col.otherwise("untouched")
    )


def compact_sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append sales detail by month, compact small files and return statistics per partition."""
    detail_table = SalesDetailTable(spark, scratch_folder(spark))
    customers_df = read_customer_master(spark, data_dir)
    sales_df = read_ledger(spark, data_dir)
    hot_keys = find_hot_customer_keys(sales_df, customers_df)
    for load_name, batch_df in batches.months(sales_df).items():
        detail_table.append_load(load_name, batch_df, customers_df, hot_keys)

    def count_files(alias: str, sizes_df: DataFrame | None = None) -> DataFrame:
        return detail_table.file_counts(sizes_df).selectExpr(
            "struct(data_venda) AS day", f"files AS {alias}"
        )

    sizes_before_df = stage(detail_table.file_sizes())
    counts_before_df = count_files("files_before", sizes_before_df)
    detail_table.compact(sizes=sizes_before_df)
    summary_df = _summarize_by_date(detail_table).withColumn(
        "day", struct("data_venda")
    )
    return (
        summary_df.join(counts_before_df, "day")
        .join(count_files("files_after"), "day")
        .drop("day")
    )


def customer_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sales detail and summary, erase deleted customers from both and return the detail."""
    output = OutputFolder(scratch_folder(spark), "parquet")
    detail_table = SalesDetailTable(spark, output.path)
    detail_table.append_load(
        "ledger", read_ledger(spark, data_dir), read_customer_master(spark, data_dir)
    )
    publish_summary(detail_table, output)
    erase_customers(
        detail_table, output, read_table(spark, data_dir, "clientes_updates")
    )
    other_cols = [
        name for name in detail_table.schema.names if name not in ("cliente_id", "load")
    ]
    return cast_decimals_to_double(
        detail_table.read().select("cliente_id", *other_cols)
    )


def ledger_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and correct sales, quarantine incomplete ones and return reports on the rest."""
    output = OutputFolder(scratch_folder(spark), "parquet")
    input_tables = ("vendas", "vendas_fixes", "clientes", "clientes_updates")
    close_ledger(*(read_table(spark, data_dir, name) for name in input_tables), output)
    summary_df, balance_df = (
        spark.read.parquet(output.location(name)).select(lit(name).alias("report"), "*")
        for name in (CUSTOMER_SUMMARY, PRODUCT_BALANCE)
    )
    aligned_df = balance_df.select(
        *balance_df.columns[:2], lit(None), *balance_df.columns[2:]
    )
    return summary_df.union(aligned_df).withColumnRenamed("cliente_id", "group_id")


def load_latest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load store files in two runs, with resends replacing earlier files, and return the sales."""
    loader = DeliveryLoader(spark, scratch_folder(spark))
    lines_df = read_table(spark, data_dir, "vendas_txt")
    for deliveries_df in batches.split_by_equal_intervals(
        read_table(spark, data_dir, "feed_files"), 2
    ):
        loader.load(deliveries_df, lines_df)
    return cast_decimals_to_double(loader.sales.read())


def _summarize_by_date(detail_table: SalesDetailTable) -> DataFrame:
    return (
        detail_table.read()
        .groupBy("data_venda")
        .agg(
            count("*").alias("detail_rows"),
            count("nome").alias("named_rows"),
            F.sum("valor").cast("double").alias("total_vendas"),
        )
    )
