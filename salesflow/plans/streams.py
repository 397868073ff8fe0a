"""Streaming jobs run on tables replayed in micro-batches until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from salesflow.concurrency import run_concurrently
from salesflow.functions.money import cast_decimals_to_double
from salesflow.plans.inputs import replay_sales_lines, replay_table, customer_files
from salesflow.sources.delimited import read_customers
from salesflow.sources.tables import read_customer_master
from salesflow.storage.scratch import scratch_folder
from salesflow.streaming.alerts import OutlierAlerts
from salesflow.streaming.ingest import SalesDeduplication, SalesIngest
from salesflow.streaming.orphans import OrphanResolution, union_sales_and_updates
from salesflow.streaming.reports import (
    LiveCustomerSummary,
    LiveDailyBalance,
    LiveMonthlyVariation,
)


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of store files and return the stored sales detail."""
    customers_path, lines_df = run_concurrently(
        spark,
        lambda: customer_files(spark, data_dir),
        lambda: replay_sales_lines(spark, data_dir),
    )
    job = SalesIngest(
        spark, scratch_folder(spark), read_customers(spark, customers_path, "int")
    )
    job.catch_up(lines_df)
    return cast_decimals_to_double(job.read())


def stream_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the customer summary incrementally from the sales stream."""
    job = LiveCustomerSummary(
        spark, scratch_folder(spark), read_customer_master(spark, data_dir)
    )
    job.catch_up(replay_table(spark, data_dir))
    return cast_decimals_to_double(job.read())


def stream_daily_product_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily product balances, setting aside sales that arrive over seven days late."""
    job = LiveDailyBalance(spark, scratch_folder(spark))
    job.catch_up(replay_table(spark, data_dir))
    return cast_decimals_to_double(job.read())


def stream_dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales stream and return the stored sales."""
    job = SalesDeduplication(spark, scratch_folder(spark))
    job.catch_up(replay_table(spark, data_dir))
    return cast_decimals_to_double(job.read())


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming sales that are high outliers relative to their product's previous month."""
    job = OutlierAlerts(spark, scratch_folder(spark))
    job.catch_up(replay_table(spark, data_dir))
    return cast_decimals_to_double(job.read())


def stream_monthly_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly revenue and its variation flags incrementally as store files arrive."""
    job = LiveMonthlyVariation(spark, scratch_folder(spark))
    job.catch_up(replay_sales_lines(spark, data_dir))
    return cast_decimals_to_double(job.read())


def stream_orphan_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark unmatched sales resolved if the customer registers within seven days, else orphaned."""
    sales_df, updates_df = run_concurrently(
        spark,
        lambda: replay_table(spark, data_dir),
        lambda: replay_table(spark, data_dir, "clientes_updates"),
    )
    job = OrphanResolution(
        spark, scratch_folder(spark), read_customer_master(spark, data_dir)
    )
    job.catch_up(union_sales_and_updates(sales_df, updates_df))
    job.close()
    return cast_decimals_to_double(job.read())
