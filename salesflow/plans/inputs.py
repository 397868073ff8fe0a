"""Materialize a data directory's tables in scratch storage as input files and streams for jobs."""

from pyspark.sql import DataFrame, SparkSession

from salesflow.concurrency import run_concurrently
from salesflow.sources.archive import (
    restore_customer_files,
    restore_mixed_sales_files,
    restore_sales_files,
)
from salesflow.sources.tables import read_table
from salesflow.storage.scratch import scratch_folder
from salesflow.streaming.feeds import replay_lines, replay_rows


def sales_files(spark: SparkSession, data_dir: str, table: str = "vendas_txt") -> str:
    """Restore archived sales files and return their folder."""
    lines_df = read_table(spark, data_dir, table)
    restore = (
        restore_mixed_sales_files
        if "layout_name" in lines_df.columns
        else restore_sales_files
    )
    return restore(lines_df, _new_folder(spark, table))


def customer_files(
    spark: SparkSession, data_dir: str, table: str = "clientes_csv"
) -> str:
    """Restore archived customer files and return their folder."""
    return restore_customer_files(
        read_table(spark, data_dir, table), _new_folder(spark, table)
    )


def restore_input_files(
    spark: SparkSession,
    data_dir: str,
    customers_table: str = "clientes_csv",
    sales_table: str = "vendas_txt",
) -> list[str]:
    """Restore a feed's customer and sales files and return their folders, in that order."""
    return run_concurrently(
        spark,
        lambda: customer_files(spark, data_dir, customers_table),
        lambda: sales_files(spark, data_dir, sales_table),
    )


def replay_table(
    spark: SparkSession, data_dir: str, table: str = "vendas"
) -> DataFrame:
    """Replay a table as a stream ordered by received_at."""
    return replay_rows(read_table(spark, data_dir, table), _new_folder(spark, table))


def replay_sales_lines(
    spark: SparkSession, data_dir: str, table: str = "vendas_txt"
) -> DataFrame:
    """Replay archived sales lines as a stream of text files."""
    return replay_lines(read_table(spark, data_dir, table), _new_folder(spark, table))


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{scratch_folder(spark)}/{name}"
