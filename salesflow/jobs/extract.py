"""Standalone extraction of the raw input files, with logging of record counts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from salesflow.quality.lines import faulty_lines
from salesflow.sources.delimited import read_customers
from salesflow.sources.fixed_width import (
    is_record,
    read_fixed_width,
    select_valid_records,
)
from salesflow.sources.layouts import STORE_LAYOUT, Layout

log = logging.getLogger(__name__)


def extract_sales(
    spark: SparkSession, path: str, layout: Layout = STORE_LAYOUT
) -> DataFrame:
    """Read typed sales from fixed-width files, counting and dropping lines of the wrong length."""
    lines = read_fixed_width(spark, path, layout)
    log_line_counts(*lines.agg(count_if(is_record()), count_if(~is_record())).first())
    return select_valid_records(lines)


def extract_customers(
    spark: SparkSession, path: str, id_type: str = "bigint"
) -> DataFrame:
    """Read typed customer records from CSV files."""
    customers = read_customers(spark, path, id_type)
    log_customer_count(customers.count())
    return customers


def quarantine_lines(
    lines: DataFrame, path: str, layout: Layout = STORE_LAYOUT
) -> DataFrame:
    """Overwrite `path` with the rejected and malformed lines as Parquet, and return them."""
    invalid_lines = faulty_lines(lines, layout)
    invalid_lines.write.mode("overwrite").parquet(path)
    quarantined = lines.sparkSession.read.schema(invalid_lines.schema).parquet(path)
    # Safe to collect: at most one row per combination of layout fields.
    for reason, count in sorted(quarantined.groupBy("reason").count().collect()):
        log.warning("%d lines quarantined as %s", count, reason)
    return quarantined


def log_line_counts(loaded: int, rejected: int) -> None:
    """Log how many sale lines were accepted and rejected."""
    level = logging.WARNING if rejected else logging.INFO
    log.log(level, "%d sales loaded, %d lines rejected", loaded, rejected)
    if not loaded:
        log.warning("no sale was loaded")


def log_customer_count(loaded: int) -> None:
    """Log how many customers were read."""
    log.info("%d customers loaded", loaded)
    if not loaded:
        log.warning("no customer was loaded")


def log_orphan_count(count: int) -> None:
    """Log the number of sales without a customer."""
    log.log(
        logging.WARNING if count else logging.INFO, "%d sales have no customer", count
    )
