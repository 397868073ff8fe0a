"""Main ETL job: build customer and product reports from customer CSV and fixed-width sales files.

The job is stateless. It validates its inputs before writing and fully overwrites each report, so
it is safe to rerun after a failure at any point.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from salesflow.concurrency import run_concurrently
from salesflow.functions.money import sum_or_zero
from salesflow.jobs.extract import log_orphan_count
from salesflow.jobs.tally import (
    CustomerAggregates,
    SalesAggregates,
    aggregate_customers,
    aggregate_sale_lines,
)
from salesflow.operators.totals import measure_columns
from salesflow.reports.customers import join_customer_names
from salesflow.reports.products import BALANCE_SUFFIX
from salesflow.sinks.folders import OutputFolder
from salesflow.sources.delimited import read_customers
from salesflow.sources.fixed_width import read_fixed_width
from salesflow.sources.mixed_layouts import read_mixed_sales
from salesflow.storage.filesystem import require_input

log = logging.getLogger(__name__)

CUSTOMER_SUMMARY = "resumo_clientes"
PRODUCT_BALANCE = "balanco_produtos"
DAILY_BALANCE = "balanco_produtos_diario"

# Aggregation levels needed for the customer summary and the product balance.
REPORT_LEVELS = {"customer": ["cliente_id"], "product": ["produto_id"]}


@dataclass(frozen=True)
class LoadCounts:
    """Input and output counts for a run. Orphan sales have no matching customer record."""

    customers_loaded: int
    lines_read: int
    lines_rejected: int
    sales_loaded: int
    orphan_sales: int
    customer_groups: int
    product_groups: int


def run_sales_etl(
    spark: SparkSession,
    customers_path: str,
    sales_path: str,
    output: OutputFolder,
    layout_fields: DataFrame | None = None,
) -> LoadCounts:
    """Write the customer summary and the product balance, reading each input once.

    Raises `MissingInputError` or `EmptyInputError` before anything is written.
    """
    customers, lines = read_inputs(spark, customers_path, sales_path, layout_fields)
    sales_aggs, customer_aggs = run_concurrently(
        spark,
        lambda: aggregate_sale_lines(lines, **REPORT_LEVELS),
        lambda: aggregate_customers(customers),
    )
    customer_aggs.require_customers()
    sales_aggs.require_sales()

    customer_totals = join_customer_names(
        sales_aggs.by("customer"), customer_aggs.names
    )
    summary = customer_totals.select("cliente_id", "nome", *measure_columns())
    balance = sales_aggs.by("product").select(
        "produto_id", *measure_columns(BALANCE_SUFFIX)
    )
    counts, *_ = run_concurrently(
        spark,
        lambda: compute_load_counts(sales_aggs, customer_aggs, customer_totals),
        lambda: output.write(CUSTOMER_SUMMARY, summary, sort_by=["cliente_id", "nome"]),
        lambda: output.write(PRODUCT_BALANCE, balance, sort_by=["produto_id"]),
    )
    log.info("reports written to %s as %s: %s", output.path, output.format, counts)
    return counts


def run_daily_balance(
    spark: SparkSession, sales_path: str, output: OutputFolder
) -> None:
    """Write the daily product balance, partitioned by sale date."""
    require_input(spark, sales_path)
    keys = ["data_venda", "produto_id"]
    sales_aggs = aggregate_sale_lines(
        read_fixed_width(spark, sales_path), product_day=keys
    )
    sales_aggs.require_sales()
    balance = sales_aggs.by("product_day").select(
        *keys, *measure_columns(BALANCE_SUFFIX)
    )
    output.write_partitioned(DAILY_BALANCE, balance, "data_venda")


def read_inputs(
    spark: SparkSession,
    customers_path: str,
    sales_path: str,
    layout_fields: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Validate that both inputs have data, then return the customers and parsed sale lines.

    Sales use the store layout unless `layout_fields` is given; see `read_mixed_sales`.
    """
    require_input(spark, customers_path)
    require_input(spark, sales_path)
    if layout_fields is None:
        lines = read_fixed_width(spark, sales_path)
    else:
        lines = read_mixed_sales(spark, sales_path, layout_fields)
    id_type = lines.schema["cliente_id"].dataType.simpleString()
    return read_customers(spark, customers_path, id_type), lines


def compute_load_counts(
    sales_aggs: SalesAggregates,
    customer_aggs: CustomerAggregates,
    customer_totals: DataFrame,
) -> LoadCounts:
    """Compute a run's load counts and log the number of orphan sales.

    `sales_aggs` must include the `REPORT_LEVELS`, and `customer_totals` must be its customer level
    joined with customer names.
    """
    unmatched_count = when(isnull("copies"), col("row_count"))
    customer_groups, orphan_sales = customer_totals.agg(
        count("*"), sum_or_zero(unmatched_count)
    ).first()
    log_orphan_count(orphan_sales)
    return LoadCounts(
        customers_loaded=customer_aggs.customers_loaded,
        lines_read=sales_aggs.sales_loaded + sales_aggs.lines_rejected,
        lines_rejected=sales_aggs.lines_rejected,
        sales_loaded=sales_aggs.sales_loaded,
        orphan_sales=orphan_sales,
        customer_groups=customer_groups,
        product_groups=sales_aggs.groups["product"],
    )
