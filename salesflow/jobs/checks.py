"""Standalone data quality checks and run-level metrics."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from salesflow.concurrency import run_concurrently
from salesflow.jobs.etl import REPORT_LEVELS, compute_load_counts
from salesflow.jobs.tally import (
    SalesAggregates,
    aggregate_customers,
    aggregate_sale_lines,
)
from salesflow.operators.outliers import DEFAULT_MULTIPLIER, Fence, filter_above_fence
from salesflow.operators.variation import DEFAULT_LIMIT_PERCENT
from salesflow.quality.alerts import report_months, report_outliers
from salesflow.reports.customers import join_customer_names
from salesflow.sources.delimited import read_customers
from salesflow.sources.fixed_width import read_fixed_width, select_valid_records

ALERTS = "alertas"
RUN_METRICS = "metricas"

# Aggregating at this grain still allows exact quartiles and monthly totals.
_AMOUNT_KEYS = ["month", "valor"]


@dataclass(frozen=True)
class QualityCheckResults:
    """Results of the outlier and month-over-month checks."""

    fence: Fence
    outlier_sales: int
    months: DataFrame
    flagged_months: int


def run_quality_checks(
    spark: SparkSession,
    sales_path: str,
    multiplier: float = DEFAULT_MULTIPLIER,
    limit_percent: float = DEFAULT_LIMIT_PERCENT,
) -> DataFrame:
    """Check raw sales files for outliers and large month-over-month changes.

    Returns one row per `alert`, with nulls in the columns specific to the other alert type.
    Alerts are also logged, but do not fail the job.
    """
    lines = read_fixed_width(spark, sales_path)
    results = _detect_anomalies(
        aggregate_sale_lines(lines, amount=_AMOUNT_KEYS), multiplier, limit_percent
    )
    outlier_alerts = filter_above_fence(
        select_valid_records(lines), "valor", results.fence
    ).selectExpr("'outlier' AS alert", "venda_id", "cliente_id", "valor", "fence")
    month_alerts = (
        results.months.filter("flagged")
        .drop("flagged")
        .withColumn("alert", lit("month"))
    )
    return outlier_alerts.unionByName(month_alerts, allowMissingColumns=True)


def run_metrics(
    spark: SparkSession,
    customers_path: str,
    sales_path: str,
    multiplier: float = DEFAULT_MULTIPLIER,
    limit_percent: float = DEFAULT_LIMIT_PERCENT,
) -> DataFrame:
    """Return one row with a run's loaded, rejected, orphan, report group and alert counts."""
    lines = read_fixed_width(spark, sales_path)
    customers = read_customers(spark, customers_path, "int")
    sales_aggs, customer_aggs = run_concurrently(
        spark,
        lambda: aggregate_sale_lines(lines, **REPORT_LEVELS, amount=_AMOUNT_KEYS),
        lambda: aggregate_customers(customers),
    )
    customer_totals = join_customer_names(
        sales_aggs.by("customer"), customer_aggs.names
    )
    counts, results = run_concurrently(
        spark,
        lambda: compute_load_counts(sales_aggs, customer_aggs, customer_totals),
        lambda: _detect_anomalies(sales_aggs, multiplier, limit_percent),
    )
    metrics = {
        **asdict(counts),
        "outlier_sales": results.outlier_sales,
        "flagged_months": results.flagged_months,
    }
    return spark.range(1, numPartitions=1).select(
        *(lit(value).cast("bigint").alias(name) for name, value in metrics.items())
    )


def _detect_anomalies(
    sales_aggs: SalesAggregates, multiplier: float, limit_percent: float
) -> QualityCheckResults:
    amounts = sales_aggs.by("amount")
    frequencies = amounts.dropna(subset="valor").selectExpr(
        "valor", "row_count AS frequency"
    )
    monthly_totals = amounts.groupBy("month").agg(
        F.sum("amount_sum").alias("total_vendas"), F.sum("row_count").alias("row_count")
    )
    (fence, outlier_count), (monthly_changes, flagged_month_count) = run_concurrently(
        amounts.sparkSession,
        lambda: report_outliers(frequencies, "valor", multiplier),
        lambda: report_months(monthly_totals, limit_percent),
    )
    return QualityCheckResults(
        fence, outlier_count, monthly_changes, flagged_month_count
    )
