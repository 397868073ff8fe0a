"""Reports on the typed sales ledger and the customer master."""

from pyspark.sql import DataFrame, SparkSession

from salesflow.columns import SALE_FIELDS
from salesflow.functions.money import cast_decimals_to_double
from salesflow.jobs.detail import enrich_sales
from salesflow.quality.duplicates import duplicate_customer_groups
from salesflow.reports import customers, estimates, months, products
from salesflow.sources.tables import read_ledger, read_customer_master


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, sales count and average ticket per customer."""
    sales_df = read_ledger(spark, data_dir)
    customers_df = read_customer_master(spark, data_dir)
    return cast_decimals_to_double(customers.customer_summary(sales_df, customers_df))


def product_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, sales count and average ticket per product."""
    return cast_decimals_to_double(
        products.product_balance(read_ledger(spark, data_dir))
    )


def sales_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with its customer's name and birth date."""
    sales_df = read_ledger(spark, data_dir).select(*SALE_FIELDS)
    return cast_decimals_to_double(
        enrich_sales(sales_df, read_customer_master(spark, data_dir))
    )


def person_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, sales count and average ticket per person, across duplicate ids."""
    groups_df = duplicate_customer_groups(read_customer_master(spark, data_dir))
    return cast_decimals_to_double(
        customers.person_summary(read_ledger(spark, data_dir), groups_df)
    )


def product_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the financial report by product and month, with subtotals and a grand total."""
    return cast_decimals_to_double(products.month_rollup(read_ledger(spark, data_dir)))


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each month."""
    return cast_decimals_to_double(
        products.top_products_by_month(read_ledger(spark, data_dir))
    )


def product_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per product, with trailing 7-day, 28-day and month-to-date totals."""
    return cast_decimals_to_double(
        products.rolling_revenue(read_ledger(spark, data_dir))
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought in the same basket, with their lift."""
    return products.bought_together(read_ledger(spark, data_dir))


def customer_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue, with their cumulative share."""
    return cast_decimals_to_double(
        customers.revenue_ranking(read_ledger(spark, data_dir))
    )


def sales_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and average ticket by ten-year customer age band."""
    sales_df = read_ledger(spark, data_dir)
    customers_df = read_customer_master(spark, data_dir)
    return cast_decimals_to_double(customers.sales_by_age_band(sales_df, customers_df))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for cohorts defined by first purchase month."""
    return cast_decimals_to_double(customers.cohorts(read_ledger(spark, data_dir)))


def flagged_month_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's contribution to the revenue change in each flagged month."""
    return cast_decimals_to_double(
        months.flagged_month_contributions(read_ledger(spark, data_dir))
    )


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly revenue change into volume, ticket, new and lost product effects."""
    return cast_decimals_to_double(months.revenue_bridge(read_ledger(spark, data_dir)))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p50, p95, p99 and maximum arrival delay in days for each month's sales."""
    return months.arrival_delays(read_ledger(spark, data_dir))


def late_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each month's revenue from sales that arrived after month end."""
    return cast_decimals_to_double(
        months.late_sales_restatement(read_ledger(spark, data_dir))
    )


def approx_ticket_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale amount quartiles per month and overall (0.1% rank error)."""
    return cast_decimals_to_double(
        estimates.ticket_quartiles(read_ledger(spark, data_dir))
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers of each product, per month and overall."""
    return estimates.distinct_buyers(read_ledger(spark, data_dir))


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids that account for at least 0.5% of all sales."""
    return estimates.frequent_customers(read_ledger(spark, data_dir))
