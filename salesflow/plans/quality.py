"""Data-quality checks on the archived lines, the sales ledger and the customer master."""

from pyspark.sql import DataFrame, SparkSession

from salesflow.columns import SALE_FIELDS
from salesflow.functions.money import cast_decimals_to_double
from salesflow.jobs.etl import PRODUCT_BALANCE
from salesflow.jobs.extract import quarantine_lines
from salesflow.jobs.review import publish_balance_without_outliers
from salesflow.operators import gaps, outliers, trimming, variation
from salesflow.quality import (
    alerts,
    deliveries,
    drift,
    duplicates,
    keys,
    lines,
    profile,
    refunds,
    repairs,
    sampling,
    scorecard,
)
from salesflow.sinks.folders import OutputFolder
from salesflow.sources.tables import read_ledger, read_customer_master, read_table
from salesflow.storage.scratch import scratch_folder


def rejected_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return rejected or malformed sales lines with their location and reason."""
    return quarantine_lines(
        read_table(spark, data_dir, "vendas_txt"), f"{scratch_folder(spark)}/quarantine"
    )


def recovered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover sales from padded, delimited and concatenated lines in store files."""
    return cast_decimals_to_double(
        repairs.recover_records(read_table(spark, data_dir, "vendas_txt"))
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line counts, control total and status per store file, and identify duplicate files."""
    audit_df = deliveries.audit_deliveries(
        read_table(spark, data_dir, "vendas_txt"),
        read_table(spark, data_dir, "feed_files"),
    )
    return cast_decimals_to_double(audit_df)


def customer_line_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schema violations in the wide feed's customer files."""
    return lines.customer_line_faults(read_table(spark, data_dir, "clientes_wide_csv"))


def sales_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sales column: null count, distinct count, min, max and mode."""
    return profile.profile_columns(read_ledger(spark, data_dir).select(*SALE_FIELDS))


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with no matching customer in the customer master."""
    sales_df = read_ledger(spark, data_dir).select(*SALE_FIELDS)
    return cast_decimals_to_double(
        keys.orphan_sales(sales_df, read_customer_master(spark, data_dir))
    )


def duplicate_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate customer ids and how much each inflates the customer summary."""
    sales_df = read_ledger(spark, data_dir)
    customers_df = read_customer_master(spark, data_dir)
    return cast_decimals_to_double(keys.duplicate_customer_keys(customers_df, sales_df))


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that likely belong to the same person."""
    return duplicates.duplicate_customer_groups(read_customer_master(spark, data_dir))


def repeated_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sale ids, whether resends or conflicting versions."""
    return cast_decimals_to_double(keys.repeated_sale_ids(read_ledger(spark, data_dir)))


def missing_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing ranges in the sale id sequence."""
    return gaps.missing_ranges(read_ledger(spark, data_dir), "venda_id")


def uncovered_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refunds that exceed what the customer had paid for the product as of that date."""
    return cast_decimals_to_double(
        refunds.uncovered_refunds(read_ledger(spark, data_dir))
    )


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the customer and product reports by month and explain any differences."""
    sales_df = read_ledger(spark, data_dir)
    customers_df = read_customer_master(spark, data_dir)
    return cast_decimals_to_double(keys.reconcile_totals(sales_df, customers_df))


def daily_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts for all sales quality checks by arrival date."""
    return scorecard.daily_scorecard(
        read_ledger(spark, data_dir), read_customer_master(spark, data_dir)
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 100 sales per month, with sampling weights."""
    return cast_decimals_to_double(sampling.review_sample(read_ledger(spark, data_dir)))


def outlier_sales_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with amounts above the upper IQR fence, using exact quartiles."""
    outliers_df = alerts.check_outliers(read_ledger(spark, data_dir))
    return cast_decimals_to_double(outliers_df.select(*SALE_FIELDS, "fence"))


def approx_outlier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales above the upper IQR fence, using approximate quartiles (0.1% rank error)."""
    outliers_df = alerts.check_outliers(read_ledger(spark, data_dir), rank_error=0.001)
    return cast_decimals_to_double(
        outliers_df.select(*SALE_FIELDS, "q1", "q3", "fence")
    )


def outlier_events_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose floating-point value exceeds Q3 + 3 * IQR."""
    outliers_df = alerts.check_outliers(
        read_table(spark, data_dir, "events"), "value", multiplier=3
    )
    return outliers_df.select("event_id", "user_id", "value", "fence")


def product_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that are high or low outliers for their product."""
    sales_df = read_ledger(spark, data_dir).select(*SALE_FIELDS)
    return cast_decimals_to_double(outliers.group_outliers(sales_df, ["produto_id"]))


def customer_ticket_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of sale amounts per customer."""
    return cast_decimals_to_double(
        outliers.box_plot_stats(read_ledger(spark, data_dir), ["cliente_id"])
    )


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product's amounts after trimming high outliers until none remain."""
    trimmed_df = trimming.trim_outliers(read_ledger(spark, data_dir), "produto_id")
    renamed_df = trimmed_df.withColumnsRenamed(
        {"passes": "rounds", "mean_kept": "ticket_medio"}
    )
    return cast_decimals_to_double(renamed_df)


def balance_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine high outliers for review and return the product balance written without them."""
    output = OutputFolder(scratch_folder(spark), "parquet")
    publish_balance_without_outliers(read_ledger(spark, data_dir), output)
    return spark.read.parquet(output.location(PRODUCT_BALANCE))


def monthly_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and month-over-month change, flagging changes over 50 percent."""
    monthly_df = alerts.check_monthly_variation(read_ledger(spark, data_dir))
    return cast_decimals_to_double(monthly_df.drop("total_mes_anterior"))


def monthly_variation_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months whose revenue changed by over 50 percent, with the baseline total."""
    monthly_df = alerts.check_monthly_variation(read_ledger(spark, data_dir))
    return cast_decimals_to_double(monthly_df.filter("flagged").drop("flagged"))


def product_calendar_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's revenue with the previous calendar month, without bridging gaps."""
    sales_df = read_ledger(spark, data_dir).dropna(subset=["produto_id", "data_venda"])
    totals_df = variation.monthly_totals(sales_df, by=["produto_id"])
    monthly_df = variation.month_over_month(
        totals_df, by=["produto_id"], bridge_gaps=False
    )
    change_cols = ("gap_months", "total_mes_anterior", "variacao_percentual", "flagged")
    return cast_decimals_to_double(
        monthly_df.select("produto_id", "mes", "total_vendas", *change_cols)
    )


def period_variation_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order revenue by day, month and year, flagging changes over 10 percent."""
    orders_df = read_table(spark, data_dir, "orders")
    return variation.period_variation(
        orders_df, "o_orderdate", "o_totalprice", limit_percent=10
    )


def ticket_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distribution of sale amounts."""
    return cast_decimals_to_double(
        drift.distribution_drift(read_ledger(spark, data_dir))
    )
