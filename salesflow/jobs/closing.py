"""Ledger close: deduplicate and correct received sales, then write clean sales and reports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count_if,
    isnull,
    struct,
    when,
)

from salesflow.columns import SALE_FIELDS
from salesflow.concurrency import run_concurrently
from salesflow.errors import EmptyInputError
from salesflow.functions.money import sum_or_zero
from salesflow.jobs.etl import CUSTOMER_SUMMARY, PRODUCT_BALANCE
from salesflow.jobs.merges import CUSTOMER_UPDATES
from salesflow.operators.totals import summarize
from salesflow.reports.products import product_balance
from salesflow.sinks.folders import OutputFolder
from salesflow.storage.scratch import release, stage_and_measure

log = logging.getLogger(__name__)

CLEAN_SALES = "vendas_limpas"
QUARANTINED_SALES = "vendas_quarentena"

# Deduplication keeps the version of a sale that sorts last by these columns. Nulls sort first.
_PRECEDENCE = (
    "is_fix",
    "at",
    "fix_id",
    "valor",
    "data_venda",
    "cliente_id",
    "produto_id",
)


@dataclass(frozen=True)
class ClosingCounts:
    """Counts of ledger rows superseded by another row or fix, and of reconciled sales by status."""

    superseded: int
    cancelled: int
    quarantined: int
    clean: int


def close_ledger(
    sales: DataFrame,
    fixes: DataFrame,
    customers: DataFrame,
    updates: DataFrame,
    output: OutputFolder,
) -> ClosingCounts:
    """Write clean sales, quarantined sales with reasons, and the customer and product reports.

    A sale is quarantined if any of its fields is null. Refunds, outliers, out-of-range years and
    unknown customers count as clean. Raises `EmptyInputError` before writing any output if there
    are no clean sales.
    """
    is_cancelled = col("cancelled")
    is_invalid = col("reason") != ""
    missing_reasons = (when(isnull(name), f"missing_{name}") for name in SALE_FIELDS)
    reconciled_df, metrics = stage_and_measure(
        reconcile_sales(sales, fixes).withColumn(
            "reason", concat_ws(",", *missing_reasons)
        ),
        superseded=sum_or_zero("superseded"),
        cancelled=count_if(is_cancelled),
        quarantined=count_if(~is_cancelled & is_invalid),
        clean=count_if(~is_cancelled & ~is_invalid),
    )
    counts = ClosingCounts(**metrics)
    if not counts.clean:
        raise EmptyInputError(f"no sale is clean: {counts}")

    clean_df = reconciled_df.filter(~is_cancelled & ~is_invalid).select(*SALE_FIELDS)
    quarantined_df = reconciled_df.filter(~is_cancelled & is_invalid).select(
        *SALE_FIELDS, "reason"
    )
    totals = summarize(clean_df, ["cliente_id"])
    summary = totals.join(
        get_latest_customer_names(customers, updates), "cliente_id", "left"
    )
    summary = summary.select("cliente_id", "nome", *totals.columns[1:])
    run_concurrently(
        sales.sparkSession,
        lambda: output.write(CLEAN_SALES, clean_df),
        lambda: output.write(QUARANTINED_SALES, quarantined_df),
        lambda: output.write(CUSTOMER_SUMMARY, summary, sort_by=["cliente_id"]),
        lambda: output.write(
            PRODUCT_BALANCE, product_balance(clean_df), sort_by=["produto_id"]
        ),
    )
    release(reconciled_df)
    log.info("ledger closed into %s: %s", output.path, counts)
    return counts


def reconcile_sales(sales: DataFrame, fixes: DataFrame) -> DataFrame:
    """Deduplicate sales by id and apply fixes, adding a `cancelled` flag and `superseded` count.

    Keeps each sale's latest fix, or its latest received row if it has no fix. Sales with a null id
    are all retained. A single aggregation covers both fixes and received rows, so partial
    aggregation reduces heavily duplicated sales before the shuffle.
    """
    received_df = sales.selectExpr(
        *SALE_FIELDS,
        "false AS is_fix",
        "received_at AS at",
        "0L AS fix_id",
        "false AS cancelled",
    )
    corrected_df = fixes.selectExpr(
        *SALE_FIELDS, "true", "fixed_at", "fix_id", "is_cancelled"
    )
    latest_df = (
        received_df.filter("venda_id IS NOT NULL")
        .union(corrected_df)
        .groupBy("venda_id")
        .agg(
            F.max(struct(*_PRECEDENCE, "cancelled")).alias("winner"),
            count_if(~col("is_fix")).alias("ledger_rows"),
        )
        .select("venda_id", "winner.*", "ledger_rows")
        .selectExpr(
            *SALE_FIELDS, "cancelled", "ledger_rows - if(is_fix, 0, 1) AS superseded"
        )
    )
    return latest_df.union(
        received_df.filter("venda_id IS NULL").selectExpr(*SALE_FIELDS, "false", "0")
    )


def get_latest_customer_names(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one `nome` per customer id, taken from its latest update (null for a deletion).

    Ids without updates fall back to their lexicographically smallest name in `customers`.
    """
    latest_updates = CUSTOMER_UPDATES.winners(updates).selectExpr(
        "cliente_id", "if(removed, NULL, nome) AS nome", "true AS is_update"
    )
    is_update = col("is_update")
    updated_name = when(bool_or(is_update), F.min(when(is_update, col("nome"))))
    return (
        latest_updates.union(customers.selectExpr("cliente_id", "nome", "false"))
        .groupBy("cliente_id")
        .agg(updated_name.otherwise(F.min("nome")).alias("nome"))
    )
