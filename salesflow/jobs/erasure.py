"""Erase deleted customers' personal data from stored outputs while preserving sale amounts."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set, count, isnull, struct, when

from salesflow.columns import CUSTOMER_FIELDS
from salesflow.jobs.detail import SalesDetailTable
from salesflow.jobs.etl import CUSTOMER_SUMMARY
from salesflow.jobs.merges import CUSTOMER_UPDATES
from salesflow.operators.joins import find_lookup_hot_keys
from salesflow.operators.totals import summarize
from salesflow.sinks.folders import OutputFolder
from salesflow.storage.scratch import release, stage_and_measure

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureCounts:
    """Counts of customers whose latest update is a deletion and detail rows changed by this run."""

    erased_customers: int
    changed_rows: int


def publish_summary(detail_table: SalesDetailTable, output: OutputFolder) -> None:
    """Rebuild the customer summary from the detail table."""
    _write_summary(detail_table.read(), output)


def erase_customers(
    detail_table: SalesDetailTable, output: OutputFolder, updates: DataFrame
) -> ErasureCounts:
    """Null out id, name and birth date in deleted customers' detail rows and mark them `erased`.

    A single pass over the detail table rebuilds the summary, grouping their sales under a null id,
    and finds the affected date partitions. Only those partitions are rewritten, and no previous
    versions of them are retained. Reruns are idempotent, including after an interruption.
    """
    deleted_df = (
        CUSTOMER_UPDATES.winners(updates)
        .filter("removed")
        .select("cliente_id", "removed")
    )
    deleted_df, metrics = stage_and_measure(deleted_df, customers=count("*"))
    detail_df = detail_table.read()
    hot_keys = find_lookup_hot_keys(detail_df, deleted_df, ["cliente_id"])

    def redact_deleted_customers(df: DataFrame) -> DataFrame:
        is_retained = isnull("removed")
        return (
            hot_keys.lookup_join(df, deleted_df, ["cliente_id"])
            .withColumns(
                {name: when(is_retained, col(name)) for name in CUSTOMER_FIELDS}
            )
            .withColumn("erased", col("erased") | ~is_retained)
        )

    dates_observation = Observation()
    count_observation = Observation()
    # At most one entry per calendar day. The struct stops collect_set from dropping a null date.
    dates_expr = collect_set(when(col("removed"), struct("data_venda")))
    _write_summary(
        redact_deleted_customers(detail_df).observe(
            dates_observation, dates_expr.alias("days")
        ),
        output,
    )
    # When Spark prunes an empty shuffle it also drops the observation, so check for an empty table.
    affected_dates = (
        {day for (day,) in dates_observation.get["days"]}
        if detail_table.days()
        else set()
    )
    if affected_dates:
        # Count in the write stage, because a task before a shuffle may rerun and be counted twice.
        redacted_df = redact_deleted_customers(
            detail_table.read(affected_dates)
        ).observe(count_observation, count("removed").alias("rows"))
        detail_table.replace_days(redacted_df)
    release(deleted_df)
    counts = ErasureCounts(
        metrics["customers"], count_observation.get["rows"] if affected_dates else 0
    )
    log.info("erased from %s: %s", output.path, counts)
    return counts


def _write_summary(df: DataFrame, output: OutputFolder) -> None:
    keys = ["cliente_id", "nome"]
    output.write(CUSTOMER_SUMMARY, summarize(df, keys), sort_by=keys)
