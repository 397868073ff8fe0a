"""Audit delivered sales files before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
)

from salesflow.operators.joins import lookup_join
from salesflow.operators.ranking import with_rank
from salesflow.sources.fixed_width import is_record, parse_lines
from salesflow.sources.layouts import STORE_LAYOUT, Layout
from salesflow.storage.scratch import stage


def audit_deliveries(
    lines: DataFrame, deliveries: DataFrame, layout: Layout = STORE_LAYOUT
) -> DataFrame:
    """Return each file's line counts, control total and status, and flag duplicate files.

    The status is empty, no_valid_sales or ok. Files are duplicates if they have the same lines in
    the same order, regardless of file name. A duplicate's `copy_of` points to the original, which
    is the file with the smallest id.
    """
    file_stats = _file_content_stats(lines, layout)
    duplicate_groups = (
        file_stats.groupBy("fingerprint")
        .agg(F.min("file_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    status = (
        when(col("lines_read") == 0, "empty")
        .when(col("sales_loaded") == 0, "no_valid_sales")
        .otherwise("ok")
    )
    return (
        lookup_join(file_stats, duplicate_groups, ["fingerprint"])
        .join(deliveries, "file_id", "full")
        .fillna({"lines_read": 0, "sales_loaded": 0})
        .select(
            "file_id",
            "file_name",
            "lines_read",
            "sales_loaded",
            (col("lines_read") - col("sales_loaded")).alias("lines_rejected"),
            "total_vendas",
            status.alias("status"),
            nullif("original", "file_id").alias("copy_of"),
        )
    )


def _file_content_stats(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return stats per non-empty file, sorting only files with gaps in their line numbers."""
    file_stats = stage(
        _summarize_files(lines.withColumnRenamed("line_no", "place"), layout)
    )
    files_with_gaps = file_stats.filter("NOT numbered_in_full").select("file_id")
    if files_with_gaps.isEmpty():
        return file_stats
    renumbered = with_rank(
        lookup_join(lines, files_with_gaps, ["file_id"], "left_semi"),
        ["file_id"],
        ["line_no"],
    )
    return file_stats.filter("numbered_in_full").union(
        stage(_summarize_files(renumbered, layout))
    )


def _summarize_files(lines: DataFrame, layout: Layout) -> DataFrame:
    # Hash each line with its position to get an order-sensitive 128-bit fingerprint. Partial XORs
    # can be merged in any order, so a file's lines never have to be collected in one partition.
    hash_parts = (bit_xor(xxhash64(lit(seed), "place", "line_text")) for seed in (1, 2))
    line_count = count("*")
    return (
        parse_lines(lines, layout)
        .groupBy("file_id")
        .agg(
            line_count.alias("lines_read"),
            count_if(is_record()).alias("sales_loaded"),
            F.sum("valor").alias("total_vendas"),
            struct(line_count, *hash_parts).alias("fingerprint"),
            ((F.min("place") == 1) & (F.max("place") == line_count)).alias(
                "numbered_in_full"
            ),
        )
    )
