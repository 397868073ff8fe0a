"""Fixed-width text parser.

No lines are dropped; each gets a `status`. A line of the expected length is a valid (`ok`) record,
even if some fields fail to parse (those become null). All other lines are marked as rejected.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length, substring, when

from salesflow.sources.layouts import STORE_LAYOUT, Layout

OK = "ok"
WRONG_LENGTH = "wrong_length"


def read_fixed_width(
    spark: SparkSession, path: str, layout: Layout = STORE_LAYOUT
) -> DataFrame:
    """Parse each line of the UTF-8 files at `path` into line_text, status and layout fields."""
    return parse_lines(
        spark.read.text(path).select(col("value").alias("line_text")), layout
    )


def parse_lines(lines_df: DataFrame, layout: Layout = STORE_LAYOUT) -> DataFrame:
    """Add status and the layout's fields to a batch or stream with a line_text column."""
    record = when(length("line_text") == layout.line_length, col("line_text"))
    status = when(isnull("_record"), WRONG_LENGTH).otherwise(OK)
    raw = {
        field.name: substring("_record", field.start, field.width)
        for field in layout.fields
    }
    # Separate projections evaluate the length check and each substring once, even when reused.
    return (
        lines_df.withColumn("_record", record)
        .withColumns({"status": status, **raw})
        .withColumns(
            {field.name: field.parse(col(field.name)) for field in layout.fields}
        )
        .drop("_record")
    )


def is_record() -> Column:
    """Return whether a parsed line is a valid record."""
    return col("status") == OK


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records, without the line_text and status columns."""
    return parsed_df.filter(is_record()).drop("line_text", "status")
