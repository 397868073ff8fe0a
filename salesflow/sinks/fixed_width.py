"""Fixed-width text writer."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, when

from salesflow.concurrency import run_concurrently
from salesflow.sources.layouts import Field, Layout


def encode_line(layout: Layout) -> Column:
    """Encode a row as one line, with spaces for nulls and gaps; null if any value does not fit."""
    return when(~_has_oversized_field(layout), _concat_fields(layout))


def write_fixed_width(
    df: DataFrame, layout: Layout, path: str, quarantine_path: str
) -> None:
    """Overwrite `path` with one UTF-8 line per row, without truncating values.

    Rows that do not fit the layout are written unchanged to `quarantine_path` as Parquet,
    overwriting it, with the offending field names in `oversized_fields`.
    """
    is_rejected = _has_oversized_field(layout)
    lines_df = df.filter(~is_rejected).select(_concat_fields(layout))
    names = concat_ws(
        ",", *(when(_is_oversized(field), field.name) for field in layout.fields)
    )
    rejected_df = df.filter(is_rejected).withColumn("oversized_fields", names)
    run_concurrently(
        df.sparkSession,
        lambda: lines_df.write.mode("overwrite").text(path),
        lambda: rejected_df.write.mode("overwrite").parquet(quarantine_path),
    )


def _concat_fields(layout: Layout) -> Column:
    parts, position = [], 1
    for field in sorted(layout.fields, key=lambda field: field.start):
        if field.start < position:
            raise ValueError(f"field {field.name} overlaps the one before it")
        if field.start > position:
            parts.append(lit(" " * (field.start - position)))
        parts.append(coalesce(field.encode(col(field.name)), lit(" " * field.width)))
        position = field.end + 1
    return concat(*parts)


def _has_oversized_field(layout: Layout) -> Column:
    return reduce(or_, map(_is_oversized, layout.fields))


def _is_oversized(field: Field) -> Column:
    value = col(field.name)
    return value.isNotNull() & ~field.holds(value)
