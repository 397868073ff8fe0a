"""Recover sales from lines that were rejected for being too long.

The load jobs never attempt repairs. This module corrects three common formatting errors so the
recovered records can be reviewed and loaded without waiting for a new delivery.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    posexplode,
    regexp_extract_all,
    rtrim,
    translate,
    when,
)

from salesflow.sources.fixed_width import parse_lines, select_valid_records
from salesflow.sources.layouts import STORE_LAYOUT, Layout

# Field delimiters commonly inserted by export tools.
SEPARATORS = ";,|\t"


def recover_records(lines: DataFrame, layout: Layout = STORE_LAYOUT) -> DataFrame:
    """Extract records from overlong lines, with the `repair` type and a 1-based `piece` index.

    The repair type is `padded` for trailing spaces, `separated` for a single delimiter between
    each pair of fields, or `glued` for missing line breaks between records. Only fully parsed
    records are returned, since a clean parse is the only evidence that the repair was correct.
    """
    line = col("line_text")
    length = layout.line_length
    repair_type = (
        when(F.length(rtrim(line)) <= length, "padded")
        .when(line.rlike(_delimited_record_pattern(layout)), "separated")
        .when(F.length(line) % length == 0, "glued")
    )
    is_delimited = col("repair") == "separated"
    cleaned_line = when(is_delimited, translate(line, SEPARATORS, "")).otherwise(line)
    chunks = regexp_extract_all(cleaned_line, lit(f"(?s).{{{length}}}"), 0)
    metadata_cols = [name for name in lines.columns if name != "line_text"]
    candidates = (
        lines.filter(F.length(line) > length)
        .withColumn("repair", repair_type)
        .dropna(subset="repair")
        .select(
            *metadata_cols, "repair", posexplode(chunks).alias("piece", "line_text")
        )
        .withColumn("piece", col("piece") + 1)
    )
    return select_valid_records(parse_lines(candidates, layout)).dropna(
        subset=layout.typed_names
    )


def _delimited_record_pattern(layout: Layout) -> str:
    """Build a regex matching the layout's full-width fields separated by delimiters."""
    fields = sorted(layout.fields, key=lambda field: field.start)
    field_patterns = (f"[^{SEPARATORS}]{{{field.width}}}" for field in fields)
    return r"\A" + f"[{SEPARATORS}]".join(field_patterns) + r"\z"
