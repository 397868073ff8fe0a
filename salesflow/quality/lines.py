"""Validate raw text lines and label each error so the sender can fix it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    get,
    isnull,
    size,
    trim,
    when,
)

from salesflow.columns import CUSTOMER_FIELDS
from salesflow.functions.parsing import parse_date, parse_integer
from salesflow.sources.delimited import CUSTOMER_HEADER, DATE_PATTERN, leading_fields
from salesflow.sources.fixed_width import is_record, parse_lines
from salesflow.sources.layouts import STORE_LAYOUT, Layout


def rejection_reason() -> Column:
    """Return the reason a parsed line was rejected: blank, or its parse status."""
    return when(col("line_text") == "", "blank").otherwise(col("status"))


def faulty_lines(lines: DataFrame, layout: Layout = STORE_LAYOUT) -> DataFrame:
    """Return rejected or partially parsed fixed-width lines, unchanged, with `reason` and `kept`.

    A partially parsed line has the correct length and is kept as a record. Its reason lists every
    unparseable field as bad_<name>.
    """
    field_errors = (when(isnull(name), f"bad_{name}") for name in layout.typed_names)
    reason = when(is_record(), concat_ws(",", *field_errors)).otherwise(
        rejection_reason()
    )
    # Explode to block predicate pushdown, which would duplicate all the parsing in the filter.
    exploded_reason = explode(array(reason)).alias("reason")
    return (
        parse_lines(lines, layout)
        .select(*lines.columns, exploded_reason, is_record().alias("kept"))
        .filter(col("reason") != "")
    )


def customer_line_faults(lines: DataFrame) -> DataFrame:
    """Return one row per error in a customer CSV: file_id, line_no, fault and line_text.

    Line 1 must be the standard header. Fields in other lines are validated by position regardless
    of the header, because that is how they are loaded.
    """
    line = col("line_text")
    is_header = col("line_no") == 1
    num_fields = len(CUSTOMER_FIELDS)
    customer_id, name, dob = (get("fields", index) for index in range(num_fields))
    rules = {
        "field_count": size("fields") != num_fields,
        "bad_cliente_id": parse_integer(customer_id).isNull(),
        "missing_nome": name.isNull(),
        "bad_data_nascimento": dob.isNotNull() & parse_date(dob, DATE_PATTERN).isNull(),
    }
    errors = when(is_header, array(when(line != CUSTOMER_HEADER, "bad_header"))).when(
        trim(line) != "", array(*(when(rule, error) for error, rule in rules.items()))
    )
    return (
        lines.withColumn("fields", leading_fields(line, num_fields + 1))
        .select("file_id", "line_no", explode(errors).alias("fault"), "line_text")
        .filter(col("fault").isNotNull())
    )
