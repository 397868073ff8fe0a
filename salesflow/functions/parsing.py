"""Strict string parsers. Malformed values become null and never fail a job.

Each function validates its input before casting. Spark's casts accept more than the formats allow,
such as tabs or single-digit months, and incur an exception for every malformed value. The input is
therefore referenced more than once and should be a plain column rather than an expression.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    instr,
    length,
    lit,
    substring,
    translate,
    when,
)

from salesflow.functions.money import from_minor_units

# A date pattern contains each token exactly once, in any order and with any separators.
DATE_PARTS = ("yyyy", "MM", "dd")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits as an integer, allowing a sign and surrounding spaces."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast(data_type))


def parse_amount(text: Column, precision: int, scale: int) -> Column:
    """Parse an amount of up to `precision` digits with `scale` implied decimal places."""
    return from_minor_units(parse_integer(text), scale, precision)


def parse_date(text: Column, pattern: Column | str) -> Column:
    """Parse a valid calendar date that exactly matches `pattern`, which may vary by row."""
    pattern = lit(pattern)
    year, month, day = (
        substring(text, instr(pattern, part), len(part)) for part in DATE_PARTS
    )
    # Spark accepts year zero, which does not exist in the civil calendar.
    is_well_formed = _matches_date_pattern(text, pattern) & (year != "0000")
    return when(is_well_formed, concat_ws("-", year, month, day).try_cast("date"))


def _matches_date_pattern(text: Column, pattern: Column) -> Column:
    """Return whether `text` has digits and separators in the positions `pattern` specifies."""
    matches_mask = translate(text, "123456789", "0" * 9) == translate(
        pattern, "yMd", "000"
    )
    # Patterns without separators can use a constant regex, at a third of the cost.
    return when(length(pattern) == 8, text.rlike(r"\A[0-9]{8}\z")).otherwise(
        matches_mask
    )
