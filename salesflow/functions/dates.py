"""Calendar arithmetic.

Months are represented by their first day and formatted only after aggregation, because
formatting a date is far more expensive than truncating it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, dayofmonth, month, trunc, when, year


def truncate_to_month(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def format_month(day: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(day, "yyyy-MM")


def calendar_months_between(earlier: Column | str, later: Column | str) -> Column:
    """Return the number of calendar months between two dates; 0 within the same month."""
    return (year(later) - year(earlier)) * 12 + month(later) - month(earlier)


def age_in_years(born: Column, day: Column) -> Column:
    """Return the age on `day`, or null if `day` precedes the birth date.

    A 29 February birthday falls on 1 March in non-leap years.
    """

    def to_month_day(date: Column) -> Column:
        return month(date) * 100 + dayofmonth(date)

    before_birthday = (to_month_day(day) < to_month_day(born)).cast("int")
    return when(born <= day, year(day) - year(born) - before_birthday)
