from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from salesflow.functions.dates import age_in_years, calendar_months_between
from salesflow.functions.money import change_exceeds_limit, mean_amount, percent_of
from salesflow.functions.parsing import parse_amount, parse_date, parse_integer
from tests.support import make_df, override_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def ansi_mode(request, spark):
    with override_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_cases(spark, schema, function, cases):
    """Check `function` against cases of the form `(*args, expected)`."""
    df = make_df(spark, schema, [case[:-1] for case in cases])
    results = df.select("*", function(*map(col, df.columns))).collect()
    assert list(map(tuple, results)) == cases


def test_parse_integer_accepts_only_digits_with_optional_sign_and_padding(spark):
    valid = [("00042", 42), ("  7", 7), ("7  ", 7), ("+01", 1), ("-01", -1), ("-0", 0)]
    boundaries = [
        (str(2**63 - 1), 2**63 - 1),
        (str(-(2**63)), -(2**63)),
        (str(2**63), None),
    ]
    invalid = [
        "",
        "  ",
        "+",
        "1.5",
        "1.",
        "1e3",
        "1 2",
        "- 1",
        "--1",
        "\t1",
        "1\x7f",
        "٣",
        None,
    ]
    cases = valid + boundaries + [(text, None) for text in invalid]
    assert_cases(spark, "text string", parse_integer, cases)


def test_parse_amount_preserves_implied_decimal_places(spark):
    cases = [("0012345", Decimal("12.345")), ("-1", Decimal("-0.001")), ("12.3", None)]
    cases.append((str(2**63 - 1), Decimal("9223372036854775.807")))
    assert_cases(spark, "text string", lambda text: parse_amount(text, 25, 3), cases)


@pytest.mark.parametrize(
    ("pattern", "leap_day", "unreadable"),
    [
        (
            "yyyyMMdd",
            "20240229",
            ["20230229", "20241301", "2024 229", "00000101", "+2024022", ""],
        ),
        ("ddMMyyyy", "29022024", ["31042024", "00012024", "01010000", "0101-024"]),
        (
            "yyyy-MM-dd",
            "2024-02-29",
            ["2024-2-29", " 2024-02-29", "-2024-02-29", "2024-02-29T"],
        ),
    ],
)
def test_parse_date_requires_valid_date_in_exact_format(
    spark, pattern, leap_day, unreadable
):
    cases = [(leap_day, date(2024, 2, 29))] + [(text, None) for text in unreadable]
    assert_cases(spark, "text string", lambda text: parse_date(text, pattern), cases)


def test_mean_amount_rounds_half_away_from_zero(spark):
    cases = [
        (Decimal("2.01"), 2, Decimal("1.01")),
        (Decimal("-2.01"), 2, Decimal("-1.01")),
        (Decimal("1450.00"), 3, Decimal("483.33")),
        (Decimal("-0.01"), 3, Decimal("0.00")),
        # The total is one cent below the rounding threshold for ten trillion sales.
        (Decimal("49999999999.99"), 10**13, Decimal("0.00")),
        (Decimal("50000000000.00"), 10**13, Decimal("0.01")),
        (Decimal("0.00"), 0, None),
        (None, 0, None),
    ]
    assert_cases(spark, "total decimal(28,2), n bigint", mean_amount, cases)


def test_change_equal_to_limit_is_not_flagged(spark):
    raw_cases = [
        ("0.45", "0.30", False),
        ("0.46", "0.30", True),
        ("0.15", "0.30", False),
    ]
    raw_cases += [
        ("0.14", "0.30", True),
        ("-16", "-10", True),
        ("-14", "-10", False),
        ("5", "0", False),
    ]
    cases = [
        (Decimal(curr), Decimal(prev), expected) for curr, prev, expected in raw_cases
    ]
    cases += [(None, Decimal(1), False), (Decimal(1), None, False)]
    schema = "now decimal(28,2), before decimal(28,2)"
    assert_cases(
        spark, schema, lambda curr, prev: change_exceeds_limit(curr, prev, 50), cases
    )


def test_percent_of_returns_null_for_zero_denominator(spark):
    cases = [(1, 8, 12.5), (1, -8, -12.5), (1, 0, None)]
    assert_cases(spark, "part bigint, whole bigint", percent_of, cases)


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    dob = date(2004, 2, 29)
    ages = {date(2014, 2, 28): 9, date(2014, 3, 1): 10, date(2024, 2, 29): 20, dob: 0}
    cases = [(dob, day, age) for day, age in ages.items()] + [
        (dob, date(2004, 2, 28), None)
    ]
    assert_cases(spark, "born date, day date", age_in_years, cases)


def test_calendar_months_between_ignores_day_of_month(spark):
    cases = [
        (date(2023, 12, 31), date(2024, 1, 1), 1),
        (date(2024, 1, 1), date(2024, 1, 31), 0),
    ]
    assert_cases(spark, "earlier date, later date", calendar_months_between, cases)
