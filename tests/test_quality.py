"""Example-based tests for the data quality checks. The corrupted lines are synthetic."""

from datetime import date

from salesflow.quality.profile import profile_columns
from salesflow.quality.refunds import uncovered_refunds
from salesflow.quality.repairs import recover_records
from tests.support import make_df, sorted_rows, make_sale, make_store_line


def test_only_fully_parseable_records_are_recovered(spark):
    raw_lines = [
        make_store_line(1),
        make_store_line(2) + "   ",
        "00003;00001;00001;00001000;20240110",
        make_store_line(4) + make_store_line(5, day="20241301") + make_store_line(6),
        make_store_line(7) + "0",
        "0008;000001;00001;00001000;20240110",
        make_store_line(9)[:20],
    ]
    df = make_df(
        spark, "vendas_txt", [(1, n, text) for n, text in enumerate(raw_lines, 1)]
    )
    assert sorted_rows(
        recover_records(df).select("line_no", "repair", "piece", "venda_id")
    ) == [
        (2, "padded", 1, 2),
        (3, "separated", 1, 3),
        (4, "glued", 1, 4),
        (4, "glued", 3, 6),
    ]


def test_purchase_offsets_only_later_refunds_without_double_counting(spark):
    amounts = {1: ["-5"], 2: ["30"], 3: ["-20"], 4: ["-15", "1"], 5: ["8", "-8"]}
    sales = [
        make_sale(1, amount=x, day=f"2024-01-0{day}")
        for day in amounts
        for x in amounts[day]
    ]
    unrelated_sales = [
        make_sale(2, product=2, day="2024-01-01"),
        make_sale(3, customer=2, day="2024-01-01"),
    ]
    assert sorted_rows(
        uncovered_refunds(make_df(spark, "vendas", sales + unrelated_sales))
    ) == [
        (1, 1, date(2024, 1, 1), 5, 5),
        (1, 1, date(2024, 1, 4), 15, 4),
    ]


def test_profile_columns_compares_values_in_native_type(spark):
    df = make_df(
        spark, "key int, note string", [(10, None), (9, None)] * 2 + [(None, None)] * 3
    )
    assert sorted_rows(profile_columns(df)) == [
        ("key", 4, 3, 2, "9", "10", "9", 2),
        ("note", 0, 7, 0, None, None, None, None),
    ]
