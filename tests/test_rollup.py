"""Tests for the product and month rollup report, using synthetic sales."""

import re

from salesflow.reports.products import month_rollup
from tests.support import make_df, sorted_rows, explain_plan, make_sale


def test_plan_has_no_aggregate_functions_per_buyer(spark):
    plan = explain_plan(month_rollup(make_df(spark, "vendas", [make_sale(1)])))
    aggregates = re.findall(r"Keys.*cliente_id.*\nFunctions.*: (.*)", plan)
    assert set(aggregates) == {"[]"}


def test_counts_distinct_buyers_per_level_with_nulls_and_duplicates(spark):
    sales = [
        make_sale(1),
        make_sale(1),
        make_sale(2, day="2024-02-01"),
        make_sale(3, day=None),
        make_sale(4, product=None),
    ]
    sales += [
        make_sale(5, 2, None, "4"),
        make_sale(None, None, 2, None, day="2024-02-01"),
    ]
    assert sorted_rows(month_rollup(make_df(spark, "vendas", sales))) == [
        ("all", None, None, 54, 6, 9, 2),
        ("month", None, None, 10, 1, 10, 1),
        ("month", None, "2024-01", 34, 4, 8.5, 2),
        ("month", None, "2024-02", 10, 1, 10, 1),
        ("product", None, None, 14, 2, 7, 2),
        ("product", 1, None, 40, 4, 10, 1),
        ("product", 2, None, None, 0, None, 0),
        ("product_month", None, "2024-01", 14, 2, 7, 2),
        ("product_month", 1, None, 10, 1, 10, 1),
        ("product_month", 1, "2024-01", 20, 2, 10, 1),
        ("product_month", 1, "2024-02", 10, 1, 10, 1),
        ("product_month", 2, "2024-02", None, 0, None, 0),
    ]


def test_omits_null_product_group_when_it_has_no_sales(spark):
    rollup_df = month_rollup(make_df(spark, "vendas", [make_sale(1)]))
    expected = [
        ("all", None, 1),
        ("month", None, 1),
        ("product", 1, 1),
        ("product_month", 1, 1),
    ]
    assert sorted_rows(rollup_df.select("level", "produto_id", "buyers")) == expected
