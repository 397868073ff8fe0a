import logging
from decimal import Decimal

from salesflow.operators.variation import month_over_month, monthly_totals
from salesflow.quality.alerts import check_monthly_variation
from salesflow.quality.drift import distribution_drift
from salesflow.reports.months import flagged_month_contributions, revenue_bridge
from salesflow.sources.tables import read_ledger
from tests.support import assert_same_rows, make_df, sorted_rows, make_sale

AMOUNTS = {
    None: "999",
    "2024-01-31": "100",
    "2024-02-01": "150",
    "2024-05-05": "0",
    "2024-06-06": "-10",
    "2024-07-07": "10",
    "2024-08-08": None,
    "2024-09-09": "10",
}
SALES = [make_sale(1, amount=amount, day=day) for day, amount in AMOUNTS.items()]


def test_compares_each_month_with_previous_available_month(spark, caplog):
    caplog.set_level(logging.INFO, "salesflow")
    renamed_df = make_df(spark, "vendas", SALES).selectExpr(
        "data_venda AS day", "valor AS price"
    )
    variation_df = check_monthly_variation(renamed_df, date="day", value="price")
    assert sorted_rows(
        variation_df.select("mes", "variacao_percentual", "flagged")
    ) == [
        ("2024-01", None, False),
        ("2024-02", 50.0, False),
        ("2024-05", -100.0, True),
        ("2024-06", None, False),
        ("2024-07", -200.0, True),
        ("2024-08", None, False),
        ("2024-09", None, False),
    ]
    assert "1 undated rows" in caplog.text
    assert "2 months moved" in caplog.text and "2024-05 (-100.0%)" in caplog.text


def test_gap_bridging_can_be_disabled(spark):
    variation_df = month_over_month(
        monthly_totals(make_df(spark, "vendas", SALES)), 49.9, bridge_gaps=False
    )
    assert sorted_rows(
        variation_df.select("mes", "gap_months", "total_mes_anterior", "flagged")
    )[:3] == [
        ("2024-01", None, None, False),
        ("2024-02", 0, Decimal(100), True),
        ("2024-05", 2, None, False),
    ]


def test_contributions_sum_to_monthly_variation(spark, small_dir):
    sales_df = read_ledger(spark, small_dir)
    flagged_df = (
        check_monthly_variation(sales_df)
        .filter("flagged")
        .select("mes", "variacao_percentual")
    )
    assert not flagged_df.isEmpty()
    contributions_df = (
        flagged_month_contributions(sales_df).groupBy("mes").sum("contribution_points")
    )
    assert_same_rows(contributions_df, flagged_df)


def test_revenue_bridge_separates_volume_and_price_effects(spark):
    sales_by_day = {
        "2024-01-10": [(1, "10"), (1, "10"), (2, "7")],
        "2024-03-10": [(1, "12"), (1, "12"), (1, "12"), (3, "5")],
    }
    sales = [
        make_sale(1, 1, product, amount, day)
        for day in sales_by_day
        for product, amount in sales_by_day[day]
    ]
    (bridge_row,) = revenue_bridge(make_df(spark, "vendas", sales)).collect()
    assert bridge_row.asDict() == {
        "mes": "2024-03",
        "previous_mes": "2024-01",
        "total_change": 14,
        "volume_effect": 10,
        "ticket_effect": 6,
        "new_products": 5,
        "lost_products": -7,
    }


def test_detects_distribution_drift_when_totals_are_equal(spark):
    amounts_by_day = {
        "2024-01-10": ["5000", "5000", "5000", "5000"],
        "2024-03-10": ["1", "19999"],
    }
    sales = [
        make_sale(1, amount=amount, day=day)
        for day in amounts_by_day
        for amount in amounts_by_day[day]
    ]
    assert sorted_rows(distribution_drift(make_df(spark, "vendas", sales))) == [
        ("2024-03", "2024-01", 2, 4, 0.5, Decimal(1))
    ]
