"""Evaluate models on held-out data and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from math import isfinite

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from salesflow.models import seasonality
from salesflow.models.forecast import forecast_revenue
from salesflow.models.logistic import fit_logistic
from salesflow.models.recommendations import recommend_products
from salesflow.models.retention import score_repeat_purchases
from salesflow.models.seasonality import score_days, detect_seasonal_anomalies
from salesflow.models.segments import segment_customers
from salesflow.models.typing_errors import score_typing_errors
from salesflow.plans import models
from salesflow.plans.models import CUTOFF, FIRST_DAY, LAST_DAY
from salesflow.sources.tables import read_ledger, read_table
from tests.support import (
    assert_matches_sql,
    make_df,
    sorted_rows,
    make_sale,
    override_settings,
    read_table_rows,
)

HISTORY_FILTER = "data_venda BETWEEN '2024-01-01' AND '2024-09-30'"


@pytest.fixture(params=["odd_dir", "empty_dir"])
def awkward_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def other_future(spark, medium_dir):
    """Return a repartitioned ledger with the same history but altered sales from the cutoff on."""
    sales = read_ledger(spark, medium_dir)
    holdout = sales.where((col("data_venda") >= CUTOFF) & (col("venda_id") % 2 == 0))
    altered = holdout.withColumns(
        {name: col(name) + 1 for name in ("cliente_id", "produto_id")}
    )
    return sales.where(col("data_venda") < CUTOFF).union(altered).repartition(5)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    labels = labels.astype(bool)
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (~labels).sum())


def assert_scores_are_probabilities(result):
    assert all(0 <= row.score <= 1 for row in result.collect())


@pytest.mark.parametrize("labels", [[], [True] * 3, [False, False, True, True]])
def test_logistic_regression_handles_degenerate_training_data(spark, labels):
    rows = [(float(index), 1.0, label) for index, label in enumerate(labels)]
    train_df = make_df(spark, "x double, constant double, label boolean", rows)
    model = fit_logistic(train_df, ["x", "constant"], "label")
    assert [
        row[0] > 0.5 for row in train_df.select(model.probability()).collect()
    ] == labels


def test_typing_error_model_meets_auc_threshold_without_label_leakage(
    spark, medium_dir
):
    result = models.sale_error_model(spark, medium_dir)
    holdout = result.where("label_set = 'test'").toPandas()
    assert area_under_curve(holdout.score, holdout.is_error) >= 0.9

    reviews = read_table(spark, medium_dir, "vendas_reviews")
    flipped = reviews.withColumn(
        "is_error", col("is_error") != (col("reviewed_at") >= CUTOFF)
    )
    rerun_df = score_typing_errors(
        read_ledger(spark, medium_dir).repartition(5), flipped, CUTOFF
    )
    assert sorted_rows(rerun_df.select("venda_id", "score")) == sorted_rows(
        result.select("venda_id", "score")
    )


def test_every_sale_gets_an_error_score(spark, awkward_dir):
    result = models.sale_error_model(spark, awkward_dir)
    assert_scores_are_probabilities(result)
    expected_sql = """
        SELECT DISTINCT venda_id,
               CASE WHEN reviewed_at < '2024-10-01' THEN 'train'
                    WHEN is_error IS NULL THEN 'unreviewed' ELSE 'test' END AS label_set, is_error
        FROM vendas LEFT JOIN vendas_reviews USING (venda_id) WHERE venda_id IS NOT NULL"""
    assert_matches_sql(result.drop("score"), expected_sql, awkward_dir)


def test_repeat_purchase_model_meets_auc_threshold_without_leakage(
    spark, medium_dir, other_future
):
    result = models.repeat_purchase_model(spark, medium_dir)
    customers = result.toPandas()
    assert area_under_curve(customers.score, customers.bought_again) >= 0.75
    rerun_df = score_repeat_purchases(other_future, FIRST_DAY, CUTOFF, LAST_DAY)
    assert sorted_rows(rerun_df.drop("bought_again")) == sorted_rows(
        result.drop("bought_again")
    )


def test_every_customer_gets_a_repeat_purchase_score(spark, awkward_dir):
    result = models.repeat_purchase_model(spark, awkward_dir)
    assert_scores_are_probabilities(result)
    expected_sql = f"""
        SELECT cliente_id, max(data_venda) FILTER ({HISTORY_FILTER}) AS last_purchase,
               bool_or(data_venda BETWEEN '2024-10-01' AND '2024-12-31') AS bought_again
        FROM vendas WHERE cliente_id IS NOT NULL GROUP BY 1 HAVING last_purchase IS NOT NULL"""
    assert_matches_sql(result.drop("score"), expected_sql, awkward_dir)


def test_forecast_beats_last_month_baseline_without_leakage(
    spark, medium_dir, other_future
):
    result = models.product_revenue_forecast(spark, medium_dir)
    products = result.toPandas()
    total_abs_error = (products.forecast_total - products.actual_total).abs().sum()
    assert (
        total_abs_error
        < 0.9 * (products.last_month_total - products.actual_total).abs().sum()
    )
    rerun_df = forecast_revenue(other_future, FIRST_DAY, CUTOFF)
    columns = ("produto_id", "forecast_total")
    assert sorted_rows(rerun_df.select(*columns)) == sorted_rows(
        result.select(*columns)
    )


def test_every_product_gets_a_forecast(spark, awkward_dir):
    result = models.product_revenue_forecast(spark, awkward_dir)
    assert all(isfinite(row.forecast_total) for row in result.collect())
    total_expr = (
        "coalesce(sum(valor) FILTER (strftime(data_venda, '%Y-%m') = '{}'), 0)::DOUBLE"
    )
    expected_sql = f"""
        SELECT produto_id, {total_expr.format("2024-09")} AS last_month_total,
               {total_expr.format("2024-10")} AS actual_total
        FROM vendas WHERE produto_id IS NOT NULL AND valor IS NOT NULL
        GROUP BY 1 HAVING bool_or({HISTORY_FILTER})"""
    assert_matches_sql(result.drop("forecast_total"), expected_sql, awkward_dir)


def test_segments_are_compact_and_well_separated(spark, medium_dir):
    customers = models.customer_segments(spark, medium_dir).toPandas()
    log_rfm = np.log1p(
        customers[["recency_days", "purchase_days", "total_vendas"]].clip(lower=0)
    )
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centres = features.groupby(customers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centres.to_numpy()) ** 2).sum(axis=2)

    assert (
        list(centres.index) == [0, 1, 2, 3, 4]
        and centres.total_vendas.is_monotonic_increasing
    )
    assert distances[customers.index, customers.segment].sum() <= 0.35 * features.size
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95


def test_every_customer_gets_a_segment(spark, awkward_dir):
    result = models.customer_segments(spark, awkward_dir)
    assert all(row.segment in range(5) for row in result.collect())
    expected_sql = """
        SELECT cliente_id, (DATE '2024-12-31' - max(data_venda))::INTEGER AS recency_days,
               count(DISTINCT data_venda) AS purchase_days,
               coalesce(sum(valor), 0)::DOUBLE AS total_vendas
        FROM vendas WHERE cliente_id IS NOT NULL AND year(data_venda) = 2024 GROUP BY 1"""
    assert_matches_sql(result.drop("segment"), expected_sql, awkward_dir)


@pytest.mark.parametrize("amounts", [["5", "5", "5"], ["5", "5", "90"]])
def test_customers_with_identical_features_share_a_segment(spark, amounts):
    sales = make_df(
        spark,
        "vendas",
        [make_sale(n, n, amount=amount) for n, amount in enumerate(amounts)],
    )
    segments = [
        row[-1] for row in sorted_rows(segment_customers(sales, FIRST_DAY, LAST_DAY))
    ]
    assert segments == [0, 0, len(set(amounts)) - 1]


def split_purchases_at_cutoff(data_dir):
    """Return each customer's purchased products before the cutoff, and on or after it."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    for _, customer, product, amount, day, _ in read_table_rows(data_dir, "vendas"):
        if None not in (customer, product, amount, day) and amount > 0:
            (history if day < CUTOFF else holdout)[customer].add(product)
    return history, holdout


def assert_complete_unpurchased_recommendations(recs, history):
    catalogue = set().union(*history.values())
    recs_by_customer = defaultdict(list)
    for customer, rank, product in recs:
        recs_by_customer[customer].append(product)
        assert rank == len(recs_by_customer[customer])
    assert set(recs_by_customer) <= set(history)
    for customer, products in history.items():
        candidates = catalogue - products
        recommended = recs_by_customer[customer]
        assert (
            len(candidates & set(recommended))
            == len(recommended)
            == min(5, len(candidates))
        )


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, medium_dir, other_future
):
    history, holdout = split_purchases_at_cutoff(medium_dir)
    recs = sorted_rows(models.product_recommendations(spark, medium_dir))
    assert_complete_unpurchased_recommendations(recs, history)

    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [p for p in best_sellers if p not in products][:5]
            )
        )
        for customer, products in history.items()
    )
    assert (
        sum(product in holdout[customer] for customer, _, product in recs)
        > 2 * baseline_hits
    )
    assert sorted_rows(recommend_products(other_future, CUTOFF)) == recs


def test_recommends_all_unpurchased_products_when_few_remain(
    spark, awkward_dir, no_broadcast
):
    recs = sorted_rows(models.product_recommendations(spark, awkward_dir))
    assert_complete_unpurchased_recommendations(
        recs, split_purchases_at_cutoff(awkward_dir)[0]
    )


def test_only_deviations_from_product_seasonality_are_flagged(spark):
    rng, sales = np.random.default_rng(9), []
    anomalies = {
        (1, date(2024, 3, 12)): 5,
        (1, date(2024, 11, 16)): 0,
        (2, date(2024, 7, 10)): 0.1,
    }
    for day in (FIRST_DAY + timedelta(days=offset) for offset in range(350)):
        # Product 1 peaks on Saturdays and in November; product 2 peaks in July, with no Sunday sales.
        rates = {
            1: 12 * (5 if day.weekday() == 5 else 1) * (3 if day.month == 11 else 1),
            2: 10 * (0 if day.weekday() == 6 else 1) * (6 if day.month == 7 else 1),
            3: 0.2,
        }
        for product, rate in rates.items():
            units = rng.poisson(rate * anomalies.get((product, day), 1))
            sales += [make_sale(1, 1, product, "20", day.isoformat())] * units
    alerts = sorted_rows(detect_seasonal_anomalies(make_df(spark, "vendas", sales)))
    assert [(row[0], row[1], row[-1]) for row in alerts] == [
        (*key, "jump" if factor > 1 else "drop") for key, factor in anomalies.items()
    ]
    assert alerts[1][2] == Decimal(0) and alerts[1][3] == pytest.approx(
        20 * 12 * 5 * 3, rel=0.2
    )


@pytest.mark.parametrize(
    "noisy", [True, False], ids=["many sales a day", "one sale a day"]
)
def test_flags_outages_of_any_length_but_not_shared_seasonality(spark, noisy):
    june = date(2024, 6, 1)
    september = date(2024, 9, 1)
    periods = {
        1: (june, 5),
        2: (june, 16),
        3: (june, 25),
        4: (june, 30),
        5: (september, 122),
    }
    outages = [
        (product, start + timedelta(days=offset))
        for product, (start, days) in periods.items()
        for offset in range(days)
    ]
    rng, sales = np.random.default_rng(3), []
    for day in (FIRST_DAY + timedelta(days=offset) for offset in range(366)):
        rate = (
            30
            * {7: 0.4, 11: 2.5}.get(day.month, 1)
            * (1.5 if day.weekday() == 5 else 1)
        )
        for product in (p for p in range(1, 7) if (p, day) not in outages):
            amounts = ["20"] * rng.poisson(rate) if noisy else [str(round(20 * rate))]
            sales += [
                make_sale(1, 1, product, amount, day.isoformat()) for amount in amounts
            ]
    alerts = detect_seasonal_anomalies(make_df(spark, "vendas", sales))
    actual = sorted_rows(alerts.select("produto_id", "data_venda", "direction"))
    assert actual == [(*outage, "drop") for outage in outages]


@pytest.mark.parametrize("short_days", [16, 25])
def test_extended_shortage_does_not_flag_normal_days_as_jumps(spark, short_days):
    rng, sales = np.random.default_rng(4), []
    for day in (FIRST_DAY + timedelta(days=offset) for offset in range(366)):
        rates = {
            1: 5 if day.month == 6 and day.day <= short_days else 50,
            2: 50,
            3: 50,
            4: 50,
        }
        for product, rate in rates.items():
            sales += [make_sale(1, 1, product, "20", day.isoformat())] * rng.poisson(
                rate
            )
    alerts = sorted_rows(detect_seasonal_anomalies(make_df(spark, "vendas", sales)))
    expected = [(1, date(2024, 6, 1 + offset), "drop") for offset in range(short_days)]
    assert [(row[0], row[1], row[-1]) for row in alerts] == expected


def test_flags_low_volume_product_that_stops_selling(spark):
    days = [(FIRST_DAY + timedelta(days=offset)).isoformat() for offset in range(366)]
    sales = [make_sale(1, product=1, day=day) for day in days * 5]
    sales += [make_sale(1, product=2, day=day) for day in days[:250:3]]
    alerts = sorted_rows(detect_seasonal_anomalies(make_df(spark, "vendas", sales)))
    expected = [(2, day, "drop") for day in days[250:]]
    assert [(row[0], str(row[1]), row[-1]) for row in alerts] == expected


def create_sparse_product_sales(spark, num_products):
    """Build a year of sales where product 0 sells daily and the rest only on the first day."""
    days = [(FIRST_DAY + timedelta(days=offset)).isoformat() for offset in range(366)]
    sales = [make_sale(1, product=0, day=day) for day in days]
    sales += [
        make_sale(1, product=product, day=days[0]) for product in range(1, num_products)
    ]
    return make_df(spark, "vendas", sales)


def count_scores_per_task(scores):
    partition_counts = scores.groupBy(spark_partition_id()).agg(count("score"))
    return [size for _, size in partition_counts.collect()]


def test_gap_filled_days_are_distributed_across_partitions(spark):
    # Mimic a large input by coalescing partitions to the advisory size instead of one per core.
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    ):
        sizes = count_scores_per_task(
            score_days(create_sparse_product_sales(spark, 2000))
        )
    assert sum(sizes) == 2000 * 366
    assert max(sizes) < 300_000


def test_partition_count_scales_with_product_days_without_changing_scores(
    spark, monkeypatch
):
    sales = create_sparse_product_sales(spark, 200)
    expected = sorted_rows(score_days(sales))
    monkeypatch.setattr(seasonality, "_DAYS_PER_TASK", 1000)
    scores = score_days(sales)
    assert max(count_scores_per_task(scores)) < 4000
    assert sorted_rows(scores) == expected


def test_every_product_gets_anomaly_scores(spark, awkward_dir):
    sales = read_ledger(spark, awkward_dir)
    scores = score_days(sales).collect()
    valid_sales = sales.select("produto_id", "data_venda", "valor").dropna().collect()
    assert {row[:2] for row in valid_sales} <= {row[:2] for row in scores}
    assert all(isfinite(row.score) and row.expected_total >= 0 for row in scores)
