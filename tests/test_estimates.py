"""Approximate reports and samples stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from math import sqrt

import pytest
from pyspark.sql.functions import desc

from salesflow.plans import quality, reports
from salesflow.quality.sampling import review_sample
from salesflow.reports.estimates import distinct_buyers, frequent_customers
from salesflow.sources.tables import read_ledger
from tests.support import assert_same_rows, sorted_rows, read_table_rows


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def month(day):
    return day and f"{day:%Y-%m}"


def assert_near_rank(sorted_values, value, fraction):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    target_rank = fraction * len(sorted_values)
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank, f"{value} does not occur"
    assert min_rank <= target_rank + tolerance and max_rank >= target_rank - tolerance


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for _, _, _, amount, day, _ in read_table_rows(data_dir, "vendas"):
        for period in ("all", month(day)) if amount is not None else ():
            groups[period].append(float(amount))
    result = reports.approx_ticket_quartiles(spark, data_dir).collect()
    assert_same_rows(
        (row[:2] for row in result), ((key, len(groups[key])) for key in groups)
    )
    for period, _, *quartiles in result:
        for value, fraction in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_near_rank(sorted(groups[period]), value, fraction)


def test_approx_outliers_match_sales_above_reported_fence(spark, medium_dir):
    sales = [
        row[:5] for row in read_table_rows(medium_dir, "vendas") if row[3] is not None
    ]
    sales = [(*row[:3], float(row[3]), row[4]) for row in sales]
    result = quality.approx_outlier_sales(spark, medium_dir).collect()
    ((q1, q3, fence),) = {row[5:] for row in result}
    for value, fraction in ((q1, 0.25), (q3, 0.75)):
        assert_near_rank(sorted(row[3] for row in sales), value, fraction)
    assert fence == pytest.approx(q3 + 1.5 * (q3 - q1))
    assert_same_rows(
        (row[:5] for row in result), (row for row in sales if row[3] > fence)
    )


def test_distinct_buyers_are_exact_at_low_cardinality(spark, data_dir):
    groups = defaultdict(list)
    for _, customer, product, _, day, _ in read_table_rows(data_dir, "vendas"):
        for period in (
            ("all", month(day)) if None not in (customer, product, day) else ()
        ):
            groups[product, period].append(customer)
    expected = ((*key, len(buyers), len(set(buyers))) for key, buyers in groups.items())
    assert_same_rows(reports.approx_distinct_buyers(spark, data_dir), expected)


def test_high_cardinality_buyer_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    sales = spark.range(150_000, numPartitions=3).selectExpr(
        "1L AS produto_id",
        "id % 100000 AS cliente_id",
        "add_months(DATE '2024-01-01', int(id div 50000)) AS data_venda",
    )
    estimates = dict(distinct_buyers(sales).select("mes", "buyers").collect())
    expected = {"2024-01": 50_000, "2024-02": 50_000, "2024-03": 50_000, "all": 100_000}
    assert estimates == pytest.approx(expected, rel=0.05)
    duplicated_df = sales.union(sales.filter("cliente_id % 3 = 0")).repartition(11)
    assert (
        dict(distinct_buyers(duplicated_df).select("mes", "buyers").collect())
        == estimates
    )


def test_frequent_customers_are_within_error_bounds(spark, data_dir):
    counts = Counter(
        row[1] for row in read_table_rows(data_dir, "vendas") if row[1] is not None
    )
    total = counts.total()
    result = reports.approx_frequent_customers(spark, data_dir).collect()
    assert {key for key in counts if counts[key] >= 0.005 * total} <= {
        row[0] for row in result
    }
    for key, estimate, row_count in result:
        assert row_count == total and counts[key] >= 0.004 * total
        assert abs(estimate - counts[key]) <= 0.001 * total


def test_frequent_customers_when_cardinality_exceeds_sketch_capacity(spark):
    # Customer 1 has exactly 0.5% of the rows and customer 2 just under 0.4%.
    id_expr = (
        "CASE WHEN id % 200 = 0 THEN 1 WHEN id % 250 = 1 AND id > 1 THEN 2 ELSE -id END"
    )
    sales = spark.range(1_000_000, numPartitions=7).selectExpr(
        f"{id_expr} AS cliente_id"
    )
    ((key, estimate, row_count),) = frequent_customers(sales).collect()
    assert (key, row_count) == (1, 1_000_000) and abs(estimate - 5_000) <= 1_000


def test_review_sample_is_deduplicated_stratified_and_unbiased(spark, data_dir):
    sales = {
        row[:5]
        for row in read_table_rows(data_dir, "vendas")
        if None not in (row[0], *row[3:5])
    }
    sizes = Counter(month(row[4]) for row in sales)
    sample = quality.review_sample(spark, data_dir).collect()
    sampled_sales = {
        (*row[1:4], Decimal(str(row.valor)), row.data_venda) for row in sample
    }

    assert len(sampled_sales) == len(sample) and sampled_sales <= sales
    assert Counter(row.mes for row in sample) == {
        key: min(size, 100) for key, size in sizes.items()
    }
    for row in sample:
        assert (row.population_size, row.weight) == (
            sizes[row.mes],
            max(1, sizes[row.mes] / 100),
        )
    for predicate in (lambda row: row[4].day <= 15, lambda row: row[3] > 100):
        expected = sum(
            min(1, 100 / sizes[month(row[4])]) for row in filter(predicate, sales)
        )
        assert abs(sum(map(predicate, sampled_sales)) - expected) <= 2 * sqrt(
            len(sampled_sales)
        )


def test_review_sample_is_deterministic_for_a_given_seed(spark, small_dir):
    sales = read_ledger(spark, small_dir)
    sample = sorted_rows(review_sample(sales, size=10, seed=1))
    shuffled_df = sales.union(sales).repartition(5).sortWithinPartitions(desc("valor"))
    assert sorted_rows(review_sample(shuffled_df, size=10, seed=1)) == sample
    assert sorted_rows(review_sample(sales, size=10, seed=2)) != sample
