from collections import Counter
from itertools import combinations
from random import Random

import pytest

from salesflow.operators.cooccurrence import repeated_pairs
from tests.support import make_df, sorted_rows


def collect_pairs(items_df, **options):
    sizes_df = items_df.groupBy("basket").count().withColumnRenamed("count", "size")
    return sorted_rows(repeated_pairs(items_df, sizes_df, **options))


@pytest.mark.parametrize("ordinary_size", [1, 4, 100])
def test_pair_counts_match_brute_force(spark, ordinary_size):
    rng = Random(4)
    sizes = [1, 2, 2, 3, 4] * 25 + [5, 9, 20, 20, 35]
    baskets = [sorted(rng.sample(range(-5, 40), size)) for size in sizes]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 2)
    items_df = make_df(spark, "basket bigint, item bigint", rows)
    assert collect_pairs(items_df, ordinary_size=ordinary_size) == expected


def test_counts_large_baskets_without_enumerating_all_pairs(spark):
    # Two baskets of five billion pairs each, which overlap in three items.
    large_baskets_df = spark.range(200_000).selectExpr(
        "id div 100000 AS basket", "id - 3 * (id div 100000) AS item"
    )
    small_baskets_df = make_df(
        spark, "basket bigint, item bigint", [(2, 5), (2, 6), (3, 5), (3, 150_000)]
    )
    assert collect_pairs(large_baskets_df.union(small_baskets_df)) == [
        (5, 6, 2),
        (99_997, 99_998, 2),
        (99_997, 99_999, 2),
        (99_998, 99_999, 2),
    ]
