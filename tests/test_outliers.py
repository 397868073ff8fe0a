import logging
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from math import ceil, nextafter
from random import Random

import pytest

from salesflow.operators.outliers import group_fences, compute_fence
from salesflow.operators.quantiles import exact_quantiles, value_counts
from salesflow.operators.trimming import trim_outliers
from salesflow.quality.alerts import check_outliers
from salesflow.sources.tables import read_ledger
from tests.support import make_df, sorted_rows, explain_plan, override_settings

random = Random(5)
COLUMN_SAMPLES = {
    "money": (
        "decimal(10,2)",
        [Decimal(random.randint(-(10**4), 10**9)) / 100 for _ in range(999)],
    ),
    "ties": ("int", [random.choice([-1, 0, 0, 7]) for _ in range(50)]),
    "single": ("int", [3]),
    "neighbouring integers": (
        "bigint",
        [2**62 + random.randint(0, 10**6) for _ in range(500)],
    ),
    "all magnitudes": (
        "double",
        [sign * 10.0**power for sign in (1, -1) for power in range(-320, 309)],
    ),
    "crowded doubles": (
        "double",
        [1.01, nextafter(1, 2)] + [1 + n * 1e-15 for n in range(500)],
    ),
}


def nearest_rank_quantile(values, fraction):
    return sorted(values)[max(1, ceil(Fraction(str(fraction)) * len(values))) - 1]


@pytest.mark.parametrize("name", COLUMN_SAMPLES)
def test_exact_quantiles_match_reference(spark, name):
    data_type, values = COLUMN_SAMPLES[name]
    fractions = [0, 0.1, 0.25, 0.5, 0.75, 1]
    counts = value_counts(
        make_df(spark, f"x {data_type}", [(x,) for x in [*values, None]]), "x"
    )
    assert exact_quantiles(counts, "x", fractions) == [
        nearest_rank_quantile(values, p) for p in fractions
    ]


@pytest.mark.parametrize("name", ["money", "crowded doubles"])
def test_group_fences_match_reference(spark, name):
    data_type, values = COLUMN_SAMPLES[name]
    groups = {0: values, 1: values[:2], 2: values[:9], 3: values[:1] * 5}
    df = make_df(
        spark,
        f"key int, x {data_type}",
        [(key, x) for key in groups for x in groups[key]],
    )
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        fences = sorted_rows(
            group_fences(value_counts(df, "x", ["key"]), ["key"], "x", multiplier=0)
        )
    assert fences == [
        (
            key,
            nearest_rank_quantile(groups[key], 0.25),
            nearest_rank_quantile(groups[key], 0.75),
        )
        for key in (0, 1, 2)
    ]


@pytest.mark.parametrize("rank_error", [0, 0.01])
def test_null_nan_and_infinity_are_neither_ranked_nor_flagged(spark, rank_error):
    values = [1.0, 2.0, 3.0, 4.0, None, float("nan"), float("inf")]
    df = make_df(spark, "x double", [(x,) for x in values])
    fence = compute_fence(df, "x", rank_error=rank_error)
    assert (fence.q1, fence.q3, fence.limit) == (1, 3, 6)
    assert check_outliers(df, "x", rank_error=rank_error).isEmpty()


def test_only_values_strictly_above_the_fence_are_flagged(spark, caplog):
    values = ["-900", "1.00", "1.00", "1.00", "1.00", "1.00", "1.01", "1.02", "1.03"]
    df = make_df(spark, "x decimal(10,2)", [(Decimal(x),) for x in values])
    assert sorted_rows(check_outliers(df, "x").select("x", "fence")) == [
        (Decimal("1.03"), 1.025)
    ]
    expected_log = (
        "1 rows have x above 1.025 (Q3 1.01 plus 1.5 times the quartile range 0.01)"
    )
    assert expected_log in caplog.text
    assert check_outliers(df, "x", multiplier=2).isEmpty()


@pytest.mark.parametrize("values", [[], [None], [5, 5, 5, 5, 5, 900]])
def test_outlier_check_is_skipped_when_iqr_is_zero_or_undefined(spark, caplog, values):
    caplog.set_level(logging.INFO, "salesflow")
    df = make_df(spark, "x int", [(x,) for x in values])
    assert check_outliers(df, "x").isEmpty()
    assert check_outliers(df, "x", rank_error=0.01).isEmpty()
    assert "outlier check skipped" in caplog.text


def test_outlier_filter_is_pushed_down_to_parquet_scan(spark, small_dir):
    assert "GreaterThan(valor," in explain_plan(
        check_outliers(read_ledger(spark, small_dir))
    )


def remove_outliers_reference(values):
    inliers, passes = sorted(values), 0
    while True:
        q1, q3 = nearest_rank_quantile(inliers, 0.25), nearest_rank_quantile(
            inliers, 0.75
        )
        remaining = [
            x for x in inliers if q1 == q3 or x <= q3 + (q3 - q1) * Decimal("1.5")
        ]
        if remaining == inliers:
            mean = (sum(inliers) / len(inliers)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            return passes, len(values) - len(inliers), len(inliers), inliers[-1], mean
        inliers, passes = remaining, passes + 1


@pytest.mark.parametrize("max_values_per_task", [1000, 20])
def test_trim_outliers_matches_reference(spark, max_values_per_task):
    rng = Random(8)
    cents = {
        1: [int(1.3**power) for power in range(60)],
        2: [int(rng.lognormvariate(7, 1.5)) - 300 for _ in range(300)],
        3: [500] * 9 + [90000],
        4: [7],
        5: [1, 2, 3, 4, 5, 6, 12, 100],
    }
    groups = {key: [Decimal(x) / 100 for x in values] for key, values in cents.items()}
    rows = [(key, x) for key in groups for x in groups[key]] + [
        (None, Decimal(1)),
        (6, None),
    ]
    trimmed = trim_outliers(
        make_df(spark, "key int, valor decimal(10,2)", rows),
        "key",
        max_values_per_task=max_values_per_task,
    )
    expected = [
        (key, *remove_outliers_reference(values)) for key, values in groups.items()
    ]
    assert max(passes for _, passes, *_ in expected) >= 5
    assert sorted_rows(trimmed) == expected
