from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from salesflow.operators.joins import (
    as_of_join,
    find_expanding_hot_keys,
    expanding_join,
    lookup_join,
    prefilter,
)
from tests.support import make_df, sorted_rows, explain_plan, override_settings

NO_COALESCE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def largest_partition_share(rows) -> float:
    sizes = [
        row["count"] for row in rows.groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are identical and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    return spark.range(9_000, numPartitions=32).selectExpr(key_expr, "5 AS time")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, no_broadcast, how):
    lookup = make_df(
        spark, "key bigint, name string", [(1, "a"), (1, "b"), (4, "c"), (None, "d")]
    )
    salted = lookup_join(skewed, lookup, ["key"], how)
    assert "_salt" in explain_plan(salted)
    assert sorted_rows(salted) == sorted_rows(skewed.join(lookup, "key", how))


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed):
    small_df, large_df = (spark.range(size).toDF("key") for size in (100, 10**9))
    assert "BroadcastHashJoin" in explain_plan(lookup_join(skewed, small_df, ["key"]))
    assert "BroadcastHashJoin" not in explain_plan(
        lookup_join(skewed, large_df, ["key"])
    )


def test_rejects_join_types_that_would_duplicate_lookup_rows(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, ["key"], "full")


def test_hot_keys_are_split_across_partitions(spark, skewed, no_broadcast):
    lookup = spark.range(9_000).selectExpr("id AS key", "0 AS time", "id AS name")
    with override_settings(spark, NO_COALESCE_SETTINGS):
        assert largest_partition_share(skewed.join(lookup, "key", "left")) > 0.33
        assert largest_partition_share(lookup_join(skewed, lookup, ["key"])) < 0.1
        assert (
            largest_partition_share(as_of_join(skewed, lookup, "key", "time", "name"))
            < 0.1
        )


def test_hot_key_detection_uses_single_scan_and_distributed_aggregate(
    spark, skewed, no_broadcast, monkeypatch
):
    original_collect = type(skewed).collect
    collect_calls = []

    def record_collect(rows):
        collect_calls.append((original_collect(rows), explain_plan(rows)))
        return collect_calls[-1][0]

    monkeypatch.setattr(type(skewed), "collect", record_collect)
    lookup_join(skewed, skewed, ["key"], even_keys=True)
    assert not collect_calls
    lookup_join(skewed, skewed, ["key"])
    ((hot_keys, plan),) = collect_calls
    assert len(hot_keys) == 2
    assert (
        "hashpartitioning" in plan
        and "ReusedExchange" in plan
        and "approx_top_k" not in plan
    )


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_semi_and_anti_joins_deduplicate_lookup_keys(spark, skewed, no_broadcast, how):
    facts = spark.range(100).toDF("key")
    joined = lookup_join(facts, skewed, ["key"], how)
    assert "HashAggregate" in explain_plan(joined)
    assert sorted_rows(joined) == sorted_rows(facts.join(skewed, "key", how))


@pytest.mark.parametrize("one_row_per_key", [True, False])
def test_expanding_join_salts_hot_detail_keys(
    spark, skewed, no_broadcast, one_row_per_key
):
    totals = make_df(
        spark, "key bigint, total int", [(1, 10), (4, 20), (5, 30), (None, 40)]
    )
    # Use fewer input partitions than salts so some replicas of the hot-key row are unmatched.
    details = skewed.coalesce(16)
    with override_settings(spark, NO_COALESCE_SETTINGS):
        joined = expanding_join(totals, details, "key", one_row_per_key=one_row_per_key)
        assert largest_partition_share(joined) < 0.2
        assert sorted_rows(joined) == sorted_rows(totals.join(details, "key", "left"))


def test_expanding_join_handles_skew_on_both_sides(spark, skewed, no_broadcast):
    details = spark.range(30, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 1, id) AS key", "id"
    )
    joined = expanding_join(skewed, details, "key")
    assert sorted_rows(joined) == sorted_rows(skewed.join(details, "key", "left"))


def test_precomputed_hot_keys_are_reusable_across_subsets(spark, skewed, no_broadcast):
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    details = spark.range(30, numPartitions=5).selectExpr(key_expr, "id")
    with override_settings(spark, NO_COALESCE_SETTINGS):
        hot_keys = find_expanding_hot_keys(skewed, details, "key")
        reused = expanding_join(skewed, details, "key", hot_keys=hot_keys)
        auto = expanding_join(skewed, details, "key")
        plain = skewed.join(details, "key", "left")
        reused_share, auto_share, plain_share = map(
            largest_partition_share, (reused, auto, plain)
        )
        assert reused_share == auto_share < plain_share / 2
        for subset in map(
            skewed.where, ["key < 5", "key >= 5", "key IS NULL", "key < 0"]
        ):
            joined = expanding_join(subset, details, "key", hot_keys=hot_keys)
            assert sorted_rows(joined) == sorted_rows(
                subset.join(details, "key", "left")
            )


def test_prefilter_does_not_shuffle(spark, skewed):
    small_df, large_df = (spark.range(2, size).toDF("key") for size in (8, 10**9))
    assert sorted_rows(prefilter(skewed, small_df, ["key"])) == [(4, 5), (7, 5)]
    assert "hashpartitioning" not in explain_plan(prefilter(skewed, small_df, ["key"]))
    assert prefilter(skewed, large_df, ["key"]) is skewed


def test_as_of_join_matches_reference(spark):
    rng = Random(3)
    keys = [None, 1, 1, 1, *range(2, 30)]
    times = [None, *range(12)]
    facts = [(rng.choice(keys), rng.choice(times)) for _ in range(400)]
    changes = {
        (rng.choice(keys), rng.choice(times)): rng.choice([None, number])
        for number in range(90)
    }

    def get_state_as_of(key, time):
        visible_times = [None, *range(0 if time is None else time + 1)]
        states = [changes[key, ts] for ts in visible_times if (key, ts) in changes]
        return states[-1] if states and key is not None else None

    joined = as_of_join(
        make_df(spark, "key int, time int", facts),
        make_df(
            spark,
            "key int, time int, state int",
            [(*pk, state) for pk, state in changes.items()],
        ),
        "key",
        "time",
        "state",
    )
    assert sorted_rows(joined) == sorted_rows(
        (*fact, get_state_as_of(*fact)) for fact in facts
    )
