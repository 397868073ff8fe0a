"""Tests for grouping duplicate customers. All names are synthetic."""

from collections import defaultdict
from datetime import date
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from salesflow.operators.components import connected_components
from salesflow.operators.spelling import one_edit_links
from salesflow.plans import quality, reports
from salesflow.quality.duplicates import duplicate_customer_groups
from tests.support import assert_same_rows, make_df, sorted_rows, read_table_rows


def within_one_edit(a: str, b: str) -> bool:
    prefix_len = next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    return a[1:] in (b, b[1:]) or a == b[1:]


def brute_force_groups(customers):
    groups = {
        customer_id: {customer_id}
        for customer_id, _, _ in customers
        if customer_id is not None
    }
    by_birth_date = defaultdict(list)
    for customer_id, name, birth_date in customers:
        name = " ".join(word for word in (name or "").lower().split(" ") if word)
        if (
            customer_id is not None
            and name
            and birth_date not in (None, date(1900, 1, 1))
        ):
            by_birth_date[birth_date].append((customer_id, name))
    for candidates in by_birth_date.values():
        for (left_id, left_name), (right_id, right_name) in combinations(candidates, 2):
            if within_one_edit(left_name, right_name):
                merged = groups[left_id] | groups[right_id]
                groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (customer_id, min(group), len(group)) for customer_id, group in groups.items()
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_duplicate_groups_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = brute_force_groups(read_table_rows(data_dir, "clientes"))
    assert sorted_rows(quality.duplicate_customer_groups(spark, data_dir)) == expected


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_person_summary_merges_customer_ids_without_double_counting(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    groups = brute_force_groups(read_table_rows(data_dir, "clientes"))
    person_by_customer = {
        customer_id: person_id for customer_id, person_id, _ in groups
    }
    sales = defaultdict(list)
    for sale_id, customer, _, amount, *_ in read_table_rows(data_dir, "vendas"):
        sales[person_by_customer.get(customer, customer)].append(
            (sale_id, customer, amount)
        )

    def aggregate_sales(rows):
        sale_ids, customers, amounts = (
            [x for x in column if x is not None] for column in zip(*rows)
        )
        return (
            len(set(customers)),
            float(sum(amounts)) if amounts else None,
            len(sale_ids),
        )

    summary_df = reports.person_summary(spark, data_dir).drop("ticket_medio")
    assert_same_rows(
        summary_df,
        [(person_id, *aggregate_sales(rows)) for person_id, rows in sales.items()],
    )


def test_fuzzy_matching_handles_all_edit_types_and_positions(spark, no_broadcast):
    rng, birth_date = Random(6), date(1990, 1, 1)
    names = ["".join(rng.choices("aÉé🌻 ", k=rng.randint(1, 7))) for _ in range(400)]
    customers = [
        (customer_id, name, date(1980, 1, 1 + customer_id % 30))
        for customer_id, name in enumerate(names)
    ]
    long_name = "".join(rng.choices("abc", k=1500))
    customers += [
        (1000, long_name + "xy", birth_date),
        (1001, long_name + "x", birth_date),
    ]
    customers += [
        (1002, long_name + "zzz", birth_date),
        (1003, "maria", birth_date),
        (1004, "mraia", birth_date),
    ]
    groups = sorted_rows(
        duplicate_customer_groups(make_df(spark, "clientes", customers))
    )
    assert groups == brute_force_groups(customers)
    assert [size for _, _, size in groups[-5:]] == [2, 2, 1, 1, 1]


def test_link_count_is_linear_for_identical_names(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "id", "if(id = 5, 'anna', 'ana') AS name", "1 AS born"
    )
    assert (
        one_edit_links(skewed_df, "id", "name", "born")
        .filter("a <> b")
        .distinct()
        .count()
        == 19_999
    )


def test_long_chains_and_large_stars_are_one_component_each(spark):
    chain_df = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(1001, 3000).selectExpr("id AS a", "1000L AS b")
    by_component = connected_components(chain_df.union(star_df)).groupBy("component")
    stats_df = by_component.agg(F.min("node"), F.max("node"), count("*")).drop(
        "component"
    )
    assert sorted_rows(stats_df) == [(0, 300, 301), (1000, 2999, 2000)]
