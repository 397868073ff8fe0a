"""Tests that table update jobs are order-independent, idempotent and safe to interrupt."""

from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal

import pytest

from salesflow.functions.money import cast_decimals_to_double
from salesflow.jobs import batches
from salesflow.jobs.deliveries import DeliveryLoader
from salesflow.jobs.incremental import CustomerTotals, RestatedBalance
from salesflow.jobs.merges import CUSTOMER_UPDATES, SALE_FIXES, MergeCounts, MergedTable
from salesflow.plans.statements import load_sql
from salesflow.sources.tables import read_ledger, read_customer_master, read_table
from salesflow.storage import filesystem
from tests.support import (
    assert_matches_sql,
    make_df,
    sorted_rows,
    make_sale,
    read_table_rows,
)


@contextmanager
def fail_before_publishing(table_path: str):
    """Simulate a job failure after the table's data files are written but before the commit."""
    original_publish = filesystem.publish_text

    def publish_or_fail(spark, folder, name, text):
        if folder.startswith(table_path):
            raise InterruptedError
        original_publish(spark, folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "publish_text", publish_or_fail)
        yield


def make_correction(correction_id, sale_id, amount, day):
    """Build a correction for the given day of February 2024, or a cancellation if amount is None."""
    return (
        correction_id,
        sale_id,
        amount is None,
        *make_sale(sale_id, amount=amount)[1:5],
        datetime(2024, 2, day),
    )


def test_merge_is_order_independent_and_idempotent(spark, tmp_path, odd_dir):
    customer_table = MergedTable(spark, str(tmp_path), CUSTOMER_UPDATES)
    customer_table.store(read_customer_master(spark, odd_dir))
    updates_df = read_table(spark, odd_dir, "clientes_updates")
    for condition in ("is_deleted", "month(changed_at) > 6", "month(changed_at) <= 6"):
        customer_table.merge(updates_df.filter(condition))
    snapshot = customer_table.table.snapshot()
    assert customer_table.merge(updates_df) == MergeCounts()
    assert customer_table.table.snapshot() == snapshot
    assert_matches_sql(customer_table.read(), load_sql("customers_upsert"), odd_dir)


def test_merge_is_atomic_and_returns_counts(spark, tmp_path):
    sales_table = MergedTable(spark, str(tmp_path), SALE_FIXES)
    sales_table.store(
        make_df(
            spark,
            "vendas",
            [make_sale(1), make_sale(1), make_sale(2), make_sale(3), make_sale(None)],
        )
    )
    rows_before = sorted_rows(sales_table.read())
    corrections_df = make_df(
        spark,
        "vendas_fixes",
        [
            make_correction(1, 1, "11", 5),
            make_correction(2, 2, None, 5),
            make_correction(3, 9, "99", 5),
        ],
    )

    with fail_before_publishing(str(tmp_path)):
        sales_table.merge(corrections_df)
    assert sorted_rows(sales_table.read()) == rows_before
    assert sales_table.merge(corrections_df) == MergeCounts(
        updated=1, inserted=1, removed=1
    )
    assert (
        sales_table.merge(
            make_df(spark, "vendas_fixes", [make_correction(4, 2, "21", 4)])
        )
        == MergeCounts()
    )
    assert sales_table.merge(
        make_df(spark, "vendas_fixes", [make_correction(5, 2, "22", 5)])
    ) == MergeCounts(inserted=1)
    assert sorted_rows(sales_table.read().select("venda_id", "valor", "action")) == [
        (None, 10, "kept"),
        (1, 11, "updated"),
        (2, 22, "updated"),
        (3, 10, "kept"),
        (9, 99, "inserted"),
    ]


def test_customer_totals_resume_from_first_unapplied_load(spark, tmp_path, odd_dir):
    loads = batches.split_by_quarter(read_ledger(spark, odd_dir))
    assert list(loads) == ["2024-Q1", "2024-Q2", "2024-Q3", "2024-Q4", "2025-Q1"]
    totals = CustomerTotals(spark, str(tmp_path))
    totals.add_load("2024-Q1", loads["2024-Q1"])
    with fail_before_publishing(str(tmp_path)):
        totals.add_load("2024-Q2", loads["2024-Q2"])

    restarted = CustomerTotals(spark, str(tmp_path))
    assert [restarted.add_load(*load) for load in loads.items()] == [
        False,
        True,
        True,
        True,
        True,
    ]
    assert restarted.applied_loads() == list(loads)
    result_df = cast_decimals_to_double(restarted.read())
    assert_matches_sql(result_df, load_sql("incremental_customer_summary"), odd_dir)


def test_restatement_is_idempotent(spark, tmp_path):
    sales_df = make_df(
        spark,
        "vendas",
        [make_sale(1, product=5), make_sale(1, product=5), make_sale(2)],
    )
    balance = RestatedBalance(spark, str(tmp_path))
    balance.store(sales_df)
    assert sorted_rows(balance.read()) == [(1, 10, 1, 10, 0, 0), (5, 20, 2, 10, 0, 0)]
    for _ in range(2):
        balance.restate(
            sales_df, make_df(spark, "vendas_fixes", [make_correction(1, 1, "15", 1)])
        )
        expected = [(1, 25, 2, Decimal("12.50"), 15, 1), (5, None, 0, None, -20, -2)]
        assert sorted_rows(balance.read()) == expected


def test_scattered_corrections_do_not_rewrite_existing_files(
    spark, tmp_path, medium_dir
):
    sales_table = MergedTable(spark, str(tmp_path), SALE_FIXES)
    sales_table.store(read_ledger(spark, medium_dir).repartition(32))
    files_before = set(sales_table.read().inputFiles())
    sales_table.merge(
        make_df(
            spark, "vendas_fixes", read_table_rows(medium_dir, "vendas_fixes")[:200]
        )
    )
    files_after = set(sales_table.read().inputFiles())
    assert len(files_before) == 32 and files_before < files_after
    assert 100 < spark.read.parquet(*files_after - files_before).count() <= 200


def test_delivery_load_is_order_independent_and_resumable(spark, tmp_path, odd_dir):
    deliveries_df, lines_df = (
        read_table(spark, odd_dir, name) for name in ("feed_files", "vendas_txt")
    )
    loader = DeliveryLoader(spark, str(tmp_path))
    loader.load(deliveries_df.filter("file_id IN (2, 4, 5)"), lines_df)
    with fail_before_publishing(loader.record.path):
        loader.load(deliveries_df, lines_df)
    loader.load(deliveries_df, lines_df)

    snapshot = loader.sales.snapshot()
    loader.load(deliveries_df, lines_df)
    assert loader.sales.snapshot() == snapshot
    stored_df = cast_decimals_to_double(loader.sales.read())
    assert_matches_sql(stored_df, load_sql("load_latest_deliveries"), odd_dir)
    assert dict(loader.record.read().select("file_id", "status").collect()) == {
        **dict.fromkeys([1, 3, 4], "loaded"),
        **dict.fromkeys([2, 8], "superseded"),
        **dict.fromkeys([5, 6], "refused"),
    }


@pytest.mark.parametrize("count", [1, 3, 7])
def test_equal_intervals_contain_each_row_exactly_once(spark, count):
    arrival_times = [
        "2024-01-01 00:00",
        "2024-01-02 23:59:59.999999",
        "2024-01-03 00:00",
        "2024-01-05 23:00",
    ]
    sales_df = make_df(
        spark,
        "vendas",
        [
            make_sale(n, received=received_at)
            for n, received_at in enumerate(arrival_times)
        ],
    )
    batch_dfs = batches.split_by_equal_intervals(sales_df, count)
    assert len(batch_dfs) == count
    assert [row[0] for batch_df in batch_dfs for row in sorted_rows(batch_df)] == [
        0,
        1,
        2,
        3,
    ]
