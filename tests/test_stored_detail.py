"""Tests for loading, compacting and erasing stored sales detail, using synthetic customers."""

from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salesflow.jobs.detail import SalesDetailTable, enrich_sales
from salesflow.storage.journal import Journal
from salesflow.storage.scratch import stage
from tests.support import make_df, sorted_rows, make_sale, override_settings

FIRST = "2024-01-01"
SECOND = "2024-01-02"
THIRD = "2024-03-01"


@pytest.fixture
def customers(spark):
    rows = [(1, "Ana", date(1990, 1, 1)), (2, "Bia", None), (3, None, None)]
    return make_df(spark, "clientes", rows)


@pytest.fixture
def detail(spark, tmp_path):
    return SalesDetailTable(spark, str(tmp_path / "an output"))


def get_partition_file_mtimes(detail, day="*"):
    files = Path(detail.path).glob(f"data_venda={day}/*.parquet")
    return {file: file.stat().st_mtime_ns for file in files}


@contextmanager
def fail_during_rewrite(detail, day):
    """Simulate a job failure mid-rewrite, with the date partition's old files already destroyed."""
    original_add = Journal.add

    def add_then_fail(journal, number, note):
        original_add(journal, number, note)
        for file in get_partition_file_mtimes(detail, day):
            file.write_bytes(b"")
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "add", add_then_fail)
        yield


def test_logs_count_of_sales_without_matching_customer(spark, customers, caplog):
    sales_df = make_df(
        spark,
        "vendas",
        [make_sale(1, customer_id) for customer_id in (1, 3, 9, 9, None)],
    )
    assert enrich_sales(sales_df, customers.union(customers)).count() == 7
    assert "3 sales have no customer" in caplog.text


def test_reload_is_incremental_and_writes_only_affected_partitions(
    spark, detail, customers
):
    initial_sales = [
        make_sale(1, day=FIRST),
        make_sale(2, day=SECOND),
        make_sale(3, day=None),
    ]
    late_sales = [
        make_sale(4, day=day, received=THIRD) for day in (SECOND, SECOND, THIRD, None)
    ]
    detail.append_load("first", make_df(spark, "vendas", initial_sales), customers)
    mtimes_before = get_partition_file_mtimes(detail, FIRST)

    def reload_and_verify():
        partition_actions = detail.reload(
            "late", make_df(spark, "vendas", late_sales), customers
        )
        stored_df = detail.read().select("venda_id", "data_venda")
        assert sorted_rows(stored_df) == sorted_rows(
            (row[0], row[4]) for row in initial_sales + late_sales
        )
        return partition_actions

    assert reload_and_verify() == {
        None: "rewritten",
        date(2024, 1, 2): "rewritten",
        date(2024, 3, 1): "added",
    }
    with fail_during_rewrite(detail, SECOND):
        reload_and_verify()
    assert set(reload_and_verify().values()) == {"rewritten"}
    assert mtimes_before and get_partition_file_mtimes(detail, FIRST) == mtimes_before


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_compaction_minimizes_file_count_after_interruption(
    spark, detail, customers, adaptive
):
    loads = [{FIRST: 3, SECOND: 4, None: 1}, {SECOND: 4, None: 1, THIRD: 6}]
    loads += [{SECOND: 2}, {SECOND: 2}]
    for load_id, load in enumerate(loads):
        sales = [
            make_sale(load_id, day=day)
            for day, row_count in load.items()
            for _ in range(row_count)
        ]
        detail.append_load(str(load_id), make_df(spark, "vendas", sales), customers)
    rows_before = sorted_rows(detail.read())
    mtimes_before = get_partition_file_mtimes(detail, FIRST)

    with override_settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        with fail_during_rewrite(detail, SECOND):
            detail.compact(rows_per_file=5)
        assert detail.compact(rows_per_file=5) == set()

    assert (
        sorted_rows(detail.read()) == rows_before
        and get_partition_file_mtimes(detail, FIRST) == mtimes_before
    )
    counts = [row[1:] for row in sorted_rows(detail.file_counts())]
    assert (
        counts == [(1, 2, 2), (1, 3, 3), (3, 12, 5), (2, 6, 5)]
        and len(get_partition_file_mtimes(detail)) == 7
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_compaction_with_known_sizes_splits_large_partition_across_tasks(
    spark, detail, customers, broadcast_limit
):
    sales = [make_sale(None, None, None, None, day=None)] * 11 + [
        make_sale(1, day=FIRST)
    ]
    for load_name in "abc":
        detail.append_load(load_name, make_df(spark, "vendas", sales), customers)
    rows_before = sorted_rows(detail.read())

    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with override_settings(spark, spark_conf):
        assert detail.compact(4, stage(detail.file_sizes())) == {None, date(2024, 1, 1)}

    assert sorted_rows(detail.read()) == rows_before
    assert [row[1:] for row in sorted_rows(detail.file_counts())] == [
        (9, 33, 4),
        (1, 3, 3),
    ]
    task_ids = {
        file.name.split("-")[1] for file in get_partition_file_mtimes(detail, "_*")
    }
    assert len(task_ids) > 1
    assert not any(
        "_piece" in pq.read_schema(file).names
        for file in get_partition_file_mtimes(detail)
    )
