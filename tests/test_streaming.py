"""Tests that streaming results are independent of interruptions, restarts and batch boundaries."""

import os
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count, pairwise
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from salesflow.errors import ConfigurationError
from salesflow.plans.statements import load_sql
from salesflow.sources.tables import SCHEMAS, read_ledger, read_table
from salesflow.storage import filesystem
from salesflow.streaming.feeds import replay_rows, stream_lines, stream_rows
from salesflow.streaming.ingest import SalesDeduplication, SalesIngest
from salesflow.streaming.orphans import OrphanResolution, union_sales_and_updates
from salesflow.streaming.reports import (
    LiveCustomerSummary,
    LiveDailyBalance,
    LiveMonthlyVariation,
)
from tests.support import (
    arrow_table,
    make_df,
    sorted_rows,
    make_sale,
    make_store_line,
    write_lines,
)


class ParquetStreamSource:
    """A test streaming source backed by a directory of Parquet files."""

    def __init__(self, spark, folder, table):
        folder.mkdir()
        self.folder = folder
        self.table = table
        self.numbers = count()
        self.stream = stream_rows(spark, str(folder), SCHEMAS[table], files_per_batch=1)

    def deliver(self, *rows):
        pq.write_table(
            arrow_table(self.table, rows), self.folder / f"{next(self.numbers)}.parquet"
        )


@contextmanager
def corrupt_files(files):
    """Temporarily corrupt the given Parquet files so that any attempt to read them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"corrupted")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def test_replay_emits_all_rows_in_arrival_order(spark, tmp_path, odd_dir):
    sales_df = read_ledger(spark, odd_dir)
    batches = []
    writer = replay_rows(
        sales_df.repartition(3), str(tmp_path / "feed"), batches=4
    ).writeStream
    writer = writer.foreachBatch(lambda batch_df, _: batches.append(batch_df.collect()))
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "job")
    ).awaitTermination()
    assert len(batches) == 4 and sorted_rows(sum(batches, [])) == sorted_rows(sales_df)
    for earlier, later in pairwise(batches):
        assert max(row.received_at for row in earlier) <= min(
            row.received_at for row in later
        )


def test_ingest_picks_up_new_files_and_quarantines_bad_lines(spark, tmp_path):
    # The customer and the malformed lines are synthetic.
    write_lines(tmp_path / "in" / "a.txt", [make_store_line(1), ""])
    job = SalesIngest(
        spark, str(tmp_path / "job"), make_df(spark, "clientes", [(1, "Ana", None)])
    )
    stream = stream_lines(spark, str(tmp_path / "in"), files_per_batch=1)
    job.catch_up(stream)
    write_lines(tmp_path / "in" / "b.txt", [make_store_line(2, customer=9), "junk"])
    query = job.start(stream, interval="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_rows(job.read().select("venda_id", "nome")) == [(1, "Ana"), (2, None)]
    assert sorted_rows(job.quarantine.read()) == [
        ("", "blank"),
        ("junk", "wrong_length"),
    ]


def test_file_with_old_mtime_is_not_skipped(spark, tmp_path):
    write_lines(tmp_path / "in" / "today.txt", [make_store_line(1)])
    job = SalesIngest(spark, str(tmp_path / "job"), make_df(spark, "clientes", []))
    stream = stream_lines(spark, str(tmp_path / "in"), files_per_batch=1)
    job.catch_up(stream)
    old_mtime = datetime(2001, 1, 1).timestamp()
    os.utime(
        write_lines(tmp_path / "in" / "delayed.txt", [make_store_line(2)]),
        (old_mtime, old_mtime),
    )
    job.catch_up(stream)
    assert sorted_rows(job.read().select("venda_id")) == [(1,), (2,)]


def test_late_sale_can_clear_variation_flag(spark, tmp_path):
    write_lines(
        tmp_path / "in" / "a.txt",
        [make_store_line(1), make_store_line(2, cents=2000, day="20240201")],
    )
    job = LiveMonthlyVariation(spark, str(tmp_path / "job"))
    stream = stream_lines(spark, str(tmp_path / "in"), files_per_batch=1)
    job.catch_up(stream)
    assert sorted_rows(job.read())[-1] == ("2024-02", 20, 100.0, True)
    write_lines(tmp_path / "in" / "b.txt", [make_store_line(3)])
    job.catch_up(stream)
    assert sorted_rows(job.read()) == [
        ("2024-01", 20, None, False),
        ("2024-02", 20, 0.0, False),
    ]


def test_replay_raises_when_mtime_cannot_be_set(spark, tmp_path, odd_dir, monkeypatch):
    original_resolve = filesystem._resolve

    def resolve_as_object_store(session, path):
        real_fs, hadoop_path = original_resolve(session, path)
        mock_fs = Mock(exists=real_fs.exists, listStatus=real_fs.listStatus)
        mock_fs.getFileStatus().getModificationTime.return_value = 0
        return mock_fs, hadoop_path

    monkeypatch.setattr(filesystem, "_resolve", resolve_as_object_store)
    with pytest.raises(ConfigurationError, match="order of files"):
        replay_rows(read_ledger(spark, odd_dir), str(tmp_path / "feed"))


def test_every_sale_is_counted_or_quarantined_including_delayed_files(spark, tmp_path):
    source = ParquetStreamSource(spark, tmp_path / "in", "vendas")
    job = LiveDailyBalance(spark, str(tmp_path / "job"))
    batches = [
        [
            make_sale(1, day="2024-01-01"),
            make_sale(2, day="2042-01-01", received="2024-01-02"),
        ],
        [make_sale(3, day="2024-01-08")],
        [
            make_sale(4, day="2024-01-01", received="2024-01-08 23:59"),
            make_sale(5, day=None),
        ],
        [
            make_sale(6, day="2024-01-08", received="2024-01-16 00:00"),
            make_sale(7, day="2024-03-01"),
        ],
    ]
    for rows in batches:
        source.deliver(*rows)
        job.catch_up(source.stream)
    source.deliver(make_sale(8, day="2024-01-01"))
    with corrupt_files(
        file for file in tmp_path.glob("job/**/*.parquet") if "01-01" not in str(file)
    ):
        job.catch_up(source.stream)

    assert sorted_rows(
        job.read().select("data_venda", "quantidade_vendas_produto")
    ) == [
        (date(2024, 1, 1), 3),
        (date(2024, 1, 8), 1),
        (date(2024, 3, 1), 1),
    ]
    reasons = sorted_rows(job.set_aside.read().select("venda_id", "reason"))
    assert reasons == [(2, "future"), (5, "undated"), (6, "late")]


def test_customer_summary_uses_rocksdb_state_store(spark, tmp_path):
    source = ParquetStreamSource(spark, tmp_path / "in", "vendas")
    source.deliver(make_sale(1))
    job = LiveCustomerSummary(
        spark, str(tmp_path / "job"), make_df(spark, "clientes", [])
    )
    query = job.start(source.stream)
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_deduplicating_old_sale_reads_only_its_id_partition(spark, tmp_path):
    source = ParquetStreamSource(spark, tmp_path / "in", "vendas")
    job = SalesDeduplication(spark, str(tmp_path / "job"))
    old_id = 1
    middle_id = 5_000_000
    new_id = 9_000_000
    source.deliver(make_sale(old_id), make_sale(middle_id))
    job.catch_up(source.stream)
    source.deliver(make_sale(old_id), make_sale(new_id))
    with corrupt_files(tmp_path.glob("job/sales/block=1/*/*.parquet")):
        job.catch_up(source.stream)
    assert sorted_rows(job.read().select("venda_id")) == [
        (old_id,),
        (middle_id,),
        (new_id,),
    ]


def test_customer_deletion_advances_watermark_for_pending_sales(spark, tmp_path):
    sales_source = ParquetStreamSource(spark, tmp_path / "sales", "vendas")
    updates_source = ParquetStreamSource(
        spark, tmp_path / "updates", "clientes_updates"
    )
    job = OrphanResolution(spark, str(tmp_path / "job"), make_df(spark, "clientes", []))
    january = datetime(2024, 1, 1)
    december = datetime(2024, 12, 1)
    registration = (1, 5_000_000, False, None, None, january, january)
    updates_source.deliver(registration, (2, 9, True, None, None, december, december))
    job.catch_up(union_sales_and_updates(sales_source.stream, updates_source.stream))

    sales_source.deliver(make_sale(1, day="2024-01-10"), make_sale(2, day="2024-12-01"))
    with corrupt_files(tmp_path.glob("job/registrations/**/*.parquet")):
        job.catch_up(
            union_sales_and_updates(sales_source.stream, updates_source.stream)
        )
    assert sorted_rows(job.read().select("venda_id", "status")) == [(1, "orphan")]


def test_pending_sales_are_finalized_as_update_watermark_advances(spark, tmp_path):
    sales_source = ParquetStreamSource(spark, tmp_path / "sales", "vendas")
    updates_source = ParquetStreamSource(
        spark, tmp_path / "updates", "clientes_updates"
    )
    job = OrphanResolution(
        spark, str(tmp_path / "job"), make_df(spark, "clientes", [(1, None, None)])
    )

    def make_registration(update_id, customer_id, name, received_at):
        timestamp = datetime.fromisoformat(received_at)
        return update_id, customer_id, False, name, None, timestamp, timestamp

    def run_and_collect():
        job.catch_up(
            union_sales_and_updates(sales_source.stream, updates_source.stream)
        )
        return sorted_rows(job.read().select("venda_id", "status", "nome"))

    sales_source.deliver(
        *(make_sale(n, customer=n) for n in (1, 2, 3)),
        make_sale(4, customer=4, day="2024-06-01"),
    )
    updates_source.deliver(make_registration(8, 2, "second", "2024-01-17 12:00"))
    assert run_and_collect() == []

    updates_source.deliver(
        make_registration(7, 2, "first", "2024-01-17 12:00"),
        make_registration(9, 3, "too late", "2024-01-17 12:00:00.000001"),
    )
    finalized_rows = [(2, "resolved", "first"), (3, "orphan", None)]
    assert run_and_collect() == finalized_rows

    job.close()
    job.close()
    updates_source.deliver(make_registration(10, 4, "after closing", "2024-06-02"))
    updates_source.deliver(make_registration(11, 5, "moves the clock", "2024-12-01"))
    assert run_and_collect() == [*finalized_rows, (4, "orphan", None)]
