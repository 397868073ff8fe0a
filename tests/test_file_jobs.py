"""CLI tests for the file-based jobs, using synthetic customers and sales."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import salesflow
from salesflow import cli
from salesflow.functions.money import cast_decimals_to_double
from salesflow.jobs.checks import ALERTS, RUN_METRICS
from salesflow.jobs.detail import SalesDetailTable
from salesflow.jobs.etl import (
    PRODUCT_BALANCE,
    run_sales_etl,
)
from salesflow.jobs.merges import CUSTOMER_UPDATES, MergedTable
from salesflow.plans.statements import load_sql
from salesflow.sources.tables import read_table
from tests.support import assert_matches_sql, make_store_line

# (customer, product, amount in whole currency units), one sale per day from 1 April 2023.
PURCHASES = [
    (1, 10001, 480),
    (1, 10001, 480),
    (1, 10001, 490),
    (1, 10002, 500),
    (1, 10002, 500),
    (2, 10002, 300),
    (2, 10003, 200),
    (2, 10004, 600),
]
SALES = [
    make_store_line(sale_id, customer, product, amount * 100, f"202304{sale_id:02d}")
    for sale_id, (customer, product, amount) in enumerate(PURCHASES, 1)
]
EXPECTED_SUMMARY = [
    (1, "João Silva", 2450.0, 5, 490.0),
    (2, "Maria Souza", 1100.0, 3, 366.67),
]
EXPECTED_BALANCE = [
    (10001, 1450.0, 3, 483.33),
    (10002, 1300.0, 3, 433.33),
    (10003, 200.0, 1, 200.0),
    (10004, 600.0, 1, 600.0),
]


def read_folder_contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_second_merge_upserts_into_existing_table(spark, tmp_path, odd_dir):
    updates = read_table(spark, odd_dir, "clientes_updates")
    options = [
        f"--initial={odd_dir}/clientes.parquet",
        f"--output={tmp_path / 'register'}",
    ]
    for name, condition in {
        "late": "update_id >= 30",
        "early": "update_id < 30",
    }.items():
        updates.filter(condition).write.parquet(str(tmp_path / name))
        arguments = ["merge", "customers", f"--changes={tmp_path / name}", *options]
        assert cli.run(spark, cli.parse_arguments(arguments)) == 0
    table = MergedTable(spark, str(tmp_path / "register"), CUSTOMER_UPDATES)
    assert_matches_sql(table.read(), load_sql("customers_upsert"), odd_dir)


def test_close_load_compact_and_erase_end_to_end(spark, tmp_path, odd_dir):
    tables = {"ledger": "vendas", "fixes": "vendas_fixes"}
    tables |= {"register": "clientes", "updates": "clientes_updates"}

    def run_job(name, *inputs, options=()):
        paths = [f"--{source}={odd_dir}/{tables[source]}.parquet" for source in inputs]
        return cli.run(
            spark, cli.parse_arguments([name, f"--output={tmp_path}", *paths, *options])
        )

    assert run_job("close", *tables) == 0
    assert (tmp_path / PRODUCT_BALANCE / "_SUCCESS").exists()
    assert run_job("load-detail", "ledger", "register", options=["--name=all"]) == 0
    assert run_job("compact", options=["--rows-per-file=40"]) == 0
    table = SalesDetailTable(spark, str(tmp_path))
    assert (
        table.file_counts()
        .filter("largest_file > 40 OR files > ceil(rows / 40)")
        .isEmpty()
    )
    assert run_job("erase", "updates") == 0
    columns = ["cliente_id", "venda_id", *table.schema.names[2:-1]]
    result = cast_decimals_to_double(table.read().select(*columns))
    assert_matches_sql(result, load_sql("customer_erasure_job"), odd_dir)


def test_query_output_directory_matches_query_name(spark, tmp_path, small_dir):
    options = ["--tables", small_dir, "--output", str(tmp_path), "--format", "parquet"]
    assert cli.run(spark, cli.parse_arguments(["query", "orphan_sales", *options])) == 0
    output_df = spark.read.parquet(str(tmp_path / "orphan_sales"))
    assert_matches_sql(output_df, load_sql("orphan_sales"), small_dir)
    with pytest.raises(SystemExit):
        cli.parse_arguments(["query", "no_such_query", *options])
