"""Check scan counts and column pruning, which determine query cost on a large ledger."""

import re

import pytest

from salesflow.operators.outliers import group_fences
from salesflow.operators.quantiles import value_counts
from salesflow.plans.catalog import named_queries
from salesflow.sources.tables import read_ledger
from tests.support import explain_plan, override_settings, read_table_rows

COLUMNS_READ = {
    "customer_summary": ["venda_id", "cliente_id", "valor"],
    "product_balance": ["venda_id", "produto_id", "valor"],
    "customer_cohorts": ["cliente_id", "valor", "data_venda"],
    "totals_reconciliation": ["cliente_id", "valor", "data_venda"],
    "product_rolling_revenue": ["produto_id", "valor", "data_venda"],
    "arrival_delays": ["data_venda", "received_at"],
    "approx_ticket_quartiles": ["valor", "data_venda"],
    "missing_sale_ids": ["venda_id"],
    "review_sample": ["venda_id", "cliente_id", "produto_id", "valor", "data_venda"],
}


@pytest.fixture(autouse=True)
def static_plans(spark):
    """Disable adaptive query execution so plans show reused exchanges before they run."""
    with override_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.fixture
def scans(spark, monkeypatch):
    """Return a function that counts scans by path substring across all collects and writes."""
    df_class, scanned_paths = type(spark.range(0)), []

    def record_scans(action):
        def wrapper(df):
            scanned_paths.extend(re.findall(r"Location: (.+)", explain_plan(df)))
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "collect", record_scans(df_class.collect))
    monkeypatch.setattr(df_class, "write", property(record_scans(df_class.write.fget)))
    return lambda substring: sum(substring in path for path in scanned_paths)


def get_ledger_scan_columns(df) -> list[list[str]]:
    """Return the columns read by each ledger scan in the query plan."""
    schemas = re.findall(
        r"/vendas\.parquet\]\n(?:.+\n)*?ReadSchema: (.+)", explain_plan(df)
    )
    return [re.findall(r"(\w+):", schema) for schema in schemas]


@pytest.mark.parametrize("name", COLUMNS_READ)
def test_ledger_is_scanned_once_with_column_pruning(spark, small_dir, name):
    assert get_ledger_scan_columns(named_queries()[name](spark, small_dir)) == [
        COLUMNS_READ[name]
    ]


def test_two_phase_ranking_uses_single_scan(spark, small_dir):
    counts = value_counts(read_ledger(spark, small_dir), "valor", ["produto_id"])
    assert get_ledger_scan_columns(group_fences(counts, ["produto_id"], "valor")) == [
        ["produto_id", "valor"]
    ]


def test_loads_reuse_hot_keys_and_compaction_counts_once(
    spark, odd_dir, no_broadcast, scans
):
    num_loads = len({f"{row[-1]:%Y-%m}" for row in read_table_rows(odd_dir, "vendas")})
    named_queries()["compact_sales_detail"](spark, odd_dir)
    # One scan per load, plus one per table for hot key detection and one to list the months.
    assert (
        scans("/vendas.parquet") == num_loads + 2
        and scans("/clientes.parquet") == num_loads + 1
    )
    assert scans("/razao_detalhado") == 2 and scans("/_razao_detalhado-rewrite") == 1


@pytest.mark.parametrize("broadcast_limit, searches", [("10m", 0), ("-1", 1)])
def test_erasure_finds_dates_without_extra_scan(
    spark, odd_dir, scans, broadcast_limit, searches
):
    with override_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        named_queries()["customer_erasure_job"](spark, odd_dir)
    # One scan each for the pre-erasure summary, the post-erasure summary and the rewrite.
    assert scans("/razao_detalhado") == 3 + searches
