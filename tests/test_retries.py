"""Retrying a task that fails midway must not affect any result or row count."""

from pathlib import Path
from uuid import uuid4

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count

from salesflow.columns import SALE_FIELDS
from salesflow.functions.money import cast_decimals_to_double
from salesflow.plans.statements import load_sql
from salesflow.quality.alerts import check_outliers
from salesflow.reports.customers import revenue_ranking
from salesflow.sources.tables import read_ledger
from salesflow.storage.scratch import stage_and_measure
from tests.support import assert_matches_sql, sorted_rows, read_table_rows


@pytest.fixture
def flaky_sales(spark, small_dir, tmp_path_factory):
    """Yield a ledger whose tasks fail on their first attempt after emitting half a batch."""
    marker_dir = str(tmp_path_factory.mktemp("failures"))

    def fail_once(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                Path(marker_dir, uuid4().hex).touch()
                raise OSError("executor lost")
            yield batch

    sales = (
        read_ledger(spark, small_dir).select(*SALE_FIELDS).repartition(3, "venda_id")
    )
    yield sales.mapInArrow(fail_once, sales.schema)
    assert any(Path(marker_dir).iterdir())


def test_retries_do_not_duplicate_staged_rows_or_inflate_metrics(
    flaky_sales, small_dir
):
    expected = [row[: len(SALE_FIELDS)] for row in read_table_rows(small_dir, "vendas")]
    staged_df, metrics = stage_and_measure(flaky_sales, rows=count("*"))
    assert metrics == {"rows": len(expected)}
    assert sorted_rows(staged_df) == sorted_rows(expected)


def test_ranks_and_quartiles_are_exact_after_retries(flaky_sales, small_dir):
    ranking = cast_decimals_to_double(revenue_ranking(flaky_sales))
    assert_matches_sql(ranking, load_sql("customer_revenue_ranking"), small_dir)
    outliers = cast_decimals_to_double(check_outliers(flaky_sales).drop("q1", "q3"))
    assert_matches_sql(outliers, load_sql("outlier_sales_iqr"), small_dir)
