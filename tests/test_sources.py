"""Tests for the text file readers. All names and malformed lines are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from salesflow.jobs.extract import extract_customers, extract_sales, quarantine_lines
from salesflow.quality.lines import customer_line_faults
from salesflow.sources.fixed_width import read_fixed_width, select_valid_records
from salesflow.sources.layouts import (
    AmountField,
    DateField,
    IntegerField,
    Layout,
    TextField,
)
from tests.support import (
    make_df,
    sorted_rows,
    explain_plan,
    make_store_line,
    write_lines,
)


def test_parses_store_line_into_five_typed_fields(spark, tmp_path):
    path = write_lines(
        tmp_path / "sales.txt", [make_store_line(1, 1, 10001, 48000, "20230401")]
    )
    sales_df = extract_sales(spark, path)
    assert sorted_rows(sales_df) == [(1, 1, 10001, Decimal("480.00"), date(2023, 4, 1))]
    assert [data_type for _, data_type in sales_df.dtypes] == ["int"] * 3 + [
        "decimal(8,2)",
        "date",
    ]


def test_rejects_and_counts_wrong_length_lines(spark, tmp_path, caplog):
    lines = [
        make_store_line(1),
        "",
        "cut short",
        make_store_line(2) + "\x85",
        " " * 31,
        make_store_line(3),
    ]
    sales_df = extract_sales(
        spark, write_lines(tmp_path / "sales.txt", lines, end="\r\n")
    )
    assert sorted_rows(sales_df.select("venda_id")) == [(None,), (1,), (3,)]
    assert "3 sales loaded, 3 lines rejected" in caplog.text


@pytest.mark.parametrize("extract", [extract_sales, extract_customers])
def test_missing_path_raises(spark, tmp_path, extract):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        extract(spark, str(tmp_path / "absent"))


def test_unused_fields_are_pruned_from_plan(spark, tmp_path):
    sales_df = select_valid_records(
        read_fixed_width(
            spark, write_lines(tmp_path / "sales.txt", [make_store_line(1)])
        )
    )
    for date_parse_fragment in (", 24, 8)", "as date)"):
        assert date_parse_fragment in explain_plan(sales_df)
        assert date_parse_fragment not in explain_plan(
            sales_df.groupBy("produto_id").sum("valor")
        )


def test_reads_custom_layout(spark, tmp_path):
    layout = Layout(
        (
            DateField("day", 1, 8, pattern="ddMMyyyy"),
            TextField("memo", 9, 4),
            IntegerField("key", 15, 12),
            AmountField("price", 27, 5, decimals=3),
        )
    )
    path = write_lines(tmp_path / "lines.txt", ["29022024ã🎁  ..600000000001-1500"])
    assert sorted_rows(select_valid_records(read_fixed_width(spark, path, layout))) == [
        (date(2024, 2, 29), "ã🎁", 600000000001, Decimal("-1.500"))
    ]


def test_rejects_invalid_layouts(spark):
    with pytest.raises(ValueError, match="at least 1"):
        IntegerField("key", 0, 5)
    with pytest.raises(ValueError, match="no name twice"):
        Layout((IntegerField("key", 1, 5), TextField("key", 6, 5)))
    with pytest.raises(ValueError, match="name a day"):
        DateField("day", 1, 6, pattern="yyMMdd")


def test_quarantine_records_source_location_and_reason(spark, tmp_path, caplog):
    raw_lines = [
        make_store_line(1),
        "",
        "short",
        "abcde" + make_store_line(1, day="20241301")[5:],
        "short",
    ]
    lines_df = make_df(
        spark, "vendas_txt", [(9, n, text) for n, text in enumerate(raw_lines, 1)]
    )
    quarantine_lines(lines_df, str(tmp_path / "quarantine"))
    assert sorted_rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        (9, 2, "", "blank", False),
        (9, 3, "short", "wrong_length", False),
        (9, 4, raw_lines[3], "bad_venda_id,bad_data_venda", True),
        (9, 5, "short", "wrong_length", False),
    ]
    assert "2 lines quarantined as wrong_length" in caplog.text
