"""Helpers for building small tables and comparing results."""

import io
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from salesflow.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(28,2)": pa.decimal128(28, 2),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples. `schema` is a known table name or a DDL string."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(", ")]
    rows = list(rows)
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(columns)
        }
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return [tuple(row.values()) for row in table.to_pylist()]


def make_sale(
    sale_id, customer=1, product=1, amount="10", day="2024-01-10", received=None
) -> tuple:
    """Build a sales ledger row. `received` defaults to noon on the sale date."""
    return (
        sale_id,
        customer,
        product,
        None if amount is None else Decimal(amount),
        None if day is None else date.fromisoformat(day),
        datetime.fromisoformat(received or f"{day or '2024-01-10'} 12:00"),
    )


def make_store_line(sale_id, customer=1, product=1, cents=1000, day="20240110") -> str:
    return f"{sale_id:05d}{customer:05d}{product:05d}{cents:08d}{day}"


def write_lines(path: Path, lines, end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def sorted_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(cell is not None, cell) for cell in row]
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floats only."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_cells_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *((row.values() for row in table.to_pylist()) for table in (actual, expected))
    )


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def override_settings(spark: SparkSession, values: dict[str, str]):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _cells_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted
