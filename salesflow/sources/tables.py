"""Schemas and readers for the source tables, each stored as `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from salesflow.columns import SALE_SCHEMA

_LINES = "file_id bigint, line_no bigint, line_text string"

SCHEMAS = {
    # The ledger: typed, but not cleaned.
    "vendas": "venda_id bigint, cliente_id bigint, produto_id bigint, valor decimal(10,2), "
    "data_venda date, received_at timestamp_ntz",
    "vendas_next_year": SALE_SCHEMA,
    "vendas_fixes": "fix_id bigint, venda_id bigint, is_cancelled boolean, cliente_id bigint, "
    "produto_id bigint, valor decimal(10,2), data_venda date, fixed_at timestamp_ntz",
    "vendas_reviews": "venda_id bigint, is_error boolean, reviewed_at timestamp_ntz",
    "clientes": "cliente_id bigint, nome string, data_nascimento date",
    "clientes_updates": "update_id bigint, cliente_id bigint, is_deleted boolean, nome string, "
    "data_nascimento date, changed_at timestamp_ntz, received_at timestamp_ntz",
    # The archive: delivered text files, one row per line.
    "vendas_txt": _LINES,
    "vendas_wide_txt": f"{_LINES}, layout_name string",
    "clientes_csv": _LINES,
    "clientes_wide_csv": _LINES,
    "feed_files": "file_id bigint, file_name string, received_at timestamp_ntz",
    "layout_fields": "layout_name string, field_name string, start_pos int, width int, "
    "decimals int, date_pattern string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its schema from `SCHEMAS`, inferring the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed sales as received, including duplicates."""
    return read_table(spark, data_dir, "vendas")


def read_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer master with no updates applied. Ids may be null or duplicated."""
    return read_table(spark, data_dir, "clientes")
