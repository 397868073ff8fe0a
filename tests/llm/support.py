"""Synthetic test data and brute-force reference implementations for the training-data operators."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "one",
    "Two  WORDS",
    "  it's a   cat's \n\n toy\n , isn't it  ",
    "no break     wide 　 space \x85 next \x1c sep",
    "ÀÉÎ straße İstanbul é ﬁ ▁marked ▁",
    "Привет, мир! 你好世界 🌻🎁 \U0010fffd \x00 end",
    "12345 67 !!! ???",
    "a <|endoftext|> b <s> <0x41>",
    "a" * 3000,
    "one",
]
LONG_TEXT = " ".join(f"Word{number * number % 4001}," for number in range(150_000))


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with the operator's own columns."""
    return df.withColumns({name: lit("clash") for name in column_names.split()})


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
