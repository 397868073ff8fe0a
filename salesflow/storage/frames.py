"""Helpers for conforming DataFrames to a table's declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with `schema` that the optimizer recognizes as empty."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*nulls).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST({field.name} AS {field.dataType.simpleString()})" for field in schema)
    )
