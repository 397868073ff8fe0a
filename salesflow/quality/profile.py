"""Column profiling: completeness, cardinality and skew."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when, zeroifnull


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact non-null, null and distinct counts, min, max and mode for each column.

    top_value is the mode, with ties broken by the smallest value. A large top_rows indicates a hot
    key or a placeholder. Values are returned as strings. Each column is scanned separately, so a
    columnar table is still read only once in total.
    """
    return reduce(DataFrame.union, (_profile_column(df, name) for name in df.columns))


def _profile_column(df: DataFrame, column_name: str) -> DataFrame:
    value, count = col("value"), col("count")
    non_null_count = when(value.isNotNull(), count)
    top_value = min_by(value, when(value.isNotNull(), struct(-count, value)))
    return (
        df.groupBy(col(column_name).alias("value"))
        .count()
        .agg(
            lit(column_name).alias("column_name"),
            zeroifnull(F.sum(non_null_count)).alias("filled_rows"),
            zeroifnull(F.sum(when(value.isNull(), count))).alias("null_rows"),
            F.count(value).alias("distinct_values"),
            F.min(value).cast("string").alias("min_value"),
            F.max(value).cast("string").alias("max_value"),
            top_value.cast("string").alias("top_value"),
            F.max(non_null_count).alias("top_rows"),
        )
    )
