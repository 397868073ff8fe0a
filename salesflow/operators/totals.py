"""Sales total, sales count and average ticket, computed from additive subtotals.

A subtotal is a partial aggregate that stores the exact sum and counts instead of a mean. Subtotals
can be joined, stored, merged and subtracted, and are converted to measures only at the end.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from salesflow.functions.money import mean_amount, multiply_exact

SUBTOTALS = ("amount_sum", "amount_count", "id_count", "row_count")
SUBTOTAL_SCHEMA = (
    "amount_sum decimal(28,2), amount_count bigint, id_count bigint, row_count bigint"
)


def subtotal_columns(
    amount_col: Column | str = "valor", sale_id_col: Column | str = "venda_id"
) -> list[Column]:
    """Return the aggregate expressions that compute a subtotal from sales."""
    return [
        F.sum(amount_col).alias("amount_sum"),
        count(amount_col).alias("amount_count"),
        count(sale_id_col).alias("id_count"),
        count("*").alias("row_count"),
    ]


def merged_subtotal_columns() -> list[Column]:
    """Return the aggregate expressions that merge subtotals."""
    return [F.sum(name).alias(name) for name in SUBTOTALS]


def measure_columns(suffix: str = "") -> list[Column]:
    """Return the output measures for a subtotal, with amounts rounded to the cent.

    The sales count covers rows with an ID and the average covers rows with an amount, so the two
    may be based on different rows. The total and average are null if there are no amounts.
    """
    total = col("amount_sum")
    amount_count = col("amount_count")
    return [
        when(amount_count > 0, F.round(total, 2)).alias(f"total_vendas{suffix}"),
        col("id_count").alias(f"quantidade_vendas{suffix}"),
        mean_amount(total, amount_count).alias(f"ticket_medio{suffix}"),
    ]


def subtotals(
    sales: DataFrame,
    keys: Sequence[Column | str],
    amount_col: str = "valor",
    sale_id_col: str = "venda_id",
) -> DataFrame:
    """Compute one subtotal per key. Map-side aggregation prevents hot keys from causing skew."""
    return sales.groupBy(*keys).agg(*subtotal_columns(amount_col, sale_id_col))


def scale_subtotals(df: DataFrame, factor: Column | int) -> DataFrame:
    """Multiply each subtotal by `factor`; a factor of -1 retracts its sales."""
    decimal_scale = getattr(df.schema["amount_sum"].dataType, "scale", 0)
    scaled = {name: col(name) * factor for name in SUBTOTALS}
    return df.withColumns(
        {
            **scaled,
            "amount_sum": multiply_exact(col("amount_sum"), decimal_scale, factor),
        }
    )


def summarize(
    sales: DataFrame,
    keys: Sequence[str],
    amount_col: str = "valor",
    sale_id_col: str = "venda_id",
    suffix: str = "",
) -> DataFrame:
    """Compute total_vendas, quantidade_vendas and ticket_medio per key, including null keys."""
    return subtotals(sales, keys, amount_col, sale_id_col).select(
        *keys, *measure_columns(suffix)
    )


def aggregate_levels(
    df: DataFrame, levels: Mapping[str, Sequence[str]], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate over multiple grouping sets in one scan.

    The `level` column names the grouping set, distinguishing a null key from a rolled-up one.
    """
    keys = list(dict.fromkeys(key for level in levels.values() for key in level))

    def grouping_id(level: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in level
        )

    level_names = [
        when(F.grouping_id() == grouping_id(level), name)
        for name, level in levels.items()
    ]
    grouped = df.groupingSets([list(level) for level in levels.values()], *keys)
    return grouped.agg(coalesce(*level_names).alias("level"), *aggregates)
