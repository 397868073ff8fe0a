"""Stratified sampling of sales for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    isnull,
    least,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from salesflow.columns import SALE_FIELDS
from salesflow.functions.dates import format_month, truncate_to_month
from salesflow.operators.ranking import top_n_per_group


def review_sample(sales: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Sample `size` distinct sales from each month, uniformly and without replacement.

    Each sale's fields are hashed with the seed and the lowest hashes are selected, so the sample
    does not depend on row order, partitioning or task retries. `weight` extrapolates a result to
    the month's population_size.
    """
    # xxhash64 skips nulls, so add a null flag to distinguish the two nullable fields.
    row_hash = shiftrightunsigned(
        xxhash64(lit(seed), isnull("cliente_id"), *SALE_FIELDS), 1
    )
    population = (
        sales.dropna(subset=["venda_id", "valor", "data_venda"])
        .select(*SALE_FIELDS)
        .distinct()
        .withColumns({"month": truncate_to_month("data_venda"), "lot": row_hash})
        # If this were nullable, Spark would add a null filter to one branch of the plan and scan
        # the population twice.
        .withColumn("magnitude", zeroifnull(floor(log("lot"))))
    )
    # Safe to broadcast: one row per calendar month.
    thresholds = broadcast(_sampling_thresholds(population, size))
    candidates = population.join(thresholds, "month").filter("magnitude <= cutoff")
    return top_n_per_group(candidates, ["month"], ["lot", *SALE_FIELDS], size).select(
        format_month("month").alias("mes"),
        *SALE_FIELDS,
        "population_size",
        (col("population_size") / least("population_size", lit(size))).alias("weight"),
    )


def _sampling_thresholds(population: DataFrame, size: int) -> DataFrame:
    """Return each month's population_size and the magnitude of its largest sampled hash.

    Rows above that `cutoff` cannot be selected, so only a small multiple of `size` needs sorting.
    """
    count = col("count")
    preceding_count = (
        F.sum(count).over(Window.partitionBy("month").orderBy("magnitude")) - count
    )
    return (
        population.groupBy("month", "magnitude")
        .count()
        .withColumn("winning", when(preceding_count < size, col("magnitude")))
        .groupBy("month")
        .agg(F.sum(count).alias("population_size"), F.max("winning").alias("cutoff"))
    )
