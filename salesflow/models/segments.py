"""Segment customers by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count_distinct,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from salesflow.functions.money import sum_or_zero
from salesflow.storage.scratch import stage

_RFM_COLUMNS = ("recency_days", "purchase_days", "total_vendas")


def segment_customers(
    sales: DataFrame,
    start_date: date,
    end_date: date,
    num_segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Compute each customer's RFM metrics for the period and assign a `segment` using k-means.

    Metrics are log-transformed and standardised so the largest buyers do not dominate the
    clustering. Segments are numbered from 0 in ascending order of revenue.
    """
    customers = stage(
        sales.dropna(subset="cliente_id")
        .filter(F.col("data_venda").between(start_date, end_date))
        .groupBy("cliente_id")
        .agg(
            datediff(lit(end_date), F.max("data_venda")).alias("recency_days"),
            count_distinct("data_venda").alias("purchase_days"),
            sum_or_zero("valor").alias("total_vendas"),
        )
    )
    features = _standardised_features(customers)
    if not features:
        return customers.withColumn("segment", lit(0))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        customers.withColumns(features)
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(vectors)
    centres = sorted(
        (centre.tolist() for centre in model.clusterCenters()), key=lambda c: c[::-1]
    )
    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(features.values(), centre))
            for centre in centres
        )
    )
    nearest_cluster = array_position(distances, array_min(distances)) - 1
    return customers.withColumn("segment", nearest_cluster.cast("int"))


def _standardised_features(customers: DataFrame) -> dict[str, Column]:
    """Log-transform each non-constant RFM metric and scale it to zero mean and unit variance."""
    logs = {
        name: log1p(greatest(F.col(name).cast("double"), lit(0.0)))
        for name in _RFM_COLUMNS
    }
    moments = customers.agg(
        *(struct(avg(col), stddev_pop(col)) for col in logs.values())
    )
    return {
        name: (col - mean) / stddev
        for (name, col), (mean, stddev) in zip(logs.items(), moments.first())
        if stddev
    }
