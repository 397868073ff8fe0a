"""Exact item co-occurrence counts for baskets of any size.

Ordinary baskets have a bounded size, so their pairs are exploded directly. Bulk baskets are never
exploded in full. A pair that occurs in two baskets is still found if the larger one is ignored, so
each item is first removed from its largest bulk basket (prefix filtering: Chaudhuri, Ganti and
Kaushik, 2006). The largest basket overall therefore generates no pairs. The omitted co-occurrences
are added back by looking up the candidate pairs generated from the other baskets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from salesflow.operators.joins import lookup_join
from salesflow.storage.scratch import stage

ORDINARY_BASKET_SIZE = 64


def repeated_pairs(
    items: DataFrame, sizes: DataFrame, ordinary_size: int = ORDINARY_BASKET_SIZE
) -> DataFrame:
    """Return item pairs (a < b) that share at least two baskets, with the count in `together`.

    `items` holds distinct (basket, item) rows and `sizes` holds each basket's `size`. Both are
    scanned several times. `ordinary_size` affects performance but not the result.
    """
    bulk_sizes = stage(sizes.filter(col("size") > ordinary_size))
    if bulk_sizes.isEmpty():
        return _count_pairs(_explode_pairs(_collect_basket_items(items))).filter(
            "together >= 2"
        )

    ordinary_items = lookup_join(items, bulk_sizes, ["basket"], "left_anti")
    bulk_items = stage(
        lookup_join(items, bulk_sizes, ["basket"], "inner").select(
            struct("size", "basket").alias("basket"), "item"
        )
    )
    largest_baskets = stage(
        bulk_items.groupBy("item").agg(F.max("basket").alias("basket"))
    )
    prefix_items = stage(
        bulk_items.join(largest_baskets, ["item", "basket"], "left_anti")
    )
    pairs = _explode_pairs(_collect_basket_items(ordinary_items)).union(
        _pairs_by_chunk(prefix_items, ordinary_size)
    )
    return _add_largest_basket_counts(
        stage(_count_pairs(pairs)), largest_baskets, bulk_items
    ).filter("together >= 2")


def _collect_basket_items(items: DataFrame, *keys: str) -> DataFrame:
    # The aggregation sorts by the grouping keys, which is several times faster with a leading
    # numeric key.
    baskets = items.groupBy(xxhash64("basket").alias("_hash"), "basket", *keys)
    return baskets.agg(collect_list("item").alias("items")).drop("_hash")


def _explode_pairs(baskets: DataFrame) -> DataFrame:
    return (
        baskets.select(explode("items").alias("a"), "items")
        .select("a", explode("items").alias("b"))
        .filter("a < b")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(count("*").alias("together"))


def _pairs_by_chunk(items: DataFrame, chunk_size: int) -> DataFrame:
    """Generate item pairs from prefix-filtered bulk baskets, distributing work by chunk pair."""
    chunk_counts = items.groupBy("basket").agg(
        ceil(count("*") / chunk_size).alias("chunks")
    )
    chunked_items = lookup_join(items, chunk_counts, ["basket"], "inner").withColumn(
        "chunk", pmod(xxhash64("item"), col("chunks"))
    )
    chunks = _collect_basket_items(chunked_items, "chunks", "chunk")
    replicated_chunks = chunks.withColumn(
        "other", expr("explode(sequence(0, chunks - 1))")
    )
    left_chunks = replicated_chunks.filter("chunk < other").select(
        "basket", "chunk", "other", "items"
    )
    right_chunks = replicated_chunks.filter("chunk > other").selectExpr(
        "basket", "other AS chunk", "chunk AS other", "items AS partners"
    )
    cross_chunk_pairs = (
        left_chunks.join(right_chunks, ["basket", "chunk", "other"])
        .select(explode("items").alias("item"), "partners")
        .select("item", explode("partners").alias("partner"))
        .selectExpr("least(item, partner) AS a", "greatest(item, partner) AS b")
    )
    return _explode_pairs(chunks).union(cross_chunk_pairs)


def _add_largest_basket_counts(
    counts: DataFrame, largest_baskets: DataFrame, bulk_items: DataFrame
) -> DataFrame:
    """Add back the co-occurrences omitted by prefix filtering.

    A pair can miss at most one shared basket: the smaller of its two items' largest baskets.
    """
    for item_col in ("a", "b"):
        counts = lookup_join(
            counts, largest_baskets.toDF(item_col, f"largest_{item_col}"), [item_col]
        )
    a_has_smaller_basket = col("largest_a") <= col("largest_b")
    probes = counts.withColumns(
        {
            "basket": least("largest_a", "largest_b"),
            "item": when(a_has_smaller_basket, col("b")).when(
                ~a_has_smaller_basket, col("a")
            ),
        }
    )
    joined = lookup_join(
        probes, bulk_items.withColumn("missed", lit(1)), ["basket", "item"]
    )
    return joined.selectExpr("a", "b", "together + coalesce(missed, 0) AS together")
