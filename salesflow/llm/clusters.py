"""Cluster near duplicates into connected components, and split large groups into bounded tiles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from salesflow.llm.tasks import Columns, map_batches
from salesflow.operators.components import connected_components
from salesflow.operators.joins import lookup_join

# Once distributed contraction reduces the graph to this many edges, finish it in a single task.
_MAX_SINGLE_TASK_EDGES = 100_000


class DisjointSets:
    """Union-find over `range(size)`. `roots[i]` is the smallest member of the set containing i."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing `left[i]` and `right[i]` for every i."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_component_id(nodes: DataFrame, id_col: str, edges: DataFrame) -> DataFrame:
    """Add `component_id`: the smallest id reachable via `edges` (a, b) from unique id `id_col`."""
    members = connected_components(
        edges, _label_remaining_components, _MAX_SINGLE_TASK_EDGES
    )
    component_ids = members.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    assignments = lookup_join(members, component_ids, ["component"], "inner")
    labels = assignments.select(col("node").alias(id_col), "component_id")
    labelled = lookup_join(nodes, labels, [id_col], even_keys=True)
    return labelled.withColumn("component_id", coalesce("component_id", id_col))


def _label_remaining_components(edges: DataFrame) -> DataFrame:
    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        endpoints = np.concatenate(
            [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        union_find = DisjointSets(len(nodes))
        union_find.unite(*node_indices.reshape(-1, 2).T)
        yield nodes, nodes[union_find.roots]

    return map_batches(
        edges.repartition(1), label_nodes, "node bigint, component bigint"
    )


def with_tiles(df: DataFrame, id_col: str, n_blocks: Column) -> DataFrame:
    """Hash-partition each group into `n_blocks` blocks and replicate each row to its tiles.

    A tile is a pair of blocks, `low_block <= high_block`; `block` is the row's own block. Any two
    rows of a group share the tile of their two blocks, so every pair in a large group is covered
    while no task holds more than two of its blocks.
    """
    return (
        df.withColumn("block", pmod(xxhash64(id_col), n_blocks))
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .drop("partner")
    )
