"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from salesflow.operators.joins import lookup_join
from salesflow.storage.scratch import release, stage, stage_and_measure


def connected_components(
    raw_edges: DataFrame,
    small_graph_solver: Callable[[DataFrame], DataFrame] | None = None,
    max_solver_edges: int = 0,
) -> DataFrame:
    """Assign a `component` to each `node` connected to another node by `raw_edges` (a, b).

    A component is identified by one of its nodes. Each iteration labels every node with the
    lowest-hash node in its neighbourhood and drops edges between equal labels. The graph is
    expected to shrink by a constant factor each time, so even a long chain takes O(log n)
    iterations. The first iteration compares node IDs instead of hashes, which immediately resolves
    a star centred on its smallest node. Iterations are staged to truncate lineage and limit
    recomputation after a failure, and each staged table is released as soon as it is superseded.

    Job overhead dominates the final iterations. Callers can pass a faster `small_graph_solver` to
    label the contracted graph once it has at most `max_solver_edges` edges.
    """
    edges, edge_count = _stage_edges(raw_edges)
    if not edge_count:
        return edges.toDF("node", "component")
    labels_by_step = []
    while edge_count:
        if small_graph_solver and labels_by_step and edge_count <= max_solver_edges:
            labels_by_step.append(stage(small_graph_solver(edges)))
            break
        labels_by_step.append(_step_labels(edges, step=len(labels_by_step)))
        contracted, edge_count = _stage_edges(_relabel(edges, labels_by_step[-1]))
        release(edges)
        edges = contracted
    release(edges)

    components = labels_by_step.pop()
    for labels in reversed(labels_by_step):
        merged = lookup_join(
            labels, components.toDF("component", "final"), ["component"]
        )
        resolved = stage(
            merged.select("node", coalesce("final", "component").alias("component"))
        )
        release(labels, components)
        components = resolved
    return components


def _relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        relabelled = lookup_join(
            edges, labels.withColumnRenamed("node", endpoint), [endpoint], "inner"
        )
        edges = relabelled.drop(endpoint).withColumnRenamed("component", endpoint)
    return edges


def _stage_edges(raw_edges: DataFrame) -> tuple[DataFrame, int]:
    """Stage deduplicated undirected edges without self-loops; return them and their count."""
    normalized = raw_edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    edges, metrics = stage_and_measure(
        normalized.filter("a <> b").distinct(), edges=count("*")
    )
    return edges, metrics["edges"]


def _neighbourhood_labels(edges: DataFrame, step: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        return xxhash64(lit(step), node_col) if step else col(node_col)

    candidate = when(priority("a") < priority("b"), col("a")).otherwise(col("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), candidate.alias("candidate")
        )
        .groupBy("node")
        .agg(min_by("candidate", priority("candidate")).alias("component"))
    )


def _step_labels(edges: DataFrame, step: int) -> DataFrame:
    """Compute neighbourhood labels and apply one round of pointer jumping.

    The extra join saves about a third of the iterations.
    """
    one_hop = stage(_neighbourhood_labels(edges, step))
    two_hop = lookup_join(
        one_hop, one_hop.toDF("component", "further"), ["component"], "inner"
    )
    labels = stage(two_hop.selectExpr("node", "further AS component"))
    release(one_hop)
    return labels
