"""Detect near-duplicate embeddings with collision-counting LSH (based on Huang et al., 2015).

Unit vectors are projected onto many Gaussian directions, and each projection is sorted. Two vectors
collide in a projection if one lies in the window centred on the other. For a pair at the cosine
threshold the collision count is binomial, which determines the minimum count for a target recall.
Cosine similarity is checked only for pairs that reach that count.

Large labels are partitioned into overlapping cells by random hyperplanes, and oversized cells are
split further into tiles. Each tile outputs per-vector link counts and a spanning forest, so even
a large cluster of near duplicates is never materialized as a list of pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    first,
    greatest,
    least,
    lit,
    log,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from salesflow.llm.clusters import DisjointSets, with_component_id, with_tiles
from salesflow.llm.tasks import Columns, map_batches, map_groups
from salesflow.llm.vectors import as_matrix, is_valid_vector, normalize_rows
from salesflow.operators.joins import lookup_join
from salesflow.storage.scratch import stage, stage_and_measure, stage_result

# Window half-width, as a multiple of the distance between a pair at the threshold.
_WINDOW_RADII = 1.5
_MAX_CUTS = 24
_QUERIES_PER_STEP = 64

_NORMAL = NormalDist()


@dataclass(frozen=True)
class Calibration:
    """The window, collision count and overlap that give a target recall at the threshold.

    The false-negative budget is split evenly between collision counting and hyperplane cuts.
    More similar pairs have a higher recall.
    """

    threshold: float
    half_window: float
    min_collisions: int
    overlap: float

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, projections: int
    ) -> "Calibration":
        """Calibrate the search parameters for a target recall.

        The difference between a pair's projections is normally distributed, with a standard
        deviation equal to the distance between the two vectors.
        """
        radius = math.sqrt(max(2 - 2 * threshold, 1e-12))
        miss_budget = (1 - recall) / 2
        p_collision = 2 * _NORMAL.cdf(_WINDOW_RADII) - 1
        pmf = [
            math.comb(projections, k)
            * p_collision**k
            * (1 - p_collision) ** (projections - k)
            for k in range(projections)
        ]
        min_collisions = int(np.searchsorted(np.cumsum(pmf), miss_budget, side="right"))

        def compute_split_probability(gap: float) -> float:
            return (
                2
                * _NORMAL.pdf(0)
                * radius
                * (_NORMAL.pdf(gap) - gap * _NORMAL.cdf(-gap))
            )

        gap = 0.0
        while _MAX_CUTS * compute_split_probability(gap) > miss_budget:
            gap += 0.05
        return cls(threshold, _WINDOW_RADII * radius, min_collisions, gap * radius / 2)

    def cuts(self, row_count: Column, cell_rows: int) -> Column:
        """Return the number of hyperplane cuts needed to split a label into cells of `cell_rows`.

        The result is 0 if the overlap is too wide for partitioning to save any work.
        """
        side_fraction = _NORMAL.cdf(self.overlap)
        if 2 * side_fraction**2 >= 1:
            return lit(0)
        n_cuts = ceil(log(row_count / cell_rows) / -math.log(side_fraction))
        return least(greatest(n_cuts, lit(0)), lit(_MAX_CUTS)).cast("int")


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.9999,
    projections: int = 48,
    cell_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Link same-label rows (vec_id, label, embedding) with cosine similarity >= `threshold`.

    Return one row per input row: vec_id, `n_links` to other rows, `component_id` (the smallest
    vec_id in its connected component) and `kept` (whether the row has that id). No pair below the
    threshold is linked, and a pair exactly at it is found with probability `recall`. Each task
    holds about `cell_rows` vectors.

    A row has no links if its id or label is null, or its vector is null, zero or has a null or
    non-finite element. Duplicate rows are linked to each other, and rows with the same id share a
    component. Shorter vectors are zero-padded. Other columns are ignored.
    """
    if (
        not 0 < threshold <= 1
        or not 0 < recall < 1
        or not 0 < projections < 256
        or cell_rows < 2
    ):
        raise ValueError(
            "expected 0 < threshold <= 1, 0 < recall < 1 and 1 to 255 projections"
        )
    calibration = Calibration.for_recall(threshold, recall, projections)
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & is_valid_vector("embedding")
    )
    # Deduplicate on a 128-bit content hash so exact duplicates are searched only once.
    content_hash = struct(
        *(xxhash64(lit(salt), "label", "embedding") for salt in range(2))
    )
    df = embeddings.select(col("vec_id").cast("bigint"), "label", "embedding")
    df = df.withColumn("content", when(is_valid, content_hash))
    deduplicated, metrics = stage_and_measure(
        df.dropna(subset="content")
        .groupBy("content", "label")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        ),
        dimensions=F.max(size("embedding")),
    )
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal(
        (_MAX_CUTS + projections, metrics["dimensions"] or 1)
    )
    hyperplanes = directions[:_MAX_CUTS]
    lsh_directions = directions[_MAX_CUTS:]

    tile_links = stage_result(
        lambda: map_groups(
            _assign_tiles(deduplicated, calibration, hyperplanes, cell_rows),
            ["label", "cell", "low_block", "high_block"],
            lambda tile: _link_tile(tile, calibration, hyperplanes, lsh_directions),
            "content struct<col1: bigint, col2: bigint>, a bigint, b bigint, links bigint",
        )
    )
    duplicate_counts = deduplicated.select(
        "content", (col("copies") - 1).alias("links")
    ).filter("links > 0")
    link_counts = (
        tile_links.select("content", "links")
        .union(duplicate_counts)
        .groupBy("content")
        .sum("links")
    )
    canonical_ids = deduplicated.filter("copies > 1").selectExpr("content", "node AS b")
    ids = df.select("vec_id", "content")
    duplicate_edges = lookup_join(ids, canonical_ids, ["content"], "inner").select(
        "vec_id", "b"
    )
    edges = tile_links.select("a", "b").union(duplicate_edges)

    ids_with_counts = lookup_join(
        ids, link_counts.toDF("content", "links"), ["content"]
    )
    return with_component_id(ids_with_counts, "vec_id", edges).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "component_id",
        "vec_id <=> component_id AS kept",
    )


def _assign_tiles(
    deduplicated: DataFrame,
    calibration: Calibration,
    hyperplanes: np.ndarray,
    cell_rows: int,
) -> DataFrame:
    """Assign each distinct vector to the tiles of every cell that it lies in or near."""

    def explode_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for offset in range(0, batch.num_rows, 1024):
                chunk = batch.slice(offset, 1024)
                rows, cells = _assign_cells(chunk, calibration.overlap, hyperplanes)
                yield *chunk.take(rows).columns, cells

    n_cuts = calibration.cuts(col("count"), cell_rows).alias("cuts")
    label_cuts = stage(deduplicated.groupBy("label").count().select("label", n_cuts))
    vectors = lookup_join(deduplicated, label_cuts, ["label"], "inner")
    cells = stage(
        map_batches(
            vectors, explode_cells, StructType([*vectors.schema]).add("cell", "long")
        )
    )
    cell_sizes = cells.groupBy("label", "cell").count()
    oversized_cells = stage(cell_sizes.filter(col("count") > cell_rows))
    n_blocks = coalesce(ceil(2 * col("count") / cell_rows), lit(1))
    return with_tiles(
        lookup_join(cells, oversized_cells, ["label", "cell"]), "content", n_blocks
    )


def _project(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Project vectors, one row per direction. Unlike matmul, this rounds the same in every task."""
    return np.einsum("kd,nd->kn", directions, vectors)


def _assign_cells(
    batch: pa.RecordBatch, overlap: float, hyperplanes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return row indices and their cell ids.

    Bit `i` of a cell id encodes its side of hyperplane `i`. Rows near a hyperplane are assigned
    to both sides.
    """
    n_cuts = batch["cuts"].to_numpy()
    vectors = normalize_rows(as_matrix(batch["embedding"], hyperplanes.shape[1]))
    rows = np.arange(batch.num_rows)
    cells = np.zeros(batch.num_rows, np.int64)
    for cut, margins in enumerate(_project(vectors, hyperplanes[: n_cuts.max()])):
        is_cut = n_cuts[rows] > cut
        below = ~is_cut | (margins[rows] < overlap)
        above = is_cut & (margins[rows] >= -overlap)
        cells = np.append(cells[below], cells[above] | 1 << cut)
        rows = np.append(rows[below], rows[above])
    return rows, cells


def _link_tile(
    tile: pa.Table,
    calibration: Calibration,
    hyperplanes: np.ndarray,
    lsh_directions: np.ndarray,
) -> Columns:
    """Return the content hash, node id, root node id and link count of each linked vector."""
    vectors = normalize_rows(as_matrix(tile["embedding"], lsh_directions.shape[1]))
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    cell = tile["cell"][0].as_py()
    n_cuts = tile["cuts"][0].as_py()
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    margins = _project(vectors, hyperplanes[:n_cuts])
    projected = _project(vectors, lsh_directions)
    link_counts = np.zeros(len(nodes), np.int64)
    union_find = DisjointSets(len(nodes))

    block_rows = np.flatnonzero(blocks == low_block), np.flatnonzero(
        blocks == high_block
    )
    for queries, targets, mask in find_collision_candidates(
        projected, *block_rows, calibration
    ):
        if low_block == high_block:
            mask &= queries[:, None] < targets
        # Cells overlap, so count each pair only in the cell that contains its midpoint.
        for cut, margin in enumerate(margins):
            mask &= (margin[queries, None] + margin[targets] >= 0) == bool(
                cell >> cut & 1
            )
        matches = mask & (
            vectors[queries] @ vectors[targets].T >= calibration.threshold
        )
        link_counts[queries] += matches @ copies[targets]
        link_counts[targets] += copies[queries] @ matches
        left, right = np.nonzero(matches)
        union_find.unite(queries[left], targets[right])
    rows = np.flatnonzero(link_counts)
    return (
        tile["content"].take(rows),
        nodes[rows],
        nodes[union_find.roots[rows]],
        link_counts[rows],
    )


def find_collision_candidates(
    projected: np.ndarray,
    queries: np.ndarray,
    targets: np.ndarray,
    calibration: Calibration,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query indices, target indices, candidate pair mask) for each batch of queries.

    Only queries and targets in at least one candidate pair are included. Each projection is
    sorted, so a query's window is a contiguous range of ranks.
    """
    rank_type = np.min_scalar_type(2 * len(targets))
    order = np.argsort(projected[:, targets], axis=1)
    ranks = np.argsort(order, axis=1).astype(rank_type)
    windows = []
    for values, sort_indices in zip(projected, order):
        sorted_values = values[targets[sort_indices]]
        starts = np.searchsorted(
            sorted_values, values[queries] - calibration.half_window, side="left"
        )
        ends = np.searchsorted(
            sorted_values, values[queries] + calibration.half_window, side="right"
        )
        windows.append(
            (
                starts.astype(rank_type)[:, None],
                (ends - starts).astype(rank_type)[:, None],
            )
        )

    for offset in range(0, len(queries), _QUERIES_PER_STEP):
        batch = slice(offset, offset + _QUERIES_PER_STEP)
        collisions = np.zeros((len(queries[batch]), len(targets)), np.uint8)
        for rank, (starts, widths) in zip(ranks, windows):
            # Unsigned subtraction wraps around, so ranks below the window fail the width check.
            collisions += (rank - starts[batch] < widths[batch]).view(np.uint8)
        mask = (collisions >= calibration.min_collisions) & (
            queries[batch, None] != targets
        )
        rows = np.flatnonzero(mask.any(axis=1))
        columns = np.flatnonzero(mask.any(axis=0))
        yield queries[batch][rows], targets[columns], mask[np.ix_(rows, columns)]
