"""Maximum inner product search with multiprobe p-stable locality-sensitive hashing (LSH).

Adding one coordinate reduces maximum inner product search to Euclidean nearest neighbour search.
Each table hashes a vector by quantizing several Gaussian projections into slots (Datar et al.,
2004). A query probes its own buckets and those one slot away in some projections, nearest slot
boundaries first (Lv et al., 2007). Candidates from all tables are merged and reranked by exact
inner product.

The index is split into shards of bounded size, and each shard is searched by blocks of queries, so
a skewed bucket is spread across all shards and candidate lists are never shuffled.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    hypot,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from salesflow.llm.ragged import concat_ranges, run_offsets
from salesflow.llm.tasks import Columns, map_batches, map_groups
from salesflow.llm.vectors import as_matrix, is_valid_vector, normalize_rows
from salesflow.operators.ranking import top_n_per_group
from salesflow.storage.scratch import stage, stage_and_measure

log = logging.getLogger(__name__)

# Slot width, as a multiple of the typical distance from a query to its neighbours.
_SLOT_DISTANCES = 2.5
_FIRST_PROBES, _MAX_PROBES = 8, 512
_QUERIES_PER_STEP = 32
# Sums of up to 64 such factors are exact in double precision.
_MAX_FACTOR = 2**47

_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class Hashing:
    """The LSH functions for all tables and the total number of probes per query.

    A bucket key is a random linear function of its slots, so moving to an adjacent slot adds or
    subtracts that projection's factor.
    """

    max_norm: float
    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray
    table_keys: np.ndarray
    probes: int

    @classmethod
    def draw(
        cls,
        dimensions: int,
        max_norm: float,
        width: float,
        tables: int,
        hashes: int,
        seed: int,
    ) -> "Hashing":
        """Sample random hash functions with the given slot width and one probe per table."""
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((dimensions + 1, tables, hashes)) / width
        factors = rng.integers(_MAX_FACTOR, size=(tables, hashes + 1))
        shifts = rng.random((tables, hashes))
        return cls(max_norm, directions, shifts, factors[:, 1:], factors[:, 0], tables)

    def bucket_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each indexed vector in each table."""
        points = _map_to_unit_sphere(vectors, self.max_norm)
        keys = np.empty((len(points), len(self.table_keys)), np.int64)
        for table, factors in enumerate(self.factors):
            slots = np.floor(points @ self.directions[:, table] + self.shifts[table])
            keys[:, table] = slots.astype(np.int64) @ factors + self.table_keys[table]
        return keys

    def probe_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query across all tables, lowest cost first.

        A bucket's cost is the sum of squared distances to the slot boundaries crossed. Costs are
        computed for twice as many perturbation sets (`_build_perturbation_sets`) as probes.
        """
        positions = (
            np.tensordot(normalize_rows(queries), self.directions[:-1], 1) + self.shifts
        )
        slots = np.floor(positions)
        base_keys = (slots.astype(np.int64) * self.factors).sum(
            axis=2
        ) + self.table_keys
        near_upper = positions - slots > 0.5
        margins = np.abs(positions - slots - near_upper)
        ranks = np.argsort(margins, axis=2)
        margins = np.take_along_axis(margins, ranks, axis=2)
        deltas = np.take_along_axis(
            np.where(near_upper, self.factors, -self.factors), ranks, axis=2
        )

        masks = _build_perturbation_sets(
            ranks.shape[2], 2 * math.ceil(self.probes / ranks.shape[1])
        )
        costs = (np.dstack([margins, 1 - margins]) ** 2 @ masks).reshape(
            len(queries), -1
        )
        keys = (np.dstack([deltas, -deltas]) @ masks).astype(np.int64) + base_keys[
            ..., None
        ]
        order = np.argsort(costs, axis=1)[:, : self.probes]
        return np.take_along_axis(keys.reshape(costs.shape), order, axis=1)


@cache
def _build_perturbation_sets(hashes: int, count: int) -> np.ndarray:
    """Return the `count` perturbation sets with the lowest expected cost, as 0/1 mask columns.

    Rows are the projections' near slot boundaries, closest first, followed by their far boundaries.
    """
    masks = np.zeros((2 * hashes, 1))
    costs = np.zeros(1)
    for rank in range(1, hashes + 1):
        near_cost = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
        far_cost = 1 - rank / (hashes + 1) + near_cost
        candidates = np.stack([masks] * 3)
        candidates[1, rank - 1] = candidates[2, hashes + rank - 1] = 1
        costs = np.concatenate([costs, costs + near_cost, costs + far_cost])
        best_idx = np.argsort(costs, kind="stable")[:count]
        masks = np.hstack(candidates)[:, best_idx]
        costs = costs[best_idx]
    return masks


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    tables: int = 32,
    sample_queries: int = 200,
    shard_rows: int = 32_768,
    block_queries: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Find each query's approximate top `k` vectors by inner product, excluding its own id.

    Both inputs have vec_id and embedding. The result has query_id, a 1-based `rank`, vec_id and the
    exact `score`; ties are broken by ascending vec_id. Every vector is indexed. The slot width and
    probe count are tuned on up to `sample_queries` queries to reach `recall` against a brute-force
    search of all vectors. Queries with fewer than `k` results fall back to a full scan.

    Rows are dropped if the id is null, or the vector is null, zero or has a null or non-finite
    component. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are
    zero-padded. The result is empty if there are no queries or no vectors. Other columns are
    ignored.
    """
    if (
        min(k, tables, sample_queries, shard_rows, block_queries) < 1
        or not 0 < recall <= 1
    ):
        raise ValueError("expected sizes of at least 1 and 0 < recall <= 1")
    search = _BlockedSearch(vectors, queries, k, shard_rows, block_queries)
    hashing = search.calibrate(recall, tables, sample_queries, seed)
    results = stage(search.run(search.queries, search.query_count, hashing))

    complete_ids = results.filter(col("rank") == k).select("query_id")
    fallback_queries = search.queries.join(
        complete_ids.toDF("vec_id"), "vec_id", "left_anti"
    )
    fallback_queries, stats = stage_and_measure(fallback_queries, rows=F.count("*"))
    if not stats["rows"]:
        return results
    complete_results = results.join(complete_ids, "query_id", "left_semi")
    return complete_results.unionByName(
        search.run(fallback_queries, stats["rows"], None)
    )


class _BlockedSearch:
    """A search over staged vectors and queries, partitioned by index shard and query block."""

    def __init__(
        self,
        vectors: DataFrame,
        queries: DataFrame,
        k: int,
        shard_rows: int,
        block_queries: int,
    ):
        self.vectors, index_stats = _stage_valid_vectors(vectors)
        self.queries, query_stats = _stage_valid_vectors(queries)
        self.query_count = query_stats["rows"]
        self._k, self._block_queries = k, block_queries
        self._rows = index_stats["rows"]
        self._max_norm = index_stats["max_norm"]
        self._shards = max(math.ceil(self._rows / shard_rows), 1)
        self._dimensions = max(
            index_stats["dimensions"] or 1, query_stats["dimensions"] or 1
        )

    def run(self, queries: DataFrame, count: int, hashing: Hashing | None) -> DataFrame:
        """Return the top k candidates across all shards for each of the `count` queries.

        Scans all rows if `hashing` is None.
        """
        cores = queries.sparkSession.sparkContext.defaultParallelism
        parallel_blocks = min(
            math.ceil(cores / self._shards), count // _QUERIES_PER_STEP
        )
        num_blocks = max(math.ceil(count / self._block_queries), parallel_blocks, 1)

        def replicate(
            df: DataFrame, key: str, parts: int, copy_key: str, copies: int
        ) -> DataFrame:
            keyed = df.withColumn(key, pmod(F.hash("vec_id"), lit(parts)))
            return keyed.withColumn(
                copy_key, explode(sequence(lit(0), lit(copies - 1)))
            )

        index_df = replicate(self.vectors, "shard", self._shards, "block", num_blocks)
        query_df = replicate(queries, "block", num_blocks, "shard", self._shards)
        cells = index_df.withColumn("asks", lit(False)).unionByName(
            query_df.withColumn("asks", lit(True))
        )
        search = partial(
            _search_cell, hashing=hashing, k=self._k, dimensions=self._dimensions
        )
        top_k = _select_top_k(
            map_groups(cells, ["shard", "block"], search, _NEIGHBOUR_SCHEMA), self._k
        )
        return top_k.selectExpr("query_id", "int(place) AS rank", "vec_id", "score")

    def calibrate(
        self, recall: float, tables: int, sample_size: int, seed: int
    ) -> Hashing | None:
        """Find the most selective LSH configuration that reaches `recall` on a query sample.

        Returns None if the sample has no neighbours, or if only a full scan reaches `recall`.
        """
        shuffled = self.queries.orderBy(xxhash64(lit(seed), "vec_id"))
        sample = shuffled.limit(sample_size).toArrow()
        if (
            not sample.num_rows
            or not (ground_truth := self._true_neighbours(sample)).num_rows
        ):
            return None
        queries = as_matrix(sample["embedding"], self._dimensions)
        query_idx = ground_truth["query_id"].to_numpy()
        neighbours = as_matrix(ground_truth["embedding"], self._dimensions)
        cosines = np.einsum(
            "ij,ij->i", normalize_rows(queries)[query_idx], neighbours / self._max_norm
        )
        width = _SLOT_DISTANCES * math.sqrt(
            max(np.quantile(2 - 2 * cosines, 0.9), 1e-6)
        )

        for hashes in range(math.ceil(math.log2(self._rows / self._shards + 1)), 0, -2):
            hashing = Hashing.draw(
                self._dimensions, self._max_norm, width, tables, hashes, seed
            )
            probes_per_table = _FIRST_PROBES
            while probes_per_table <= _MAX_PROBES:
                trial = replace(hashing, probes=tables * probes_per_table)
                probe_counts = _count_probes_to_first_hit(
                    trial, queries, query_idx, neighbours
                )
                if (
                    probes := np.quantile(probe_counts, recall, method="higher")
                ) <= trial.probes:
                    sample_recall = np.mean(probe_counts <= probes)
                    log.info(
                        "%d probes find %.3f of the sample's neighbours",
                        probes,
                        sample_recall,
                    )
                    return replace(hashing, probes=max(int(probes), tables))
                probes_per_table *= 4
        return None

    def _true_neighbours(self, sample: pa.Table) -> pa.Table:
        """Find the exact neighbours of a small query sample by brute force.

        The result includes their embeddings, and query_id is the query's row index in `sample`.
        """
        k, dimensions = self._k, self._dimensions
        query_ids = sample["vec_id"].to_numpy()
        queries = as_matrix(sample["embedding"], dimensions)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                ids = batch["vec_id"].to_numpy()
                matrix = as_matrix(batch["embedding"], dimensions)
                query_idx, rows, scores = _IndexShard(ids, matrix, None).search(
                    query_ids, queries, k
                )
                yield query_idx, ids[rows], scores, batch["embedding"].take(rows)

        vectors = self.vectors.withColumn(
            "embedding", col("embedding").cast("array<double>")
        )
        candidates = map_batches(
            vectors, scan, f"{_NEIGHBOUR_SCHEMA}, embedding array<double>"
        )
        return _select_top_k(candidates, k).toArrow().sort_by("query_id")


def _stage_valid_vectors(df: DataFrame) -> tuple[DataFrame, dict]:
    valid_df = df.filter(is_valid_vector("embedding") & col("vec_id").isNotNull())
    grouped = valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
    return stage_and_measure(
        grouped.agg(F.max("embedding").alias("embedding")),
        rows=F.count("*"),
        dimensions=F.max(size("embedding")),
        max_norm=F.max(aggregate("embedding", lit(0.0), hypot)),
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(candidates, ["query_id"], [-col("score"), "vec_id"], k)


def _map_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map vectors onto the unit sphere by adding a dimension, preserving inner product ranking."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _count_probes_to_first_hit(
    hashing: Hashing, queries: np.ndarray, query_idx: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    """Count the probes needed to retrieve each neighbour, or infinity if its query misses it."""
    buckets = hashing.bucket_keys(neighbours)
    counts = np.full(len(query_idx), np.inf)
    for i, vector in enumerate(queries):
        (probes,), target_keys = (
            hashing.probe_keys(vector[None]),
            buckets[query_idx == i],
        )
        order = np.argsort(probes)
        idx = order[np.searchsorted(probes, target_keys, sorter=order) % len(probes)]
        counts[query_idx == i] = np.where(
            probes[idx] == target_keys, idx + 1, np.inf
        ).min(axis=1)
    return counts


class _IndexShard:
    """An in-memory LSH index for one shard. If `hashing` is None, every vector is a candidate."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, hashing: Hashing | None):
        self._ids = ids
        self._matrix = matrix
        self._hashing = hashing
        self._rounding = (
            4 * matrix.shape[1] * np.finfo(float).eps * np.abs(matrix).max(axis=0)
        )
        if hashing:
            keys = hashing.bucket_keys(matrix)
            order = np.argsort(keys, axis=None)
            self._postings = order // keys.shape[1]
            self._offsets = run_offsets(keys.ravel()[order])
            self._buckets = keys.ravel()[order[self._offsets[:-1]]]

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, row index and exact score of each query's top `k` candidates."""
        results = []
        for start in range(0, len(queries), _QUERIES_PER_STEP):
            batch = slice(start, start + _QUERIES_PER_STEP)
            candidates = self._candidates(queries[batch]) & (
                query_ids[batch, None] != self._ids
            )
            ranked = enumerate(self._rerank(queries[batch], candidates, k), start)
            results += [
                (np.full(len(rows), i), rows, scores) for i, (rows, scores) in ranked
            ]
        return tuple(map(np.concatenate, zip(*results)))

    def _candidates(self, queries: np.ndarray) -> np.ndarray:
        """Return a query-by-row mask of the rows in any bucket that the query probes."""
        candidates = np.zeros((len(queries), len(self._ids)), bool)
        if self._hashing is None:
            return ~candidates
        for mask, probes in zip(candidates, np.sort(self._hashing.probe_keys(queries))):
            bucket_idx = np.searchsorted(self._buckets, probes) % len(self._buckets)
            hits = bucket_idx[self._buckets[bucket_idx] == probes]
            starts = self._offsets[hits]
            mask[
                self._postings[concat_ranges(starts, self._offsets[hits + 1] - starts)]
            ] = True
        return candidates

    def _rerank(
        self, queries: np.ndarray, candidates: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and scores of each query's top `k` candidates.

        Matrix multiplication is fast but may round the scores of identical vectors differently.
        Candidates within rounding error of the top `k` are therefore rescored row by row, with a
        consistent summation order.
        """
        active = np.flatnonzero(candidates.any(axis=0))
        for query, mask, approx in zip(
            queries, candidates[:, active], queries @ self._matrix[active].T
        ):
            indices = np.flatnonzero(mask)
            if len(indices) > k:
                threshold = (
                    np.partition(approx[indices], -k)[-k]
                    - np.abs(query) @ self._rounding
                )
                indices = indices[approx[indices] >= threshold]
            rows = active[indices]
            scores = np.einsum("ij,j->i", self._matrix[rows], query)
            order = np.lexsort((self._ids[rows], -scores))[:k]
            yield rows[order], scores[order]


def _search_cell(
    cell: pa.Table, hashing: Hashing | None, k: int, dimensions: int
) -> Columns:
    is_query = cell["asks"].to_numpy()
    if is_query.all() or not is_query.any():
        return [], [], []
    ids = cell["vec_id"].to_numpy()
    vectors = as_matrix(cell["embedding"], dimensions)
    shard = _IndexShard(ids[~is_query], vectors[~is_query], hashing)
    query_idx, rows, scores = shard.search(ids[is_query], vectors[is_query], k)
    return ids[is_query][query_idx], ids[~is_query][rows], scores
