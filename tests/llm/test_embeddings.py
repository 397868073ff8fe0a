"""Tests comparing nearest-neighbour search and near-duplicate detection to brute-force results."""

import numpy as np
import pytest

from salesflow.llm.collisions import (
    Calibration,
    cluster_embeddings,
    find_collision_candidates,
)
from salesflow.llm.neighbours import Hashing, find_nearest_neighbours
from salesflow.llm.queries import embedding_duplicates, embedding_neighbours
from salesflow.llm.vectors import normalize_rows
from tests.llm.support import reference_components, table, with_conflicting_columns
from tests.support import sorted_rows, read_table_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def make_embeddings(spark, vectors, labels=None):
    labels = [1] * len(vectors) if labels is None else labels
    return table(spark, EMBEDDINGS_SCHEMA, zip(range(len(vectors)), vectors, labels))


def compute_recall(neighbours, matrix, query_ids, k):
    """Return recall@k, and assert that the neighbours are ranked by their exact scores."""
    hits = 0
    for query_id in query_ids:
        rows = [row for row in neighbours if row[0] == query_id]
        scores = matrix @ matrix[query_id]
        scores[query_id] = -np.inf
        assert [rank for _, rank, _, _ in rows] == list(range(1, k + 1))
        assert [row[3] for row in rows] == pytest.approx(
            sorted(scores[[r[2] for r in rows]])[::-1]
        )
        hits += len({row[2] for row in rows} & set(np.argsort(-scores)[:k]))
    return hits / (k * len(query_ids))


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    matrix = np.array(
        [vector for _, vector, _ in sorted(read_table_rows(data_dir, "embeddings"))]
    )
    neighbours = sorted_rows(embedding_neighbours(spark, data_dir))
    assert compute_recall(neighbours, matrix, range(0, len(matrix), 20), 20) >= 0.9


def test_recall_with_unseen_queries_varying_norms_and_multiple_shards(spark):
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(30, 16)).repeat(100, axis=0)
        + rng.normal(size=(3000, 16)) * 0.5
    )
    matrix *= rng.lognormal(sigma=0.4, size=(3000, 1))
    df = make_embeddings(spark, matrix.tolist())
    options = {"k": 10, "sample_queries": 60, "shard_rows": 700, "block_queries": 100}
    neighbours = sorted_rows(
        find_nearest_neighbours(df, df.filter("vec_id % 10 = 0"), **options)
    )
    assert compute_recall(neighbours, matrix, range(0, 3000, 10), 10) >= 0.9


def test_probes_start_with_query_buckets_and_decrease_in_hit_rate():
    rng = np.random.default_rng(2)
    queries = normalize_rows(rng.normal(size=(400, 32)))
    near, far = (
        normalize_rows(queries + rng.normal(size=(400, 32)) * scale)
        for scale in (0.08, 9)
    )
    hashing = Hashing.draw(32, 1.0, width=1.0, tables=8, hashes=8, seed=0)
    probes = Hashing(**{**vars(hashing), "probes": 240}).probe_keys(queries)
    assert (np.sort(probes[:, :8]) == np.sort(hashing.bucket_keys(queries))).all()
    assert all(len(set(row)) == 240 for row in probes)

    def find_hits(vectors):
        return (probes[:, :, None] == hashing.bucket_keys(vectors)[:, None]).any(axis=2)

    hit_rates = [
        part.mean() for part in np.split(find_hits(near), [8, 40, 120], axis=1)
    ]
    assert hit_rates == sorted(hit_rates, reverse=True)
    assert (
        find_hits(near).any(axis=1).mean()
        > 0.8
        > 0.05
        > find_hits(far).any(axis=1).mean()
    )


def test_small_input_ranking_handles_ties_and_invalid_vectors(spark):
    df = make_embeddings(
        spark,
        [[1.0, 0.0], [-9.0, 0.0], [2.0, 5.0], [2.0], [2.0, 5.0], *INVALID_VECTORS],
    )
    df = df.union(df).union(table(spark, EMBEDDINGS_SCHEMA, [(None, [7.0, 7.0], 1)]))
    df = with_conflicting_columns(df, "score rank query_id shard")
    result = find_nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id > 4"))
    assert sorted_rows(result) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, 2.0),
        (0, 4, 1, -9.0),
    ]


def test_duplicate_vectors_are_ranked_by_id(spark):
    df = make_embeddings(
        spark, [np.random.default_rng(3).normal(size=37).tolist()] * 300
    )
    result = find_nearest_neighbours(df, df.filter("vec_id = 1"), k=4, shard_rows=50)
    assert [row[2] for row in sorted_rows(result)] == [0, 2, 3, 4]


@pytest.mark.parametrize("vectors", [[], [[1.0]]])
def test_returns_no_neighbours_without_candidates(spark, vectors):
    assert find_nearest_neighbours(
        make_embeddings(spark, vectors), make_embeddings(spark, vectors)
    ).isEmpty()
    assert find_nearest_neighbours(
        make_embeddings(spark, []), make_embeddings(spark, vectors)
    ).isEmpty()


def brute_force_groups(matrix, labels):
    normed = normalize_rows(matrix)
    adjacency = (
        (normed @ normed.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normed), dtype=bool)
    )
    components = reference_components(
        range(len(normed)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, adjacency[node].sum(), root, node == root)
        for node, root in components.items()
    ]


@pytest.mark.parametrize("cell_rows", [8192, 150])
def test_link_counts_and_clusters_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(4)
    cluster_sizes = [*rng.integers(1, 4, 200), 300]
    matrix = rng.normal(size=(len(cluster_sizes), 24)).repeat(cluster_sizes, axis=0)
    matrix += rng.normal(size=matrix.shape) * 0.13
    random_walk = np.cumsum(rng.normal(size=(40, 24)) * 0.15, axis=0) + rng.normal(
        size=24
    )
    matrix = rng.permutation(
        np.vstack([matrix, random_walk, matrix[-30:], matrix[:9] * 1e200])
    )
    labels = (rng.random(len(matrix)) < 0.15).astype(int)
    df = make_embeddings(spark, matrix.tolist(), labels.tolist())
    result = cluster_embeddings(df, cell_rows=cell_rows)
    assert sorted_rows(result) == brute_force_groups(matrix, labels)


def test_collision_filter_meets_recall_at_threshold_and_rejects_dissimilar_pairs():
    rng, n_pairs = np.random.default_rng(5), 1000
    anchors, orthogonal = np.linalg.qr(rng.normal(size=(n_pairs, 256, 2)))[0].transpose(
        2, 0, 1
    )
    vectors = np.vstack([anchors, 0.98 * anchors + np.sqrt(1 - 0.98**2) * orthogonal])
    projected = rng.normal(size=(48, 256)) @ vectors.T
    indices = np.arange(2 * n_pairs).reshape(2, -1)

    def compute_pass_rates(recall):
        candidates = find_collision_candidates(
            projected, *indices, Calibration.for_recall(0.98, recall, 48)
        )
        offsets = np.concatenate(
            [(right - left[:, None])[mask] for left, right, mask in candidates]
        )
        return (offsets == n_pairs).sum() / n_pairs, (
            offsets != n_pairs
        ).sum() / n_pairs**2

    assert 0.8 <= compute_pass_rates(0.8)[0] < 0.99
    assert compute_pass_rates(0.9999)[0] == 1 and compute_pass_rates(0.9999)[1] < 1e-4


def test_invalid_rows_form_singleton_clusters(spark):
    vectors = [
        [1.0, 0.0],
        [3.0],
        [1.0, 0.0],
        [1.0, 0.0],
        [1.0, 0.0],
        *INVALID_VECTORS * 2,
    ]
    df = make_embeddings(spark, vectors, [1, 1, 2, None, None, *[1] * 12])
    df = df.union(table(spark, EMBEDDINGS_SCHEMA, [(None, [1.0], 1), (1, [3.0], 1)]))
    result = cluster_embeddings(
        with_conflicting_columns(df, "content node cell n_links kept")
    )
    first_rows = [
        (None, 0, None, True),
        (0, 2, 0, True),
        (1, 2, 0, False),
        (1, 2, 0, False),
    ]
    assert sorted_rows(result) == [
        *first_rows,
        *((key, 0, key, True) for key in range(2, len(vectors))),
    ]


def test_empty_input_produces_no_clusters(spark):
    assert cluster_embeddings(make_embeddings(spark, [])).isEmpty()


def test_sample_embedding_clusters_match_brute_force(spark, small_dir, no_broadcast):
    _, vectors, labels = map(
        np.array, zip(*sorted(read_table_rows(small_dir, "embeddings")))
    )
    assert sorted_rows(embedding_duplicates(spark, small_dir)) == brute_force_groups(
        vectors, labels
    )
