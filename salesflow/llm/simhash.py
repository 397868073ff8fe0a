"""SimHash near-duplicate detection using a byte-position inverted index with count filtering.

Fingerprints within Hamming distance `d` share at least `8 - d` of their eight bytes. The index has
one posting list per (position, byte). Scanning these lists counts the bytes each pair shares, and
the Hamming distance is computed only for candidate pairs that reach that minimum.

There are only 2,048 posting lists, so the index is sharded: a pair is counted in the shard keyed by
its first few shared bytes. Oversized shards are split on one more shared byte until the shard key
alone meets the minimum. All pairs in such a shard are compared, in tiles if it is still oversized.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    sha2,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from salesflow.llm.clusters import DisjointSets, with_component_id, with_tiles
from salesflow.llm.ragged import parent_indices, concat_ranges, run_offsets
from salesflow.llm.tasks import Columns, map_batches, with_text_columns
from salesflow.operators.joins import lookup_join
from salesflow.storage.scratch import stage, stage_and_measure

_FINGERPRINT_BYTES = 8
_HASH_SEED = 42
_SHINGLES_PER_STEP = 1 << 16

# `positions` is a bitmask of the byte positions in the shard key; `bytes` holds their values.
_SHARD_KEYS = ["positions", "bytes"]
_TILE_KEYS = [*_SHARD_KEYS, "low_block", "high_block"]


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Duplicate shingles all
    count. A text shorter than `shingle_words` is a single shingle; one with no words hashes to 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def cluster_by_simhash(
    documents_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster documents (doc_id, text), returning `doc_id`, signed `fingerprint` and `component_id`.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`, and
    `component_id` is the smallest doc_id in the connected component. Null and empty texts have
    fingerprint 0 and are linked as usual. There is one output row per input row, including
    duplicates. A row with a null doc_id gets its fingerprint's component, or null if no document
    with a doc_id has that fingerprint. Other columns are ignored.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    fingerprints_df = with_text_columns(
        documents_df, compute_fingerprints, "fingerprint bigint"
    )
    fingerprints_df = stage(
        fingerprints_df.select(col("doc_id").cast("bigint"), "fingerprint")
    )
    return cluster_fingerprints(fingerprints_df, max_distance)


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, max_shard_rows: int = 1024
) -> DataFrame:
    """Cluster precomputed (doc_id, fingerprint) rows as described in `cluster_by_simhash`.

    The input is read more than once, so it should be materialised. `max_shard_rows` limits how
    many fingerprints are compared together; it does not affect the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES or max_shard_rows < 2:
        raise ValueError("expected 0 <= max_distance < 8 and shard_rows >= 2")
    # Deduplicate fingerprints so each is indexed once, under its smallest doc_id.
    distinct_df, metrics = stage_and_measure(
        fingerprints_df.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node")),
        rows=count("*"),
    )
    edges_df = find_fingerprint_links(
        distinct_df, metrics["rows"], max_distance, max_shard_rows
    )
    clustered_df = lookup_join(
        fingerprints_df,
        with_component_id(distinct_df, "node", edges_df),
        ["fingerprint"],
    )
    return clustered_df.select("doc_id", "fingerprint", "component_id")


def find_fingerprint_links(
    distinct_df: DataFrame, num_rows: int, max_distance: int, max_shard_rows: int
) -> DataFrame:
    """Return enough edges (a, b) to connect all fingerprints within `max_distance` of each other.

    `distinct_df` holds `num_rows` rows of (node, fingerprint).
    """
    index_df = _shards(distinct_df, num_rows, max_distance, max_shard_rows)
    return map_batches(
        index_df.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS),
        partial(_link_shards, max_distance=max_distance, step_rows=max_shard_rows),
        "a bigint, b bigint",
    )


def drop_near_duplicates(
    documents_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest doc_id in each `cluster_by_simhash` cluster.

    All columns are preserved. Rows that share a doc_id are kept or dropped together, and rows with
    a null doc_id are kept. In both cases, the rows are deduplicated by doc_id and text.
    """
    clusters_df = cluster_by_simhash(documents_df, shingle_words, max_distance)
    should_keep = col("doc_id").isNull() | (F.max("component_id") == col("doc_id"))
    id_summary_df = clusters_df.groupBy("doc_id").agg(
        should_keep.alias("stays"), count("*").alias("rows")
    )
    # Use a null-safe join key so that null doc_ids also match.
    join_key = coalesce(col("doc_id").cast("bigint").cast("string"), lit("")).alias(
        "key"
    )
    duplicate_keys_df, metrics = stage_and_measure(
        id_summary_df.filter("NOT stays OR rows > 1").select(join_key, "stays", "rows"),
        repeated=count_if(col("rows") > 1),
    )
    keyed_df = documents_df.select(join_key, struct("*").alias("row"))
    deduplicated_df = lookup_join(
        keyed_df,
        duplicate_keys_df,
        ["key"],
        "left_anti",
        even_keys=not metrics["repeated"],
    )
    if metrics["repeated"]:
        repeated_id_df = lookup_join(
            keyed_df, duplicate_keys_df.filter("stays"), ["key"], "left_semi"
        )
        deduplicated_df = deduplicated_df.union(
            _deduplicate_by_key_and_text(repeated_id_df)
        )
    return deduplicated_df.select("row.*")


def _deduplicate_by_key_and_text(df: DataFrame) -> DataFrame:
    """Keep one `row` per key and text, chosen by content hash so that retries are deterministic."""
    window = Window.partitionBy("key", sha2("row.text", 256))
    row_number = F.row_number().over(window.orderBy(xxhash64(to_json("row"))))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def _shards(
    distinct_df: DataFrame, num_rows: int, max_distance: int, max_shard_rows: int
) -> DataFrame:
    """Assign each fingerprint to every shard in which one of its pairs may be counted."""
    min_shared_bytes = _FINGERPRINT_BYTES - max_distance
    members_df = distinct_df.selectExpr(
        "*", "0 AS positions", "0L AS bytes", "-1 AS last_position"
    )
    shard_dfs = []
    for depth in range(min_shared_bytes + 1):
        if depth:
            members_df = _split_by_next_byte(members_df, depth, max_distance)
        if num_rows > max_shard_rows * 256**depth and depth < min_shared_bytes:
            continue
        sizes_df = members_df.groupBy(*_SHARD_KEYS).agg(count("*").alias("size"))
        oversized_df, metrics = stage_and_measure(
            sizes_df.filter(col("size") > max_shard_rows), n=count("*")
        )
        if metrics["n"]:
            members_df = lookup_join(members_df, oversized_df, _SHARD_KEYS)
        small_shards_df = (
            members_df.filter("size IS NULL") if metrics["n"] else members_df
        )
        shard_dfs.append(
            small_shards_df.withColumns({"low_block": lit(0), "high_block": lit(0)})
        )
        if not metrics["n"]:
            break
        members_df = stage(members_df.filter("size IS NOT NULL"))
    else:
        # No bytes remain to split on, so fall back to tiling. Diagonal tiles can be skipped
        # because every block also appears in an off-diagonal tile.
        tiles_df = with_tiles(
            members_df, "fingerprint", ceil(2 * col("size") / max_shard_rows)
        )
        shard_dfs.append(tiles_df.filter("low_block < high_block"))
    columns = [*_TILE_KEYS, "last_position", "fingerprint", "node"]
    return reduce(
        DataFrame.union, (shard_df.select(*columns) for shard_df in shard_dfs)
    )


def _split_by_next_byte(
    members_df: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    # In a matching pair, at most `max_distance` differing bytes precede the `depth`-th shared byte.
    candidate_positions = sequence(
        col("last_position") + 1, lit(depth - 1 + max_distance)
    )
    return members_df.withColumn("position", explode(candidate_positions)).selectExpr(
        "fingerprint",
        "node",
        "positions | shiftleft(1, position) AS positions",
        "bytes | (fingerprint & shiftleft(255L, 8 * position)) AS bytes",
        "position AS last_position",
    )


def _link_shards(
    batches: Iterator[pa.RecordBatch], max_distance: int, step_rows: int
) -> Iterator[Columns]:
    """Filter candidate pairs by shared byte count, then verify their Hamming distance.

    Yields the edges of a spanning forest rather than every matching pair.
    """
    for batch, shard_ids in _rebatch_by_shard(batches, step_rows):
        fingerprints = batch["fingerprint"].to_numpy()
        nodes = batch["node"].to_numpy()
        required_counts = (
            _FINGERPRINT_BYTES
            - max_distance
            - np.bitwise_count(batch["positions"].to_numpy())
        )
        last_positions = batch["last_position"].to_numpy()
        left, right, shared_counts = _count_shared_postings(
            shard_ids, fingerprints, last_positions, complete=required_counts == 0
        )
        is_candidate = shared_counts >= required_counts[left]
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        components = DisjointSets(len(nodes))
        components.unite(left[is_match], right[is_match])
        is_non_root = nodes != nodes[components.roots]
        if is_non_root.any():
            yield nodes[is_non_root], nodes[components.roots[is_non_root]]


def _rebatch_by_shard(
    batches: Iterator[pa.RecordBatch], step_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows on shard boundaries, yielding each batch with its rows' shard ids."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = run_offsets(*(rows[key].to_numpy() for key in _TILE_KEYS))
        shard_ids = parent_indices(offsets)
        shard_starts = offsets[:-1]
        boundaries = np.union1d(
            shard_starts[np.unique(shard_starts // step_rows, return_index=True)[1]],
            shard_starts[-1:],
        )
        for start, end in zip(boundaries, boundaries[1:]):
            yield rows[start:end], shard_ids[start:end]
        pending = [rows[shard_starts[-1] :]]
    for rows in pending:
        yield rows, np.zeros(rows.num_rows, np.int64)


def _count_shared_postings(
    shard_ids: np.ndarray,
    fingerprints: np.ndarray,
    last_positions: np.ndarray,
    complete: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (left, right, count) for row pairs sharing posting lists after the shard key bytes.

    Rows in a `complete` shard need no more shared bytes. They are paired using only the posting
    list of the shard key's last byte, which contains all of them.
    """
    pair_keys = []
    for position in range(_FINGERPRINT_BYTES):
        is_indexed = np.where(
            complete, last_positions == position, last_positions < position
        )
        row_indices = np.flatnonzero(is_indexed)
        terms = (
            shard_ids[row_indices] << 8
            | fingerprints[row_indices] >> 8 * position & 0xFF
        )
        order = np.argsort(terms, kind="stable")
        postings = row_indices[order]
        list_offsets = run_offsets(terms[order])
        next_indices = np.arange(1, len(postings) + 1)
        pairs_per_posting = (
            np.repeat(list_offsets[1:], np.diff(list_offsets)) - next_indices
        )
        right_rows = postings[concat_ranges(next_indices, pairs_per_posting)]
        pair_keys.append(
            np.repeat(postings, pairs_per_posting) * len(fingerprints) + right_rows
        )
    pair_keys, shared_counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    return *np.divmod(pair_keys, len(fingerprints)), shared_counts
