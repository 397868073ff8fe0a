from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import lit, regexp_extract_all, translate

from salesflow.llm.queries import simhash_duplicates
from salesflow.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_fingerprint_links,
    cluster_by_simhash,
)
from salesflow.sources.tables import read_table
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    reference_components,
    table,
    with_conflicting_columns,
)
from tests.support import sorted_rows


def fingerprints_by_sql(df):
    """Compute reference SimHash fingerprints using Spark's built-in XXH64."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = regexp_extract_all(
        translate("text", upper, upper.lower()), lit("[^ \t-\r]+"), 0
    )
    shingles = (
        "transform(sequence(1, greatest(size(words) - 2, 1)), "
        "i -> xxhash64(array_join(slice(words, i, 3), ' ')))"
    )
    hashed_df = df.select("doc_id", words.alias("words")).selectExpr(
        "doc_id", f"if(size(words) > 0, {shingles}, array())"
    )
    return {doc_id: majority_bits(hashes) for doc_id, hashes in hashed_df.collect()}


def majority_bits(hashes):
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance=3):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def flip_random_bits(value, rng, num_bits, positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))


def test_fingerprints_match_reference_implementation(spark):
    df = documents(spark, [*EDGE_CASE_TEXTS, "a b c a b c a b c", "a b c d"])
    clusters = cluster_by_simhash(
        with_conflicting_columns(df, "fingerprint node component_id")
    ).collect()
    fingerprints = fingerprints_by_sql(df)
    assert {row.doc_id: row.fingerprint % 2**64 for row in clusters} == fingerprints
    assert {row.doc_id: row.component_id for row in clusters} == brute_force_groups(
        fingerprints
    )
    assert [fingerprints[doc_id] for doc_id in range(4)] == [0] * 4


@pytest.mark.parametrize("distance, shard_rows", [(3, 1024), (3, 12), (0, 50), (6, 40)])
def test_indexed_clustering_matches_brute_force(spark, distance, shard_rows):
    rng, values = Random(distance), []
    for _ in range(150):
        values += [
            base := rng.getrandbits(64),
            flip_random_bits(base, rng, rng.randint(0, 8)),
        ]
    for _ in range(80):
        values.append(flip_random_bits(values[-1], rng, 3))
    # Add skew: these fingerprints share six bytes, so no further byte can split their shard.
    values += [
        flip_random_bits(values[0], rng, rng.randint(4, 12), range(48, 64))
        for _ in range(90)
    ]
    fingerprints = dict(
        zip(rng.sample(range(10**6), len(values)), map(to_signed_int64, values))
    )
    df = table(spark, "doc_id bigint, fingerprint bigint", fingerprints.items())
    clusters_df = cluster_fingerprints(df, distance, shard_rows).select(
        "doc_id", "component_id"
    )
    assert dict(clusters_df.collect()) == brute_force_groups(fingerprints, distance)


@pytest.mark.parametrize("distance, crowd_bytes", [(3, 4), (3, 5), (4, 3)])
def test_links_pair_with_fewest_shared_bytes_in_skewed_shard(
    spark, distance, crowd_bytes
):
    rng = Random(crowd_bytes)
    pair = [0, sum(1 << 8 * position for position in range(8 - distance, 8))]
    skewed = {
        rng.getrandbits(64 - 8 * crowd_bytes) << 8 * crowd_bytes for _ in range(1100)
    }
    non_matches = [
        value
        for value in skewed
        if min((value ^ member).bit_count() for member in pair) > distance
    ]
    fingerprints = dict(enumerate(map(to_signed_int64, pair + non_matches)))
    df = table(spark, "doc_id bigint, fingerprint bigint", fingerprints.items())
    clusters = dict(
        cluster_fingerprints(df, distance).select("doc_id", "component_id").collect()
    )
    assert clusters[1] == 0
    assert clusters == brute_force_groups(fingerprints, distance)


def test_link_count_is_linear_for_dense_cluster(spark):
    fingerprints = [
        to_signed_int64(1 << a | 1 << b) for a, b in combinations(range(64), 2)
    ]
    df = table(spark, "node bigint, fingerprint bigint", enumerate(fingerprints))
    assert (
        len(fingerprints) - 1
        <= find_fingerprint_links(df, len(fingerprints), 4, 4096).count()
        < 2 * len(fingerprints)
    )


def test_keeps_first_document_per_cluster_unchanged(spark):
    texts = [
        "another",
        LONG_TEXT + " and more",
        LONG_TEXT.upper(),
        None,
        " ",
        LONG_TEXT[:90],
    ]
    df = documents(spark, texts).union(
        table(spark, "doc_id bigint, text string", [(None, "")])
    )
    df = with_conflicting_columns(
        df.union(df.filter("doc_id IN (0, 2)")), "component_id fingerprint"
    )
    deduplicated_df = drop_near_duplicates(
        df.select("fingerprint", "component_id", "doc_id", "text")
    )
    expected = [("clash", "clash", doc_id) for doc_id in (None, 0, 1, 3, 5)]
    assert sorted_rows(deduplicated_df.drop("text")) == expected


def test_removes_exact_duplicates_including_null_ids(spark, no_broadcast):
    distinct_rows = [
        (1, "red fox runs"),
        (2, None),
        (None, "blue whale dives"),
        (None, "owls fly far"),
    ]
    rows = [*distinct_rows * 2, *[(1, "red fox runs"), (3, "RED fox runs")] * 500]
    deduplicated_df = drop_near_duplicates(
        table(spark, "doc_id bigint, text string", rows)
    )
    assert sorted_rows(deduplicated_df) == sorted_rows(distinct_rows)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(documents(spark, [])).isEmpty()


def test_sample_corpus_clusters_match_brute_force(spark, small_dir, no_broadcast):
    fingerprints = fingerprints_by_sql(read_table(spark, small_dir, "documents"))
    clusters = brute_force_groups(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", clusters[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted_rows(simhash_duplicates(spark, small_dir)) == expected
    assert len(set(clusters.values())) < len(clusters)
