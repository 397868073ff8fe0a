from random import Random

import numpy as np
from pyspark.sql.functions import col, lit, size, split

from salesflow.llm.token_counts import SegmentTree, apply_edits, count_tokens
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import sorted_rows

EDITS_SCHEMA = "doc_id bigint, edits array<struct<position: bigint, removed: bigint, inserted: string>>"
FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "the",
    "ing",
    "'s",
    "'",
    "s",
    "12",
    ".",
    "é",
    "你",
    " ",
]


def assert_tree_matches_text(serialized_tree, text, whole_text_ids):
    tree = SegmentTree.from_bytes(serialized_tree)
    start = 0
    for char_count, token_count in zip(
        tree.chars[tree.size :], tree.tokens[tree.size :]
    ):
        assert token_count == len(whole_text_ids(text[start : start + char_count]))
        start += char_count
    assert start == len(text)
    for sums in map(np.array, (tree.chars, tree.tokens)):
        assert (sums[1 : tree.size] == sums[2::2] + sums[3::2]).all()


def test_initial_counts_match_full_text_tokenization(spark, whole_text_ids):
    counts_df = count_tokens(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_TEXTS), "tree edits key n_tokens"
        )
    )
    expected = [
        (doc_id, len(whole_text_ids(text)), 0)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert (
        sorted_rows(counts_df.select("doc_id", "n_tokens", "reencoded_chars"))
        == expected
    )


def test_stored_trees_stay_consistent_across_random_edit_batches(
    spark, whole_text_ids, tmp_path
):
    rng = Random(1)

    def generate_text(*fragment_counts):
        return "".join(rng.choices(FRAGMENTS, k=rng.choice(fragment_counts)))

    texts = [generate_text(0, 3, 80, 400) for _ in range(300)]
    counts_df = count_tokens(documents(spark, texts))
    for batch in range(3):
        edits = [[] for _ in texts]
        for doc_id in rng.choices(range(len(texts)), k=2500):
            text = texts[doc_id]
            position = rng.randint(0, len(text))
            removed = rng.choice([0, 1, 2, 90])
            inserted = generate_text(0, 1, 1, 2, 150)
            texts[doc_id] = text[:position] + inserted + text[position + removed :]
            edits[doc_id].append((position, removed, inserted))
        counts_df.write.parquet(path := str(tmp_path / str(batch)))
        stored_df = spark.read.parquet(path)
        counts_df = apply_edits(
            stored_df.join(table(spark, EDITS_SCHEMA, enumerate(edits)), "doc_id")
        )
        for row in counts_df.collect():
            assert (row.text, row.n_tokens) == (
                texts[row.doc_id],
                len(whole_text_ids(row.text)),
            )
            assert_tree_matches_text(row.tree, row.text, whole_text_ids)


def test_edit_to_long_text_reencodes_only_nearby_characters(spark, whole_text_ids):
    edits_df = table(spark, EDITS_SCHEMA, [(0, [(700_000, 3, " new words ")])])
    row = apply_edits(
        count_tokens(documents(spark, [LONG_TEXT])).join(edits_df, "doc_id")
    ).first()
    assert row.n_tokens_before == len(whole_text_ids(LONG_TEXT))
    assert (
        row.n_tokens == len(whole_text_ids(row.text)) and 0 < row.reencoded_chars < 200
    )


def test_stored_tree_is_reused_unless_text_length_differs(spark):
    fake_tree = SegmentTree.from_leaves(np.array([[3], [77]])).to_bytes()
    df = documents(spark, ["cat", "a"]).withColumn("tree", lit(fake_tree))
    assert sorted_rows(apply_edits(df).select("doc_id", "n_tokens")) == [
        (0, 77),
        (1, 1),
    ]


def test_handles_null_and_out_of_range_edits(spark):
    cases = [
        ("a cat", None, "a cat"),
        ("a cat", [None, (None, 2, "x")], "a cat"),
        ("a cat", [(2, None, "big "), (0, 2, None)], "big cat"),
        ("a cat", [(-3, 4, "the"), (99, 5, "s"), (3, -2, "n")], "then cats"),
        ("a cat", [(0, 99, ""), (0, 0, "dog")], "dog"),
        (None, [(5, 5, "new")], "new"),
    ]
    df = table(
        spark,
        f"text string, {EDITS_SCHEMA}",
        [(text, None, edits) for text, edits, _ in cases],
    )
    edited_df = apply_edits(df).select(
        "text", col("n_tokens") == size(split("text", " "))
    )
    assert sorted_rows(edited_df) == sorted_rows(
        (expected, True) for _, _, expected in cases
    )


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(documents(spark, [])).isEmpty()
