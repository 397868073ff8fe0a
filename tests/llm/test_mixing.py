import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from salesflow.llm.mixing import SourceMixture, mix_sources, permute_index
from salesflow.llm.queries import source_mix
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
)
from tests.support import sorted_rows, explain_plan, read_table_rows

CORPUS_SCHEMA = "doc_id bigint, source string, text string"


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    targets, total = {}, sum(sizes.values())
    while True:
        scale = (total - sum(targets.values())) / (sum(weights.values()) or 1)
        capped = [
            name for name, weight in weights.items() if scale * weight > 3 * sizes[name]
        ]
        if not capped:
            return targets | {name: scale * weight for name, weight in weights.items()}
        for name in capped:
            targets[name] = 3 * sizes[name]
            del weights[name]


def assert_meets_targets(result, rows):
    sizes, sampled_counts = Counter(), Counter()
    for _, source, text in rows:
        sizes[source] += len(split_words(text))
    targets, result = reference_targets(sizes), result.collect()
    expected = [
        (doc_id, len(split_words(text)), sizes[source]) for doc_id, source, text in rows
    ]
    assert sorted_rows(row[:3] for row in result) == sorted_rows(expected)
    for row in result:
        assert row.target == pytest.approx(targets[row.source])
        epochs = row.target / (row.source_size or 1)
        assert int(epochs) * row.size <= row.taken <= min(int(epochs) + 1, 3) * row.size
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows():
    """Generate corpus rows in which each word encodes its source, document ID and position."""
    rng = Random(1)
    sources = rng.choices(["B", "a", "é", "hot", None], [1, 8, 10, 60, 20], k=400)
    return [
        (
            doc_id,
            source,
            "\n ".join(f"{source}/{doc_id}/{i}" for i in range(rng.randint(0, 90))),
        )
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(
        table(spark, CORPUS_SCHEMA, rows), (5, 2, 1), block_tokens=8, shard_slots=20
    )


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permute_index_produces_uncorrelated_permutations(spark, size):
    permutations = [permute_index(col("id"), lit(size), lit(key)) for key in (1, 2)]
    first, second = np.array(spark.range(size).select(*permutations).collect()).T
    assert sorted(first) == sorted(second) == list(range(size))
    if size == 1000:
        correlations = np.corrcoef([first, second, np.roll(first, 1), range(size)])
        assert np.abs(correlations - np.eye(4)).max() < 0.12


def test_every_source_meets_its_token_target(mix, rows):
    assert_meets_targets(mix.taken_per_document(), rows)
    assert mix.sources.where("target = 3 * source_size").count() >= 1


def test_source_counts_per_shard_have_multinomial_variance(mix):
    slots = mix.spans.select("shard", "slot", "source_no").distinct().toPandas()
    assert sorted(slots.shard * 20 + slots.slot) == list(range(len(slots)))
    counts = slots[slots.shard < slots.shard.max()].value_counts(["shard", "source_no"])
    counts = counts.unstack(fill_value=0)
    shares = counts.mean() / 20
    assert (counts.var() / (20 * shares * (1 - shares))).between(0.6, 1.5).all()


def test_blocks_and_documents_contain_exactly_the_sampled_words(spark, mix, rows):
    corpus = table(spark, CORPUS_SCHEMA, rows)
    blocks = mix.blocks(corpus).collect()
    for source_no, name in mix.sources.select("source_no", "source").collect():
        packed = [
            word
            for _, source, text in rows
            if source == name
            for word in split_words(text)
        ]
        source_blocks = [
            block.tokens for block in blocks if block.source_no == source_no
        ]
        assert sum(len(tokens) < 8 for tokens in source_blocks) <= 3
        for tokens in source_blocks:
            start = packed.index(tokens[0])
            assert start % 8 == 0 and tokens == packed[start : start + len(tokens)]

    block_word_counts = Counter(word for block in blocks for word in block.tokens)
    texts = [row.text for row in mix.documents(corpus).collect()]
    assert (
        Counter(word for text in texts for word in split_words(text))
        == block_word_counts
    )
    sampled_counts = (
        mix.taken_per_document().where("taken > 0").select("doc_id", "taken")
    )
    words_per_document = Counter(
        int(word.split("/")[1]) for word in block_word_counts.elements()
    )
    assert words_per_document == dict(sampled_counts.collect())


@pytest.mark.parametrize("fetch", [SourceMixture.blocks, SourceMixture.documents])
def test_join_with_sampled_spans_shuffles_text_once(
    spark, mix, rows, no_broadcast, fetch
):
    plan = explain_plan(fetch(mix, table(spark, CORPUS_SCHEMA, rows)))
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert (
        sum(bool(re.search(r"(row|text)#", columns)) for columns in shuffle_inputs) == 1
    )


def test_mix_is_deterministic_for_a_given_seed(spark, mix, rows, no_broadcast):
    def compute_spans(seed):
        corpus = table(spark, CORPUS_SCHEMA, rows[::-1]).repartition(7)
        return mix_sources(
            corpus, (5, 2, 1), block_tokens=8, shard_slots=20, seed=seed
        ).spans

    columns = ["shard", "slot", "doc_id", "start", "length"]
    assert sorted_rows(compute_spans(0).select(columns)) == sorted_rows(
        mix.spans.select(columns)
    )
    assert sorted_rows(compute_spans(1).select(columns)) != sorted_rows(
        mix.spans.select(columns)
    )


def test_edge_case_rows_are_treated_as_regular_documents(spark):
    rows = [
        (key, [None, "", "x"][key % 3], text)
        for key, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [*rows, (None, "x", "no id"), (None, "x", "nor here")]
    rows += [(1, "long", LONG_TEXT), (2, "z", "")]
    corpus = with_conflicting_columns(
        table(spark, CORPUS_SCHEMA, rows), "size taken identity row epoch first spans"
    )
    mix = mix_sources(corpus, (5, 2, 1))
    assert_meets_targets(mix.taken_per_document(), rows)
    mixed_df = mix.documents(corpus)
    assert mixed_df.columns == corpus.columns
    (total_sampled,) = mix.taken_per_document().agg(F.sum("taken")).first()
    assert (
        sum(len(split_words(row.text)) for row in mixed_df.collect()) == total_sampled
    )


def test_named_weights_exclude_unlisted_sources(spark, rows):
    mix = mix_sources(
        table(spark, CORPUS_SCHEMA, rows), {"hot": 3, None: 1}, total_share=0.5
    )
    sampled_counts = dict(
        mix.taken_per_document().groupBy("source").sum("taken").collect()
    )
    token_budget = sum(len(split_words(text)) for *_, text in rows) / 2
    expected = {
        "hot": token_budget * 0.75,
        None: token_budget / 4,
        "a": 0,
        "B": 0,
        "é": 0,
    }
    assert sampled_counts == pytest.approx(expected, abs=0.5)


@pytest.mark.parametrize(
    "rows", [[], [(1, "a", None), (2, "b", " ")]], ids=["no rows", "no words"]
)
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = mix_sources(table(spark, CORPUS_SCHEMA, rows), (5, 2, 1))
    assert mix.spans.isEmpty()
    assert_meets_targets(mix.taken_per_document(), rows)


def test_sample_corpus_is_mixed_without_python_udfs(spark, medium_dir):
    result = source_mix(spark, medium_dir)
    assert not any(
        term in explain_plan(result) for term in ("Python", "Arrow", "Pandas", "RDD")
    )
    rows = [
        (doc_id, source, text)
        for doc_id, text, _, source, _ in read_table_rows(medium_dir, "documents")
    ]
    assert_meets_targets(result, rows)
