"""Test the corpus pipeline on the sample documents plus a few synthetic ones."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, regexp_count

import corpus_pipeline
from salesflow.llm.simhash import cluster_by_simhash
from salesflow.sources.tables import read_table
from salesflow.storage.scratch import stage
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
DISGUISED = 10**6
NO_LETTERS = 10**6 + 1
NEAR_COPY = 10**6 + 2


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


@pytest.fixture(scope="module")
def steps(spark, medium_dir):
    """Return the input DataFrame followed by the output of each pipeline stage."""
    corpus_df = read_table(spark, medium_dir, "documents")
    clean_df = corpus_df.join(
        read_table(spark, medium_dir, "labels").filter("toxic = 0"), "doc_id"
    )
    longest_text = clean_df.orderBy(desc("n_chars")).first().text
    synthetic_texts = {
        DISGUISED: "The l0$er and the s t u p i d cl0wn is d1sgust1ng.",
        NO_LETTERS: "12345 ... 678",
        NEAR_COPY: f"{longest_text} the",
    }
    rows = [
        (doc_id, text, "en", "src0", len(text))
        for doc_id, text in synthetic_texts.items()
    ]
    results = [corpus_df.union(table(spark, DOCUMENTS_SCHEMA, rows))]
    for _, apply_stage in corpus_pipeline.STAGES:
        results.append(stage(apply_stage(spark, results[-1], medium_dir)))
    return results


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(
    spark, steps, medium_dir
):
    labels_df = read_table(spark, medium_dir, "labels")
    removed = ids(steps[0]) - ids(steps[1])
    toxic = ids(labels_df.filter("toxic = 1"))
    clean = ids(labels_df.filter("toxic = 0"))
    assert DISGUISED in removed
    assert len(toxic & removed) > 0.85 * len(toxic) and len(
        clean & removed
    ) < 0.02 * len(clean)


def test_language_filter_drops_only_documents_without_a_language(steps):
    assert ids(steps[1]) - ids(steps[2]) == {NO_LETTERS}


def test_deduplication_keeps_one_document_per_cluster(steps):
    assert NEAR_COPY in ids(steps[2]) - ids(steps[3])
    assert ids(steps[3]) == {
        row.component_id for row in cluster_by_simhash(steps[2]).collect()
    }
    assert steps[3].exceptAll(steps[0]).isEmpty()


def test_mixing_reweights_sources_and_preserves_total_word_count(steps):
    word_count = F.sum(regexp_count("text", lit(r"\S+")))
    before, after = (
        dict(df.groupBy("source").agg(word_count).collect()) for df in steps[3:5]
    )
    assert sum(after.values()) == pytest.approx(sum(before.values()), abs=len(before))
    assert after["src1"] == pytest.approx(2 * after["src10"], abs=2)
    assert after["src0"] > before["src0"] and ids(steps[4]) < ids(steps[3])
    assert steps[4].filter("n_chars <> length(text)").isEmpty()


def test_every_mixed_row_is_encoded(steps):
    assert all(df.dtypes == steps[0].dtypes for df in steps[:-1])
    first_samples_df = steps[5].filter("sample = 1 AND round_trip").select("doc_id")
    assert sorted_rows(first_samples_df) == sorted_rows(steps[4].select("doc_id"))


@pytest.mark.parametrize("name, apply_stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, small_dir, name, apply_stage):
    rows = [
        (doc_id, text, ["en", None][doc_id % 2], None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    input_df = table(spark, DOCUMENTS_SCHEMA, [*rows, *rows, (None,) * 5])
    input_df = with_conflicting_columns(
        input_df, "score toxic row fingerprint size ids"
    )
    result_df = apply_stage(spark, input_df, small_dir)
    assert 6 in ids(result_df)
    assert name == "sentencepiece" or result_df.dtypes == input_df.dtypes


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, "doc_id bigint, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
