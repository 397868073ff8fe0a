"""Tests for language identification, using three synthetic languages with distinct syllables."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, expr, when

from salesflow.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from salesflow.llm.queries import document_languages
from salesflow.sources.tables import read_table
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import sorted_rows, explain_plan

SYLLABLES = {
    "aa": "ka ta na mi ru ko shi".split(),
    "bb": "sch ung ber ein ach keit".split(),
    "cc": "пре сто ва ни ко ль".split(),
}


def generate_text(rng, **word_counts):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for language, count in word_counts.items()
        for _ in range(count)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (lang, generate_text(rng, **{lang: 200}))
        for lang in SYLLABLES
        for _ in range(5)
    ]
    rows += [(None, "unlabelled text"), ("aa", None), ("zz", "123 !")]
    return fit_language_model(table(spark, "lang string, text string", rows))


def collect_language_predictions(spark, model, texts, **options):
    return (
        identify_languages(documents(spark, texts), model, **options)
        .orderBy("doc_id")
        .collect()
    )


def test_training_ignores_languages_without_alphabetic_text(model):
    assert model.languages == ("aa", "bb", "cc")


def test_detects_languages_and_proportions_in_mixed_text(spark, model):
    mixtures = [{"aa": 100}, {"bb": 70, "aa": 30}, {"cc": 50, "aa": 30, "bb": 20}]
    mixtures.append({"cc": 95, "bb": 5})
    rows = collect_language_predictions(
        spark, model, [generate_text(Random(2), **counts) for counts in mixtures]
    )
    for row, counts in zip(rows, mixtures):
        assert [entry.lang for entry in row.languages] == list(counts)
        shares = [count / 100 for count in counts.values()]
        assert [entry.share for entry in row.languages] == pytest.approx(
            shares, abs=0.01
        )
        assert (row.lang_pred, row.score) == (
            next(iter(counts)),
            pytest.approx(shares[0], abs=0.01),
        )


def test_penalty_suppresses_language_of_single_foreign_word(spark, model):
    text = generate_text(Random(3), aa=300, bb=1)
    assert len(collect_language_predictions(spark, model, [text])[0].languages) == 1
    assert (
        len(
            collect_language_predictions(spark, model, [text], penalty=0.1)[0].languages
        )
        == 2
    )


def test_long_text_is_scored_without_truncation(spark, model):
    (row,) = collect_language_predictions(
        spark, model, [generate_text(Random(4), aa=60_000, bb=90_000)]
    )
    assert row.lang_pred == "bb" and row.score == pytest.approx(0.6, abs=0.01)


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    result = identify_languages(
        with_conflicting_columns(documents(spark, texts), "lang score languages"), model
    )
    assert result.count() == len(texts)
    for row in result.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.languages) == ("und", 0, [])


def test_handles_empty_training_corpus_and_empty_input(spark, model):
    empty_model = fit_language_model(table(spark, "lang string, text string", []))
    assert (
        collect_language_predictions(spark, empty_model, ["some text"])[0].lang_pred
        == "und"
    )
    assert collect_language_predictions(spark, model, []) == []


def test_model_size_is_bounded_with_many_languages(spark):
    rows = [(f"l{index:03d}", chr(0x4E00 + index) * 5) for index in range(300)]
    large_model = fit_language_model(
        table(spark, "lang string, text string", rows).coalesce(2)
    )
    assert (
        len(large_model.languages) == 300
        and large_model.log_probabilities.nbytes <= 64 << 20
    )
    predictions = collect_language_predictions(
        spark, large_model, [text for _, text in rows]
    )
    assert tuple(row.lang_pred for row in predictions) == large_model.languages


def test_filter_keeps_rows_with_dominant_language_unchanged(spark, model):
    rng = Random(5)
    bilingual = generate_text(rng, bb=30, cc=30)
    trilingual = generate_text(rng, aa=30, bb=30, cc=30)
    texts = [generate_text(rng, aa=9), bilingual, trilingual, "1"]
    df = with_conflicting_columns(documents(spark, texts), "score row lang_pred")
    filtered_df = filter_by_language(df, model)
    assert sorted_rows(filtered_df) == sorted_rows(df)[:2]
    assert explain_plan(filtered_df).count(") ArrowEvalPython") == 1
    assert (
        sorted_rows(filter_by_language(df, model, languages=["aa"]))
        == sorted_rows(df)[:1]
    )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels = read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    held_out = (
        document_languages(spark, medium_dir).join(labels, "doc_id").filter("held_out")
    )
    row_count, accuracy = held_out.agg(
        F.count("*"), avg(expr("int(lang = lang_pred)"))
    ).first()
    assert row_count > 200 and accuracy > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    relabelled = when(is_held_out, "xx").otherwise(col("lang"))
    corpus = read_table(spark, small_dir, "documents").withColumn("lang", relabelled)
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    expected = sorted_rows(document_languages(spark, small_dir))
    assert sorted_rows(document_languages(spark, str(tmp_path))) == expected
