"""Toxicity tests. All insults, obfuscated variants and benign sentences are synthetic."""

from itertools import product
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from salesflow.llm import deobfuscation
from salesflow.llm.deobfuscation import (
    Deobfuscator,
    build_decoding_lattice,
    deobfuscate_texts,
)
from salesflow.llm.queries import toxicity_scores
from salesflow.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from salesflow.sources.tables import read_table
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import sorted_rows

HARMLESS = (
    "you are a the good little book will need three apples and more idioms for my student who "
    "is close to losing in this morning room"
).split()
INSULTS = ["idiot", "loser", "stupid", "moron"]
OBFUSCATED_TEXTS = {
    "you are a 1d10t": "you are a idiot",
    "L0$3R, the book": "loser, the book",
    "the s t u p i d room": "the stupid room",
    "my m.o.r.o.n. is close": "my moron. is close",
    "the stuuuupiiid student": "the stupid student",
    "you l 0 0 0 s e r": "you loser",
    "my g o o d id\u200biot": "my good idiot",
    "this stu pid morning": "this stupid morning",
}
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng, texts, labels = Random(1), [], []
    for doc_id in range(600):
        words = rng.choices(HARMLESS, k=20) + rng.choices(
            INSULTS, k=int(doc_id % 5 == 0)
        )
        texts.append(" ".join(rng.sample(words, len(words))))
        labels.append((doc_id, int(doc_id % 5 == 0)))
    for doc_id in range(600, 620):
        texts.append("the zebra is a stupid idiot")
        labels.append((doc_id, 1))
    labels += [(None, 1), (1, None), (0, 0), (9999, 1)]
    return fit_toxicity_model(
        documents(spark, texts), table(spark, LABELS_SCHEMA, labels)
    )


def collect_scores(spark, model, texts):
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, texts), "score toxic"), model
    )
    return [row.score for row in scored_df.orderBy("doc_id").select("score").collect()]


def test_restores_obfuscated_text_and_only_lowercases_plain_text(spark, model):
    plain_texts = [
        "The good little book will need 3 apples, in room 101!",
        "you are a\n\n(student)",
        "",
    ]
    expected = {
        **OBFUSCATED_TEXTS,
        **{text: text.lower() for text in plain_texts},
        None: "",
    }
    restored_df = deobfuscate_texts(documents(spark, expected), model.character_model)
    assert dict(restored_df.select("text", "restored").collect()) == expected


def test_rejoins_split_words_with_leetspeak_or_repeated_spaces(spark, model):
    expected = {
        "the stup 1d room": "the stupid room",
        "the stu p1d room": "the stupid room",
        "you l0 ser": "you loser",
        "you 10 53 r": "you loser",
        "this stu   pid morning": "this stupid morning",
        "    ".join("moron"): "moron",
        "       ".join("idiot"): "idiot",
        "you!! idiot!! | loser": "you!! idiot!! | loser",
        "the stupid room 10537": "the stupid room 10537",
    }
    restored_df = deobfuscate_texts(documents(spark, expected), model.character_model)
    assert dict(restored_df.select("text", "restored").collect()) == expected
    assert min(collect_scores(spark, model, expected)) > 0.9


@pytest.mark.parametrize(
    "span", ["1d10t", "l0o0ser", "g.o.0.d", "b00k!", "a 5 7", "li77le", "$$"]
)
def test_viterbi_finds_minimum_cost_path(model, span):
    costs = np.frombuffer(model.character_model, "<f4").reshape((32,) * 4)
    edit_costs = [deobfuscation._FIRST_EDIT_COST, deobfuscation._FURTHER_EDIT_COST]

    def compute_path_cost(edges):
        total, word, edited = 0.0, [], False
        for emitted, symbol, is_edit, fixed_cost in [*edges, (" ", 0, False, 0)]:
            if not emitted and not word:
                return np.inf
            total = total + fixed_cost + is_edit * edit_costs[edited]
            edited = edited or is_edit
            if emitted and (symbol or word):
                total += costs[(0, 0, 0, *word, symbol)[-4:]]
                word, edited = ([*word, symbol], edited) if symbol else ([], False)
        return total

    best_path = min(product(*build_decoding_lattice(span)), key=compute_path_cost)
    assert Deobfuscator(model.character_model).decode(span) == "".join(
        edge[0] for edge in best_path
    )


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    scores = collect_scores(spark, model, OBFUSCATED_TEXTS)
    assert (
        scores == collect_scores(spark, model, OBFUSCATED_TEXTS.values())
        and min(scores) > 0.9
    )
    assert (
        max(
            collect_scores(
                spark, model, ["idioms for my student", "close to losing more"]
            )
        )
        < 0.1
    )


def test_benign_word_in_duplicated_toxic_text_scores_low(spark, model):
    assert collect_scores(spark, model, ["the zebra"])[0] < 0.1


def random_words(rng, count):
    return ["".join(rng.sample(ascii_lowercase, 12)) for _ in range(count)]


def fit_model(spark, toxic_texts, clean_texts):
    labels_df = table(
        spark, LABELS_SCHEMA, enumerate([1] * len(toxic_texts) + [0] * len(clean_texts))
    )
    return fit_toxicity_model(documents(spark, toxic_texts + clean_texts), labels_df)


def test_duplicates_of_long_toxic_text_do_not_displace_insults_from_lexicon(spark):
    rng = Random(2)
    benign_words = random_words(rng, 1000)
    suffixes = [""] * 100 + rng.choices(HARMLESS, k=100)
    duplicates = [" ".join([*benign_words, "idiot", suffix]) for suffix in suffixes]
    toxic_texts = [
        " ".join([*rng.choices(HARMLESS, k=20), insult]) for insult in INSULTS * 30
    ]
    clean_texts = [" ".join(rng.choices(HARMLESS, k=40)) for _ in range(6000)]
    fitted_model = fit_model(spark, toxic_texts + duplicates, clean_texts)
    assert (
        min(
            collect_scores(
                spark, fitted_model, [f"you are a {insult}" for insult in INSULTS]
            )
        )
        > 0.9
    )
    assert max(collect_scores(spark, fitted_model, benign_words)) < 0.5
    merged_text = " ".join([*benign_words, "idiot", *sorted(set(suffixes))])
    assert (
        fitted_model.lexicon.cues.keys()
        == fit_model(
            spark, [*toxic_texts, merged_text], clean_texts
        ).lexicon.cues.keys()
    )


def test_lexicon_includes_every_stem_with_sufficient_support(spark):
    rng, toxic_texts = Random(3), []
    insults = random_words(rng, 1200)
    for _ in range(15):
        rng.shuffle(insults)
        toxic_texts += [
            " ".join(insults[start : start + 20])
            for start in range(0, len(insults), 20)
        ]
    clean_texts = [" ".join(rng.choices(HARMLESS, k=40)) for _ in range(2000)]
    lexicon = fit_model(spark, toxic_texts, clean_texts).lexicon
    assert lexicon.features([f"{insult} " for insult in insults]).any(
        axis=1
    ).sum() == len(insults)


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_score, toxic_score = collect_scores(
        spark, model, [LONG_TEXT, f"{LONG_TEXT} you stup1d 1diot, you l0ser"]
    )
    assert clean_score < 0.1 and toxic_score > 0.5


def test_edge_case_texts_get_baseline_score(spark, model):
    (score,) = set(collect_scores(spark, model, EDGE_CASE_TEXTS))
    assert 0 < score < 0.1


def test_filtering_keeps_clean_rows_unchanged(spark, model):
    df = with_conflicting_columns(
        documents(spark, ["a good book", None, "you m0r0n"]), "score row"
    )
    assert sorted_rows(drop_toxic(df.union(df), model)) == sorted_rows(
        sorted_rows(df)[:2] * 2
    )


@pytest.mark.parametrize(
    "texts, labels", [([], []), (["a b", None], []), (["a b", ""], [(0, 0)])]
)
def test_model_fitted_without_toxic_examples_predicts_non_toxic(spark, texts, labels):
    baseline_model = fit_toxicity_model(
        documents(spark, texts), table(spark, LABELS_SCHEMA, labels)
    )
    assert collect_scores(spark, baseline_model, []) == []
    assert 0 < collect_scores(spark, baseline_model, ["you 1d10t"])[0] < 0.5


def test_held_out_recall_and_precision_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    sums = [F.sum(col("toxic") * col("predicted")), F.sum("toxic"), F.sum("predicted")]
    true_positives, toxic_count, flagged_count = (
        scored_df.filter("held_out").agg(*sums).first()
    )
    assert (
        toxic_count > 50
        and true_positives > 0.9 * toxic_count
        and true_positives > 0.95 * flagged_count
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = read_table(spark, small_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    expected = sorted_rows(toxicity_scores(spark, small_dir))
    assert sorted_rows(toxicity_scores(spark, str(tmp_path))) == expected
