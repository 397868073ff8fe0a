"""Toxicity scoring for deobfuscated text.

A few insults make a text toxic regardless of its other content. The model is therefore a small
lexicon of cues (predictive word stems learned from labelled documents) and a logistic regression
on the strength, amount and density of cues in the deobfuscated text.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    least,
    length,
    lit,
    sequence,
    split,
    struct,
    trim,
    xxhash64,
)

from salesflow.llm.deobfuscation import fit_character_model, load_deobfuscator
from salesflow.llm.ragged import lengths_to_offsets
from salesflow.llm.simhash import cluster_by_simhash
from salesflow.llm.tasks import with_text_columns
from salesflow.llm.words import (
    SPACE,
    to_code_points,
    from_code_points,
    build_letter_table,
)
from salesflow.operators.joins import lookup_join
from salesflow.storage.scratch import release, stage, stage_and_measure, stage_result

_MIN_STEM, _MAX_STEM = 3, 12
# Longer stems are less likely to match a harmless word by chance. For ranking, each letter up to
# this length boosts a stem's evidence by this fraction.
_SAFE_STEM, _LETTER_BONUS = 7, 0.01
_FEATURES = ("strength", "amount", "density")
_RIDGE_PENALTY = 0.5
_NEWTON_STEPS = 30


class Lexicon:
    """Cues and the probability that each indicates toxicity.

    A cue matches as a word prefix. A cue with a trailing space matches only the whole word.
    """

    def __init__(self, cues: Mapping[str, float]):
        self.cues = dict(cues)
        self._automaton = ahocorasick.Automaton()
        for cue in cues:
            self._automaton.add_word(f" {cue}", cue)
        self._automaton.make_automaton()

    def features(self, texts: list[str]) -> np.ndarray:
        """Compute `_FEATURES` for each text, or zeros if no cue matches.

        Every word in the input must be followed by exactly one space.
        """
        raw_features = np.zeros((len(texts), len(_FEATURES)))
        for i, text in enumerate(texts if self.cues else ()):
            if cue_counts := Counter(
                cue for _, cue in self._automaton.iter(f" {text}")
            ):
                strength = -sum(math.log1p(-self.cues[cue]) for cue in cue_counts)
                amount = sum(
                    self.cues[cue] * count for cue, count in cue_counts.items()
                )
                raw_features[i] = strength, amount, 100 * amount / text.count(" ")
        return np.log1p(raw_features)


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, a cue lexicon and logistic regression weights (intercept first)."""

    character_model: bytes
    lexicon: Lexicon
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each non-null text is toxic."""
        features = self.lexicon.features(
            _extract_deobfuscated_words(self.character_model, texts)
        )
        return _sigmoid(self.weights[0] + (features * self.weights[1:]).sum(axis=1))


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> ToxicityModel:
    """Fit the character model on all texts, and the classifier on `labels` (doc_id, toxic).

    At most `max_labelled` labelled ids are sampled by hash. Label rows with nulls are ignored, and
    an id with conflicting labels is treated as toxic. Unless both classes are present, the lexicon
    is empty and all texts get the same score, which is below 0.5 unless the examples are toxic.
    Exact and near-duplicates with the same label count as one document during cue selection.
    """
    character_model = fit_character_model(documents)
    model_bc = documents.sparkSession.sparkContext.broadcast(character_model)
    sampled_labels = (
        labels.select("doc_id", (col("toxic").cast("int") != 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = stage(
        with_text_columns(
            labelled,
            lambda texts: [_extract_deobfuscated_words(model_bc.value, texts)],
            "text string",
        )
    )
    lexicon = _fit_lexicon(examples)
    weights = _fit_weights(examples, lexicon)
    release(examples)
    return ToxicityModel(character_model, lexicon, weights)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score`, a value from 0 to 1 computed only from the row's full `text`.

    Null and empty texts score the same as texts without cues. All rows are preserved, including
    duplicates.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        documents, lambda texts: [model_bc.value.score(texts)], "score double"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    scored = score_toxicity(documents.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("score") < threshold).select("row.*")


def _extract_deobfuscated_words(character_model: bytes, texts: pa.Array) -> list[str]:
    """Deobfuscate each text and reduce it to lowercase letter runs, each followed by one space."""
    deobfuscated = [
        f"{text} " for text in load_deobfuscator(character_model).restore(texts)
    ]
    code_points, offsets = to_code_points(pa.array(deobfuscated))
    letters = build_letter_table()[code_points]
    keep_mask = letters != SPACE
    keep_mask[1:] |= letters[:-1] != SPACE
    words, offsets = (
        from_code_points(letters[keep_mask]),
        lengths_to_offsets(keep_mask)[offsets],
    )
    return [words[start:end] for start, end in zip(offsets, offsets[1:])]


def _get_distinct_words_per_group(examples: DataFrame) -> DataFrame:
    """Return distinct (group, toxic, word) rows, grouping exact and near-duplicate documents."""
    keyed = examples.withColumn("doc_id", xxhash64("doc_id"))
    groups = (
        cluster_by_simhash(keyed)
        .groupBy("doc_id")
        .agg(F.min("component_id").alias("group"))
    )
    distinct_words = array_remove(array_distinct(split("text", " ")), "")
    grouped = keyed.join(broadcast(groups), "doc_id")
    return grouped.select(
        "group", "toxic", explode(distinct_words).alias("word")
    ).distinct()


def _fit_lexicon(examples: DataFrame) -> Lexicon:
    """Fit the lexicon, counting a stem once per distinct matching word in each duplicate group."""
    words = stage_result(lambda: _get_distinct_words_per_group(examples))
    word_counts, totals = stage_and_measure(
        words.groupBy("word").agg(
            count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean")
        ),
        toxic=F.sum("toxic"),
        clean=F.sum("clean"),
    )
    if not totals["toxic"] or not totals["clean"]:
        release(words, word_counts)
        return Lexicon({})
    prior = totals["toxic"] / (totals["toxic"] + totals["clean"])
    # The log-likelihood ratio (LLR) that one of this many words can reach by chance.
    noise_llr = math.log(totals["toxic"] + totals["clean"])

    capped_length = least(length(trim("stem")), lit(_SAFE_STEM))
    sort_keys = [(col("evidence") * (1 + _LETTER_BONUS * capped_length)).desc(), "stem"]
    toxic_rate, llr = _score_stem(col("toxic"), col("clean"), prior, F.log)
    candidates = stage(
        _with_stems(word_counts)
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((toxic_rate > max(0.5, prior)) & (llr > noise_llr / 2))
        .select("stem", "clean", llr.alias("evidence"))
    )
    occurrences = (
        lookup_join(_with_stems(words.filter("toxic")), candidates, ["stem"], "inner")
        .groupBy("stem", "clean", "evidence")
        .agg(collect_set(array("group", xxhash64("word"))).alias("places"))
        .orderBy(*sort_keys)
        .select("stem", "clean", "places")
    )
    # Stream the candidates so the driver holds only one partition at a time.
    cues = _fit_cue_weights(occurrences.toLocalIterator(), prior, noise_llr)
    release(words, word_counts, candidates)
    return Lexicon(cues)


def _with_stems(words: DataFrame) -> DataFrame:
    """Explode each word into prefix stems. A short word's last stem is the word plus a space."""
    padded_len = length("word") + 1
    lengths = sequence(
        least(padded_len, lit(_MIN_STEM)), least(padded_len, lit(_MAX_STEM))
    )
    stems = words.withColumn("length", explode(lengths))
    return stems.withColumn("stem", expr("left(concat(word, ' '), length)"))


def _score_stem(toxic_count, clean_count, prior: float, log=math.log):
    """Return a stem's smoothed toxic rate and its log-likelihood ratio against `prior`."""
    rate = (toxic_count + prior) / (toxic_count + clean_count + 1)
    return rate, toxic_count * log(rate / prior) + clean_count * log(
        (1 - rate) / (1 - prior)
    )


def _fit_cue_weights(
    candidates: Iterable[Row], prior: float, noise_llr: float
) -> dict[str, float]:
    """Greedily select and weight cues, strongest first, by their incremental evidence.

    Words already matched by a stronger cue are excluded. Documents with the same set of already
    matched words count once: a rare harmless word in a widely quoted toxic text appears only in
    toxic documents, but always co-occurs with the same insults.
    """
    cues: dict[str, float] = {}
    matched: dict[int, frozenset[int]] = {}
    for stem, clean_count, occurrences in candidates:
        occurrences = [
            (doc, word) for doc, word in occurrences if word not in matched.get(doc, ())
        ]
        contexts = {(matched.get(doc, doc), word) for doc, word in occurrences}
        toxic_rate, llr = _score_stem(len(contexts), clean_count, prior)
        if toxic_rate > max(0.5, prior) and llr > noise_llr / 2:
            cues[stem] = toxic_rate * float(_sigmoid(llr - noise_llr))
            for doc, word in occurrences:
                matched[doc] = matched.get(doc, frozenset()) | {word}
    return cues


def _fit_weights(examples: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Fit a ridge logistic regression on the three lexicon features using Newton's method."""
    features_df = with_text_columns(
        examples,
        lambda texts: list(lexicon.features(texts.to_pylist()).T.copy()),
        ", ".join(f"{name} double" for name in _FEATURES),
    )
    table = features_df.groupBy("toxic", *_FEATURES).count().toArrow()
    # Add one clean pseudo-example without cues, so the model defaults to non-toxic.
    rows = np.vstack([np.column_stack(table.columns), [0] * (1 + len(_FEATURES)) + [1]])
    rows = rows[np.lexsort(rows.T)]
    labels, counts = rows[:, 0], rows[:, -1]
    inputs = np.column_stack([np.ones(len(rows)), rows[:, 1:-1]])
    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(inputs @ weights)
        gradient = (
            inputs.T @ (counts * (probabilities - labels)) + _RIDGE_PENALTY * weights
        )
        hessian = inputs.T * (counts * probabilities * (1 - probabilities)) @ inputs
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        weights -= step / max(1, np.abs(step).max())
    return weights


def _sigmoid(values: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
