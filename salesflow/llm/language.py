"""Language identification with support for multilingual documents.

Each language has a character n-gram distribution that assigns a likelihood to every word. A
document is modelled as a mixture of languages. Expectation-maximisation (EM) estimates the mixture
weights, and an additional language is selected only if its likelihood gain exceeds a penalty
(based on Lui, Lau and Baldwin, 2014).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, shiftright, struct

from salesflow.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from salesflow.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    map_batches,
    iter_text_chunks,
    text_or_empty,
    with_text_columns,
)
from salesflow.llm.words import SPACE, to_code_points, build_letter_table, split_words
from salesflow.storage.scratch import release, stage

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 16
_NUM_BUCKETS = _MAX_NGRAM_ORDER << _BUCKET_BITS
# 2^32 divided by the golden ratio, the standard multiplicative hashing constant.
_HASH_FACTOR = 0x9E3779B1
# Probability mass per language reserved for uniform smoothing, to cover unseen n-grams.
_UNSEEN_SHARE = 0.01
_EM_STEPS = 10
# Caps the size of the collected and broadcast model. Above 64 languages, each gets fewer buckets.
_MODEL_CELLS = 1 << 24
# Number of languages a task can process within its normal memory budget.
_LANGUAGE_BATCH_SIZE = 32

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed character n-grams, with one row per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Fit a character 1- to 4-gram model on the full `text` of rows with a non-null `lang`.

    Tasks aggregate into fixed-size arrays, so per-task shuffle size and model size do not grow
    with the corpus. Languages whose texts contain no letters are skipped, and an empty DataFrame
    produces an empty model.
    """
    labelled_df = documents.select(col("lang").cast("string"), text_or_empty()).dropna()
    counts_df = stage(
        map_batches(labelled_df, _count_ngrams, "lang string, bucket int, count double")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
    )
    num_languages = counts_df.select("lang").distinct().count()
    bucket_shift = min(
        (max(num_languages * _NUM_BUCKETS - 1, 0) // _MODEL_CELLS).bit_length(),
        _BUCKET_BITS,
    )
    table = (
        counts_df.groupBy("lang", shiftright("bucket", bucket_shift).alias("bucket"))
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
        .agg(collect_list(struct("bucket", "count")).alias("cells"))
        .toArrow()
        .sort_by("lang")
    )
    release(counts_df)

    log_probabilities = np.empty(
        (num_languages, _NUM_BUCKETS >> bucket_shift), np.float32
    )
    for row, bucket_counts in zip(log_probabilities, table["cells"]):
        dense_counts = np.bincount(
            bucket_counts.values.field("bucket"),
            bucket_counts.values.field("count"),
            len(row),
        )
        counts_by_order = dense_counts.reshape(_MAX_NGRAM_ORDER, -1)
        frequencies = counts_by_order / np.maximum(
            counts_by_order.sum(axis=1, keepdims=True), 1
        )
        row[:] = np.log(
            (1 - _UNSEEN_SHARE) * frequencies + _UNSEEN_SHARE / frequencies.shape[1]
        ).ravel()
    return LanguageModel(tuple(table["lang"].to_pylist()), log_probabilities)


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add or replace `lang_pred`, `score` and `languages`, computed only from the full `text`.

    `languages` lists the selected languages and their share of the words, sorted by descending
    share, then name. Each additional language must improve the log likelihood by more than
    `penalty * log(words + 1)`. `lang_pred` is the top language, and `score` is its share multiplied
    by its probability against the unselected languages. Null text, text without letters or an empty
    model yields 'und' with score 0 and no languages. All rows are preserved.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    chunk_bytes = CHUNK_BYTES // (1 + len(model.languages) // _LANGUAGE_BATCH_SIZE)
    return with_text_columns(
        documents,
        lambda texts: _infer(broadcast_model.value, texts, penalty),
        _RESULT_SCHEMA,
        chunk_bytes,
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language meets `min_score` and is in `languages`, if given.

    The default `min_score` keeps bilingual texts but drops those with no dominant language. Rows
    classified as 'und' are always dropped. Matching rows are returned unchanged.
    """
    predictions_df = identify_languages(
        documents.select(struct("*").alias("row"), "text"), model
    )
    is_allowed_language = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions_df.filter(
        is_allowed_language & (col("score") >= min_score)
    ).select("row.*")


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hash buckets, word indices) for the n-grams of each order.

    Letters are lowercased. Any other character is a boundary, which may start or end an n-gram.
    """
    space, empty = (pa.scalar(text, words.type) for text in (b" ", b""))
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(space, words, space, empty)
    )
    symbols = build_letter_table()[code_points]
    word_indices = parent_indices(offsets)
    is_letter = symbols != SPACE
    hashes, is_valid = symbols * _HASH_FACTOR, is_letter
    for order in range(_MAX_NGRAM_ORDER):
        if order:
            hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ symbols[order:]) * _HASH_FACTOR
            interior_masks = [
                is_letter[shift : shift + len(hashes)] for shift in range(1, order)
            ]
            is_valid = (
                np.logical_and.reduce(interior_masks)
                if interior_masks
                else is_letter[:-1] | is_letter[1:]
            )
        starts = np.flatnonzero(is_valid)
        buckets = (hashes[starts] >> 32 - _BUCKET_BITS).astype(np.intp)
        yield buckets + (order << _BUCKET_BITS), word_indices[starts]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS))
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in iter_text_chunks(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                words = split_words(chunk["text"])
                buckets, word_indices = map(
                    np.concatenate, zip(*_hash_ngrams(words.distinct))
                )
                word_counts = np.bincount(words.codes)[word_indices]
                counts[language.as_py()] += np.bincount(
                    buckets, word_counts, _NUM_BUCKETS
                )
            if len(counts) >= _LANGUAGE_BATCH_SIZE:
                yield from _flush_counts(counts)
    yield from _flush_counts(counts)


def _flush_counts(counts: dict[str, np.ndarray]) -> Iterator[Columns]:
    while counts:
        language, dense_counts = counts.popitem()
        buckets = np.flatnonzero(dense_counts)
        yield pa.repeat(language, len(buckets)), buckets, dense_counts[buckets]


@dataclass(frozen=True)
class _Bags:
    """Non-empty bags of words, with one `likelihoods` column per distinct (document, word) pair."""

    likelihoods: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` per document along the last axis."""
        return np.add.reduceat(values, lengths_to_offsets(self.sizes)[:-1], axis=-1)

    def take(self, doc_indices: np.ndarray) -> "_Bags":
        """Return the bags of words at the given document indices."""
        sizes = self.sizes[doc_indices]
        word_indices = concat_ranges(lengths_to_offsets(self.sizes)[doc_indices], sizes)
        return _Bags(
            self.likelihoods.take(word_indices, axis=1),
            self.counts[word_indices],
            sizes,
        )

    def fit(self, initial_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM and return mixture weights and log likelihoods. Zero initial weights stay zero."""
        weights = initial_weights.astype(np.float32)
        for _ in range(_EM_STEPS):
            joint = (
                np.repeat(weights / weights.sum(axis=0), self.sizes, axis=1)
                * self.likelihoods
            )
            mixture = joint.sum(axis=0)
            weights = self.sums(joint * (self.counts / mixture))
        return weights / weights.sum(axis=0), self.sums(
            self.counts * np.log(mixture, dtype=float)
        )


def _build_bags_of_words(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, _Bags]:
    """Return indices and bags for texts with letters. Likelihoods are scaled by each word's max."""
    words = split_words(texts)
    vocab_size = len(words.distinct)
    log_likelihoods = np.zeros((len(model.languages), vocab_size))
    has_letter = np.zeros(vocab_size, bool)
    for buckets, word_indices in _hash_ngrams(words.distinct):
        has_letter[word_indices] = True
        buckets //= _NUM_BUCKETS // model.log_probabilities.shape[1]
        for word_scores, log_probabilities in zip(
            log_likelihoods, model.log_probabilities
        ):
            word_scores += np.bincount(
                word_indices, log_probabilities[buckets], vocab_size
            )
    # Average across n-gram orders because they overlap. Clip to limit any one word's influence.
    log_ratios = np.maximum(
        (log_likelihoods - log_likelihoods.max(axis=0)) / _MAX_NGRAM_ORDER, -12
    )

    doc_word_keys = (parent_indices(words.offsets) * vocab_size + words.codes)[
        has_letter[words.codes]
    ]
    doc_word_keys, counts = np.unique(doc_word_keys, return_counts=True)
    doc_indices, word_codes = np.divmod(doc_word_keys, max(vocab_size, 1))
    valid_indices, sizes = np.unique(doc_indices, return_counts=True)
    likelihoods = np.exp(log_ratios, dtype=np.float32).take(word_codes, axis=1)
    return valid_indices, _Bags(likelihoods, counts.astype(np.float32), sizes)


def _select_languages(bags: _Bags, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's selected language weights and the score of its top language.

    Greedily add languages by their weight in the full mixture while the gain exceeds the penalty.
    """
    num_languages = len(bags.likelihoods)
    doc_indices = np.arange(len(bags.sizes))
    monolingual_loglik = bags.sums(np.log(bags.likelihoods) * bags.counts.astype(float))
    full_weights, full_loglik = bags.fit(np.ones((num_languages, len(doc_indices))))
    ranking = np.argsort(-full_weights, axis=0, kind="stable")
    min_gain = penalty * np.log1p(bags.sums(bags.counts))

    weights = np.zeros(full_weights.shape)
    weights[ranking[0], doc_indices] = 1
    best_loglik = monolingual_loglik[ranking[0], doc_indices]
    active_docs = doc_indices
    for candidates in ranking[1:]:
        # The full mixture's likelihood is an upper bound for any subset of languages.
        active_docs = active_docs[(full_loglik - best_loglik > min_gain)[active_docs]]
        if not len(active_docs):
            break
        is_selected = weights[:, active_docs] > 0
        is_selected[candidates[active_docs], np.arange(len(active_docs))] = True
        trial_weights, trial_loglik = bags.take(active_docs).fit(
            is_selected * full_weights[:, active_docs]
        )
        is_accepted = trial_loglik - best_loglik[active_docs] > min_gain[active_docs]
        active_docs = active_docs[is_accepted]
        weights[:, active_docs], best_loglik[active_docs] = (
            trial_weights[:, is_accepted],
            trial_loglik[is_accepted],
        )

    top_languages = weights.argmax(axis=0)
    unselected_loglik = np.logaddexp.reduce(
        np.where(weights > 0, -np.inf, monolingual_loglik), axis=0
    )
    confidence = np.exp(
        -np.logaddexp(
            0, unselected_loglik - monolingual_loglik[top_languages, doc_indices]
        )
    )
    return weights, np.minimum(weights[top_languages, doc_indices] * confidence, 1)


def _infer(model: LanguageModel, texts: pa.Array, penalty: float) -> Columns:
    weights = np.zeros((len(texts), len(model.languages)))
    scores = np.zeros(len(texts))
    if model.languages:
        valid_indices, bags = _build_bags_of_words(model, texts)
        if len(valid_indices):
            weights.T[:, valid_indices], scores[valid_indices] = _select_languages(
                bags, penalty
            )

    ranking = np.argsort(-weights, axis=1, kind="stable")
    sorted_weights = np.take_along_axis(weights, ranking, axis=1)
    is_selected = sorted_weights > 0
    labels = pa.array(model.languages, pa.string()).take(ranking[is_selected])
    offsets = lengths_to_offsets(is_selected.sum(axis=1))
    top_languages = labels.take(pa.array(offsets[:-1], mask=~is_selected.any(axis=1)))
    entries = pa.StructArray.from_arrays(
        [labels, sorted_weights[is_selected]], ["lang", "share"]
    )
    return (
        top_languages.fill_null(UNDETERMINED),
        scores,
        to_list_array(entries, offsets),
    )
