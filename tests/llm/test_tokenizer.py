import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesflow.errors import ConfigurationError
from salesflow.llm import tokenizer
from salesflow.llm.tasks import iter_text_chunks, with_text_columns
from salesflow.llm.tokenizer import DEFAULT_TOKENIZER, Encoder, broadcast_vocabulary
from salesflow.llm.words import split_words
from tests.llm.support import EDGE_CASE_TEXTS

EDGE_CASE_TEXT_LISTS = st.lists(
    st.text("ab's1.é你   \n\t  　\x85\x1c", max_size=24), min_size=1
)


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return Encoder((tokenizer_dir / DEFAULT_TOKENIZER).read_bytes())


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(deadline=None, derandomize=True)
@given(EDGE_CASE_TEXT_LISTS)
def test_split_words_round_trips_to_original_texts(texts):
    words = split_words(pa.array(["sliced away", *texts])[1:])
    pieces = words.distinct.take(words.codes).to_pylist()
    joined = [
        b"".join(pieces[start:end]).decode()
        for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert joined == texts


@settings(deadline=None, derandomize=True, max_examples=400)
@given(EDGE_CASE_TEXT_LISTS)
def test_cached_word_encoding_matches_full_text_tokenization(
    encoder, whole_text_ids, texts
):
    assert encode_to_lists(encoder, texts) == list(map(whole_text_ids, texts))


def test_cache_eviction_does_not_change_token_ids(encoder, whole_text_ids, monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMORY_BYTES", 500)
    for text in EDGE_CASE_TEXTS[1:] * 2:
        assert encode_to_lists(encoder, [text]) == [whole_text_ids(text)]


def test_rejects_tokenizer_with_normalizer(tokenizer_dir):
    with pytest.raises(ConfigurationError, match="byte-level"):
        Encoder((tokenizer_dir / "word_bpe_49k.json").read_bytes())


def test_broadcast_vocabulary_requires_path_or_tokenizer_dir(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError, match="TOKENIZER_DIR"):
        broadcast_vocabulary(spark, None, DEFAULT_TOKENIZER)


def test_chunks_are_bounded_and_keep_every_row():
    texts = ["x" * size for size in (0, 4, 4, 4, 50, 0, 1, 9, 9)]
    chunks = [
        c["text"].to_pylist()
        for c in iter_text_chunks([pa.record_batch({"text": texts})], 10)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1])) <= 10 for chunk in chunks)


def test_invalid_utf8_is_replaced_before_reaching_python(spark):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    result_df = with_text_columns(
        invalid_df, lambda texts: [texts.to_pylist()], "seen string"
    )
    assert result_df.first().seen == "a�b"
