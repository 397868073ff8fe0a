"""Encode text as token ids using a `tokenizers` vocabulary file."""

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from salesflow.errors import ConfigurationError
from salesflow.llm.ragged import to_binary_array, to_byte_lists, lengths_to_offsets
from salesflow.llm.words import begins_word, split_words

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ID_BYTES = 4
# Size limit of the word-to-token-ids cache in each Python worker.
_MEMORY_BYTES = 64 << 20
_WORDS_PER_CALL = 128


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast:
    """Broadcast the bytes of a vocabulary file so executors do not need a local copy.

    If `path` is None, read `default_name` from the TOKENIZER_DIR directory.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            "pass the path of a vocabulary file, or set TOKENIZER_DIR"
        )
    vocab_path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    return spark.sparkContext.broadcast(vocab_path.read_bytes())


class Encoder:
    """A byte-level tokenizer that caches token ids per word.

    The output matches encoding each full text without adding special tokens. Special token strings
    that appear in the input are treated as plain text.
    """

    def __init__(self, vocabulary: bytes):
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if not _splits_at_words(self._tokenizer):
            raise ConfigurationError(
                "expected a byte-level tokenizer that does not normalise"
            )
        # In a byte-level vocabulary, each character of a token represents one byte.
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._known: list[pa.RecordBatch] = []

    def ids(self, text: str) -> list[int]:
        """Return the token ids of a single short text."""
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a flat array of token ids and per-text offsets."""
        words = split_words(texts)
        data, word_offsets = to_byte_lists(
            self._packed_ids(words.distinct).take(words.codes)
        )
        return data.view("<u4"), word_offsets[words.offsets] // _ID_BYTES

    def count(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each distinct word produced by `split_words`."""
        return pc.binary_length(self._packed_ids(words)).to_numpy() // _ID_BYTES

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's token ids as packed 32-bit integers."""
        hit_indices = [np.empty(0, np.int32)]
        cached_ids = []
        if self._known:
            cache = pa.Table.from_batches(self._known)
            matches = pc.index_in(cache["word"], words)
            hit_indices.append(matches.drop_null().to_numpy())
            cached_ids.extend(cache["ids"].filter(matches.is_valid()).chunks)
        miss_indices = np.delete(np.arange(len(words)), np.concatenate(hit_indices))
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(new_words)
        self._remember(pa.record_batch({"word": new_words, "ids": new_ids}))
        order = pc.inverse_permutation(np.concatenate([*hit_indices, miss_indices]))
        return pa.concat_arrays([*cached_ids, new_ids]).take(order)

    def _remember(self, new_batch: pa.RecordBatch) -> None:
        if new_batch.num_rows:
            self._known.append(new_batch)
        if sum(batch.get_total_buffer_size() for batch in self._known) > _MEMORY_BYTES:
            # Evict the newest batches, since frequent words tend to be cached early.
            del self._known[len(self._known) // 2 :]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Concatenate words where no token can span them, encode, and split the ids by word."""
        data, offsets = to_byte_lists(words)
        is_run_start = np.append(~begins_word(data, offsets), True)
        is_run_start[::_WORDS_PER_CALL] = True
        runs = (
            to_binary_array(data, offsets[is_run_start])
            .cast(pa.large_string())
            .to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(map(self.ids, runs)), "<u4")
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return to_binary_array(ids.view(np.uint8), id_offsets * _ID_BYTES)


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


@lru_cache(maxsize=1)
def load_encoder(vocabulary: bytes) -> Encoder:
    """Return the encoder for a vocabulary, cached across tasks in this Python worker."""
    # Spark gives each task one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary)
