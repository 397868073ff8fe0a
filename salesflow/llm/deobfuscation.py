"""Reverse leetspeak, inserted separators and repeated letters with a noisy-channel model.

The source model is a character 4-gram model of the corpus's words. The channel model assigns costs
to look-alike substitutions, separators inserted within a word, and repeated letters. Viterbi
decoding finds the lowest-cost candidate. Costs are negative natural log probabilities.
"""

import re
import sys
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.ragged import lengths_to_offsets, concat_ranges
from salesflow.llm.tasks import (
    Columns,
    map_batches,
    iter_text_chunks,
    text_or_empty,
    with_text_columns,
)
from salesflow.llm.words import (
    SPACE,
    to_code_points,
    from_code_points,
    build_letter_table,
)

# Maps each look-alike character to the letters it can represent.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
}
# Characters that may be inserted between the letters of a word. The last four are invisible.
SEPARATORS = " .-_*~/\u00ad\u200b\u200c\u200d"

# Obfuscated words are rare but usually contain several edits, so only the first edit is expensive.
_FIRST_EDIT_COST = 6.0
_FURTHER_EDIT_COST = 0.5
# A space is as unlikely in leetspeak as in a plain word, unless it is spelled letter by letter.
_SPLIT_COST = _FIRST_EDIT_COST - _FURTHER_EDIT_COST
# Cost of keeping a look-alike as a literal; the source model only covers letters and boundaries.
_LITERAL_COST = 5.0

# Symbol 0 is a word boundary, 1 to 26 are a-z, and all other letters share the last five.
_SYMBOL_BITS = 5
_SYMBOLS = 1 << _SYMBOL_BITS
_NGRAM_ORDER = 4
_NGRAM_TABLE_SIZE = _SYMBOLS**_NGRAM_ORDER
_CONTEXT_MASK = _NGRAM_TABLE_SIZE // _SYMBOLS - 1
# Minimum backoff weight for the lower-order model, regardless of context frequency.
_MIN_BACKOFF = 0.02

_LETTER = 1
_LOOK_ALIKE = 2
_SEPARATOR = 4
_BLANK = 8
_WORD_PART = _LETTER | _LOOK_ALIKE
_WORD_PART_PATTERN = re.compile(rf"(?:[^\W\d_]|[{re.escape(''.join(LOOK_ALIKES))}])+")
# LRU cache limits for decoded spans: maximum entries and maximum span length.
_REMEMBERED_SPANS, _REMEMBERED_CHARS = 1 << 17, 40

_Edges = tuple[tuple[str, int, bool, float], ...]


def fit_character_model(documents: DataFrame) -> bytes:
    """Fit a within-word character 4-gram model on the full `text` and return its serialised costs.

    The model is always 2^20 float32 values. An empty corpus produces a uniform model.
    """
    counts_df = map_batches(
        documents.select(text_or_empty()), _count_ngrams, "cell int, count bigint"
    )
    table = counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    dense_counts = np.bincount(
        table["cell"].to_numpy(), table["count"].to_numpy(), _NGRAM_TABLE_SIZE
    )
    return (
        (-np.log(_smooth_witten_bell(dense_counts.reshape((_SYMBOLS,) * _NGRAM_ORDER))))
        .astype("<f4")
        .tobytes()
    )


def deobfuscate_texts(documents: DataFrame, character_model: bytes) -> DataFrame:
    """Add or replace `restored` with the full lowercased, deobfuscated `text` (empty if null)."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(character_model)
    return with_text_columns(
        documents,
        lambda texts: [load_deobfuscator(broadcast_model.value).restore(texts)],
        "restored string",
    )


class Deobfuscator:
    """Detects and decodes potentially obfuscated spans of text."""

    def __init__(self, character_model: bytes):
        self._costs = np.frombuffer(character_model, "<f4").astype(np.float32)
        # Score consecutive word boundaries as a single boundary.
        self._costs[0] = 0
        self._remembered = lru_cache(_REMEMBERED_SPANS)(self._read)

    def restore(self, texts: pa.Array) -> list[str]:
        """Return the lowest-cost decoding of each non-null text, in lowercase."""
        # Pad with newlines to isolate adjacent texts, since words never span a line break.
        newline, empty = (pa.scalar(text, texts.type) for text in ("\n", ""))
        padded = pc.binary_join_element_wise(
            newline, pc.utf8_lower(texts), newline, empty
        )
        code_points, offsets = to_code_points(padded)
        joined = from_code_points(code_points)
        spans = self._ambiguous_spans(code_points)
        span_offsets = np.searchsorted(spans[:, 0], offsets).tolist()
        spans = spans.tolist()
        restored = []
        for cursor, text_end, first_span, end_span in zip(
            offsets.tolist(), offsets[1:], span_offsets, span_offsets[1:]
        ):
            parts = []
            for start, stop in spans[first_span:end_span]:
                decode = (
                    self._remembered
                    if stop - start <= _REMEMBERED_CHARS
                    else self._read
                )
                parts += joined[cursor:start], decode(joined[start:stop])
                cursor = stop
            restored.append("".join([*parts, joined[cursor:text_end]])[1:-1])
        return restored

    def decode(self, span: str) -> str:
        """Run Viterbi decoding on a lowercase span between two word boundaries.

        A state is the n-gram context and whether the current word has been edited. Each state
        stores its minimum cost and its output so far as a linked list of backpointers.
        """
        costs = self._costs.data
        states = {(0, False): (0.0, None)}
        for edges in build_decoding_lattice(span):
            next_states = {}
            for output_char, symbol, is_edit, fixed_cost in edges:
                for (context, edited), (cost, backpointer) in states.items():
                    cost += fixed_cost
                    if is_edit:
                        cost += _FURTHER_EDIT_COST if edited else _FIRST_EDIT_COST
                    if output_char:
                        ngram_id = context << _SYMBOL_BITS | symbol
                        cost += costs[ngram_id]
                        state = (
                            (ngram_id & _CONTEXT_MASK, edited or is_edit)
                            if symbol
                            else (0, False)
                        )
                    elif context:
                        state = (context, True)
                    else:
                        continue
                    if state not in next_states or cost < next_states[state][0]:
                        next_states[state] = (cost, (output_char, backpointer))
            states = next_states
        best_state = min(
            states, key=lambda state: states[state][0] + costs[state[0] << _SYMBOL_BITS]
        )
        output, backpointer = [], states[best_state][1]
        while backpointer:
            output_char, backpointer = backpointer
            output.append(output_char)
        return "".join(reversed(output))

    def _read(self, span: str) -> str:
        """Decode a span, preserving tokens without letters unless decoding merged any words."""
        original_tokens, decoded_tokens = span.split(" "), self.decode(span).split(" ")
        if len(original_tokens) == len(decoded_tokens):
            decoded_tokens = [
                new if any(map(str.isalpha, old)) else old
                for old, new in zip(original_tokens, decoded_tokens)
            ]
        return " ".join(decoded_tokens)

    def _ambiguous_spans(self, code_points: np.ndarray) -> np.ndarray:
        """Return the (start, stop) offsets of runs of potentially obfuscated words."""
        char_classes = _build_char_class_table()[code_points]
        is_letter, is_word_part, is_whitespace = (
            char_classes & flag > 0 for flag in (_LETTER, _WORD_PART, _BLANK)
        )
        is_candidate = np.zeros(len(code_points), bool)
        is_candidate[:-1] = (
            is_word_part[:-1] & is_word_part[1:] & (is_letter[:-1] != is_letter[1:])
        )
        is_candidate[:-1] |= is_letter[:-1] & (code_points[:-1] == code_points[1:])
        is_candidate[1:-1] |= (
            (char_classes[1:-1] == _SEPARATOR) & is_letter[:-2] & is_word_part[2:]
        )

        separator_positions = self._doubtful_separators(code_points, char_classes)
        is_candidate[separator_positions], is_whitespace[separator_positions] = (
            True,
            False,
        )

        boundaries = np.flatnonzero(is_whitespace)
        end_indices = np.unique(
            np.searchsorted(boundaries, np.flatnonzero(is_candidate))
        )
        return np.column_stack(
            [boundaries[end_indices - 1] + 1, boundaries[end_indices]]
        )

    def _doubtful_separators(
        self, code_points: np.ndarray, char_classes: np.ndarray
    ) -> np.ndarray:
        """Return the positions of separators that may be inside a word, in gaps of any width."""
        is_word_part = char_classes & _WORD_PART > 0
        # Word fragments alternate with gaps, starting and ending with a fragment.
        boundaries = np.flatnonzero(is_word_part[1:] != is_word_part[:-1]) + 1
        fragment_lengths = np.diff(boundaries)[::2]
        starts = boundaries[1:-1:2]
        stops = boundaries[2::2]
        letter_counts = np.diff(
            lengths_to_offsets(char_classes & _LETTER > 0)[boundaries]
        )[::2]
        is_removable = (
            np.diff(lengths_to_offsets(char_classes & _SEPARATOR > 0)[boundaries])[1::2]
            == stops - starts
        )

        # Group fragments that may form one word: consecutive single characters, or a fragment
        # containing a look-alike and its neighbours. Ignore groups with no letters.
        is_single_char = fragment_lengths == 1
        has_look_alike = letter_counts < fragment_lengths
        is_linked = is_removable & (
            is_single_char[:-1] & is_single_char[1:]
            | has_look_alike[:-1]
            | has_look_alike[1:]
        )
        group_ids = lengths_to_offsets(~is_linked)[: len(fragment_lengths)]
        is_candidate = is_linked & (
            np.bincount(group_ids, letter_counts)[group_ids[1:]] > 0
        )
        needs_scoring = is_removable & ~is_linked
        is_candidate[needs_scoring] = self._are_odd(
            code_points, starts[needs_scoring], stops[needs_scoring]
        )
        return concat_ranges(starts[is_candidate], (stops - starts)[is_candidate])

    def _are_odd(
        self, code_points: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Flag gaps whose removal lowers the source model cost by more than the edit cost."""
        symbols = np.append(
            _build_symbol_table()[code_points], np.zeros(_NGRAM_ORDER, np.uint8)
        )
        ngram_ids = _pack_ngrams(symbols)
        context = ngram_ids[starts] >> _SYMBOL_BITS
        cost_reduction = self._costs[ngram_ids[starts]]
        for shift in range(_NGRAM_ORDER):
            symbol = symbols[stops + shift]
            merged_ids = context << _SYMBOL_BITS | symbol
            cost_reduction += (
                self._costs[ngram_ids[stops + shift]] - self._costs[merged_ids]
            )
            context = (merged_ids & _CONTEXT_MASK) * (symbol > 0)
        return cost_reduction > _FIRST_EDIT_COST


@lru_cache(maxsize=1)
def load_deobfuscator(character_model: bytes) -> Deobfuscator:
    """Load a deobfuscator, reusing it and its span cache across tasks on this Python worker."""
    return Deobfuscator(character_model)


def build_decoding_lattice(span: str) -> Iterator[_Edges]:
    """Yield each character's candidate edges as (output character, symbol, is_edit, cost)."""
    split_positions = {
        span.find(" ", left.end(), right.start())
        for left, right in pairwise(_WORD_PART_PATTERN.finditer(span))
        if len(merged := left[0] + right[0]) > 2 and not merged.isalpha()
    }
    previous = "\n"
    for position, observed in enumerate(span):
        yield _get_candidate_edges(previous, observed, position in split_positions)
        if observed not in SEPARATORS:
            previous = observed


@lru_cache(maxsize=1 << 16)
def _get_candidate_edges(previous: str, observed: str, is_split: bool) -> _Edges:
    symbol_table = _build_symbol_table()
    substitutions = LOOK_ALIKES.get(observed, "")
    literal_cost = _LITERAL_COST if substitutions and observed != previous else 0.0
    edges = [(observed, int(symbol_table[ord(observed)]), False, literal_cost)]
    edges += [
        (letter, int(symbol_table[ord(letter)]), True, 0.0) for letter in substitutions
    ]
    repeated_chars = set(substitutions or observed) & set(
        LOOK_ALIKES.get(previous, previous)
    )
    if observed in SEPARATORS or any(map(str.isalpha, repeated_chars)):
        edges.append(("", 0, True, _SPLIT_COST if is_split else 0.0))
    return tuple(edges)


@cache
def _build_symbol_table() -> np.ndarray:
    letters = build_letter_table()
    is_ascii = letters <= ord("z")
    symbols = np.where(
        is_ascii, letters - (ord("a") - 1), 27 + letters % (_SYMBOLS - 27)
    )
    return np.where(letters == SPACE, 0, symbols).astype(np.uint8)


@cache
def _build_char_class_table() -> np.ndarray:
    char_classes = np.where(build_letter_table() == SPACE, 0, _LETTER).astype(np.uint8)
    whitespace = filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    chars_by_class = {
        _LOOK_ALIKE: LOOK_ALIKES,
        _SEPARATOR: SEPARATORS,
        _BLANK: whitespace,
    }
    for flag, characters in chars_by_class.items():
        char_classes[list(map(ord, characters))] |= flag
    return char_classes


def _pack_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Bit-pack each symbol and its preceding within-word context into an n-gram id."""
    ngram_ids = symbols.astype(np.int32)
    lagged_symbols = symbols
    for lag in range(1, _NGRAM_ORDER):
        lagged_symbols = np.append(
            np.uint8(0), lagged_symbols[:-1] * (symbols[:-1] > 0)
        )
        ngram_ids |= lagged_symbols.astype(np.int32) << _SYMBOL_BITS * lag
    return ngram_ids


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(_NGRAM_TABLE_SIZE, np.int64)
    for chunk in iter_text_chunks(batches):
        code_points, offsets = to_code_points(chunk["text"])
        symbols = np.insert(_build_symbol_table()[code_points], offsets[1:], 0)
        counts += np.bincount(_pack_ngrams(symbols), minlength=_NGRAM_TABLE_SIZE)
    ngram_ids = np.flatnonzero(counts[1:]) + 1
    yield ngram_ids, counts[ngram_ids]


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Estimate P(last axis | other axes) using recursive Witten-Bell interpolation."""
    lower_order_probs = (
        _smooth_witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _SYMBOLS
    )
    context_counts = counts.sum(axis=-1, keepdims=True)
    distinct_counts = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    backoff = np.maximum(
        distinct_counts / (distinct_counts + context_counts), _MIN_BACKOFF
    )
    return (1 - backoff) * counts / np.maximum(
        context_counts, 1
    ) + backoff * lower_order_probs
