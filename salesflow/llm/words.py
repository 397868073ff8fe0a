"""Dictionary-encode texts by word, so expensive operations run once per distinct word."""

import re
import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesflow.llm.ragged import to_binary_array, to_byte_lists, lengths_to_offsets

SPACE = 0x20

# A word starts at a space that is neither preceded by a space nor followed by whitespace.
# Byte-level pre-tokens never span this boundary. The excluded bytes cover the possible leading
# bytes of UTF-8 whitespace characters.
WORD_START = re.compile(rb"(?<=[^ ])(?= [^\x00-\x20\xc2\xe1-\xe3])")
_MAY_FOLLOW_SPACE = np.array(
    [bool(WORD_START.search(b"a %c" % byte)) for byte in range(256)]
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Text `i` is the concatenation of `distinct[code]` over `codes[offsets[i]:offsets[i + 1]]`.
    """

    distinct: pa.LargeBinaryArray
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts at each `WORD_START`, keeping all bytes. Empty texts yield no words."""
    data, text_offsets = to_byte_lists(texts)
    spaces = np.flatnonzero(data[1:-1] == SPACE) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (data[spaces - 1] != SPACE) & _MAY_FOLLOW_SPACE[
        data[spaces + 1]
    ]
    return split_texts(data, text_offsets, is_boundary)


def split_texts(
    data: np.ndarray, text_offsets: np.ndarray, is_boundary: np.ndarray
) -> Words:
    """Split a byte buffer at each text offset and before each byte flagged in `is_boundary`."""
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    encoded = pc.dictionary_encode(to_binary_array(data, word_offsets))
    codes = encoded.indices.to_numpy().astype(np.intp)
    return Words(encoded.dictionary, codes, np.searchsorted(word_offsets, text_offsets))


def begins_word(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Check whether each non-empty byte string has the prefix required by `WORD_START`."""
    starts = offsets[:-1]
    second_bytes = data[np.minimum(starts + 1, offsets[1:] - 1)]
    return (data[starts] == SPACE) & _MAY_FOLLOW_SPACE[second_bytes]


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null UTF-8 strings to a flat array of code points and per-string offsets."""
    points = np.frombuffer(
        str(to_byte_lists(strings)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return points, lengths_to_offsets(
        pc.utf8_length(strings.cast(pa.large_string())).to_numpy()
    )


def from_code_points(points: np.ndarray) -> str:
    """Decode an array of 32-bit code points into a string."""
    return str(points, "utf-32-le")


@cache
def build_letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps non-letters to a space."""
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    letters = "".join(filter(str.isalpha, map(chr, range(len(table)))))
    table[list(map(ord, letters))] = [ord(letter.lower()[0]) for letter in letters]
    return table
