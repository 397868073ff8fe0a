"""Incremental token counting that avoids re-encoding the full text after an edit.

A text is split at pre-token boundaries into short segments that can be counted independently.
These are the leaves of a segment tree of character and token counts. An edit locates the affected
leaves by character offset, re-encodes only those, and updates their ancestors. The tree is
serialised to a plain binary column, so it can be stored alongside the text between edits.
"""

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, transform

from salesflow.llm.tasks import (
    Columns,
    keyed_schema,
    map_batches,
    iter_text_chunks,
    text_or_empty,
)
from salesflow.llm.tokenizer import (
    DEFAULT_TOKENIZER,
    Encoder,
    load_encoder,
    broadcast_vocabulary,
)
from salesflow.llm.words import WORD_START, split_words

LEAF_WORDS = 8

_EDIT_TYPE = "struct<position: bigint, removed: bigint, inserted: string>"
_COUNTS_SCHEMA = "text string, tree binary, n_tokens bigint, n_tokens_before bigint, reencoded_chars bigint"
_CHUNK_BYTES = 1 << 22


def count_tokens(
    df: DataFrame, key: str = "doc_id", tokenizer_path: str | None = None
) -> DataFrame:
    """Count the tokens in each `text` from scratch. Returns the same columns as `apply_edits`."""
    return apply_edits(df.select(key, "text"), key, tokenizer_path)


def apply_edits(
    df: DataFrame, key: str = "doc_id", tokenizer_path: str | None = None
) -> DataFrame:
    """Apply each row's `edits` to its `text` and incrementally update its `tree` and token count.

    `edits` is an array of (position, removed, inserted), applied in order. Each edit replaces
    `removed` code points with `inserted`, starting at the 0-based code point `position` in the
    result of the previous edits. Ranges are clamped to the text. Null edits and edits with a null
    position are skipped. A null `removed` is treated as 0, and a null `inserted` or `text` as
    empty. If the binary `tree` is missing, null or does not match the text length, it is rebuilt
    from the full text first.

    Returns the `key`, the updated `text`, `tree` and `n_tokens`, `n_tokens_before`, and
    `reencoded_chars`, the number of characters re-encoded for the edits. Rows are processed
    independently, so keys may be null or duplicated. Other columns are ignored.
    """
    vocabulary = broadcast_vocabulary(
        df.sparkSession, tokenizer_path, DEFAULT_TOKENIZER
    )

    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            yield chunk["key"], *_update_chunk(load_encoder(vocabulary.value), chunk)

    edits = lit(None).cast(f"array<{_EDIT_TYPE}>")
    if "edits" in df.columns:
        edits = transform(
            F.filter("edits", lambda edit: edit["position"].isNotNull()),
            lambda edit: struct(
                edit["position"],
                coalesce(edit["removed"], lit(0)),
                make_valid_utf8(coalesce(edit["inserted"], lit(""))),
            ).cast(_EDIT_TYPE),
        )
    tree = col("tree") if ("tree", "binary") in df.dtypes else lit(None).cast("binary")
    input_df = df.select(key, text_or_empty(), tree, edits).toDF(
        "key", "text", "tree", "edits"
    )
    return map_batches(
        input_df, update_partition, keyed_schema(df, key, _COUNTS_SCHEMA)
    )


class SegmentTree:
    """Segment tree of character and token counts, stored in heap order.

    Node 1 is the root and leaves start at index `size`. Leaves may be empty, so most edits do not
    require a rebuild.
    """

    def __init__(self, sums: np.ndarray):
        self._adopt(sums)

    @classmethod
    def from_leaves(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from a (2, n) array of per-leaf character and token counts."""
        return cls(_subtree_sums(leaves))

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        """Deserialise a tree produced by `to_bytes`."""
        return cls(np.frombuffer(data, "<i4").reshape(2, -1))

    def to_bytes(self) -> bytes:
        """Serialise the character and token sums as little-endian 32-bit integers."""
        return np.array([self.chars, self.tokens], "<i4").tobytes()

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at `position`."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(self, first: int, last: int, leaves: list[tuple[int, int]]) -> None:
        """Replace leaves `first` to `last` (inclusive) with new (characters, tokens) leaves."""
        capacity = last - first + 1
        if len(leaves) > capacity:
            old_sums = np.array([self.chars, self.tokens])
            new_leaves = np.hstack(
                [
                    old_sums[:, self.size : first],
                    np.transpose(leaves),
                    old_sums[:, last + 1 :],
                ]
            )
            self._adopt(_subtree_sums(new_leaves[:, new_leaves[0] > 0]))
            return
        chars, tokens = self.chars, self.tokens
        for node, leaf in enumerate(
            leaves + [(0, 0)] * (capacity - len(leaves)), first
        ):
            chars[node], tokens[node] = leaf
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                chars[node] = chars[2 * node] + chars[2 * node + 1]
                tokens[node] = tokens[2 * node] + tokens[2 * node + 1]

    def _adopt(self, sums: np.ndarray) -> None:
        self.chars, self.tokens = (
            array("i", row.tobytes()) for row in sums.astype(np.int32)
        )
        self.size = len(self.chars) // 2


def _subtree_sums(leaves: np.ndarray) -> np.ndarray:
    level_start = 1 << max(leaves.shape[1] - 1, 0).bit_length()
    sums = np.zeros((2, 2 * level_start), np.int32)
    sums[:, level_start : level_start + leaves.shape[1]] = leaves
    while level_start > 1:
        children = sums[:, level_start : 2 * level_start]
        np.add(
            children[:, ::2],
            children[:, 1::2],
            out=sums[:, level_start // 2 : level_start],
        )
        level_start //= 2
    return sums


def _build_trees(encoder: Encoder, texts: pa.Array) -> Iterator[SegmentTree]:
    words = split_words(texts)
    char_counts = pc.utf8_length(words.distinct.cast(pa.large_string())).to_numpy()
    counts = np.array([char_counts, encoder.count(words.distinct)], np.int32)
    counts = counts.take(words.codes, axis=1)
    for start, end in zip(words.offsets, words.offsets[1:]):
        leaf_starts = np.arange(0, end - start, LEAF_WORDS)
        yield SegmentTree.from_leaves(
            np.add.reduceat(counts[:, start:end], leaf_starts, axis=1)
        )


def _apply_edit(
    encoder: Encoder,
    tree: SegmentTree,
    text: str,
    position: int,
    removed: int,
    inserted: str,
) -> tuple[str, int]:
    """Update `tree` in place for one edit; return the new text and re-encoded character count."""
    edit_start = min(max(position, 0), len(text))
    edit_end = min(max(position + removed, edit_start), len(text))
    # A leaf boundary depends on one character before it and two after it. Include enough context
    # that the region's boundaries remain valid after the edit.
    first_leaf, region_start = tree.locate(max(edit_start - 2, 0))
    last_leaf, region_end = tree.locate(max(min(edit_end, len(text) - 1), 0))
    region_end += tree.chars[last_leaf]
    region = text[region_start:edit_start] + inserted + text[edit_end:region_end]

    words = WORD_START.split(region.encode()) if region else []
    # Leaves may grow to 2 * LEAF_WORDS words before they are split.
    leaf_size = -(-len(words) // (last_leaf - first_leaf + 1))
    leaf_size = leaf_size if LEAF_WORDS < leaf_size <= 2 * LEAF_WORDS else LEAF_WORDS
    leaves = (
        b"".join(words[i : i + leaf_size]).decode()
        for i in range(0, len(words), leaf_size)
    )
    tree.replace(
        first_leaf, last_leaf, [(len(leaf), len(encoder.ids(leaf))) for leaf in leaves]
    )
    return text[:region_start] + region + text[region_end:], len(region)


def _update_chunk(encoder: Encoder, chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"].to_pylist()
    trees = [
        SegmentTree.from_bytes(tree) if tree else None
        for tree in chunk["tree"].to_pylist()
    ]
    rows_to_rebuild = [
        row
        for row, tree in enumerate(trees)
        if not tree or tree.chars[1] != len(texts[row])
    ]
    for row, tree in zip(
        rows_to_rebuild,
        _build_trees(
            encoder, chunk["text"].take(pa.array(rows_to_rebuild, pa.int64()))
        ),
    ):
        trees[row] = tree

    results = []
    for text, tree, edits in zip(texts, trees, chunk["edits"].to_pylist()):
        tokens_before = tree.tokens[1]
        total_reencoded_chars = 0
        for edit in edits or ():
            text, reencoded_chars = _apply_edit(encoder, tree, text, **edit)
            total_reencoded_chars += reencoded_chars
        results.append(
            (
                text,
                tree.to_bytes(),
                tree.tokens[1],
                tokens_before,
                total_reencoded_chars,
            )
        )
    return list(map(list, zip(*results)))
