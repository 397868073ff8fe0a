"""Build and sample the lattice of all SentencePiece segmentations for a chunk of texts."""

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from salesflow.errors import ConfigurationError
from salesflow.llm.ragged import (
    to_binary_array,
    to_byte_lists,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from salesflow.llm.words import Words, split_texts

_SPACE_MARK = "▁"
# Fails an encode/decode round trip if the model normalises text or lacks byte fallback.
_PROBE_TEXT = " A  ﬁ\n\U0010fffd "
# UTF-8 character length in bytes, indexed by leading byte.
_CHARACTER_BYTES = np.digitize(np.arange(256), [0, 0xC0, 0xE0, 0xF0]).astype(np.int16)
# End-of-word sentinel. No trie state has a transition for it.
_STOP = 256
# Too few spans need more steps than this to benefit from vectorising across them.
_VECTORISED_STEPS = 64


class PieceVocabulary:
    """A lossless SentencePiece vocabulary, stored as a trie of pieces with log probabilities.

    Unigram model scores are already log probabilities. BPE models only rank pieces by id, so
    their probabilities are derived from that rank using Zipf's law.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        piece_ids = range(processor.get_piece_size())
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        reserved_checks = [processor.is_byte, processor.is_control]
        reserved_checks += [processor.is_unknown, processor.is_unused]
        normal_pieces = {
            piece_id: processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            for piece_id in piece_ids
            if not any(check(piece_id) for check in reserved_checks)
        }
        if processor.decode(processor.encode(_PROBE_TEXT)) != _PROBE_TEXT:
            raise ConfigurationError(
                "expected a model with byte fallback that does not normalise"
            )
        self.prefix = " " if processor.normalize("a").startswith(_SPACE_MARK) else ""

        piece_texts = normal_pieces | {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        self._texts = pa.array(
            [piece_texts.get(piece_id, b"") for piece_id in piece_ids],
            pa.large_binary(),
        )
        self.log_probabilities = np.array(
            [processor.get_score(piece_id) for piece_id in piece_ids]
        )
        if (self.log_probabilities % 1 == 0).all():
            zipf_weights = 1 / np.arange(1, len(normal_pieces) + 1)
            self.log_probabilities[list(normal_pieces)] = np.log(
                zipf_weights / zipf_weights.sum()
            )
        self._build_trie(normal_pieces)
        byte_pairs = {
            a << 8 | b for text in normal_pieces.values() for a, b in pairwise(text)
        }
        self._never_joined = ~np.isin(np.arange(1 << 16), list(byte_pairs))

    def _build_trie(self, piece_texts: dict[int, bytes]) -> None:
        """Build the trie. State 0 is dead, 1 is the root; leaves come last and have no rows."""
        parents = {
            text[:end] for text in piece_texts.values() for end in range(len(text))
        }
        prefixes = [*sorted(parents), *sorted(set(piece_texts.values()) - parents)]
        states = {prefix: state for state, prefix in enumerate(prefixes, 1)}
        self.children = np.zeros(
            (len(parents) + 1, _STOP + 1), np.min_scalar_type(len(states))
        )
        for prefix in prefixes[1:]:
            self.children[states[prefix[:-1]], prefix[-1]] = states[prefix]
        self.piece_of_state = np.full(len(states) + 1, -1, np.int32)
        self.piece_of_state[[states[text] for text in piece_texts.values()]] = list(
            piece_texts
        )

    def words(self, texts: pa.Array) -> Words:
        """Prefix non-empty texts and split them between bytes that are never adjacent in a piece."""
        prefixed = pc.utf8_replace_slice(texts, 0, 0, self.prefix)
        data, offsets = to_byte_lists(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return split_texts(data, offsets, is_boundary)

    def decode(self, piece_ids: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
        """Decode lists of piece ids to UTF-8 bytes, skipping control pieces and unknown ids."""
        masked_ids = pa.array(
            piece_ids, mask=(piece_ids < 0) | (piece_ids >= len(self._texts))
        )
        data, piece_offsets = to_byte_lists(self._texts.take(masked_ids).fill_null(b""))
        texts = to_binary_array(data, piece_offsets[offsets])
        stripped = pc.binary_replace_slice(texts, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(texts, self.prefix), stripped, texts)

    def matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """Return (start, length, piece id) arrays for all within-word matches, longest first.

        Characters without a piece of their own also match their byte fallback pieces.
        """
        next_bytes = np.append(data, 0).astype(np.int16)
        next_bytes[offsets] = _STOP
        char_widths = _CHARACTER_BYTES.take(data)
        needs_fallback = np.ones(len(data), bool)
        matches_by_length = []
        starts = np.arange(len(data))
        states = self.children[1].take(data)
        while len(starts):
            length = len(matches_by_length) + 1
            piece_ids = self.piece_of_state.take(states)
            match_indices = np.flatnonzero(piece_ids >= 0)
            match_starts = starts[match_indices]
            matches_by_length.append(
                (
                    match_starts,
                    np.full(len(match_starts), length, np.int16),
                    piece_ids[match_indices],
                )
            )
            needs_fallback[match_starts[char_widths[match_starts] == length]] = False
            active = np.flatnonzero((states > 0) & (states < len(self.children)))
            starts = starts[active]
            rows = states[active].astype(np.intp)
            states = self.children.take(
                rows * (_STOP + 1) + next_bytes[length:][starts]
            )
        fallback_starts = np.flatnonzero(needs_fallback)
        fallback = (
            fallback_starts,
            np.ones(len(fallback_starts), np.int16),
            self.byte_ids[data[fallback_starts]].astype(np.int32),
        )
        return [*reversed(matches_by_length), fallback]


@dataclass(frozen=True)
class Path:
    """Consecutive lattice edges for one text, with their starting byte positions in the chunk."""

    edges: np.ndarray
    positions: np.ndarray


class Lattice:
    """Segmentation lattice: nodes are byte positions in a chunk's distinct words, edges are pieces.

    A backward pass computes each edge's exact probability given its source node, where a path's
    probability is proportional to the product of its piece probabilities raised to `alpha`.
    A span (`stretch` in attribute names) is a byte range between two boundaries that no edge
    crosses. Spans are independent, so processing is vectorised across them.
    """

    def __init__(self, vocabulary: PieceVocabulary, texts: pa.Array, alpha: float):
        words = vocabulary.words(texts)
        data, word_offsets = to_byte_lists(words.distinct)
        word_sizes = np.diff(word_offsets)
        starts, lengths, piece_ids = map(
            np.concatenate, zip(*vocabulary.matches(data, word_offsets))
        )
        order = np.argsort(starts, kind="stable")
        self.node = starts[order]
        self.length = lengths[order]
        self.piece = piece_ids[order]
        self.first_edge = lengths_to_offsets(np.bincount(starts, minlength=len(data)))

        # Each node's edges are ordered longest first.
        max_ends = np.maximum.accumulate(
            np.arange(len(data)) + self.length[self.first_edge[:-1]]
        )
        is_boundary = np.append(True, max_ends == np.arange(1, len(data) + 1))
        self._cuts = boundaries = np.flatnonzero(is_boundary)
        self._ends_stretch = is_boundary[self.node + self.length]
        self._normalise(alpha * vocabulary.log_probabilities[self.piece], boundaries)

        span_offsets = np.searchsorted(boundaries, word_offsets)
        spans_per_word = np.diff(span_offsets)[words.codes]
        word_positions = lengths_to_offsets(word_sizes[words.codes])
        shifts = np.repeat(
            word_positions[:-1] - word_offsets[words.codes], spans_per_word
        )
        self.text_offsets = word_positions[words.offsets]
        self._stretch_nodes = boundaries[
            concat_ranges(span_offsets[words.codes], spans_per_word)
        ]
        self._stretch_positions = self._stretch_nodes + shifts
        self._stretches_per_text = np.diff(
            lengths_to_offsets(spans_per_word)[words.offsets]
        )

    def _normalise(self, weights: np.ndarray, boundaries: np.ndarray) -> None:
        """Compute edge probabilities by summing over paths backwards from the end of each span."""
        num_nodes = len(self.first_edge) - 1
        distance = np.repeat(boundaries[1:], np.diff(boundaries)) - np.arange(num_nodes)
        distance = distance.astype(np.min_scalar_type(distance.max(initial=0)))[
            self.node
        ]
        order = np.argsort(distance, kind="stable")
        targets = np.where(self._ends_stretch, num_nodes, self.node + self.length)
        log_sums = np.append(np.full(num_nodes, -np.inf), 0)
        exp_sums = np.zeros(num_nodes)
        vectorised_edges, scalar_edges = np.split(
            order, [np.count_nonzero(distance <= _VECTORISED_STEPS)]
        )
        for edges in np.split(
            vectorised_edges, run_offsets(distance[vectorised_edges])[1:-1]
        ):
            sources = self.node[edges]
            path_scores = weights[edges] + log_sums[targets[edges]]
            np.maximum.at(log_sums, sources, path_scores)
            max_scores = log_sums[sources]
            np.add.at(exp_sums, sources, np.exp(path_scores - max_scores))
            log_sums[sources] = max_scores + np.log(exp_sums[sources])
        log_sums_view = log_sums.data
        for node, target, weight in zip(
            self.node[scalar_edges].data,
            targets[scalar_edges].data,
            weights[scalar_edges].data,
        ):
            log_sums_view[node] = log_add(
                log_sums_view[node], weight + log_sums_view[target]
            )
        self.log_probability = weights + log_sums[targets] - log_sums[self.node]
        # Each node's last edge absorbs any floating-point rounding error during sampling.
        self._probability = np.exp(self.log_probability)
        self._probability[self.first_edge[1:] - 1] = np.inf

    def complete(
        self, prefixes: list[Path | None], seeds: np.ndarray
    ) -> list[Path | None]:
        """Sample the rest of each text's path after its prefix. A None prefix yields None.

        Random draws depend only on the text's seed and on positions within the text.
        """
        edge_by_position = np.full(self.text_offsets[-1], -1, np.int32)
        resume_positions = self.text_offsets[:-1].copy()
        partial_spans = []
        for text_index, prefix in enumerate(prefixes):
            if prefix is None:
                resume_positions[text_index] = self.text_offsets[text_index + 1]
            elif len(prefix.edges):
                edge_by_position[prefix.positions], last_edge = (
                    prefix.edges,
                    prefix.edges[-1],
                )
                resume_positions[text_index] = (
                    prefix.positions[-1] + self.length[last_edge]
                )
                if not self._ends_stretch[last_edge]:
                    partial_spans.append(
                        (text_index, self.node[last_edge] + self.length[last_edge])
                    )
        text_indices, nodes = np.array(partial_spans, np.int64).reshape(-1, 2).T

        seeds = seeds - self.text_offsets[:-1]
        is_pending = self._stretch_positions >= np.repeat(
            resume_positions, self._stretches_per_text
        )
        self._walk(
            edge_by_position,
            np.append(self._stretch_nodes[is_pending], nodes),
            np.append(
                self._stretch_positions[is_pending], resume_positions[text_indices]
            ),
            np.append(
                np.repeat(seeds, self._stretches_per_text)[is_pending],
                seeds[text_indices],
            ),
        )
        positions = np.flatnonzero(edge_by_position >= 0)
        edges = edge_by_position[positions]
        path_offsets = np.searchsorted(positions, self.text_offsets)
        return [
            None if prefix is None else Path(edges[start:end], positions[start:end])
            for prefix, start, end in zip(prefixes, path_offsets, path_offsets[1:])
        ]

    def _walk(
        self,
        edge_by_position: np.ndarray,
        nodes: np.ndarray,
        positions: np.ndarray,
        seeds: np.ndarray,
    ) -> None:
        """Sample edges from each node to the end of its span, updating `edge_by_position`."""
        for _ in range(_VECTORISED_STEPS):
            edge_by_position[positions] = edges = self._draw(nodes, seeds + positions)
            active = np.flatnonzero(~self._ends_stretch[edges])
            steps = self.length[edges[active]]
            nodes = nodes[active] + steps
            positions = positions[active] + steps
            seeds = seeds[active]
        for node, position, seed in zip(nodes, positions.tolist(), seeds):
            remaining_offsets = np.arange(
                self._cuts[np.searchsorted(self._cuts, node)] - node
            )
            edges = self._draw(
                node + remaining_offsets, seed + position + remaining_offsets
            )
            lengths, offset = self.length[edges].data, 0
            while offset < len(edges):
                edge_by_position[position + offset] = edges[offset]
                offset += lengths[offset]

    def _draw(self, nodes: np.ndarray, counters: np.ndarray) -> np.ndarray:
        """Select one outgoing edge per node using inverse transform sampling."""
        edges = self.first_edge[nodes]
        residuals = _uniform(counters) - self._probability[edges]
        pending = np.flatnonzero(residuals >= 0)
        residuals = residuals[pending]
        while len(pending):
            edges[pending] = next_edges = edges[pending] + 1
            residuals -= self._probability[next_edges]
            remaining = np.flatnonzero(residuals >= 0)
            pending = pending[remaining]
            residuals = residuals[remaining]
        return edges


def log_add(log_a: float, log_b: float) -> float:
    """Compute log(a + b) from log(a) and log(b) in a numerically stable way."""
    return max(log_a, log_b) + math.log1p(math.exp(-abs(log_a - log_b)))


def _uniform(counters: np.ndarray) -> np.ndarray:
    """Hash each counter to a uniform value in [0, 1) using the SplitMix64 constants."""
    hashes = counters.view(np.uint64) * 0x9E3779B97F4A7C15
    hashes = (hashes ^ hashes >> 30) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ hashes >> 27) * 0x94D049BB133111EB
    return ((hashes ^ hashes >> 31) >> 11).view(np.int64) * 2.0**-53


@lru_cache(maxsize=1)
def load_piece_vocabulary(model: bytes) -> PieceVocabulary:
    """Load a serialised model's vocabulary, caching it across tasks on this Python worker."""
    return PieceVocabulary(model)
