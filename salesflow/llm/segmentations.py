"""Sample distinct SentencePiece segmentations of a text, and decode piece ids back to text.

Adding Gumbel noise to the log probability of every segmentation and taking the top `k` samples
`k` of them without replacement (Gumbel-top-k). A* search finds them without full enumeration: each
priority queue entry represents a set of segmentations, scored by the set's maximum perturbed log
probability, which is sampled top-down (Maddison, Tarlow and Minka, 2014; Kool, van Hoof and
Welling, 2019).
"""

import heapq
import math
import random
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from salesflow.llm.lattice import (
    Lattice,
    Path,
    PieceVocabulary,
    load_piece_vocabulary,
    log_add,
)
from salesflow.llm.ragged import to_list_array, lengths_to_offsets
from salesflow.llm.tasks import (
    Columns,
    keyed_schema,
    map_batches,
    prepare_session,
    iter_text_chunks,
    text_or_empty,
)
from salesflow.llm.tokenizer import broadcast_vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

_SAMPLE_SCHEMA = (
    "sample int, ids array<int>, n_pieces bigint, log_probability double, log_inclusion double, "
    "round_trip boolean"
)
# Keep chunks small: a lattice needs over 100 bytes of memory per byte of text.
_CHUNK_BYTES = 1 << 18


def sample_segmentations(
    df: DataFrame,
    key: str = "doc_id",
    num_samples: int = 3,
    alpha: float = 0.2,
    seed: int = 0,
    model_path: str | None = None,
) -> DataFrame:
    """Sample `num_samples` distinct segmentations of each full `text`, or all if fewer exist.

    Returns the `key`, `sample` (1-based, in sampling order), the piece `ids`, `n_pieces`, the
    segmentation's `log_probability`, and `log_inclusion`, its log inclusion probability. Weighting
    samples by probability / inclusion probability gives unbiased estimates. `round_trip` is true
    if the ids decode back to the text. A lower `alpha` gives more diverse segmentations.

    Sampling is deterministic given the seed, key and text, so task retries and duplicate rows
    produce identical samples. Null keys are treated like any other key. Null and empty texts have
    a single, empty segmentation. Other columns are ignored.
    """
    if num_samples < 1 or alpha < 0:
        raise ValueError("expected samples >= 1 and alpha >= 0")
    model = broadcast_vocabulary(df.sparkSession, model_path, DEFAULT_MODEL)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            yield _sample_chunk(
                load_piece_vocabulary(model.value), chunk, num_samples, alpha
            )

    seeded_df = df.select(
        col(key).alias("key"), xxhash64(lit(seed), key).alias("seed"), text_or_empty()
    )
    return map_batches(
        seeded_df, sample_partition, keyed_schema(df, key, _SAMPLE_SCHEMA)
    )


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add or replace the `text` column by decoding the piece `ids`.

    A null array decodes to an empty string. Null, unknown and control ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    prepare_session(df.sparkSession)
    model = broadcast_vocabulary(df.sparkSession, model_path, DEFAULT_MODEL)

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        return load_piece_vocabulary(model.value).decode(ids, offsets).cast(pa.binary())

    return df.withColumn("text", make_valid_utf8(decode("ids").cast("string")))


def _sample_chunk(
    vocabulary: PieceVocabulary, chunk: pa.RecordBatch, num_samples: int, alpha: float
) -> Columns:
    """Sample all texts in a chunk, running their searches in lockstep to vectorise path sampling."""
    lattice = Lattice(vocabulary, chunk["text"], alpha)
    searches = [
        _PerturbedAStarSearch(lattice, seed) for seed in chunk["seed"].to_pylist()
    ]
    for _ in range(num_samples):
        seeds = np.array([search.noise.getrandbits(62) for search in searches])
        paths = lattice.complete([search.best_prefix() for search in searches], seeds)
        for search, path in zip(searches, paths):
            if path is not None:
                search.accept(path)

    samples = [
        (row_index, sample_number, *sample)
        for row_index, search in enumerate(searches)
        for sample_number, sample in enumerate(search.samples(), 1)
    ]
    row_indices, sample_numbers, edges, log_probabilities, log_inclusions = map(
        list, zip(*samples)
    )
    lengths = np.array(list(map(len, edges)))
    ids = lattice.piece[np.concatenate(edges)]
    offsets = lengths_to_offsets(lengths)
    round_trip = pc.equal(
        vocabulary.decode(ids, offsets),
        chunk["text"].take(row_indices).cast(pa.large_binary()),
    )
    keys = chunk["key"].take(row_indices)
    return (
        keys,
        sample_numbers,
        to_list_array(ids, offsets),
        lengths,
        log_probabilities,
        log_inclusions,
        round_trip,
    )


class _PerturbedAStarSearch:
    """Gumbel-perturbed A* search over the lattice of a single text.

    The heuristic is exact, so the best prefix keeps its score until it reaches a goal, and
    completing it takes a single sample from the lattice. Unexplored branches are queued as one
    entry, "deviate from this path at `step` or later", which is expanded lazily, one step at a
    time, while it has the highest score. An entry with an `edge` represents the prefix that
    deviates from the path at `step` via that edge.
    """

    def __init__(self, lattice: Lattice, seed: int):
        self.noise = random.Random(seed % 2**64)
        self._lattice = lattice
        self._agenda: list[tuple[float, int, int, int, int | None]] = []
        self._ties = count()
        self._paths: list[Path] = []
        # Suffix sums of the edge log probabilities, one array per path.
        self._tails: list[np.ndarray] = []
        self._score = self._gumbel(0.0)
        self._fixed_steps = 0

    def best_prefix(self) -> Path | None:
        """Return the prefix of the best unsampled segmentation, or None if none remain."""
        if not self._paths:
            return Path(np.empty(0, np.int32), np.empty(0, np.int64))
        while self._agenda:
            neg_score, _, path_index, step, edge = heapq.heappop(self._agenda)
            if edge is not None:
                path = self._paths[path_index]
                self._score, self._fixed_steps = -neg_score, step + 1
                return Path(
                    np.append(path.edges[:step], edge), path.positions[: step + 1]
                )
            self._expand(-neg_score, path_index, step)
        return None

    def accept(self, path: Path) -> None:
        """Record a completion of the best prefix as a sample and enqueue the other completions."""
        suffix_log_probs = np.zeros(len(path.edges) + 1)
        np.cumsum(
            self._lattice.log_probability[path.edges[::-1]],
            out=suffix_log_probs[:-1][::-1],
        )
        self._paths.append(path)
        self._tails.append(suffix_log_probs)
        if (
            log_mass := _log_deviation_probability(suffix_log_probs, self._fixed_steps)
        ) > -math.inf:
            # Sample a truncated Gumbel, bounded above by the accepted sample's score.
            score = -log_add(-self._score, -self._gumbel(log_mass))
            self._push(score, len(self._paths) - 1, self._fixed_steps, None)

    def samples(self) -> Iterator[tuple[np.ndarray, float, float]]:
        """Yield each sample's edges, log probability and log inclusion probability.

        The inclusion probability is the probability of exceeding the best unsampled score.
        """
        threshold = -self._agenda[0][0] if self._agenda else -math.inf
        for path, suffix_log_probs in zip(self._paths, self._tails):
            margin = min(suffix_log_probs[0] - threshold, 30)
            log_inclusion = (
                margin if margin < -30 else math.log(-math.expm1(-math.exp(margin)))
            )
            yield path.edges, suffix_log_probs[0], log_inclusion

    def _expand(self, score: float, path_index: int, step: int) -> None:
        """Enqueue an entry's children. One inherits its score, and the others score lower."""
        lattice = self._lattice
        suffix_log_probs = self._tails[path_index]
        path_edge = self._paths[path_index].edges[step]
        node = lattice.node[path_edge]
        prefix_log_prob = suffix_log_probs[0] - suffix_log_probs[step]
        children = [
            (prefix_log_prob + lattice.log_probability[edge], step, edge)
            for edge in range(lattice.first_edge[node], lattice.first_edge[node + 1])
            if edge != path_edge
        ]
        if (
            log_mass := _log_deviation_probability(suffix_log_probs, step + 1)
        ) > -math.inf:
            children.append((log_mass, step + 1, None))
        best_child = max(children, key=lambda child: self._gumbel(child[0]))
        for child in children:
            child_score = (
                score
                if child is best_child
                else -log_add(-score, -self._gumbel(child[0]))
            )
            self._push(child_score, path_index, *child[1:])

    def _push(self, score: float, path_index: int, step: int, edge: int | None) -> None:
        heapq.heappush(self._agenda, (-score, next(self._ties), path_index, step, edge))

    def _gumbel(self, location: float) -> float:
        return location - math.log(self.noise.expovariate(1) or math.ulp(0))


def _log_deviation_probability(suffix_log_probs: np.ndarray, step: int) -> float:
    """Return the log probability of following a path up to `step` and deviating before its end."""
    suffix_log_prob = float(suffix_log_probs[step])
    return (
        float(suffix_log_probs[0])
        - suffix_log_prob
        + math.log(-math.expm1(suffix_log_prob))
        if suffix_log_prob < 0
        else -math.inf
    )
