"""Format conversations as training windows that fit a token budget.

Each turn is serialized as `### Role: text</turn>` followed by a newline. Within the text, every
backslash, every `#` after a `#` and every `/` after a `<` is backslash-escaped, so content cannot
be mistaken for a turn delimiter. The escaping is lossless.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, islice
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, explode, expr, struct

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
from salesflow.operators.joins import lookup_join
from salesflow.operators.ranking import with_rank
from salesflow.storage.scratch import stage_and_measure

TURN_END = "</turn>\n"

# DuckDB reference query for `compute_conversation_digests`, run on the unformatted turns.
CONVERSATION_DIGESTS_SQL = """
SELECT conv_id, n_turns, sha256(turns) AS turns_sha256,
       length(targets) AS loss_chars, sha256(targets) AS loss_sha256
FROM (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS turns,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS targets
    FROM (
        SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
        FROM conversations
    )
    GROUP BY conv_id
)
"""

_ROLE_TO_LABEL = {"system": "System", "user": "User", "assistant": "Assistant"}
_LABEL_TO_ROLE = {label: role for role, label in _ROLE_TO_LABEL.items()}
_ESCAPE_PATTERN = re.compile(r"\\|(?<=#)#|(?<=<)/")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(rf"### ([^:]+): (.*?){TURN_END}", re.DOTALL)

_WINDOW_SCHEMA = (
    "first_turn bigint, n_turns int, context_turns int, text string, "
    "loss_spans array<struct<start: int, end: int>>, n_tokens bigint, over_budget boolean"
)
_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint"
)
_TURN_SORT_KEYS = ["unnumbered", "turn", "role", "text"]
_ROWS_PER_BATCH = 256


class _Turn(NamedTuple):
    conv_id: Any
    section: int
    is_context: bool
    role: str
    formatted: str
    tokens: int


def escape(text: str) -> str:
    """Escape backslashes and turn delimiters in `text`."""
    return _ESCAPE_PATTERN.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """Restore the original text from the output of `escape`."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def format_turn_header(role: str) -> str:
    """Return a turn's header. Roles other than system, user and assistant are percent-encoded."""
    return f"### {_ROLE_TO_LABEL.get(role) or '@' + quote(role, safe='')}: "


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted window into (role, original text) pairs."""
    turns = _TURN_PATTERN.findall(formatted)
    return [
        (_LABEL_TO_ROLE.get(label) or unquote(label[1:]), unescape(text))
        for label, text in turns
    ]


def format_windows(
    turns: DataFrame,
    max_tokens: int = 2048,
    history_turns: int = 2,
    history_tokens: int = 512,
    section_turns: int = 4096,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Format turns (conv_id, turn, role, text) as windows of whole turns within `max_tokens`.

    A window's `text` starts with `context_turns` turns repeated from earlier windows: the opening
    system turn, and as much recent history as `history_turns` and `history_tokens` allow.
    These are followed by `n_turns` new turns, starting at zero-based index `first_turn`.
    `loss_spans` are the code point ranges of the new assistant texts, so each is a training target
    exactly once. A turn that does not fit alongside the system turn is never truncated; its window
    is flagged `over_budget`.

    Conversations longer than `section_turns` are split into sections of that many turns and
    formatted in parallel; each section starts a new window. Rows are ordered by turn (nulls last),
    role and text, and duplicates are kept. A null role or text is treated as an empty string. Rows
    with a null conv_id form one conversation. Other columns are ignored.
    """
    if min(max_tokens, section_turns) < 1 or min(history_turns, history_tokens) < 0:
        raise ValueError(
            "expected a budget and sections of at least 1, and no negative history"
        )
    vocabulary = broadcast_vocabulary(
        turns.sparkSession, tokenizer_path, DEFAULT_TOKENIZER
    )

    def iter_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        formatted = _format_turns(load_encoder(vocabulary.value), batches)
        for (conv_id, section), group in groupby(formatted, key=lambda turn: turn[:2]):
            first_turn = section * section_turns
            for context, new_turns in _split_into_windows(
                list(group), max_tokens, history_turns, history_tokens
            ):
                text, loss_spans = _render_window(context, new_turns)
                n_tokens = sum(turn.tokens for turn in context + new_turns)
                counts = (first_turn, len(new_turns), len(context))
                yield conv_id, *counts, text, loss_spans, n_tokens, n_tokens > max_tokens
                first_turn += len(new_turns)

    normalized = turns.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role"),
        text_or_empty("text"),
    )
    ordered = (
        _split_into_sections(normalized, section_turns, history_turns)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", desc("is_context"), *_TURN_SORT_KEYS
        )
    )
    schema = keyed_schema(turns, "conv_id", _WINDOW_SCHEMA)
    return map_batches(
        ordered, lambda batches: _to_column_batches(iter_windows(batches)), schema
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation checksums of `format_windows` output to verify it is lossless.

    `turns_sha256` hashes the role and text of all `n_turns` turns, each followed by a newline.
    `loss_sha256` and `loss_chars` cover the unescaped text under the loss mask. Hashing is
    sequential, so each conversation's windows are streamed in order, in small chunks.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for chunk in iter_text_chunks(batches) for row in chunk.to_pylist())
        for conv_id, group in groupby(rows, key=lambda row: row["conv_id"]):
            yield conv_id, *_compute_digest(group)

    ordered = (
        windows.select("conv_id", "first_turn", "context_turns", "text", "loss_spans")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    schema = keyed_schema(windows, "conv_id", _DIGEST_SCHEMA)
    return map_batches(
        ordered, lambda batches: _to_column_batches(iter_digests(batches)), schema
    )


def _split_into_sections(
    turns: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Add `section`, copying the first turn and recent history to later sections as `is_context`.

    Only conversations that span multiple sections need their turns ranked.
    """
    turns = turns.withColumn("conversation", struct("conv_id"))
    long_convs = (
        turns.groupBy("conversation").count().filter(col("count") > section_turns)
    )
    long_convs, metrics = stage_and_measure(long_convs, conversations=count("*"))
    columns = ["conv_id", *_TURN_SORT_KEYS]
    single_section_exprs = [*columns, "0L AS section", "false AS is_context"]
    if not metrics["conversations"]:
        return turns.selectExpr(*single_section_exprs)

    turns = lookup_join(turns, long_convs, ["conversation"])
    own_section = f"(place - 1) div {section_turns}"
    last_section = f"(count - 1) div {section_turns}"
    last_history_section = f"(place - 1 + {history_turns}) div {section_turns}"
    end_section = (
        f"if(place = 1, {last_section}, least({last_section}, {last_history_section}))"
    )
    sections = (
        with_rank(turns.filter("count IS NOT NULL"), ["conversation"], _TURN_SORT_KEYS)
        .withColumn("section", explode(expr(f"sequence({own_section}, {end_section})")))
        .selectExpr(*columns, "section", f"section > {own_section} AS is_context")
    )
    return (
        turns.filter("count IS NULL").selectExpr(*single_section_exprs).union(sections)
    )


def _format_turns(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Turn]:
    for chunk in iter_text_chunks(batches):
        fields = [
            chunk[name].to_pylist()
            for name in ("conv_id", "section", "is_context", "role")
        ]
        roles, texts = fields[-1], chunk["text"].to_pylist()
        turns = [
            format_turn_header(role) + escape(text) + TURN_END
            for role, text in zip(roles, texts)
        ]
        token_counts = np.diff(encoder.encode(pa.array(turns))[1]).tolist()
        yield from map(_Turn, *fields, turns, token_counts)


def _split_into_windows(
    turns: list[_Turn], max_tokens: int, history_turns: int, history_tokens: int
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield each window's context and new turns, using binary search on token prefix sums."""
    offsets = list(accumulate((turn.tokens for turn in turns), initial=0))
    start = sum(turn.is_context for turn in turns)
    while start < len(turns):
        n_system = 1 if start and turns[0].role == "system" else 0
        budget = max_tokens - offsets[n_system]
        history_budget = min(history_tokens, budget - turns[start].tokens)
        min_start = max(start - history_turns, n_system)
        history_start = bisect_left(
            offsets, offsets[start] - history_budget, min_start, start
        )
        end = max(bisect_right(offsets, offsets[history_start] + budget) - 1, start + 1)
        yield turns[:n_system] + turns[history_start:start], turns[start:end]
        start = end


def _render_window(
    context: list[_Turn], new_turns: list[_Turn]
) -> tuple[str, list[tuple[int, int]]]:
    position = sum(len(turn.formatted) for turn in context)
    loss_spans = []
    for turn in new_turns:
        end = position + len(turn.formatted)
        if turn.role == "assistant":
            loss_spans.append(
                (position + len(format_turn_header(turn.role)), end - len(TURN_END))
            )
        position = end
    return "".join(turn.formatted for turn in context + new_turns), loss_spans


def _compute_digest(windows: Iterable[dict]) -> tuple:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        for role, text in parse_turns(window["text"])[window["context_turns"] :]:
            turns_hasher.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hasher.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(window["text"])
        n_windows += 1
    turns_sha256 = turns_hasher.hexdigest()
    loss_sha256 = loss_hasher.hexdigest()
    return n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars, n_windows


def _to_column_batches(rows: Iterator[tuple]) -> Iterator[Columns]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield list(map(list, zip(*batch)))
