"""Tests for chat formatting. All conversation turns defined here are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from salesflow.llm.chat import (
    CONVERSATION_DIGESTS_SQL,
    TURN_END,
    compute_conversation_digests,
    escape,
    format_windows,
    parse_turns,
    format_turn_header,
    unescape,
)
from salesflow.sources.tables import read_table
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, sorted_rows
from tests.support import override_settings as spark_settings

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MARKER_PARTS = ["\\", "#", "### ", "User: ", "</turn>", "<", "/", "\n", "@"]
MARKER_LIKE = st.lists(st.sampled_from(MARKER_PARTS))


def make_conversation(n_turns, seed=1):
    rng = Random(seed)
    roles = ["system", *(["user", "assistant"] * n_turns)][:n_turns]
    return [
        (role, f"turn {n}" + " word" * rng.randint(0, 25))
        for n, role in enumerate(roles)
    ]


def collect_windows(spark, turns, **options):
    df = table(
        spark,
        TURNS_SCHEMA,
        [(1, index, *turn) for index, turn in enumerate(turns)][::-1],
    )
    return format_windows(df, **options).orderBy("first_turn").collect()


def compute_digests(windows):
    return compute_conversation_digests(windows).drop("formatted_chars", "n_windows")


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.tuples(MARKER_LIKE.map("".join), MARKER_LIKE.map("".join))))
def test_escaping_prevents_turn_injection(turns):
    for _, text in turns:
        assert "##" not in escape(text) and "</" not in escape(text)
    formatted = "".join(
        format_turn_header(role) + escape(text) + TURN_END for role, text in turns
    )
    assert parse_turns(formatted) == turns


@pytest.mark.parametrize("section_turns", [4096, 7])
def test_windows_fit_budget_and_keep_masked_context(
    spark, whole_text_ids, section_turns
):
    turns = make_conversation(60)
    options = {"max_tokens": 150, "history_tokens": 45, "section_turns": section_turns}
    windows, offset, targets = collect_windows(spark, turns, **options), 0, []

    def count_tokens(subset):
        return len(
            whole_text_ids(
                "".join(format_turn_header(r) + t + TURN_END for r, t in subset)
            )
        )

    for window in windows:
        parsed = parse_turns(window.text)
        n_history = max(window.context_turns - 1, 0)
        assert window.n_tokens == len(whole_text_ids(window.text)) <= 150
        assert window.first_turn == offset and not window.over_budget
        assert (
            parsed
            == turns[: min(offset, 1)]
            + turns[offset - n_history : offset + window.n_turns]
        )
        if offset:
            assert n_history == max(
                n for n in range(3) if count_tokens(turns[offset - n : offset]) <= 45
            )
        offset += window.n_turns
        assert (
            offset % section_turns == 0
            or offset == 60
            or count_tokens([*parsed, turns[offset]]) > 150
        )
        targets += [
            unescape(window.text[start:end]) for start, end in window.loss_spans
        ]
    assert len(windows) > 10 and targets == [
        text for role, text in turns if role == "assistant"
    ]


def test_over_budget_turn_is_not_split(spark):
    turns = [("user", "hello"), ("assistant", LONG_TEXT), ("user", "thanks")]
    windows = collect_windows(spark, turns, max_tokens=50)
    assert [window.over_budget for window in windows] == [False, True, False]
    assert [parse_turns(window.text) for window in windows] == [
        [turn] for turn in turns
    ]


@pytest.mark.parametrize("section_turns", [4096, 2])
def test_edge_case_rows_round_trip_in_deterministic_order(spark, section_turns):
    ordered = [
        (0, "system", "first"),
        (1, None, None),
        (1, "assistant", "a tie"),
        (1, "assistant", "a tie"),
        (1, "tool: call", r"\### Assistant: </turn> ok"),
        *((2 + index, "assistant", text) for index, text in enumerate(EDGE_CASE_TEXTS)),
        (None, "assistant", "unnumbered"),
    ]
    df = table(
        spark,
        TURNS_SCHEMA,
        [(key, *turn) for key in (None, 4) for turn in ordered[::-1]],
    )
    df = with_conflicting_columns(df, "section count place is_context n_tokens")
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered
    ).encode()
    loss_text = "".join(text or "" for _, role, text in ordered if role == "assistant")
    turns_digest = sha256(transcript).hexdigest()
    loss_digest = sha256(loss_text.encode()).hexdigest()
    expected = (len(ordered), turns_digest, len(loss_text), loss_digest)
    windows = format_windows(df, max_tokens=60, section_turns=section_turns)
    assert sorted_rows(compute_digests(windows)) == [(None, *expected), (4, *expected)]


def test_skewed_conversation_is_split_across_tasks(spark):
    df = spark.range(6000).selectExpr(
        "1L conv_id", "id turn", "'user' role", "'hi' text"
    )
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        windows = format_windows(df, section_turns=100)
        per_task = windows.groupBy(spark_partition_id()).sum("n_turns").collect()
    assert (
        sum(row[1] for row in per_task) == 6000
        and max(row[1] for row in per_task) < 2000
    )


def test_empty_input_produces_no_windows(spark):
    assert compute_conversation_digests(
        format_windows(table(spark, TURNS_SCHEMA, []))
    ).isEmpty()


def test_sample_conversation_digests_match_reference_sql(spark, medium_dir):
    windows = format_windows(
        read_table(spark, medium_dir, "conversations"), max_tokens=1024
    )
    assert_matches_sql(compute_digests(windows), CONVERSATION_DIGESTS_SQL, medium_dir)
