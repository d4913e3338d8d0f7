"""Tests for conversation deduplication and chat rendering. All chat turns are synthetic."""

import random

from filmloom.llm import queries
from filmloom.llm.chats import (
    get_maximal_conversations,
    get_maximal_parts,
    render_chats,
)
from tests.llm.corpus import data_dir, make_df, measure_shuffle_bytes
from tests.support import collect_sorted_values

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_drops_prefix_conversations_and_keeps_first_duplicate(spark, as_if_large):
    rng = random.Random(9)
    logs = [
        tuple(
            rng.choices([("user", "a"), ("user", "b"), ("assistant", "a")], k=n % 5 + 1)
        )
        for n in range(150)
    ]
    logs += [(("user", "again"),) * length for length in (2, 400, 399, 400)]
    rows = [
        (n, 10 * position + n, *turn)
        for n, log in enumerate(logs)
        for position, turn in enumerate(log)
    ]
    expected = [
        (n, position, *turn)
        for n, log in enumerate(logs)
        if logs.index(log) == n
        and not any(other != log and other[: len(log)] == log for other in logs)
        for position, turn in enumerate(log)
    ]
    assert (
        collect_sorted_values(
            get_maximal_conversations(
                make_df(spark, rows + rows[:40], TURNS_SCHEMA, clashing=True)
            )
        )
        == expected
    )


def test_renders_edge_case_turns_with_assistant_spans(spark, tmp_path):
    answer = "😀 long " * 200_000
    rows = [
        (1, 0, None, None),
        (1, None, "assistant", answer),
        (1, 5, "assistant", ""),
        (2, 3, "unknown", ""),
    ]
    rows += [(None, 0, "user", "stray"), (3, 0, "user", "one"), (3, 0, "user", "two")]
    result = queries.rendered_chats(
        spark, data_dir(tmp_path, conversations=make_df(spark, rows, TURNS_SCHEMA))
    )
    first_chat, tied_chat = sorted(result.collect())
    expected_turns = ["unknown\n", "assistant\n", f"assistant\n{answer}"]
    assert first_chat[:4] == (
        1,
        0,
        3,
        "".join(f"<|im_start|>{turn}<|im_end|>\n" for turn in expected_turns),
    )
    assert [
        first_chat.text[start:stop] for start, stop in first_chat.trained_spans
    ] == ["<|im_end|>\n", f"{answer}<|im_end|>\n"]
    assert (
        tied_chat[:3] == (3, 0, 2)
        and "one" in tied_chat.text
        and "two" in tied_chat.text
        and not tied_chat.trained_spans
    )


def test_renders_long_conversation_in_parts(spark):
    turns = make_df(
        spark,
        [(1, n, "user", str(n)) for n in range(7)],
        TURNS_SCHEMA.replace("turn", "place"),
    )
    parts = collect_sorted_values(
        render_chats(turns, turns_per_part=3), "part", "n_turns", "text"
    )
    assert [part[:2] for part in parts] == [(0, 3), (1, 3), (2, 1)]
    assert "".join(part[2] for part in parts) == render_chats(turns).first().text


def test_empty_input_returns_no_chats(spark):
    assert (
        render_chats(
            get_maximal_conversations(make_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


def test_parts_are_bounded_and_ordered_when_turn_numbers_tie(spark, as_if_large):
    rows = [(1, None, "user", str(n)) for n in range(7)] + [
        (2, n, "user", "a") for n in range(5)
    ]
    rows += [(3, n, "user", "a") for n in range(6)] + [(4, 0, "user", "b")]
    turns = make_df(spark, rows * 3, TURNS_SCHEMA)
    parts = collect_sorted_values(get_maximal_parts(turns, turns_per_part=3))
    unsplit = collect_sorted_values(get_maximal_parts(turns))
    expected_sizes = [(1, 0, 3), (1, 1, 3), (1, 2, 1), (3, 0, 3), (3, 1, 3), (4, 0, 1)]
    assert [
        (conv_id, part, len(part_turns)) for conv_id, part, part_turns in parts
    ] == expected_sizes
    assert [turn for *_, part_turns in parts for turn in part_turns] == [
        turn for *_, part_turns in unsplit for turn in part_turns
    ]


def test_shuffles_retained_text_once_and_never_shuffles_prefix_text(
    spark, tmp_path, as_if_large
):
    rows = [
        (n, turn, "user", f"{n // 2:05}" * 1000)
        for n in range(40)
        for turn in range(3 + n % 2)
    ]
    result = queries.rendered_chats(
        spark, data_dir(tmp_path, conversations=make_df(spark, rows, TURNS_SCHEMA))
    )
    assert 1 < measure_shuffle_bytes(result) / (20 * 4 * 5000) < 1.2
