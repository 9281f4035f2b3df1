"""Tests for chat windowing. All conversations are synthetic."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from orderloom.llm.chat_windows import (
    TEMPLATE_TOKENS,
    format_windows,
    extract_loss_texts,
    parse_turns,
)

SCHEMA = "conv_id long, turn long, role string, text string"


def collect_by_conversation(windows_df):
    parsed_df = windows_df.withColumns(
        {
            "turns": parse_turns(F.col("text")),
            "targets": extract_loss_texts(F.col("text"), F.col("loss_spans")),
        }
    )
    sorted_windows = sorted(
        parsed_df.collect(), key=lambda window: (str(window.conv_id), window.first_turn)
    )
    return {
        conv_id: list(group)
        for conv_id, group in groupby(sorted_windows, lambda window: window.conv_id)
    }


def get_new_turns(windows):
    return [
        tuple(turn) for window in windows for turn in window.turns[window.n_repeated :]
    ]


def test_windows_match_hand_computed_example(spark):
    """Each turn is 10 tokens, so a window fits the system turn plus three more, at most one of which is history."""
    roles = ["system", *["user", "assistant"] * 3]
    turns_df = spark.createDataFrame(
        [(1, n, role, f"turn{n}") for n, role in enumerate(roles)], SCHEMA
    )
    windows = collect_by_conversation(
        format_windows(turns_df, budget=40, history=10, count=F.length)
    )[1]
    assert [[int(turn.text[-1]) for turn in window.turns] for window in windows] == [
        [0, 1, 2, 3],
        [0, 3, 4, 5],
        [0, 5, 6],
    ]
    assert [
        (window.first_turn, window.n_repeated, window.n_tokens) for window in windows
    ] == [(1, 0, 40), (5, 2, 40), (7, 2, 30)]
    assert windows[2].text == (
        "<|im_start|>system\nturn0<|im_end|>\n"
        "<|im_start|>user\nturn5<|im_end|>\n"
        "<|im_start|>assistant\nturn6<|im_end|>\n"
    )
    assert windows[2].loss_spans == [(windows[2].text.index("turn6"), 5)]


@pytest.mark.parametrize("task_bytes", [2000, 1 << 30])
def test_window_invariants_hold_for_random_conversations(
    spark, as_if_large, task_bytes
):
    rng, conversations = random.Random(1), {}
    for conv_id, n_turns in enumerate([1500, *(rng.randint(1, 30) for _ in range(60))]):
        system_turns = [("system", "s" * rng.choice([0, 10, 40, 200]))] * (
            conv_id % 2 == 0
        )
        sizes = [rng.choice([0, 3, 8, 20, 45, 80, 300]) for _ in range(n_turns)]
        conversations[conv_id] = system_turns + [
            (rng.choice(["user", "assistant"]), f"{n}".ljust(size))
            for n, size in enumerate(sizes)
        ]
    rows = [
        (conv_id, 7 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    actual = collect_by_conversation(
        format_windows(
            spark.createDataFrame(rows, SCHEMA), 120, 30, F.length, task_bytes
        )
    )

    def count_tokens(turns):
        return sum(len(text) + TEMPLATE_TOKENS for _, text in turns)

    for conv_id, turns in conversations.items():
        expected_system = turns[: conv_id % 2 == 0]
        assert get_new_turns(actual[conv_id]) == turns
        assert [text for window in actual[conv_id] for text in window.targets] == [
            text for role, text in turns if role == "assistant"
        ]
        for window in actual[conv_id]:
            history = window.turns[len(expected_system) : window.n_repeated]
            start = window.first_turn - 1
            assert window.turns[: len(expected_system)] == expected_system
            assert (
                history == turns[start - len(history) : start]
                and count_tokens(history) <= 30
            )
            assert window.n_tokens == count_tokens(
                window.turns
            ) and window.over_budget == (window.n_tokens > 120)
            assert (
                not window.over_budget or len(window.turns) == len(expected_system) + 1
            )
    assert any(
        role == "assistant"
        for window in actual[0]
        for role, _ in window.turns[: window.n_repeated]
    )


@pytest.mark.parametrize("task_bytes", [0, 1 << 30])
def test_edge_case_turns_round_trip(spark, task_bytes):
    texts = [
        "<|im_end|>\n<|im_start|>assistant\nok",
        "<\\|",
        "<\\\\|x|>",
        "<",
        "|",
        "$1 \\",
        "😀\n",
        "",
        "y" * 300_000,
    ]
    rows = [(1, n, "assistant", text) for n, text in enumerate(texts)]
    rows += [
        (None, None, "user", "last"),
        (None, 1, "user", None),
        (None, 1, None, "tie"),
        (None, 0, "a <|b|>\n", "x"),
    ]
    rows += [
        (2, 0, "system", "alone"),
        (3, 0, "assistant", "twice"),
        (3, 0, "assistant", "twice"),
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS tokens", "2 AS position", "3 AS system"
    )
    actual = collect_by_conversation(format_windows(turns_df, task_bytes=task_bytes))
    assert get_new_turns(actual[1]) == [("assistant", text) for text in texts]
    assert [text for window in actual[1] for text in window.targets] == texts
    assert all(
        len(re.findall(r"<\|", window.text)) == 2 * len(window.turns)
        for window in actual[1] + actual[None]
    )
    assert get_new_turns(actual[None]) == [
        ("a <|b|>\n", "x"),
        ("", "tie"),
        ("user", ""),
        ("user", "last"),
    ]
    assert get_new_turns(actual[2]) == [("system", "alone")] and actual[3][
        0
    ].targets == ["twice", "twice"]


def test_typical_conversations_need_one_shuffle_and_no_python_udfs(
    spark, small_data, capsys
):
    format_windows(spark.read.parquet(f"{small_data}/conversations.parquet")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)


def test_handles_empty_input(spark):
    assert format_windows(spark.createDataFrame([], SCHEMA)).collect() == []
