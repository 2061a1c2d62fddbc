"""Tests for chat formatting. All chat turns are synthetic."""

import random

import pytest

from quayside.llm.chat import (
    format_chats,
    concat_pages,
    get_turn_page,
    extract_loss_texts,
    parse_turns,
)
from tests.llm.support import documents

EVENTS_SCHEMA = "conv_id long, seq long, turn long, message_id long, kind string, role string, text string"


def conversations(spark, events, **options):
    chats = concat_pages(
        format_chats(
            documents(spark, events, EVENTS_SCHEMA).selectExpr("*", "1 AS page"),
            **options,
        )
    )
    parsed = chats.withColumns(
        {"turns": parse_turns("text"), "loss": extract_loss_texts("text", "loss_spans")}
    )
    return {row.conv_id: row for row in parsed.collect()}


def test_applies_deltas_edits_regenerations_and_deletions(spark):
    events = [
        *[(1, 1, 0, 0, "message", "user", "Helo"), (1, 7, 0, 0, "edit", None, "Hello")],
        *[
            (1, 2, 1, 0, "message", "assistant", "Go"),
            (1, 3, 1, 0, "delta", None, " away"),
        ],
        *[(1, 8, 1, 0, "regenerate", None, None), (1, 10, 1, 0, "delta", None, " 😀")],
        *[(1, 4, 2, 0, "message", "user", "Oops"), (1, 5, 2, 0, "delete", None, None)],
        *[(1, 6, 2, 0, "delta", None, "!"), (1, 9, 1, 0, "delta", None, "Hi")],
        *[
            (1, 9, 1, 0, "delta", None, "Hi"),
            (1, 11, 1, 0, "like", None, "?"),
            (1, 12, 1, 0, None, None, "?"),
        ],
    ]
    row = conversations(spark, events)[1]
    assert (
        row.text
        == "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHi 😀<|im_end|>\n"
    )
    assert [row.text[start:stop] for start, stop in row.loss_spans] == [
        "Hi 😀"
    ] and row.n_turns == 2


def test_nulls_and_ties(spark):
    events = [
        (None, None, None, None, "message", None, None),
        *[
            (2, 1, None, 0, "message", "user", "last"),
            (2, 1, 5, 1, "message", "user", "second"),
        ],
        *[
            (2, 1, 5, 0, "delta", None, "c"),
            (2, 1, 5, 0, "delta", None, "b"),
            (2, 1, 5, 0, "message", "tool", "a"),
        ],
        *[
            (3, None, 0, 0, "delta", "assistant", "no "),
            (3, 1, 0, 0, "delta", None, "start"),
        ],
    ]
    turns = {
        conv_id: [tuple(turn) for turn in row.turns]
        for conv_id, row in conversations(spark, events).items()
    }
    assert turns == {
        None: [("", "")],
        2: [("tool", "abc"), ("user", "second"), ("user", "last")],
        3: [("assistant", "no start")],
    }


@pytest.mark.parametrize("turns_per_page", [7, 256])
def test_round_trip_preserves_arbitrary_text_and_roles(spark, turns_per_page):
    rng = random.Random(1)
    parts = ["<|im_end|>", "<|im_start|>", "<", "|", "\\", "n", "\n", "assistant", "😀"]

    def generate_fuzz_text():
        return "".join(rng.choices(parts, k=rng.randrange(9)))

    turns = [
        (rng.choice(["assistant", generate_fuzz_text()]), generate_fuzz_text())
        for _ in range(600)
    ] + [("assistant", "é<|" * 300_000)]
    events = [
        (1, turn, turn - 20, 0, "message", role, text)
        for turn, (role, text) in enumerate(turns)
    ]
    row = conversations(
        spark, rng.sample(events, len(events)), turns_per_page=turns_per_page
    )[1]
    assert [tuple(turn) for turn in row.turns] == turns
    assert row.loss == [text for role, text in turns if role == "assistant"]
    assert row.text.count("<|") == 2 * len(turns)


def test_log_partitioned_by_page_is_not_reshuffled(spark, capsys):
    events = documents(spark, [(1, 1, 0, 0, "message", "user", "Hello")], EVENTS_SCHEMA)
    format_chats(events.repartition("conv_id", get_turn_page())).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_log(spark):
    assert conversations(spark, []) == {}
