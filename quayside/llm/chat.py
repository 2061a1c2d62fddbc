"""Build training text from chat logs using only Spark SQL expressions.

A log contains events, not messages. Each event has ``conv_id``, ``seq``, the ``turn`` and ``message_id`` of its
message, a ``kind``, and a ``role`` and ``text`` where applicable:

============== =========================================================
``message``    starts a message with its text
``delta``      appends streamed text
``edit``       replaces the text
``regenerate`` discards the current reply and restarts it
``delete``     removes the message, until a later event restarts it
============== =========================================================

The log is partitioned by conversation, sorted by ``seq``, reduced to final messages and rendered as ChatML. Long
conversations are processed in pages of a fixed number of turns, so that no task has to hold all of their events.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.arrays import collect_list_ordered, prefix_sums
from quayside.functions.binding import let, evaluate_once

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

TURNS_PER_PAGE = 256

_RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")


def format_chats(
    events: DataFrame,
    turns_per_page: int = TURNS_PER_PAGE,
    loss_role: str = "assistant",
) -> DataFrame:
    """Render chat events as ChatML, returning ``n_turns``, ``text`` and ``loss_spans`` per ``conv_id`` and ``page``.

    The spans are code point ranges in the page's text that cover exactly the content of ``loss_role`` messages.
    Messages are ordered by ``turn`` (nulls last), then ``message_id``. Null texts and roles are treated as empty, and
    a null ``conv_id`` forms its own conversation. Events are deduplicated and applied in ``seq`` order (nulls first),
    with ties broken by content. Texts are never truncated. Unknown event kinds and extra columns are ignored, and an
    empty log produces an empty result.
    """
    pages = reconstruct_messages(events, turns_per_page).groupBy("conv_id", "page")
    message = F.struct(
        F.concat(F.lit(TURN_START), _escape_role(F.col("role")), F.lit("\n")).alias(
            "head"
        ),
        escape_control_tokens("text").alias("body"),
        (F.col("role") == loss_role).alias("has_loss"),
    )
    sort_key = F.struct(F.isnull("turn"), "turn", "message_id")
    aggregated = pages.agg(collect_list_ordered(message, sort_key).alias("messages"))
    aggregated = aggregated.select(
        "*", evaluate_once(F.transform("messages", _render_message)).alias("turns")
    )

    def get_loss_span(msg: Column, end: Column) -> Column:
        stop = end - len(TURN_END)
        return F.when(
            msg["has_loss"],
            F.struct((stop - F.length(msg["body"])).alias("start"), stop.alias("stop")),
        )

    spans = F.zip_with(
        "messages", prefix_sums(F.transform("turns", F.length)), get_loss_span
    )
    return aggregated.select(
        "conv_id",
        "page",
        F.size("turns").cast("long").alias("n_turns"),
        F.concat_ws("", "turns").alias("text"),
        F.array_compact(spans).alias("loss_spans"),
    )


def concat_pages(pages: DataFrame) -> DataFrame:
    """Concatenate :func:`format_chats` pages into one row per conversation, which must fit in a single value."""
    aggregated = pages.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        collect_list_ordered(F.struct("text", "loss_spans"), "page").alias("pages"),
    )

    def shift_spans(page: Column, end: Column) -> Column:
        def add_offset(offset: Column) -> Column:
            return F.transform(
                page["loss_spans"],
                lambda span: F.struct(
                    *(
                        (span[field] + offset).alias(field)
                        for field in ("start", "stop")
                    )
                ),
            )

        return let(end - F.length(page["text"]), add_offset)

    spans = F.flatten(
        F.zip_with(
            "pages", prefix_sums(F.transform("pages.text", F.length)), shift_spans
        )
    )
    return aggregated.select(
        "conv_id",
        "n_turns",
        F.concat_ws("", "pages.text").alias("text"),
        spans.alias("loss_spans"),
    )


def get_turn_page(turns_per_page: int = TURNS_PER_PAGE) -> Column:
    """Return the page number of ``turn``. A log already partitioned by ``conv_id`` and this value is not reshuffled."""
    if turns_per_page < 1:
        raise ValueError("turns_per_page must be positive.")
    return F.expr(f"coalesce(turn, {(1 << 63) - 1}) div {turns_per_page}")


def reconstruct_messages(
    events: DataFrame, turns_per_page: int = TURNS_PER_PAGE
) -> DataFrame:
    """Replay events into final messages with ``conv_id``, ``page``, ``turn``, ``message_id``, ``role`` and ``text``.

    Each message is built from its latest reset event and subsequent deltas, and takes the latest non-null role among
    all of its events.
    """
    page = get_turn_page(turns_per_page)
    event = F.struct(
        "seq", (F.col("kind") == "delta").alias("is_delta"), "kind", "role", "text"
    )
    valid_events = events.where(F.col("kind").isin("delta", *_RESET_EVENT_TYPES))
    paged = valid_events.select(
        "conv_id", page.alias("page"), "turn", "message_id", event.alias("event")
    )
    key_cols = ["conv_id", "page", "turn", "message_id"]
    logs = (
        paged.repartition("conv_id", "page")
        .groupBy(*key_cols)
        .agg(F.sort_array(F.collect_set("event")).alias("log"))
    )

    reset_indices = F.transform(
        "log", lambda entry, i: F.when(~entry["is_delta"], i).otherwise(0)
    )
    current = evaluate_once(
        F.slice("log", F.array_max(reset_indices) + 1, F.size("log"))
    )
    role = F.coalesce(
        F.try_element_at(F.array_compact("log.role"), F.lit(-1)), F.lit("")
    )
    active = logs.select(*key_cols, role.alias("role"), current.alias("current")).where(
        "current[0].kind != 'delete'"
    )
    return active.select(
        *key_cols, "role", F.concat_ws("", "current.text").alias("text")
    )


def escape_control_tokens(text: Column | str) -> Column:
    r"""Reversibly escape control tokens by inserting a backslash after each ``<`` followed by ``|`` or a backslash."""
    return _replaced(_replaced(text, "<\\", "<\\\\"), "<|", "<\\|")


def unescape_control_tokens(text: Column | str) -> Column:
    return _replaced(text, "<\\", "<")


def parse_turns(text: Column | str) -> Column:
    """Parse rendered ChatML into the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role, body = (F.get(F.split(turn, r"\n", 2), i) for i in (0, 1))
        role = _replaced(F.substr(role, F.lit(len(TURN_START) + 1)), "<\\n", "\n")
        return F.struct(
            unescape_control_tokens(role).alias("role"),
            unescape_control_tokens(body).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_texts(text: Column | str, spans: Column | str) -> Column:
    """Extract and unescape the substrings of a rendered text covered by ``spans``."""
    return F.transform(
        spans,
        lambda span: unescape_control_tokens(
            F.substr(text, span["start"] + 1, span["stop"] - span["start"])
        ),
    )


def _escape_role(role: Column) -> Column:
    return _replaced(escape_control_tokens(role), "\n", "<\\n")


def _render_message(message: Column) -> Column:
    return F.concat(message["head"], message["body"], F.lit(TURN_END))


def _replaced(text: Column | str, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
