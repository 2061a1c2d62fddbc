"""Predefined jobs that return cleaned text and matched passages. See :mod:`quayside.llm.jobs` for reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.chat import TURNS_PER_PAGE, format_chats
from quayside.llm.copied_passages import find_copied_passages, remove_copied_passages
from quayside.llm.corpus import read_corpus
from quayside.llm.repeated_bytes import remove_repeated_bytes, find_repeat_groups


def cut_repeated_bytes(
    spark: SparkSession, data_dir: str, min_length: int = 200
) -> DataFrame:
    """Return each document's text with long repeated substrings removed, along with the removed byte spans."""
    cleaned_df = remove_repeated_bytes(
        read_corpus(spark, data_dir, "documents"), min_length
    )
    return cleaned_df.select("doc_id", "text", "spans")


def list_repeat_groups(
    spark: SparkSession, data_dir: str, min_length: int = 200
) -> DataFrame:
    """List every occurrence of the corpus's maximal repeats, to identify boilerplate and its frequency."""
    return find_repeat_groups(read_corpus(spark, data_dir, "documents"), min_length)


def cut_copied_passages(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Return each document's words, excluding passages that appear in an earlier document."""
    return remove_copied_passages(read_corpus(spark, data_dir, "documents"), min_words)


def list_copied_passages(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """List copied passages, each with its earlier source document and its position in that document."""
    return find_copied_passages(
        read_corpus(spark, data_dir, "documents"), min_words
    ).drop("version")


def format_chat_log(
    spark: SparkSession,
    data_dir: str,
    turns_per_page: int = TURNS_PER_PAGE,
    loss_role: str = "assistant",
) -> DataFrame:
    """Aggregate events from the ``chat_log`` table into messages and render them as ChatML with a loss mask."""
    return format_chats(
        read_corpus(spark, data_dir, "chat_log"), turns_per_page, loss_role
    )
