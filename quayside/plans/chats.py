"""Jobs that maintain chat histories and convert them to chat model requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import conversations
from quayside.operators.history_files import load_histories, save_histories
from quayside.sources.files import read_files
from quayside.sources.store import Store
from quayside.sources.tables import read_stored_files, read_table


def assemble_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the streamed chunks of each completed reply into its full text."""
    return conversations.assemble_replies(_read_events(spark, data_dir))


def unfinished_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List prompts without a complete reply. These were never saved and can be retried."""
    return conversations.find_incomplete_replies(_read_events(spark, data_dir))


def append_exchanges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each conversation's full transcript: saved turns plus all completed exchanges, ignoring clear events."""
    requests = conversations.read_requests(_read_events(spark, data_dir))
    transcript = conversations.append_exchanges(_turns(spark, data_dir), requests)
    return Store(spark, out_dir).replace(turns=transcript).read("turns")


def replay_chat_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay all prompt, reply and clear events and write the resulting histories."""
    requests = conversations.read_requests(_read_events(spark, data_dir))
    histories = conversations.replay_history(_turns(spark, data_dir), requests)
    return Store(spark, out_dir).replace(turns=histories).read("turns")


def build_chat_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a JSON message list for each prompt: the full history as of that request, followed by the prompt."""
    requests = conversations.read_requests(_read_events(spark, data_dir))
    with Store(spark, out_dir).commit() as commit:
        return commit.write(
            "requests",
            conversations.chat_requests(_turns(spark, data_dir), requests),
            "json",
        )


def to_chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each saved history to chat messages, mapping the ``model`` role to ``assistant``."""
    return conversations.to_chat_messages(_turns(spark, data_dir))


def to_content_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each saved history to content parts for chat APIs that accept only ``user`` and ``model`` roles."""
    return conversations.to_content_parts(_turns(spark, data_dir))


def load_history_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load history files into a table of ordered turns and write them back out in the same format.

    If ``folder`` is set, read its JSON files instead of the stored files table.
    """
    source = folder or read_stored_files(spark, data_dir, "history")
    return load_histories(source, Store(spark, out_dir)).read("turns").drop("file_name")


def save_chat_histories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the histories, write each to ``<conv_id>.json`` in ``out_dir``, and read the files back."""
    folder = Store(spark, out_dir).path
    save_histories(_turns(spark, data_dir), _read_events(spark, data_dir), folder)
    return read_files(spark, folder, "*.json").selectExpr(
        "try_cast(substring_index(file_name, '.', 1) AS bigint) AS conv_id",
        "file_name",
        "bigint(json_array_length(string(content))) AS turn_count",
        "string(content) AS content",
    )


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_events")


def _turns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_turns")
