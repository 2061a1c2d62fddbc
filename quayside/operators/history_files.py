"""Read and write chat history files: one JSON array of ``{"role", "text"}`` objects per conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.arrays import collect_list_ordered
from quayside.functions.strings import to_json_string
from quayside.operators.conversations import read_requests, replay_history
from quayside.runtime import materialize, repartition_if_small
from quayside.sources.files import as_files, write_files
from quayside.sources.json_files import read_json_arrays, unreadable_files
from quayside.sources.store import Commit, Store


def load_histories(source: DataFrame | str, store: Store) -> Commit:
    """Read ``*.json`` histories from a folder or a table of file bytes. A conversation without a file has no turns.

    Commits the tables ``turns``, ``quarantine`` and ``saved_files``, which holds the re-serialized histories. If the
    source is a folder, they are also written to the commit's ``files`` folder.
    """
    files_df = as_files(store.spark, source, "*.json")
    parsed_df = materialize(
        read_json_arrays(repartition_if_small(files_df, "file_id"), ["role", "text"])
    )
    turns_df = parsed_df.select(
        "file_id", "file_name", F.posexplode("records").alias("turn", "record")
    )
    turns_df = turns_df.selectExpr(
        "file_id", "file_name", "bigint(turn) AS turn", "record.*"
    )
    serialized_df = parsed_df.where("records IS NOT NULL").select(
        "file_id", "file_name", _as_json("records").alias("content")
    )
    with store.commit() as commit:
        commit.write_all(
            turns=turns_df,
            quarantine=unreadable_files(parsed_df),
            saved_files=serialized_df,
        )
        if isinstance(source, str):
            write_files(commit.read("saved_files"), commit.folder("files"))
    return commit


def to_history_files(
    turns_df: DataFrame, key: str, conversations_df: DataFrame | None = None
) -> DataFrame:
    """Serialize turns to a table of file bytes, with one indented ``<key>.json`` file per conversation.

    Every key in ``conversations_df`` gets a file, even if it has no turns.
    """
    role = to_json_string("role")
    text = to_json_string("text")
    record = F.concat(
        F.lit('  {\n    "role": '), role, F.lit(',\n    "text": '), text, F.lit("\n  }")
    )
    records_df = turns_df.select(key, "turn", record.alias("record"))
    if conversations_df is not None:
        records_df = records_df.unionByName(
            conversations_df.select(key), allowMissingColumns=True
        )
    histories_df = records_df.groupBy(key).agg(
        F.concat_ws(",\n", collect_list_ordered(F.col("record"), "turn")).alias("body")
    )
    content = F.expr(r"binary(if(body = '', '[]', '[\n' || body || '\n]'))")
    return histories_df.select(key, F.format_string("%s.json", key), content).toDF(
        "file_id", "file_name", "content"
    )


def save_histories(turns_df: DataFrame, events_df: DataFrame, output_dir: str) -> None:
    """Apply ``events_df`` to the saved ``turns_df``, and write or overwrite each conversation's file in ``output_dir``.

    A conversation that ends with a clear event gets an empty history, so that its stale file is overwritten.
    """
    requests_df = read_requests(events_df)
    write_files(
        to_history_files(
            replay_history(turns_df, requests_df),
            "conv_id",
            requests_df.where("is_clear"),
        ),
        output_dir,
    )


def _as_json(records_col: str) -> Column:
    return F.to_json(records_col, {"ignoreNullFields": "false"}).cast("binary")
