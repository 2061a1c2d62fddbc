"""Tests that streaming jobs match their batch equivalents despite out-of-order input and two crashes."""

import os
import random
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quayside.operators.conversations import (
    chat_requests,
    read_requests,
    replay_history,
    summarize_requests,
)
from quayside.plans import (
    chats_sql,
    features_sql,
    feeds,
    feeds_sql,
    passengers_sql,
    questions_sql,
    streams,
)
from quayside.plans.passenger_table import PREDICTION_FIELDS
from quayside.plans.survival_model import BASELINE_MODEL
from quayside.runtime import session_settings, task_slots
from quayside.sources.store import Store
from quayside.sources.tables import SCHEMAS, read_table
from quayside.streaming.chats import completed_replies, stream_history
from quayside.streaming.scoring import stream_predictions
from quayside.streaming.source import read_parquet_stream
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    write_rows,
    write_tables,
)

ACCEPTED_REQUESTS_SQL = (
    f"SELECT seq FROM ({features_sql.COERCED_REQUESTS}) WHERE accepted"
)

STREAM_TEST_CASES = {
    streams.stream_passenger_changes: ("api_requests", passengers_sql.MERGED_TABLE),
    streams.stream_replies: ("chat_events", chats_sql.COMPLETE_REPLIES),
    streams.stream_chat_history: ("chat_events", chats_sql.CURRENT_HISTORIES),
    streams.stream_cafe_refresh: ("feed_responses", feeds_sql.CAFES),
    streams.stream_index_entries: ("qa_entries", questions_sql.INDEX_STATUSES),
    streams.stream_answer_questions: ("qa_queries", questions_sql.BEST_ANSWERS),
    streams.stream_predict_requests: ("api_requests", ACCEPTED_REQUESTS_SQL),
}


@pytest.mark.parametrize("job", STREAM_TEST_CASES, ids=lambda job: job.__name__)
def test_stream_recovers_from_crashes(
    spark, odd_dir, tmp_path, store, monkeypatch, job
):
    (source_table, sql), tables = STREAM_TEST_CASES[job], odd_tables.build()
    events = tables.pop(source_table)
    random.Random(3).shuffle(events)
    (tmp_path / f"{source_table}.parquet").mkdir()
    for part in range(3):
        write_rows(
            tmp_path / f"{source_table}.parquet" / f"{part}.parquet",
            source_table,
            events[part::3],
        )
    data_dir = write_tables(tmp_path, tables)
    original_commit = Store.commit
    attempts = count()

    @contextmanager
    def crashing_commit(self, **metadata):
        """Fail the second micro-batch twice: just before its commit is published, then just after."""
        attempt = next(attempts) if metadata.get("batch_id") == 1 else None
        with original_commit(self, **metadata) as commit:
            yield commit
            assert attempt != 0, "simulated crash"
        assert attempt != 1, "simulated crash"

    monkeypatch.setattr(Store, "commit", crashing_commit)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            job(spark, data_dir, store.path)
    result_df = job(spark, data_dir, store.path)
    assert_same_rows(
        result_df.select("seq") if sql == ACCEPTED_REQUESTS_SQL else result_df,
        run_sql(sql, odd_dir),
    )
    assert [
        commit.notes["batch_id"] for commit in store.commits() if commit.appends
    ] == [2, 1, 0]


def test_stream_resumes_after_compaction(spark, odd_dir, tmp_path, store):
    tables = odd_tables.build()
    events = tables.pop("api_requests")
    source_dir = tmp_path / "api_requests.parquet"
    source_dir.mkdir()
    for part in range(2):
        write_rows(source_dir / f"{part}.parquet", "api_requests", events[part::2])
        result_df = streams.stream_passenger_changes(
            spark, write_tables(tmp_path, tables), store.path
        )
        store.compact()
    expected = run_sql(passengers_sql.MERGED_TABLE, odd_dir)
    assert_same_rows(result_df, expected)
    assert_same_rows(store.read("rows"), expected)


def make_chat_turn_events(request_id, conv_id=1):
    """Return the events for a synthetic prompt and its reply."""
    key = {"conv_id": conv_id, "request_id": request_id}
    return [
        key | {"seq": 0, "kind": "prompt", "text": f" q{request_id} ", "done": False},
        key | {"seq": 1, "kind": "chunk", "text": f"a{request_id}", "done": True},
    ]


def test_replay_history_and_chat_requests_match_expected_rows(spark, tmp_path):
    saved_turns = [
        {"conv_id": conv_id, "turn": 0, "role": "system", "text": "saved"}
        for conv_id in (1, 2)
    ]
    clear_event = {
        "conv_id": 1,
        "request_id": 5,
        "seq": 0,
        "kind": "clear",
        "done": False,
    }
    events = [
        *make_chat_turn_events(7),
        clear_event,
        *make_chat_turn_events(3),
        make_chat_turn_events(8)[0],
        *make_chat_turn_events(4, conv_id=2) * 2,
    ]
    data_dir = write_tables(
        tmp_path, {"chat_turns": saved_turns, "chat_events": events}
    )
    requests_df = read_requests(read_table(spark, data_dir, "chat_events"))
    assert sorted(
        replay_history(read_table(spark, data_dir, "chat_turns"), requests_df).collect()
    ) == [
        *[(1, 0, "user", "q7"), (1, 1, "model", "a7")],
        *[(2, 0, "system", "saved"), (2, 1, "user", "q4"), (2, 2, "model", "a4")],
    ]
    messages_df = chat_requests(
        read_table(spark, data_dir, "chat_turns"), requests_df
    ).select("request_id", "messages")
    assert dict(messages_df.collect()) == {
        3: [("system", "saved"), ("user", "q3")],
        4: [("system", "saved"), ("user", "q4")],
        7: [("user", "q7")],
        8: [("user", "q7"), ("assistant", "a7"), ("user", "q8")],
    }


def test_hot_conversation_writes_constant_rows_per_batch(spark, tmp_path, store):
    # Each micro-batch has ten prompt/reply pairs. The second-to-last reply arrives one batch late.
    source_dir = tmp_path / "chat_events.parquet"
    num_batches = 20
    source_dir.mkdir()
    for batch in range(num_batches):
        events = [
            event
            for request_id in range(10 * batch, 10 * batch + 10)
            for event in make_chat_turn_events(request_id)
        ]
        del events[-3]
        write_rows(
            source_dir / f"{batch}.parquet",
            "chat_events",
            events + make_chat_turn_events(10 * batch - 2)[1:] * (batch > 0),
        )
        os.utime(source_dir / f"{batch}.parquet", (batch + 1, batch + 1))
    turns_df = spark.createDataFrame([], SCHEMAS["chat_turns"])
    with session_settings(spark, {"spark.quayside.stream.compactAfter": "8"}):
        history_df = stream_history(
            turns_df,
            read_parquet_stream(spark, str(source_dir), SCHEMAS["chat_events"], 1),
            store,
        )

    completed_ids = [
        request_id
        for request_id in range(10 * num_batches)
        if request_id != 10 * num_batches - 2
    ]
    assert [row.text for row in sorted(history_df.collect())] == [
        f"{prefix}{i}" for i in completed_ids for prefix in "qa"
    ]
    rows_written = [
        commit.read("turns").count() for commit in store.commits() if commit.appends
    ]
    assert rows_written == [22] * (num_batches - 1) + [18]
    assert store.read("pending").count() == 1 and len(store.current()) < 8
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/passing-*"))


def test_single_file_source_preserves_order_and_reads_appended_rows(
    spark, tmp_path, store
):
    events = [make_chat_turn_events(request_id)[1] for request_id in (9, 2, 7, 5)]
    for num_events in (3, 4, 4):
        replies_df = streams.stream_replies(
            spark,
            write_tables(tmp_path, {"chat_events": events[:num_events]}),
            store.path,
        )
        assert replies_df.count() == num_events
    committed_replies = [
        row.reply
        for commit in store.commits()
        for row in commit.read("replies").collect()
    ]
    assert committed_replies[::-1] == ["a9", "a2", "a7", "a5"]


def test_stream_quarantines_same_responses_as_batch_job(spark, odd_dir, store):
    streams.stream_cafe_refresh(spark, odd_dir, store.path)
    feeds.ingest_cafe_feed(spark, odd_dir, store.child("batch").path)
    expected = collect_rows(store.child("batch").read("quarantine"))
    assert expected
    assert_same_rows(store.read("quarantine"), expected)


def test_replies_are_independent_of_run_length(spark, odd_dir):
    events_df = read_table(spark, odd_dir, "chat_events")
    assert_same_rows(
        summarize_requests(events_df, run_length=2), summarize_requests(events_df)
    )


def test_state_buffers_chunks_across_restarts_and_expires(spark, tmp_path):
    # Synthetic chunks as (day, request_id, seq, text, done). Request 2's final chunk arrives after its state expires.
    batches = [
        [(1, 1, 3, "c", True), (1, 1, 1, "a", False), (1, 2, 1, "lost", False)],
        [(2, 1, 2, None, False), (2, 1, 4, "after the end", True)],
        [
            (1, 1, 1, "a", False),
            (2, 1, 2, None, False),
            (1, 1, 3, "c", True),
            (20, 3, 1, None, True),
        ],
        [(21, 2, 2, "too late", True)],
    ]
    (tmp_path / "in").mkdir()
    for batch, chunks in enumerate(batches):
        rows = [
            dict(
                zip(["request_id", "seq", "text", "done"], values),
                conv_id=1,
                kind="chunk",
            )
            | {"sent_at": datetime(2025, 3, day, tzinfo=timezone.utc)}
            for day, *values in chunks
        ]
        write_rows(tmp_path / "in" / f"{batch}.parquet", "chat_events", rows)
        replies_df = completed_replies(
            read_parquet_stream(spark, str(tmp_path / "in"), SCHEMAS["chat_events"], 1),
            "4 days",
        )
        writer = replies_df.writeStream.option(
            "checkpointLocation", str(tmp_path / "progress")
        ).trigger(availableNow=True)
        writer.start(str(tmp_path / "out")).awaitTermination()
    assert sorted(spark.read.parquet(str(tmp_path / "out")).collect()) == [
        (1, 1, 3, "ac"),
        (1, 3, 1, ""),
    ]


def test_prediction_batches_use_all_task_slots(spark, store, tmp_path):
    """Uses synthetic requests, each delivered twice."""
    body = '{"Pclass": 1, "Sex": "female", "Age": 30, "SibSp": 0, "Parch": 0, "Fare": 9.5, "Embarked": "S"}'
    num_slots = task_slots(spark)
    source_dir = str(tmp_path / "requests")
    source_df = spark.range(200 * num_slots).selectExpr(
        "id div 2 AS seq", f"'{body}' AS body"
    )
    source_df.repartition(2 * num_slots).write.parquet(source_dir)
    requests_df = read_parquet_stream(
        spark, source_dir, "seq bigint, body string", num_slots
    )
    predictions_df = stream_predictions(
        requests_df, PREDICTION_FIELDS, BASELINE_MODEL, store
    )
    assert sorted(row.seq for row in predictions_df.collect()) == list(
        range(100 * num_slots)
    )
    assert [
        len(commit.read("requests").inputFiles()) for commit in store.commits()
    ] == [num_slots, num_slots]
