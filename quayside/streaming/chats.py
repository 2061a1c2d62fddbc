"""Streaming reply assembly and incremental chat history updates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quayside.operators.conversations import (
    REQUEST_KEY,
    RUN_LENGTH,
    TURN_COLUMNS,
    assemble_replies,
    assign_turn_numbers,
    summarize_requests,
)
from quayside.operators.joins import in_key_range, lookup_join
from quayside.operators.ordering import explode_range, range_slices
from quayside.runtime import materialize
from quayside.sources.store import Commit, Store, Upsert
from quayside.streaming.sink import run_stream

_IS_CHUNK = "kind = 'chunk' AND seq > 0"


def stream_replies(events: DataFrame, store: Store) -> DataFrame:
    """Append each reply to the ``replies`` table in the batch that completes it, and return that table."""

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        _flush_finished_requests(batch, assemble_replies, "replies", store, commit)

    run_stream(events.where(_IS_CHUNK), store, write_batch, _bundle_events)
    return store.read("replies")


def stream_history(turns: DataFrame, events: DataFrame, store: Store) -> DataFrame:
    """Apply completed requests to the initial ``turns``, maintain the result in the ``turns`` table, and return it.

    The ``heads`` table tracks each conversation's length and last clear request, so in-order requests are simply
    appended. A late one renumbers only the turns after it. No batch reads or rewrites a conversation's earlier turns.
    """
    if store.latest() is None:
        lengths = turns.groupBy("conv_id").agg((F.max("turn") + 1).alias("length"))
        store.replace(
            turns=_with_turn_key(turns),
            heads=lengths.withColumn("cleared_at", F.lit(None).cast("bigint")),
        )

    def get_completed_requests(request_events: DataFrame) -> DataFrame:
        requests = summarize_requests(request_events).where(
            "is_clear OR (prompt IS NOT NULL AND reply IS NOT NULL)"
        )
        return requests.select(*REQUEST_KEY, "is_clear", "prompt", "reply")

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        _extend_histories(
            _flush_finished_requests(
                batch, get_completed_requests, "requests", store, commit
            ),
            store,
            commit,
        )

    run_stream(events, store, write_batch, _bundle_events)
    return store.read("turns").select(*TURN_COLUMNS)


def completed_replies(events: DataFrame, max_delay: str) -> DataFrame:
    """Return a stream with one row per completed reply, for sinks other than a store, such as a message queue.

    Chunks are buffered in Spark's state store, which is bounded by a watermark: anything more than ``max_delay`` (such
    as ``4 days``) behind the latest ``sent_at`` is dropped. :func:`stream_replies` has no such limit.
    """

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        emitted, expiry, last_seq, texts = state.getOption or (False, 0, None, {})
        for chunk in (chunk for pdf in batches for chunk in pdf.itertuples()):
            texts[chunk.seq], expiry = chunk.text or "", max(expiry, chunk.sent_ms)
            last_seq = min(chunk.seq, last_seq or chunk.seq) if chunk.done else last_seq
        if (
            not emitted
            and last_seq
            and all(seq in texts for seq in range(1, last_seq + 1))
        ):
            emitted = True
            reply = "".join(texts[seq] for seq in range(1, last_seq + 1))
            yield pd.DataFrame(
                [(*key, last_seq, reply)],
                columns=[*REQUEST_KEY, "chunk_count", "reply"],
            )
        state.update((emitted, expiry, last_seq, {} if emitted else texts))
        state.setTimeoutTimestamp(max(expiry, state.getCurrentWatermarkMs()) + 1)

    chunks = events.where(_IS_CHUNK).selectExpr("*", "unix_millis(sent_at) AS sent_ms")
    return (
        chunks.withWatermark("sent_at", max_delay)
        .groupBy(*REQUEST_KEY)
        .applyInPandasWithState(
            update_state,
            "conv_id bigint, request_id bigint, chunk_count int, reply string",
            "emitted boolean, expiry bigint, last_seq int, texts map<int, string>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def _with_turn_key(turns: DataFrame) -> DataFrame:
    return turns.select(*TURN_COLUMNS, F.struct("conv_id", "turn").alias("place"))


def _extend_histories(new_requests: DataFrame, store: Store, commit: Commit) -> None:
    """Truncate each affected history to the ``kept`` turns before its earliest new request, then rebuild the rest."""
    heads = store.read("heads").join(
        new_requests.select("conv_id").distinct(), "conv_id", "left_semi"
    )
    new_requests = lookup_join(new_requests, heads, ["conv_id"], salt_by="request_id")
    new_requests = new_requests.where("cleared_at IS NULL OR request_id > cleared_at")
    affected = materialize(
        new_requests.groupBy("conv_id").agg(
            F.expr("min(request_id) AS since"),
            F.expr("bool_or(is_clear) AS starts_anew"),
            F.expr("max(if(is_clear, request_id, cleared_at)) AS cleared_at"),
            F.expr("zeroifnull(max(length)) AS length"),
        )
    )
    requests = commit.read("requests").withColumn("is_stored", F.lit(False))
    if (stored_requests := store.find("requests")) is not None:
        [(min_request_id,)] = affected.agg(F.min("since")).collect()
        recent_requests = stored_requests.where(
            F.col("request_id") > F.lit(min_request_id)
        )
        requests = requests.unionByName(
            recent_requests.withColumn("is_stored", F.lit(True))
        )
    in_tail = "NOT is_clear AND request_id >= greatest(since, cleared_at)"
    tail = materialize(
        lookup_join(
            requests, affected, ["conv_id"], salt_by="request_id", how="inner"
        ).where(in_tail)
    )

    turn_counts = tail.groupBy("conv_id").agg(
        F.expr("2 * count_if(is_stored) AS moved"), F.expr("2 * count(*) AS added")
    )
    retained_count = F.expr("if(starts_anew, 0, length - zeroifnull(moved))")
    offsets = materialize(
        affected.join(turn_counts, "conv_id", "left").withColumn("kept", retained_count)
    )
    stale_turns = explode_range(
        offsets.select("conv_id", "kept", "length"),
        F.col("kept"),
        F.col("length"),
        "turn",
    )
    turns = assign_turn_numbers(
        offsets.selectExpr("conv_id", "kept AS length"),
        tail,
        range_slices(tail, "request_id"),
    )
    heads = offsets.selectExpr(
        "conv_id", "kept + zeroifnull(added) AS length", "cleared_at"
    )
    commit.write_all(
        turns=Upsert(
            _with_turn_key(turns),
            stale_turns.select(F.struct("conv_id", "turn").alias("place")),
        ),
        heads=Upsert(heads, offsets.select("conv_id")),
    )


def _bundle_events(events: DataFrame) -> DataFrame:
    """Group each request's distinct ``events`` into bounded-size bundles to reduce join rows and avoid hot keys."""
    bundles = events.groupBy(*REQUEST_KEY, F.expr(f"seq div {RUN_LENGTH} AS bundle"))
    return bundles.agg(
        F.collect_set(F.struct("seq", "kind", "text", "done")).alias("events")
    )


def _flush_finished_requests(
    bundles: DataFrame,
    get_completed: Callable[[DataFrame], DataFrame],
    table_name: str,
    store: Store,
    commit: Commit,
) -> DataFrame:
    """Append the requests completed by ``bundles`` to ``table_name`` and return them.

    Events of incomplete requests are buffered in the ``pending`` table until their request completes. Events can arrive
    arbitrarily late, so they never expire; buffering them in a table costs storage rather than executor memory.
    """
    incoming = bundles.withColumn("request", F.struct(*REQUEST_KEY))
    pending = incoming.limit(0)
    if (completed := store.find(table_name)) is not None:
        in_range = in_key_range(bundles, "request_id")
        incoming = incoming.join(completed.where(in_range), REQUEST_KEY, "left_anti")
        pending = materialize(
            store.read("pending")
            .where(in_range)
            .join(bundles, REQUEST_KEY, "left_semi")
        )
    events = incoming.unionByName(pending).select(*REQUEST_KEY, F.inline("events"))
    newly_completed = commit.write(
        table_name, get_completed(events).sortWithinPartitions("request_id")
    )
    flushed_keys = pending.join(newly_completed, REQUEST_KEY, "left_semi").select(
        "request"
    )
    commit.write_all(
        pending=Upsert(
            incoming.join(newly_completed, REQUEST_KEY, "left_anti"), flushed_keys
        )
    )
    return newly_completed
