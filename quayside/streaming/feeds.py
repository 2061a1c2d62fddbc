"""Streaming upserts of keyed feed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.feeds import KeyedFeed
from quayside.schema import Field
from quayside.sources.store import Commit, Store, Upsert
from quayside.streaming.sink import run_stream


def stream_keyed_feed(
    responses: DataFrame, fields: Sequence[Field], store: Store
) -> DataFrame:
    """Replace each key's rows in ``records`` with those of its latest valid response, and return that table.

    The ``accepted`` table tracks which responses were applied, including those with an empty list.
    """

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        feed = KeyedFeed(batch, fields)
        updates = feed.lists().withColumn(
            "version", F.struct("fetched_at", "response_id")
        )
        if (accepted := store.find("accepted")) is not None:
            latest_versions = accepted.groupBy("feed_key").agg(
                F.max("version").alias("stored")
            )
            updates = updates.join(latest_versions, "feed_key", "left").where(
                "stored IS NULL OR version > stored"
            )
        commit.write_all(
            records=Upsert(feed.records(updates), keys=updates.select("feed_key")),
            accepted=updates.select("feed_key", "version"),
            quarantine=feed.quarantine(),
        )

    run_stream(responses, store, write_batch)
    return store.read("records")
