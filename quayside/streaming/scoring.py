"""Streaming inference for prediction requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.models.base import Model, score
from quayside.operators.constraints import coerce_request_bodies
from quayside.operators.joins import unseen
from quayside.runtime import task_slots
from quayside.schema import Field
from quayside.sources.store import Commit, Store
from quayside.streaming.sink import run_stream


def stream_predictions(
    requests: DataFrame, fields: Sequence[Field], model: Model, store: Store
) -> DataFrame:
    """Score each valid request (``seq`` and a JSON ``body``), append to ``predictions``, and return that table.

    The ``requests`` table records every request once, rejected ones with their ``bad_fields``. It is also used to
    deduplicate redelivered requests, however late, without unbounded state on the executors.
    """

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        # Repartition explicitly: Spark sizes this small shuffle by bytes, so one task could parse and score everything.
        new_requests = unseen(
            batch.repartition(task_slots(store.spark), "seq"),
            store.find("requests"),
            "seq",
        )
        parsed = commit.write("requests", coerce_request_bodies(new_requests, fields))
        commit.write(
            "predictions",
            score(model, parsed.where("accepted").drop("accepted", "bad_fields")),
        )

    run_stream(requests.select("seq", "body"), store, write_batch)
    return store.read("predictions")
