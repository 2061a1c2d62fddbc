"""Parallel, deduplicated and resumable calls to a remote service for a table of requests."""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.runtime import materialize, task_slots
from quayside.sources.services import Service
from quayside.sources.store import Store

# Responses are committed in waves of about this many calls per core, so an interrupted job loses at most one wave.
CALLS_PER_TASK = 20_000

_OUTCOME_SCHEMA = pa.schema({"answer": pa.string(), "error": pa.string()})


def call_service(
    df: DataFrame,
    request: Column,
    keep_columns: list[str],
    service: Service,
    store: Store,
    calls_per_task: int = CALLS_PER_TASK,
) -> DataFrame:
    """Send each row's ``request`` to ``service``, and store its ``keep_columns`` and the ``answer`` in ``results``.

    Calls are logged by request hash. A rerun sends only the requests with no successful response yet, including those
    that ended in an ``error``. A failed call never fails the job.
    """
    call_log = store.child("log")
    call_id = F.sha2(F.concat(F.lit(f"{service.name}\n"), "request"), 256)
    requests = materialize(
        df.select(*keep_columns, request.alias("request")).withColumn(
            "call_id", call_id
        )
    )
    pending = requests.select("call_id", "request").dropDuplicates(["call_id"])
    if (logged_calls := call_log.find("calls")) is not None:
        pending = pending.join(
            logged_calls.where("error IS NULL"), "call_id", "left_anti"
        )
    num_slots = task_slots(store.spark)
    num_waves = max(1, math.ceil(pending.count() / (num_slots * calls_per_task)))
    pending = pending.withColumn(
        "wave", F.pmod(F.xxhash64("call_id"), F.lit(num_waves))
    )
    if num_waves > 1:
        pending = materialize(pending.repartitionByRange("wave", "call_id"))
    for wave in range(num_waves):
        with call_log.commit(append=True) as commit:
            commit.write(
                "calls",
                _send_requests(
                    pending.where(F.col("wave") == wave).repartition(
                        num_slots, "call_id"
                    ),
                    service,
                ),
            )

    outcome = F.expr("min(struct(error, answer)) AS outcome")
    responses = (
        call_log.read("calls")
        .groupBy("call_id")
        .agg(outcome)
        .select("call_id", "outcome.answer", "outcome.error")
    )
    keyed_requests = requests.select(
        *keep_columns, "call_id", F.xxhash64(*keep_columns).alias("row_hash")
    )
    joined = lookup_join(keyed_requests, responses, ["call_id"], salt_by="row_hash")
    results = joined.select(
        *keep_columns, F.lit(service.name).alias("service"), "answer", "error"
    )
    return store.replace(results=results).read("results")


def _send_requests(requests: DataFrame, service: Service) -> DataFrame:
    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call = service.connect()

        def try_call(request: str) -> dict[str, str]:
            try:
                return {"answer": call(request)}
            except Exception as error:
                return {"error": f"{type(error).__name__}: {error}"}

        with ThreadPoolExecutor(service.connections) as pool:
            for batch in batches:
                outcomes = (pool.map if service.connections > 1 else map)(
                    try_call, batch["request"].to_pylist()
                )
                results = pa.RecordBatch.from_pylist(list(outcomes), _OUTCOME_SCHEMA)
                yield results.add_column(0, "call_id", batch["call_id"])

    return requests.select("call_id", "request").mapInArrow(
        send_partition, "call_id string, answer string, error string"
    )
