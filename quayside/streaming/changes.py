"""Streaming change data capture (CDC) for keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.changes import (
    WRITE_OPS,
    compact_changes,
    merge_changes,
    parse_changes,
)
from quayside.operators.joins import in_key_range, lookup_join, unseen
from quayside.runtime import materialize
from quayside.schema import TableSpec
from quayside.sources.store import Commit, Store, Upsert
from quayside.streaming.sink import run_stream


def stream_changes(
    base: DataFrame, requests: DataFrame, spec: TableSpec, store: Store
) -> DataFrame:
    """Merge streaming change requests into ``base``, maintain the result in the ``rows`` table, and return it.

    Every change is recorded in the ``log`` table, invalid ones with their ``fault``. A late change can alter the effect
    of later ones, so a compacted log per key is also kept in ``decisive``. Each batch recomputes only the affected keys
    from that compacted log, and scans only the matching key ranges of the sorted tables.
    """
    key = spec.key.name
    if store.latest() is None:
        store.replace(rows=base.withColumn("last_seq", F.lit(None).cast("bigint")))

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        changes = commit.write(
            "log", parse_changes(unseen(batch, store.find("log"), "seq"), spec)
        )
        changed_keys = changes.where("fault IS NULL").select(key).dropna().distinct()
        in_range = in_key_range(changes, key)
        if (prior_changes := store.find("decisive")) is not None:
            prior_changes = lookup_join(
                prior_changes.where(in_range),
                changed_keys,
                [key],
                salt_by="seq",
                how="left_semi",
            )
            changes = materialize(changes.unionByName(prior_changes))
        merged = merge_changes(
            base.where(in_range).join(changed_keys, key, "left_semi"), changes, spec
        )
        compacted = compact_changes(changes, spec).sortWithinPartitions(key)
        commit.write_all(
            rows=Upsert(merged, changed_keys), decisive=Upsert(compacted, changed_keys)
        )

    run_stream(
        requests.where(F.col("op").isin(*WRITE_OPS)).select("seq", "op", key, "body"),
        store,
        write_batch,
    )
    return store.read("rows")
