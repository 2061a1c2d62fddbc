"""A keyed table in a store, updated in place by successive batches of change requests."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators import changes
from quayside.operators.changes import MergeResult
from quayside.operators.joins import unseen
from quayside.runtime import materialize
from quayside.schema import TableSpec
from quayside.sources.store import Store, Upsert


class StoredTable:
    """A store's ``rows`` table, as of the latest load or batch.

    Each batch is committed atomically and writes only the rows that it changes. The ``requests`` table records the
    outcome of every request by its ``seq``, which makes rerunning a batch idempotent. Each write method takes parsed
    changes and returns their outcomes as originally recorded.
    """

    def __init__(self, store: Store, spec: TableSpec) -> None:
        self.store, self.spec = store, spec

    def rows(self) -> DataFrame:
        return self.store.read("rows").select(*self.spec.columns)

    def insert(self, batch: DataFrame) -> DataFrame:
        return self._change(batch, partial(changes.insert_rows, spec=self.spec))

    def update(self, batch: DataFrame) -> DataFrame:
        return self._change(batch, partial(changes.update_rows, spec=self.spec))

    def delete(self, batch: DataFrame) -> DataFrame:
        return self._change(batch, partial(changes.delete_rows, key=self.spec.key.name))

    def _change(
        self,
        batch: DataFrame,
        apply_changes: Callable[[DataFrame, DataFrame], MergeResult],
    ) -> DataFrame:
        key = self.spec.key.name
        merged, outcomes = apply_changes(
            self.rows(), materialize(unseen(batch, self.store.find("requests"), "seq"))
        )
        reason = (
            F.col("reason")
            if "reason" in outcomes.columns
            else F.lit(None).cast("string")
        )
        with self.store.commit(append=True) as commit:
            recorded_outcomes = commit.write(
                "requests",
                outcomes.select("seq", key, "outcome", reason.alias("reason")),
            )
            changed_keys = (
                recorded_outcomes.where("outcome IN ('created', 'updated', 'deleted')")
                .select(key)
                .distinct()
            )
            commit.write_all(
                rows=Upsert(
                    merged.select(*self.spec.columns).join(
                        changed_keys, key, "left_semi"
                    ),
                    changed_keys,
                )
            )
        return self.store.read("requests").join(batch, "seq", "left_semi")
