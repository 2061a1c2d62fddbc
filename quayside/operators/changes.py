"""Bulk inserts, updates and deletes on a table with a primary key and constraints.

A change has a unique ``seq`` that gives its order, an ``op`` and a key. Every operator returns the new table together
with an outcome per change: ``created``, ``updated``, ``deleted``, ``not_found``, or ``rejected`` with a ``reason``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.constraints import (
    describe_violations,
    parse_request_bodies,
    validate,
)
from quayside.operators.joins import lookup_join
from quayside.operators.loading import next_surrogate_key
from quayside.operators.ordering import (
    Slices,
    last_non_null_before,
    range_slices,
    rows_before,
    with_running_aggregates,
)
from quayside.runtime import materialize
from quayside.schema import TableSpec

WRITE_OPS = ("insert", "update", "delete")


class MergeResult(NamedTuple):
    table: DataFrame
    outcomes: DataFrame


def parse_changes(requests: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse the JSON ``body`` of each change into typed columns and validate it.

    ``complete`` is true if the body contains every field, and ``fault`` holds the validation error, if any.
    The operators below scan the changes several times, so persist or materialize the result first.
    """
    field_names = F.lit([field.external for field in spec.values])
    missing_fields = F.array_join(
        F.array_except(field_names, F.json_object_keys("body")), ", "
    )
    schema_error = F.expr(
        "CASE WHEN NOT is_object THEN 'not_json_object' WHEN absent != '' THEN 'absent: ' || absent END"
    )
    validated = validate(
        parse_request_bodies(requests, spec.values), spec.values
    ).withColumn("absent", missing_fields)
    return validated.select(
        "seq",
        "op",
        *spec.columns,
        F.isnull(schema_error).alias("complete"),
        F.when(
            F.col("op") != "delete", F.coalesce(schema_error, describe_violations())
        ).alias("fault"),
    )


def insert_rows(table: DataFrame, changes: DataFrame, spec: TableSpec) -> MergeResult:
    """Append the valid rows with new surrogate keys, assigned in ``seq`` order. Keys in the changes are ignored."""
    key = spec.key.name
    created = with_running_aggregates(
        changes.where("fault IS NULL"), order="seq", earlier=rows_before()
    )
    created = created.withColumn(key, next_surrogate_key(table, key))
    created = created.select("seq", F.lit("created").alias("outcome"), *spec.columns)
    rejected = changes.where("fault IS NOT NULL").selectExpr(
        "seq", "'rejected' AS outcome", "fault AS reason"
    )
    outcomes = created.unionByName(rejected, allowMissingColumns=True)
    return MergeResult(table.unionByName(created.select(*spec.columns)), outcomes)


def update_rows(table: DataFrame, changes: DataFrame, spec: TableSpec) -> MergeResult:
    """Apply the latest valid update to each existing row and record it in ``last_seq``. Never inserts new keys."""
    key = spec.key.name
    existing_keys = table.select(key, F.lit(True).alias("live"))
    outcomes = _with_outcome(
        lookup_join(changes, existing_keys, [key], salt_by="seq"), key
    )
    updated_table = _apply_updates_and_deletes(
        table, _get_latest_changes(changes, spec), spec
    )
    return MergeResult(updated_table, outcomes.select("seq", key, "outcome", "reason"))


def delete_rows(table: DataFrame, changes: DataFrame, key: str) -> MergeResult:
    """Delete rows by key. Only the first delete of an existing key succeeds; the others are ``not_found``."""
    first_deletes = changes.groupBy(key).agg(F.min("seq").alias("seq"))
    deleted = first_deletes.join(table, key, "left_semi").select(
        "seq", F.lit("deleted").alias("outcome")
    )
    outcomes = (
        changes.select("seq", key)
        .join(deleted, "seq", "left")
        .fillna({"outcome": "not_found"})
    )
    return MergeResult(table.join(first_deletes, key, "left_anti"), outcomes)


def compute_change_outcomes(
    table: DataFrame, changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Add the ``outcome`` and ``reason`` that each change would have if the log were applied sequentially.

    No replay is needed: a key always exists after a valid insert and never exists after a delete. Its existence
    therefore depends only on the latest preceding change of either kind, or on the base table if there is none.
    """
    key = spec.key.name
    exists_after = F.expr(
        "CASE WHEN op = 'delete' THEN false WHEN op = 'insert' AND fault IS NULL THEN true END"
    )
    existing_keys = table.select(key, F.lit(True).alias("state"))
    with_state = _with_previous_state(
        changes.withColumn("state", exists_after),
        existing_keys,
        key,
        range_slices(changes, "seq"),
    )
    return _with_outcome(with_state.withColumnRenamed("state_before", "live"), key)


def merge_changes(table: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge an ordered log of inserts, updates and deletes. ``last_seq`` identifies the change that wrote each row.

    A key's final state depends on its last delete, the first valid insert after that, and its last valid update.
    All three use map-side aggregation, so a key with a long history does not cause skew.
    """
    key = spec.key.name
    latest_changes = _get_latest_changes(changes, spec)
    retained_rows = _apply_updates_and_deletes(table, latest_changes, spec)
    inserts = changes.where("op = 'insert' AND fault IS NULL")
    insert_candidates = (
        lookup_join(inserts, latest_changes, [key], salt_by="seq", how="inner")
        .where("last_delete IS NULL OR seq > last_delete")
        .withColumn(
            "row",
            F.when(
                F.expr("last_update.last_seq > seq"), F.col("last_update")
            ).otherwise(_row_version_struct(spec)),
        )
    )
    first_inserts = (
        insert_candidates.groupBy(key)
        .agg(F.min_by("row", "seq").alias("row"))
        .select(key, "row.*")
    )
    return retained_rows.unionByName(
        first_inserts.join(retained_rows, key, "left_anti")
    )


def compact_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Compact the log to the changes that can still affect :func:`merge_changes`, even if more are added.

    For each key, keep the last delete, the last valid update, and the valid inserts after that delete.
    """
    valid_changes = changes.where("fault IS NULL")
    joined = lookup_join(
        valid_changes,
        _get_latest_changes(valid_changes, spec),
        [spec.key.name],
        salt_by="seq",
        how="inner",
    )
    is_last = "seq IN (last_delete, last_update.last_seq)"
    return joined.where(
        f"{is_last} OR op = 'insert' AND (seq < last_delete) IS NOT TRUE"
    ).select(*changes.columns)


def apply_changes(table: DataFrame, changes: DataFrame, spec: TableSpec) -> MergeResult:
    """Return the table from :func:`merge_changes` with the outcomes from :func:`compute_change_outcomes`."""
    outcomes = compute_change_outcomes(table, changes, spec).select(
        "seq", "op", spec.key.name, "outcome", "reason"
    )
    return MergeResult(merge_changes(table, changes, spec), outcomes)


def read_as_of(
    table: DataFrame, changes: DataFrame, reads: DataFrame, spec: TableSpec
) -> DataFrame:
    """Run a point-in-time lookup for each read (``seq`` and a key), applying only the changes with a lower ``seq``.

    ``version_seq`` identifies the change that wrote the returned values, and is null if they come from the base table.
    """
    key = spec.key.name
    values = F.struct(*spec.value_columns)

    def build_version(seq: Column, row: Column) -> Column:
        return F.struct(seq.cast("bigint").alias("seq"), row.alias("row")).alias(
            "state"
        )

    versions = compute_change_outcomes(table, changes, spec).where(
        "outcome IN ('created', 'updated', 'deleted')"
    )
    versions = versions.select(
        "seq", key, build_version(F.col("seq"), F.when(F.col("op") != "delete", values))
    )
    events = materialize(
        versions.unionByName(reads.select("seq", key), allowMissingColumns=True)
    )
    with_state = _with_previous_state(
        events,
        table.select(key, build_version(F.lit(None), values)),
        key,
        range_slices(events, "seq"),
    )
    return with_state.where("state IS NULL").select(
        "seq",
        F.expr("if(state_before.row IS NULL, 'not_found', 'found') AS outcome"),
        key,
        "state_before.row.*",
        F.expr("if(state_before.row IS NULL, NULL, state_before.seq) AS version_seq"),
    )


def _with_previous_state(
    events: DataFrame, base_states: DataFrame, key: str, slices: Slices
) -> DataFrame:
    """Add ``state_before``: the last non-null ``state`` of a key's preceding events, defaulting to its base state."""
    keyed_events = events.where(F.isnotnull(key))
    initial_states = base_states.join(
        keyed_events.select(key).distinct(), key, "left_semi"
    )
    timeline = keyed_events.unionByName(initial_states, allowMissingColumns=True)
    with_state = with_running_aggregates(
        timeline,
        by=[key],
        order="seq",
        slices=slices,
        state_before=last_non_null_before("state"),
    )
    return with_state.where("seq IS NOT NULL").unionByName(
        events.where(F.isnull(key)), allowMissingColumns=True
    )


def _with_outcome(changes: DataFrame, key: str) -> DataFrame:
    reason = f"""
        CASE WHEN op = 'insert' THEN
                 coalesce(fault, CASE WHEN `{key}` IS NULL THEN 'missing_key' WHEN live THEN 'duplicate_key' END)
             WHEN op = 'update' AND (live OR NOT complete) THEN fault
        END"""
    outcome = """
        CASE WHEN reason IS NOT NULL THEN 'rejected'
             WHEN op = 'insert' THEN 'created'
             WHEN live IS NOT TRUE THEN 'not_found'
             WHEN op = 'update' THEN 'updated'
             ELSE 'deleted'
        END"""
    return changes.withColumn("reason", F.expr(reason)).withColumn(
        "outcome", F.expr(outcome)
    )


def _row_version_struct(spec: TableSpec) -> Column:
    return F.struct(*spec.value_columns, F.col("seq").alias("last_seq"))


def _get_latest_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """For each key with a valid change, return the ``seq`` of ``last_delete`` and the values of ``last_update``."""
    last_update = F.max_by(
        _row_version_struct(spec), F.expr("if(op = 'update', seq, NULL)")
    ).alias("last_update")
    last_delete = F.expr("max(if(op = 'delete', seq, NULL)) AS last_delete")
    return (
        changes.where("fault IS NULL")
        .groupBy(spec.key.name)
        .agg(last_delete, last_update)
    )


def _apply_updates_and_deletes(
    table: DataFrame, latest_changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Drop the existing rows that have a delete, and apply the latest update to the rest."""
    key = spec.key.name
    base_version = F.struct(
        *spec.value_columns, F.lit(None).cast("bigint").alias("last_seq")
    )
    retained_rows = table.join(latest_changes, key, "left").where("last_delete IS NULL")
    return retained_rows.select(
        key, F.coalesce("last_update", base_version).alias("row")
    ).select(key, "row.*")
