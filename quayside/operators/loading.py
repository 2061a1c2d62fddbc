"""Load raw records into a table with a primary key and constraints."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.constraints import (
    apply_defaults,
    describe_violations,
    normalize_missing,
    validate,
)
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import (
    bit_slices,
    range_slices,
    rows_before,
    with_running_aggregates,
)
from quayside.runtime import materialize
from quayside.schema import TableSpec
from quayside.sources.csv_files import as_csv_texts, file_headers, read_records
from quayside.sources.store import Commit, Store

RECORD_KEY = ["file_id", "record_no"]


class ConstraintError(ValueError):
    """Raised when a load is rejected because rows violate the table's constraints."""


def validate_records(csv_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse CSV texts into typed records with their ``violations``. A malformed record has only that violation."""
    records_df = read_records(csv_df, spec.fields, defaults=True).drop(
        "header", "cells"
    )
    malformed_sql = "array(named_struct('field', '*', 'raw_value', string(NULL), 'reason', 'malformed'))"
    violations = F.expr(f"if(malformed, {malformed_sql}, violations)")
    return (
        validate(records_df, spec.fields)
        .withColumn("violations", violations)
        .drop("malformed")
    )


def next_surrogate_key(existing_df: DataFrame, key: str) -> Column:
    """Return a surrogate key expression that continues after the table's maximum key, or starts at 1 if it is empty.

    The ``earlier`` column must hold the number of preceding new rows.
    """
    [(max_key,)] = existing_df.agg(F.max(key)).collect()
    return F.col("earlier") + 1 + (max_key or 0)


def load_csv(
    source: DataFrame | str, spec: TableSpec, store: Store, **notes: Any
) -> Commit:
    """Overwrite the store's ``rows`` table with the valid records from a folder of CSV files or a table of CSV texts.

    Records are deduplicated by key, keeping the first, and those without a key get surrogate keys after the maximum.
    Invalid and duplicate records go to the ``quarantine`` table with a reason. ``notes`` are recorded with the commit.
    """
    key = spec.key.name
    records_df = materialize(validate_records(as_csv_texts(store.spark, source), spec))
    valid_df = records_df.where("size(violations) = 0").drop("violations")
    keyed_df = valid_df.where(F.isnotnull(key))
    null_key_df = valid_df.where(F.isnull(key))

    first_record = F.min(F.struct(*RECORD_KEY, *spec.value_columns)).alias("first")
    deduped_df = materialize(
        keyed_df.groupBy(key).agg(first_record).select(key, "first.*")
    )
    # Add the record number as a fraction so that one very large file can span several slices.
    slices = range_slices(null_key_df, F.expr("file_id + record_no / pow(2, 31)"))
    numbered_df = with_running_aggregates(
        null_key_df, order=F.struct(*RECORD_KEY), slices=slices, earlier=rows_before()
    )
    numbered_df = numbered_df.withColumn(key, next_surrogate_key(keyed_df, key))

    invalid_df = records_df.where("size(violations) > 0").select(
        *RECORD_KEY, describe_violations().alias("reason")
    )
    duplicates_df = keyed_df.join(deduped_df, RECORD_KEY, "left_anti").select(
        *RECORD_KEY, F.lit("duplicate_key").alias("reason")
    )
    output_df = (
        deduped_df.select(*spec.columns)
        .unionByName(numbered_df.select(*spec.columns))
        .sortWithinPartitions(key)
    )
    with store.commit(**notes) as commit:
        commit.write_all(
            rows=output_df, quarantine=invalid_df.unionByName(duplicates_df)
        )
    return commit


def load_csv_per_file(source: DataFrame | str, spec: TableSpec, store: Store) -> Commit:
    """Load each CSV file atomically: one invalid record or duplicate key fails the whole file.

    Commits ``rows``, the typed records of the loaded files, and ``files``, the status and record counts of every file.
    """
    key = spec.key.name
    csv_df = as_csv_texts(store.spark, source)
    validated_df = validate_records(csv_df, spec).withColumn(
        "valid", F.expr("size(violations) = 0")
    )
    records_df = materialize(validated_df.drop("violations"))
    valid_key = F.when(F.col("valid"), F.col(key))
    counts_df = records_df.groupBy("file_id").agg(
        F.count("*").alias("records"),
        F.count_if(~F.col("valid")).alias("invalid_records"),
        (F.count(valid_key) - F.count_distinct(valid_key)).alias("duplicate_records"),
        F.max(valid_key).alias("largest_key"),
    )
    headers_df = file_headers(csv_df).selectExpr(
        "file_id", "header IS NOT NULL AS has_header"
    )
    status = F.expr(
        "if(has_header AND invalid_records + duplicate_records = 0, 'loaded', 'failed')"
    )

    with store.commit() as commit:
        files_df = commit.write(
            "files",
            headers_df.join(counts_df, "file_id", "left")
            .fillna(0)
            .withColumn("status", status),
        )
        loaded_files_df = files_df.where("status = 'loaded'").select(
            "file_id", "largest_key"
        )
        null_key_df = with_running_aggregates(
            records_df.where(F.isnull(key)),
            by=["file_id"],
            order="record_no",
            slices=bit_slices("record_no", 12),
            earlier=rows_before(),
        )
        output_df = records_df.where(F.isnotnull(key)).unionByName(
            null_key_df, allowMissingColumns=True
        )
        output_df = lookup_join(
            output_df, loaded_files_df, ["file_id"], salt_by="record_no", how="inner"
        )
        output_df = output_df.withColumn(
            key, F.coalesce(key, F.expr("largest_key + earlier + 1"))
        )
        commit.write("rows", output_df.select(*RECORD_KEY, *spec.columns))
    return commit


def load_rows(df: DataFrame, spec: TableSpec, store: Store) -> Commit:
    """Overwrite the store's ``rows`` table with a DataFrame of string or typed columns, or reject the entire load.

    Raises :class:`ConstraintError`, leaving the table unchanged, if a row violates a constraint or lacks a unique key.
    """
    key = spec.key.name
    validated_df = validate(
        normalize_missing(apply_defaults(df, spec.fields), spec.columns), spec.fields
    )
    validated_df = materialize(
        validated_df.select(*spec.columns, describe_violations().alias("reason"))
    )
    invalid_keys_df = (
        validated_df.groupBy(key).count().where(F.isnull(key) | (F.col("count") > 1))
    )
    violations_df = validated_df.where("reason IS NOT NULL").select(key, "reason")
    violation = violations_df.unionByName(
        invalid_keys_df.select(key, F.lit("key missing or repeated").alias("reason"))
    ).first()
    if violation:
        raise ConstraintError(
            f"Nothing was loaded. Row with {key} {violation[key]}: {violation.reason}"
        )
    return store.replace(
        rows=validated_df.select(*spec.columns).sortWithinPartitions(key)
    )
