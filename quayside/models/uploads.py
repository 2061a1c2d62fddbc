"""Scoring uploaded CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.binding import let
from quayside.models.base import Model, score
from quayside.operators.constraints import describe_violations, validate
from quayside.runtime import run_concurrently, materialize
from quayside.schema import Field
from quayside.sources.csv_files import (
    missing_columns,
    as_csv_texts,
    file_headers,
    read_records,
)
from quayside.sources.store import Commit, Store


def read_uploads(csv_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse CSV contents into typed records with a rejection ``reason``, which is null for valid records.

    Each header must include all ``fields``, but any value may be null because the model imputes missing values.
    """
    records_df = validate(
        read_records(csv_df, fields),
        [replace(field, required=False) for field in fields],
    )
    reason = (
        F.when(F.size(missing_columns(fields)) > 0, "missing_columns")
        .when(F.col("malformed"), "malformed")
        .otherwise(describe_violations())
    )
    return records_df.withColumn("reason", reason).drop("malformed", "violations")


def score_uploads(
    source: DataFrame | str,
    fields: Sequence[Field],
    model: Model,
    store: Store,
    **notes: Any,
) -> Commit:
    """Score a directory of CSV files or a DataFrame of their contents.

    Commits ``predictions`` with the typed features, ``records`` with one JSON object per prediction that preserves all
    input columns, ``refused_files`` with their missing columns, and a ``quarantine`` of invalid records.
    """
    csv_df = as_csv_texts(store.spark, source)
    records_df = materialize(read_uploads(csv_df, fields))
    scored_df = score(model, records_df.where("reason IS NULL").drop("reason"))
    files_df = file_headers(csv_df).select(
        "file_id", F.array_join(missing_columns(fields), ", ").alias("missing_columns")
    )
    quarantine_df = records_df.where("reason IS NOT NULL").select(
        "file_id", "record_no", "reason"
    )
    with store.commit(**notes) as commit:
        run_concurrently(
            store.spark,
            [
                lambda: commit.write("predictions", scored_df.drop("header", "cells")),
                lambda: commit.write(
                    "records",
                    scored_df.select(_build_json_record(fields).alias("value")),
                    "text",
                ),
                lambda: commit.write(
                    "refused_files", files_df.where("missing_columns != ''")
                ),
                lambda: commit.write("quarantine", quarantine_df),
            ],
        )
    return commit


def _build_json_record(fields: Sequence[Field]) -> Column:
    """Build a JSON object of the typed results and features, followed by the file's extra columns as strings.

    To avoid key collisions, an uploaded column that matches a result column name, ignoring any ``input_`` prefixes,
    gets one more ``input_`` prefix.
    """
    result_cols = "file_id", "record_no", "predicted", "probability"
    col_map = {name: name for name in result_cols} | {
        field.external: field.name for field in fields
    }
    extras = F.array_except("header", F.lit([field.external for field in fields]))
    collision_pattern = rf"\A(input_)*+({'|'.join(result_cols)})\z"
    keys = F.transform(
        extras, lambda name: F.regexp_replace(name, collision_pattern, "input_$0")
    )
    values = F.transform(
        extras,
        lambda name: F.try_element_at(
            "cells", F.array_position("header", name).cast("int")
        ),
    )
    typed_json = F.to_json(
        F.struct(*[F.col(col_map[key]).alias(key) for key in col_map]),
        {"ignoreNullFields": "false"},
    )
    prefix = let(typed_json, lambda text: F.left(text, F.length(text) - 1))
    extra_json = F.to_json(F.map_from_arrays(keys, values))
    suffix = let(
        extra_json,
        lambda text: F.when(text == "{}", "}").otherwise(
            F.overlay(text, F.lit(","), 1)
        ),
    )
    return F.concat(prefix, suffix)
