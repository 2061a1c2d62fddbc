"""Cast raw values to their declared types and validate them against a table's constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.binding import evaluate_once
from quayside.functions.numbers import INTEGER_TYPES, nan_to_null, try_parse_text
from quayside.functions.strict_json import parse_json, build_string_schema
from quayside.runtime import repartition_if_small
from quayside.schema import Field


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, raising a single error that lists all missing ones."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")
    return df.select(*columns)


def normalize_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and empty strings in ``columns`` with null."""
    dtypes = dict(df.dtypes)
    string_columns = {
        name: F.nullif(name, F.lit("")) for name in columns if dtypes[name] == "string"
    }
    float_columns = {
        name: nan_to_null(df[name])
        for name in columns
        if dtypes[name] in ("float", "double")
    }
    return df.withColumns(string_columns | float_columns)


def apply_defaults(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add the fields missing from ``df``, set to their default or null. Nulls in existing columns stay null."""
    missing_fields = [field for field in fields if field.name not in df.columns]
    return df.withColumns(
        {field.name: F.lit(field.default).cast(field.type) for field in missing_fields}
    )


def validate(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast each field to its declared type and list the row's failed constraints in ``violations``.

    There is one ``(field, raw_value, reason)`` per invalid field, with the first reason that applies: ``missing``,
    ``not_number``, ``too_long`` or ``not_allowed``. A row is valid if and only if the list is empty.
    """
    dtypes = dict(df.dtypes)
    typed = F.struct(
        *[_typed(field, dtypes[field.name]).alias(field.name) for field in fields]
    )
    violations = F.expr(f"concat({', '.join(map(_build_violations_sql, fields))})")
    passthrough_columns = [
        name for name in df.columns if name not in {field.name for field in fields}
    ]
    validated = df.withColumn("_typed", evaluate_once(typed)).withColumn(
        "violations", evaluate_once(violations)
    )
    return validated.select(*passthrough_columns, "_typed.*", "violations")


def describe_violations() -> Column:
    """Format a row's ``violations`` as a message, such as ``Age: not_allowed, Sex: missing``; null for a valid row."""
    return F.expr(
        "nullif(array_join(transform(violations, v -> v.field || ': ' || v.reason), ', '), '')"
    )


def parse_request_bodies(requests: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse each request (``seq``, JSON ``body``), adding ``is_object`` and its fields as strings, null if empty."""
    record = parse_json("body", build_string_schema(field.external for field in fields))
    field_exprs = [
        f"nullif(_body.`{field.external}`, '') AS `{field.name}`" for field in fields
    ]
    parsed = repartition_if_small(requests, "seq").withColumn(
        "_body", evaluate_once(record)
    )
    return parsed.selectExpr(
        "* EXCEPT (_body)", "_body IS NOT NULL AS is_object", *field_exprs
    )


def coerce_request_bodies(requests: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast the fields of each JSON ``body``, using defaults for blanks, and list invalid fields in ``bad_fields``.

    ``bad_fields`` is ``body`` if the body is not a JSON object. The fields are null unless the request is ``accepted``.
    """
    defaults = {
        field.name: F.coalesce(field.name, F.lit(str(field.default)))
        for field in fields
        if field.default is not None
    }
    validated = validate(
        parse_request_bodies(requests, fields).withColumns(defaults), fields
    )
    bad_fields = F.expr(
        "if(is_object, nullif(array_join(violations.field, ', '), ''), 'body')"
    )
    return validated.withColumn("bad_fields", bad_fields).selectExpr(
        *[f"`{name}`" for name in requests.columns if name != "body"],
        "bad_fields IS NULL AS accepted",
        "bad_fields",
        *[
            f"if(bad_fields IS NULL, `{field.name}`, NULL) AS `{field.name}`"
            for field in fields
        ],
    )


def find_duplicate_keys(records: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its record count, file count and first occurrence."""
    per_file = (
        records.where(F.isnotnull(key))
        .groupBy(key, "file_id")
        .agg(F.count("*").alias("occurrences"), F.min("record_no").alias("record_no"))
    )
    per_key = per_file.groupBy(key).agg(
        F.sum("occurrences").alias("occurrences"),
        F.count("*").alias("file_count"),
        F.min("file_id").alias("first_file_id"),
        F.min_by("record_no", "file_id").alias("first_record_no"),
    )
    return per_key.where("occurrences > 1")


def _typed(field: Field, source_type: str) -> Column:
    if source_type == "string":
        return try_parse_text(field.name, field.type)
    raw = F.col(field.name)
    typed = raw.try_cast(field.type)
    return F.when(typed == raw, typed) if field.type in INTEGER_TYPES else typed


def _build_violations_sql(field: Field) -> str:
    """Build SQL for an array that holds the field's first violation, or is empty if the value is valid."""
    raw = f"`{field.name}`"
    typed = f"_typed.`{field.name}`"
    checks = [
        (field.required, f"{raw} IS NULL", "missing"),
        (True, f"{raw} IS NOT NULL AND {typed} IS NULL", "not_number"),
        (
            field.max_length is not None,
            f"length({typed}) > {field.max_length}",
            "too_long",
        ),
        (
            bool(field.allowed),
            f"{typed} NOT IN ({', '.join(map(_to_sql_literal, field.allowed))})",
            "not_allowed",
        ),
        (field.minimum is not None, f"{typed} < {field.minimum}", "not_allowed"),
        (field.maximum is not None, f"{typed} > {field.maximum}", "not_allowed"),
    ]
    violation = (
        f"{_to_sql_literal(field.external)} AS field, string({raw}) AS raw_value"
    )
    when_clauses = [
        f"WHEN {condition} THEN array(({violation}, '{reason}' AS reason))"
        for enabled, condition, reason in checks
        if enabled
    ]
    return f"CASE {' '.join(when_clauses)} ELSE array() END"


def _to_sql_literal(value: int | str) -> str:
    return (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        if isinstance(value, str)
        else str(value)
    )
