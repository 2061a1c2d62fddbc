"""Read JSON arrays of records and write JSON Lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quayside.functions.binding import evaluate_once
from quayside.functions.numbers import nan_to_null
from quayside.functions.strict_json import (
    parse_json,
    build_string_schema,
    reject_null_elements,
)
from quayside.functions.strings import decode_utf8


def read_json_arrays(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per file: ``file_id``, ``file_name``, ``records`` with the given string fields, and ``problem``.

    If a file is not a complete UTF-8 JSON array of objects, ``records`` is null and ``problem`` gives the reason.
    """
    text = decode_utf8("content")
    records = reject_null_elements(
        parse_json(text, ArrayType(build_string_schema(fields)))
    )
    error_reason = (
        F.when(F.isnotnull("records"), None)
        .when(F.length("content") == 0, "empty")
        .when(F.isnull(text), "not_utf8")
        .otherwise("not_array_of_objects")
    )
    parsed = files.withColumn("records", evaluate_once(records))
    return parsed.select(
        "file_id", "file_name", "records", error_reason.alias("problem")
    )


def unreadable_files(parsed_files: DataFrame) -> DataFrame:
    """Return the files that :func:`read_json_arrays` failed to parse, for quarantine."""
    return parsed_files.where("problem IS NOT NULL").select(
        "file_id", "file_name", "problem"
    )


def write_json_records(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder as UTF-8 JSON Lines. Null and NaN are written as JSON null rather than omitted."""
    float_columns = {
        name: nan_to_null(df[name])
        for name, dtype in df.dtypes
        if dtype in ("float", "double")
    }
    df.withColumns(float_columns).write.json(path, ignoreNullFields=False)
