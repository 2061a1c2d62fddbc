"""Strict JSON parsing that accepts only complete documents and preserves the original formatting of numbers."""

from __future__ import annotations

import json
import secrets
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from quayside.functions.binding import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Randomly generated so that input data cannot predict or collide with it. It never appears in the output.
_SENTINEL = f"~{secrets.token_hex(12)}"

# Matches the next number outside a string that the parser would normalize when reading it into a string field, such as
# 1.50, 1e2 or -0. Group 1 is the preceding text and group 2 is the number.
_NUMBER_TO_QUOTE_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?+\d++(?![.eE]))*+)'
    r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?!\s*+:)"
)


def build_string_schema(names: Iterable[str]) -> StructType:
    """Build a struct schema with a string field for each name."""
    return StructType([StructField(name, StringType()) for name in names])


def parse_json(text: Column | str, schema: DataType) -> Column:
    """Parse ``text``, returning null unless it is exactly one complete JSON document matching ``schema``.

    All leaf types in ``schema`` must be strings. Non-string values in those positions are read as JSON text, and the
    last value is used for duplicate keys. ``from_json`` alone ignores trailing content and accepts a single object as a
    one-element array. To detect both, the text is parsed as the middle of a three-element array, between two sentinel
    guard values. Input that escapes the array cannot forge the guards.
    """
    guard, path = _build_sentinel_value(schema)
    quoted = F.regexp_replace(
        text, _NUMBER_TO_QUOTE_PATTERN, f'$1"{_SENTINEL}$2{_SENTINEL}"'
    )
    wrapped = F.concat(
        F.lit(f'{{"values":[{json.dumps(guard)},'),
        quoted,
        F.lit(f",{json.dumps(guard)}]}}"),
    )
    envelope_schema = (
        StructType().add("values", ArrayType(schema)).add("corrupt", StringType())
    )

    def is_guard(value: Column) -> Column:
        for key in path:
            value = F.get(value, key) if key == 0 else value[key]
        return value == _SENTINEL

    def parse(raw: Column) -> Column:
        has_numbers = F.octet_length(raw) > F.octet_length(text) + len(
            '{"values":[,,]}'
        ) + 2 * len(json.dumps(guard))

        def unwrap(parsed: Column) -> Column:
            first, payload, last = (
                F.get(parsed["values"], index) for index in range(3)
            )
            is_valid = (
                F.isnull(parsed["corrupt"])
                & (F.size(parsed["values"]) == 3)
                & is_guard(first)
                & is_guard(last)
            )
            return F.when(
                is_valid,
                F.when(has_numbers, _unquote_numbers(payload, schema)).otherwise(
                    payload
                ),
            )

        return let(F.from_json(raw, envelope_schema, _STRICT_JSON_OPTIONS), unwrap)

    return let(wrapped, parse)


def reject_null_elements(array: Column) -> Column:
    """Return ``array``, or null if any of its elements is null."""
    return let(
        array, lambda elements: F.when(F.forall(elements, F.isnotnull), elements)
    )


def _build_sentinel_value(schema: DataType) -> tuple[Any, list[int | str]]:
    """Return a value matching ``schema`` with the sentinel in its first leaf, and the path to that leaf."""
    if isinstance(schema, ArrayType):
        inner, path = _build_sentinel_value(schema.elementType)
        return [inner], [0, *path]
    if isinstance(schema, StructType):
        inner, path = _build_sentinel_value(schema[0].dataType)
        return {schema[0].name: inner}, [schema[0].name, *path]
    return _SENTINEL, []


def _unquote_numbers(value: Column, schema: DataType) -> Column:
    """Recursively strip the quotes and sentinels added to preserve number formatting during parsing."""
    if isinstance(schema, ArrayType):
        return F.transform(
            value, lambda element: _unquote_numbers(element, schema.elementType)
        )
    if isinstance(schema, StructType):
        fields = [
            _unquote_numbers(value[field.name], field.dataType).alias(field.name)
            for field in schema
        ]
        return F.when(F.isnotnull(value), F.struct(*fields))
    return F.when(
        value.contains(_SENTINEL), F.regexp_replace(value, f'"?{_SENTINEL}"?', "")
    ).otherwise(value)
