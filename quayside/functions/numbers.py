"""Numeric parsing and arithmetic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def try_parse_text(text: Column | str, data_type: str) -> Column:
    """Parse ``text`` as the SQL type ``data_type``, returning null if it is invalid.

    Numbers consist of an optional minus sign, ASCII digits and an optional fractional part. This is stricter than
    Spark's casts, which also accept padding, exponents and literals such as ``NaN``; in a form or spreadsheet those are
    data entry errors. Integers must be whole numbers (``1.0`` is accepted) within the range of their type.
    """
    if data_type in INTEGER_TYPES:
        return F.regexp_extract(text, r"\A(-?[0-9]++)(?:\.0++)?\z", 1).try_cast(
            data_type
        )
    if data_type in ("float", "double"):
        return F.regexp_extract(text, r"\A-?[0-9]++(?:\.[0-9]++)?\z", 0).try_cast(
            data_type
        )
    return (F.col(text) if isinstance(text, str) else text).try_cast(data_type)


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide a non-negative ``dividend`` by a positive ``divisor``, rounding up."""
    return F.when(dividend == 0, 0).otherwise(integer_divide(dividend - 1, divisor) + 1)
