"""Array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.binding import let


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Uses a Hillis-Steele scan: each pass adds the element one stride back, then doubles the stride. This costs
    ``O(n log n)`` per row, whereas a window function would need a shuffle and an array accumulator ``O(n^2)`` steps.
    """

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_step,
        )

    return let(numbers.cast("array<int>"), scan)


def collect_list_ordered(value: Column, order_by: Column | str) -> Column:
    """Collect a group's non-null values into an array, sorted ascending by ``order_by``."""
    entry = F.when(F.isnotnull(value), F.struct(order_by, value.alias("value")))
    return F.sort_array(F.collect_list(entry))["value"]
