"""Running aggregates over ordered groups of any size.

A plain window sends a whole group, or a whole table, through a single task. This module splits the sort order into
slices instead. Each (group, slice) is summarized with a map-side aggregate, a window over those few summaries computes
the value carried into each slice, and the row-level window runs only within a slice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.runtime import fits_broadcast, materialize, shuffle_partition_count

MAX_SLICES = 1 << 16

# Slice boundaries are estimated from about this many sampled values per slice, regardless of table size.
SAMPLES_PER_SLICE = 100

# A transform that adds the column ``_slice``, a number that is non-decreasing in some sort order of the rows.
Slices = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RunningAggregate:
    """A window function in three steps: summarize a slice, carry summaries across slices, finish within a slice."""

    summarize: Callable[[Column], Column]
    carry: Callable[[str, WindowSpec], Column]
    finish: Callable[[str, WindowSpec], Column]


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over the preceding rows of the group; 0 for the first row."""

    def sum_preceding(column: Column | str, window: WindowSpec) -> Column:
        return F.zeroifnull(F.sum(column).over(_preceding_frame(window)))

    return RunningAggregate(
        lambda _: F.sum(value),
        sum_preceding,
        lambda carry_column, window: F.col(carry_column) + sum_preceding(value, window),
    )


def rows_before() -> RunningAggregate:
    """Compute each row's 0-based position in its group."""
    return sum_before(F.lit(1))


def group_total(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over the whole group."""

    def sum_group(column: str, window: WindowSpec) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return RunningAggregate(
        lambda _: F.sum(value), sum_group, lambda carry_column, _: F.col(carry_column)
    )


def last_non_null_before(value: Column | str) -> RunningAggregate:
    """Get the last non-null ``value`` among the preceding rows of the group."""

    def get_last_preceding(column: Column | str, window: WindowSpec) -> Column:
        return F.last(column, ignorenulls=True).over(_preceding_frame(window))

    return RunningAggregate(
        lambda order: F.max_by(value, F.when(F.isnotnull(value), F.struct(order))),
        get_last_preceding,
        lambda carry_column, window: F.coalesce(
            get_last_preceding(value, window), carry_column
        ),
    )


def next_value(value: Column | str) -> RunningAggregate:
    """Get the next row's ``value``, or null for the group's last row. ``value`` itself must never be null."""
    return RunningAggregate(
        lambda order: F.min_by(value, F.struct(order)),
        lambda first_value, window: F.lead(first_value).over(window),
        lambda carry_column, window: F.coalesce(
            F.lead(value).over(window), carry_column
        ),
    )


def with_running_aggregates(
    df: DataFrame,
    *,
    order: Column | str,
    by: Sequence[str] = (),
    slices: Slices | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregate ``columns``, grouped on the non-null keys ``by``, in ascending ``order`` with nulls first.

    ``order`` must be unique within a group. ``slices`` must follow that order, and defaults to
    :func:`range_slices`. ``df`` is read more than once, so materialize it first if it is expensive to compute.
    """
    order = F.col(order) if isinstance(order, str) else order
    sliced = (slices or range_slices(df, order))(df)
    slice_keys = [*by, "_slice"]
    group_window = Window.partitionBy(*by).orderBy("_slice")
    slice_window = Window.partitionBy(*slice_keys).orderBy(order)
    summaries = sliced.groupBy(*slice_keys).agg(
        *[agg.summarize(order).alias(f"_{name}") for name, agg in columns.items()]
    )
    carry_values = summaries.withColumns(
        {
            f"_{name}": agg.carry(f"_{name}", group_window)
            for name, agg in columns.items()
        }
    )
    result_columns = [
        agg.finish(f"_{name}", slice_window).alias(name)
        for name, agg in columns.items()
    ]
    return sliced.join(carry_values, slice_keys).select(*df.columns, *result_columns)


def with_running_aggregates_by_range(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    **columns: RunningAggregate,
) -> DataFrame:
    """Like :func:`with_running_aggregates`, but supports sort columns of any type at the cost of an extra shuffle.

    The slices are Spark's range partitions. They are materialized so that they stay the same across task retries.
    """
    partitioned = df.repartitionByRange(
        shuffle_partition_count(df.sparkSession), *by, *order
    )
    sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    return with_running_aggregates(
        sliced, order=F.struct(*order), by=by, slices=lambda x: x, **columns
    ).drop("_slice")


def slice_count(spark: SparkSession) -> int:
    """Return the number of slices: a few per shuffle partition, so that hash partitioning balances the load."""
    return min(4 * shuffle_partition_count(spark), MAX_SLICES)


def range_slices(table: DataFrame, value: Column | str) -> Slices:
    """Slice by approximate quantiles of a numeric ``value`` in ``table``; nulls go to the first slice.

    The boundaries are constants in the plan, so they are stable across task retries. They affect only load balance,
    never results, so they can be estimated from any cheaper table with a similar distribution.
    """
    numeric_value = (F.col(value) if isinstance(value, str) else value).cast("double")
    num_slices = slice_count(table.sparkSession)
    probabilities = ", ".join(f"{i / num_slices}D" for i in range(1, num_slices))
    values = table.select(numeric_value.alias("number"))
    if not fits_broadcast(values):
        values = values.sample(
            min(1.0, SAMPLES_PER_SLICE * num_slices / max(values.count(), 1)), seed=0
        )
    [(quantiles,)] = values.selectExpr(
        f"percentile_approx(number, array({probabilities}), {2 * num_slices})"
    ).collect()
    bounds = sorted(set(filter(math.isfinite, quantiles or []))) or [0.0]
    splits = [-math.inf, *bounds, math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol="_number", outputCol="_slice", handleInvalid="keep"
    )

    def add_slice(df: DataFrame) -> DataFrame:
        bucketed = bucketizer.transform(df.withColumn("_number", numeric_value))
        return bucketed.select(
            *df.columns, F.expr("coalesce(int(_slice), 0) AS _slice")
        )

    return add_slice


def bit_slices(value: Column | str, low_bits: int) -> Slices:
    """Slice by the high bits of an integer, for values known to be dense or uniform. Requires no table scan."""
    return lambda df: df.withColumn("_slice", F.shiftright(value, low_bits))


def hash_slices(spark: SparkSession, hash_column: Column) -> Slices:
    """Slice rows that are ordered by a 64-bit hash."""
    return bit_slices(hash_column, 65 - slice_count(spark).bit_length())


def explode_range(
    df: DataFrame, start: Column, stop: Column, name: str, block: int = 1024
) -> DataFrame:
    """Emit one row per integer in ``[start, stop)``. Long ranges are distributed in blocks to avoid one huge array."""
    blocks = df.where(start < stop).withColumn(
        "_first", F.explode(F.sequence(start, stop - 1, F.lit(block)))
    )
    block_start = F.col("_first")
    block_values = F.sequence(block_start, F.least(block_start + block, stop) - 1)
    return (
        blocks.repartition(*blocks.columns)
        .withColumn(name, F.explode(block_values))
        .drop("_first")
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
