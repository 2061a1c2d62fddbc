"""Shard rows along a Hilbert curve using only Spark SQL expressions.

Rows that are close on the curve are close in every dimension. Each curve segment therefore spans a narrow range of
every dimension, so a filter on any of them can skip most shards. A plain sort only helps filters on its first column.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.ordering import (
    group_total,
    rows_before,
    sum_before,
    with_running_aggregates_by_range,
)
from quayside.runtime import materialize, scratch, shuffle_partition_count

_SHARD_COLUMNS = ("curve_index", "shard", "slot")


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    ties: Sequence[str] = ("doc_id",),
    law: Literal["rows", "bytes"] = "rows",
    size_col: str = "size",
    bits: int = 8,
) -> DataFrame:
    """Add each row's ``curve_index``, ``shard`` and ``slot`` (its zero-based position within the shard).

    Each column in ``dimensions``, of any atomic type, is quantized into ``2 ** bits`` bins of roughly equal row count,
    with nulls first. With ``law="rows"``, shard row counts differ by at most one. With ``law="bytes"``, each shard's
    sum of ``size_col`` (nulls count as 0) is within one row's size of the mean. Rows in the same cell are ordered by
    the tie-breaker columns ``ties``, so even a heavily skewed cell is split across shards. Rows that still tie get
    adjacent positions in arbitrary order. Existing columns with the three output names are replaced and all others are
    preserved. An empty input produces an empty result.
    """
    if (
        num_shards < 1
        or law not in ("rows", "bytes")
        or not 1 <= bits <= 12
        or not 0 < bits * len(dimensions) < 64
    ):
        raise ValueError(
            "Sharding needs a shard, a known law, at most 12 bits per dimension and 63 in all."
        )
    weight = F.lit(1) if law == "rows" else F.greatest(F.col(size_col), F.lit(0))
    passthrough_cols = [
        name for name in df.columns if name.lower() not in _SHARD_COLUMNS
    ]
    axis_cols = [f"axis_{i}" for i in range(len(dimensions))]
    with scratch(df.sparkSession) as keep:
        packed_df = materialize(
            df.select(
                F.struct(*(df[f"`{name}`"] for name in passthrough_cols)).alias("row"),
                F.struct(*ties).alias("ties"),
                weight.cast("long").alias("weight"),
                *(F.col(name).alias(axis) for name, axis in zip(dimensions, axis_cols)),
            )
        )
        indexed_df = packed_df.withColumn(
            "curve_index",
            hilbert_index(_quantize_axes(packed_df, axis_cols, bits), bits),
        ).drop(*axis_cols)
        running_aggs = {
            "place": rows_before(),
            "before": sum_before("weight"),
            "total": group_total("weight"),
        }
        ordered_df = with_running_aggregates_by_range(
            indexed_df, ["curve_index", "ties"], **running_aggs
        )
        shard = F.expr(
            f"int(least(CAST(before AS decimal(28)) * {num_shards} div greatest(total, 1), {num_shards - 1}))"
        )
        sharded_df = materialize(
            ordered_df.select("row", "curve_index", "place", shard.alias("shard"))
        )
        offsets_df = materialize(
            sharded_df.groupBy("shard").agg(F.min("place").alias("first"))
        )
        return keep(
            sharded_df.join(offsets_df, "shard").selectExpr(
                "row.*", "curve_index", "shard", "place - first AS slot"
            )
        )


def write_shards(
    sharded_df: DataFrame, dimensions: Sequence[str], path: str
) -> DataFrame:
    """Write Parquet partitioned by shard and sorted by slot, and return :func:`compute_shard_ranges` of the output.

    A large shard is written by several tasks, with a contiguous slot range in each file. ``path`` must not exist.
    """
    partitioned_df = sharded_df.repartitionByRange(
        shuffle_partition_count(sharded_df.sparkSession), "shard", "slot"
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
    return compute_shard_ranges(
        sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path), dimensions
    )


def compute_shard_ranges(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return data-skipping statistics per ``shard``: ``n_rows`` and each dimension's ``low`` and ``high``."""
    range_aggs = [
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    return sharded_df.groupBy("shard").agg(F.count("*").alias("n_rows"), *range_aggs)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return a cell's index on the Hilbert curve over a grid with ``2 ** bits`` cells per axis (Skilling, 2004).

    Starting from the most significant bit, each axis either inverts the lower bits of the first axis or swaps them
    with its own. Interleaving the resulting bits gives the index in Gray code.
    """
    num_axes = len(coordinates)
    steps = F.sequence(F.lit(0), F.lit(bits * num_axes - 1))

    def get_bit_mask(step: Column) -> Column:
        return F.call_function(
            "shiftright", F.lit(1 << bits - 1), (step / num_axes).cast("int")
        )

    def is_bit_set(point: Column, step: Column) -> Column:
        return point[step % num_axes].bitwiseAND(get_bit_mask(step)) != 0

    def invert_or_swap(point: Column, step: Column) -> Column:
        axis = step % num_axes
        lower_mask = get_bit_mask(step) - 1
        swap_mask = point[0].bitwiseXOR(point[axis]).bitwiseAND(lower_mask)

        def flip_bits(mask: Column, *axes: Column | int) -> Column:
            return F.transform(
                point,
                lambda value, i: F.when(
                    i.isin(*axes), value.bitwiseXOR(mask)
                ).otherwise(value),
            )

        return F.when(is_bit_set(point, step), flip_bits(lower_mask, 0)).otherwise(
            flip_bits(swap_mask, 0, axis)
        )

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return index * 2 + (index % 2).bitwiseXOR(
                is_bit_set(point, step).cast("long")
            )

        return F.aggregate(steps, F.lit(0).cast("long"), append_bit)

    return F.aggregate(
        steps,
        F.array(*coordinates).cast("array<int>"),
        invert_or_swap,
        decode_gray_code,
    )


def _quantize_axes(df: DataFrame, axis_cols: list[str], bits: int) -> list[Column]:
    """Return a bin expression per axis: the exact fraction of rows with a smaller value, quantized to ``bits`` bits.

    All axes are ranked in one pass over their distinct values, and only each bin's lower bound is collected.
    """
    value_counts = df.groupingSets([[axis] for axis in axis_cols], *axis_cols)
    value_counts = value_counts.agg(
        F.grouping_id().alias("which"), F.count("*").alias("count")
    )
    ranked_df = with_running_aggregates_by_range(
        value_counts,
        axis_cols,
        ["which"],
        before=sum_before("count"),
        total=group_total("count"),
    )
    grouped_by_bin = ranked_df.groupBy(
        F.expr(f"int(before * {1 << bits} div total) AS level")
    )
    lower_bounds = grouped_by_bin.agg(
        *(F.min(axis).alias(axis) for axis in axis_cols)
    ).collect()

    def quantize_axis(axis: str) -> Column:
        axis_bins = sorted(
            (row["level"], row[axis]) for row in lower_bounds if row[axis] is not None
        )
        data_type = df.schema[axis].dataType.simpleString()
        bounds = F.lit([value for _, value in axis_bins]).cast(f"array<{data_type}>")
        return F.lit([0, *(bin_id for bin_id, _ in axis_bins)])[
            _bisect_right(bounds, F.col(axis), bits)
        ]

    return [quantize_axis(axis) for axis in axis_cols]


def _bisect_right(bounds: Column, value: Column, bits: int) -> Column:
    """Count the ascending ``bounds`` (up to ``2 ** bits`` of them) that are <= ``value``, using binary search."""

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return F.aggregate(
        F.lit([1 << power for power in range(bits, -1, -1)]), F.lit(0), advance
    )
