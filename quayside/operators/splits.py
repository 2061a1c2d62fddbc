"""Stratified holdout splits and cross-validation folds with exact quotas, for any number of classes.

Quotas are computed on a table with one row per class, then joined to the input rows. Labels must not be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.operators.ordering import Slices, hash_slices, range_slices
from quayside.runtime import materialize

DEFAULT_FOLDS = 5


def class_sizes(df: DataFrame, label: str) -> DataFrame:
    """Return each ``label`` with its row count as ``size``."""
    size = F.when(F.isnotnull(label), F.count("*")).otherwise(
        F.raise_error(f"'{label}' must never be null.")
    )
    return df.groupBy(label).agg(size).toDF("label", "size")


def holdout_quotas(sizes: DataFrame, test_pct: int) -> DataFrame:
    """Allocate each ``label``'s ``quota`` of a ``test_pct`` percent holdout (rounded up) by largest remainder."""
    shares = (
        sizes.withColumn("total", F.sum("size").over(Window.partitionBy()))
        .withColumn("places", F.expr(f"(total * {test_pct} + 99) div 100"))
        .withColumn(
            "claim", F.expr("CAST(places AS decimal(18)) * CAST(size AS decimal(18))")
        )
        .withColumn("whole", F.expr("claim div total"))
    )
    unallocated = F.col("places") - F.sum("whole").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.expr("claim % total").desc(), "label"))
    return shares.select(
        "label", (F.col("whole") + (rank <= unallocated).cast("int")).alias("quota")
    )


def stratified_split(
    df: DataFrame, label: str, key: str, test_pct: int = 20, seed: int = 42
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``) and ``class_quota``, the exact number of test rows in the row's class.

    Rows are sampled in the order of a seeded hash of their key, so the result is independent of partitioning.
    """
    quotas = materialize(
        holdout_quotas(class_sizes(df, label), test_pct).toDF(label, "class_quota")
    )
    key_hash = F.xxhash64(F.lit(seed), key)
    classes = quotas.withColumn("_ends", F.array("class_quota"))
    slices = hash_slices(df.sparkSession, key_hash)
    bucketed = _assign_stratified_buckets(
        df, classes, label, F.struct(key_hash, key), slices
    )
    return bucketed.select(
        *df.columns, "class_quota", F.expr("if(_part = 0, 'test', 'train') AS split")
    )


def stratified_folds(
    df: DataFrame, label: str, key: str, num_folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Add a 0-based ``fold``, without randomization. Fold sizes differ by at most one, overall and within each class.

    Quotas come from assigning the sorted labels to folds round-robin. Each class then fills its quotas in key order.
    """

    def build_count_sql(row_count: str) -> str:
        """Build SQL that counts how many of the first ``row_count`` sorted labels go to the first ``n`` folds."""
        return f"(({row_count}) div {num_folds} * n + least(({row_count}) % {num_folds}, n))"

    classes = class_sizes(df, label).withColumn(
        "stop", F.sum("size").over(Window.orderBy("label"))
    )
    boundaries = F.expr(
        f"transform(sequence(1, {num_folds}), n -> {build_count_sql('stop')} - {build_count_sql('stop - size')})"
    )
    fold_boundaries = materialize(
        classes.select("label", boundaries).toDF(label, "_ends")
    )
    bucketed = _assign_stratified_buckets(
        df, fold_boundaries, label, F.col(key), range_slices(df, key)
    )
    return bucketed.select(*df.columns, F.col("_part").alias("fold"))


def _assign_stratified_buckets(
    df: DataFrame, classes: DataFrame, label: str, order: Column, slices: Slices
) -> DataFrame:
    """Add the ``classes`` columns and the bucket index ``_part``: the number of ``_ends`` at or below a row's position.

    Positions are 0-based within a class, in ascending ``order``, which ``slices`` must follow. Slice sizes determine
    the bucket of nearly every row, so only the slices that span a bucket boundary are sorted.
    """

    def get_bucket(position: Column) -> Column:
        return F.size(F.filter("_ends", lambda boundary: boundary <= position))

    sliced = slices(df)
    slice_keys = [label, "_slice"]
    slice_start = F.col("_first")
    slice_stop = F.sum("_size").over(Window.partitionBy(label).orderBy("_slice"))
    slice_sizes = (
        sliced.groupBy(*slice_keys)
        .agg(F.count("*").alias("_size"))
        .withColumn("_first", slice_stop - F.col("_size"))
    )
    bucket_columns = {
        "_part": get_bucket(slice_start),
        "_is_cut": get_bucket(slice_start)
        < get_bucket(slice_start + F.col("_size") - 1),
    }
    slice_buckets = materialize(
        lookup_join(slice_sizes, classes, [label], salt_by="_slice").withColumns(
            bucket_columns
        )
    )
    position = (
        slice_start
        + F.row_number().over(Window.partitionBy(*slice_keys).orderBy(order))
        - 1
    )
    boundary_rows = sliced.join(slice_buckets.where("_is_cut"), slice_keys).withColumn(
        "_place", position
    )
    interior_rows = sliced.join(slice_buckets.where("NOT _is_cut"), slice_keys)
    return interior_rows.unionByName(
        boundary_rows.withColumn("_part", get_bucket(F.col("_place"))).drop("_place")
    )
