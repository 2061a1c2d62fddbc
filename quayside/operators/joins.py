"""Lookup joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nlargest
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.runtime import fits_broadcast, shuffle_partition_count

# Bucketing 64-bit keys by this many leading bits yields at most about 30,000 buckets.
_LEADING_BITS = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` without sending all rows of a hot key to a single task.

    A lookup table within the session's broadcast threshold is broadcast. Otherwise the join is salted by ``salt_by``.
    Each lookup row is replicated only for the salts that occur with its key, so the replicas never outnumber the joined
    rows. The salted join reads ``df`` twice; materialize it first if it is expensive to compute.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    salted_df = df.withColumn(
        "_salt",
        F.pmod(
            F.xxhash64(salt_by), F.lit(4 * shuffle_partition_count(df.sparkSession))
        ),
    )
    salted_keys_df = salted_df.select(*join_keys, "_salt").distinct()
    return salted_df.join(
        lookup_df.join(salted_keys_df, list(join_keys)), [*join_keys, "_salt"], how
    ).drop("_salt")


def lookup(
    requests_df: DataFrame, lookup_df: DataFrame, key: str, *, request_id: str
) -> DataFrame:
    """Left join requests to the lookup table on ``key``, adding an ``outcome`` of ``found`` or ``not_found``."""
    joined_df = lookup_join(
        requests_df,
        lookup_df.withColumn("outcome", F.lit("found")),
        [key],
        salt_by=request_id,
    )
    return joined_df.withColumn("outcome", F.coalesce("outcome", F.lit("not_found")))


def unseen(df: DataFrame, existing_df: DataFrame | None, key: str) -> DataFrame:
    """Deduplicate ``df`` by ``key`` and drop the keys already in ``existing_df`` (``None`` if it does not exist yet)."""
    deduped_df = df.dropDuplicates([key])
    return (
        deduped_df
        if existing_df is None
        else deduped_df.join(existing_df.where(in_key_range(df, key)), key, "left_anti")
    )


def in_key_range(df: DataFrame, key: str, ranges: int = 16) -> Column:
    """Build a predicate of up to ``ranges`` intervals that covers every integer ``key`` in ``df``.

    The bounds are pushed down to the Parquet scan as literals, so a small batch skips most of a long history, even if a
    few of its keys are old. Keys are bucketed by their leading bits, and the widest gaps between buckets are excluded.
    """
    key_col = F.col(key)
    shift_bits = F.greatest(
        F.log2(F.abs(key_col.cast("double")) + 1).cast("int") - _LEADING_BITS, F.lit(0)
    )
    buckets = df.where(key_col.isNotNull()).groupBy(
        shift_bits, F.call_function("shiftright", key_col, shift_bits)
    )
    bounds = sorted(row[2:] for row in buckets.agg(F.min(key), F.max(key)).collect())
    if not bounds:
        return F.lit(False)
    gaps = [(left[1], right[0]) for left, right in pairwise(bounds)]
    endpoints = [
        bounds[0][0],
        *sorted(chain(*nlargest(ranges - 1, gaps, key=lambda gap: gap[1] - gap[0]))),
        bounds[-1][1],
    ]
    return F.expr(
        " OR ".join(
            f"`{key}` >= {low}L AND `{key}` <= {high}L"
            for low, high in batched(endpoints, 2)
        )
    )
