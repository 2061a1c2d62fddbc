"""Merge partial repeats (pieces), which are truncated at fragment boundaries, into corpus-wide maximal repeats.

Pieces of the same repeat share a *layout*: the same texts, at the same offsets from the first occurrence. A repeat is
therefore identified by a layout and a range in its first text. Overlapping or adjacent ranges are merged, and all
ranges are extended with an increasing step size while the neighboring bytes match across all occurrences. The common
prefix of a set of strings equals that of its min and max, which are aggregated map-side, so no task has to collect all
occurrences of a repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import TEXT_KEY, merge_spans, never_broadcast
from quayside.runtime import materialize

# Multiplier applied to the step size after each iteration.
_STEP_GROWTH = 8

_REPEAT_KEY = ["layout", "start", "stop"]


def assemble_maximal_repeats(
    pieces_df: DataFrame, texts_df: DataFrame, first_step: int
) -> DataFrame:
    """Return ``group_id``, ``length``, ``n_occurrences``, ``doc_id`` and ``start`` for each maximal repeat occurrence.

    ``pieces_df`` contains the ``TEXT_KEY``, ``start`` and ``stop`` of every occurrence of each ``piece``.
    """
    ranges_df, layouts_df = _group_by_layout(pieces_df)
    repeats_df = materialize(
        merge_spans(ranges_df, ["layout"]).withColumn("is_growing", F.lit(True))
    )
    texts_df = texts_df.select(*TEXT_KEY, F.col("text").cast("binary").alias("data"))
    step = first_step
    while not (active_df := repeats_df.where("is_growing")).isEmpty():
        occurrences_by_text = active_df.join(layouts_df, "layout").groupBy(*TEXT_KEY)
        occurrences_by_text = occurrences_by_text.agg(
            F.collect_set(F.struct(*_REPEAT_KEY, "shift")).alias("occurrences")
        )
        texts_df = materialize(
            texts_df.drop("occurrences").join(
                never_broadcast(materialize(occurrences_by_text)), TEXT_KEY
            )
        )
        ranges_df = repeats_df.where("NOT is_growing").unionByName(
            _extend_repeats(texts_df, step)
        )
        repeats_df = materialize(
            merge_spans(
                ranges_df, ["layout"], F.bool_and("is_growing").alias("is_growing")
            )
        )
        step *= _STEP_GROWTH
    return repeats_df.join(layouts_df, "layout").select(
        F.xxhash64(*_REPEAT_KEY).alias("group_id"),
        F.expr("stop - start AS length"),
        "n_occurrences",
        "doc_id",
        F.expr("start + shift AS start"),
    )


def _group_by_layout(pieces_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each piece's ``layout`` and range, and the ``TEXT_KEY`` and ``shift`` of each layout's occurrences."""
    first_occurrences_df = materialize(
        pieces_df.groupBy("piece").agg(
            F.min(F.struct(*TEXT_KEY, "start", "stop")).alias("first")
        )
    )
    offsets_df = materialize(
        pieces_df.join(first_occurrences_df, "piece").withColumn(
            "shift", F.expr("start - first.start")
        )
    )
    layout_hash = F.sum(F.xxhash64(*TEXT_KEY, "shift").cast("decimal(38)")).alias(
        "layout"
    )
    ranges_df = offsets_df.groupBy("piece", "first.start", "first.stop").agg(
        layout_hash, F.count("*").alias("n_occurrences")
    )
    ranges_df = materialize(ranges_df)
    representatives_df = materialize(
        ranges_df.groupBy("layout", "n_occurrences").agg(F.min("piece").alias("piece"))
    )
    return ranges_df, materialize(
        offsets_df.join(representatives_df, "piece").select(
            "layout", "n_occurrences", *TEXT_KEY, "shift"
        )
    )


def _extend_repeats(texts_df: DataFrame, step: int) -> DataFrame:
    """Extend each repeat in the ``occurrences`` column of ``texts_df`` by up to ``step`` bytes at each end."""

    def add_context(occurrence: Column) -> Column:
        start = occurrence["start"] + occurrence["shift"]
        stop = occurrence["stop"] + occurrence["shift"]
        left_len, right_len = (
            F.least(available, F.lit(step)).cast("int")
            for available in (start, F.length("data") - stop)
        )
        # Hex-encode the bytes because Spark can reverse strings but not binary values.
        before = F.hex(F.substring("data", start - left_len + 1, left_len))
        after = F.hex(F.substring("data", stop + 1, right_len))
        return occurrence.withField("before", F.reverse(before)).withField(
            "after", after
        )

    contexts_by_repeat = texts_df.select(
        F.inline(F.transform("occurrences", add_context))
    ).groupBy(*_REPEAT_KEY)
    match_lengths = (
        _common_prefix_length(F.min(side), F.max(side), step).alias(side)
        for side in ("before", "after")
    )
    return contexts_by_repeat.agg(*match_lengths).selectExpr(
        "layout",
        "start - before AS start",
        "stop + after AS stop",
        f"greatest(before, after) = {step} AS is_growing",
    )


def _common_prefix_length(left: Column, right: Column, max_bytes: int) -> Column:
    """Binary search for the common prefix length, in bytes, of two hex strings encoding up to ``max_bytes`` bytes."""

    def advance(matched: Column, stride: Column) -> Column:
        num_digits = 2 * (matched + stride)
        is_equal = F.left(left, num_digits.cast("int")) == F.left(
            right, num_digits.cast("int")
        )
        return (
            F.when(num_digits > F.octet_length(left), matched)
            .when(is_equal, matched + stride)
            .otherwise(matched)
        )

    strides = F.lit([1 << power for power in reversed(range(max_bytes.bit_length()))])
    return F.aggregate(strides, F.lit(0).cast("long"), advance).cast("int")
