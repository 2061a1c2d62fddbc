"""Suffix-array deduplication: find and remove long byte strings that occur more than once in a corpus.

A suffix array over the whole corpus would not fit in one task, so it is partitioned. Suffixes that share their first
``min_length`` bytes also share a winnowed seed, and each seed gets its own enhanced suffix array, with suffixes
truncated at the end of their fragment. A stack-based traversal of the longest common prefix (LCP) interval tree reports
the left-diverse intervals. Suffixes whose seed occurs only once cannot start a repeat and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import raw_values, split_batches_by_size
from quayside.llm.corpus import (
    TEXT_KEY,
    select_keyed_texts,
    merge_spans,
    never_broadcast,
)
from quayside.llm.fragments import (
    Fragment,
    Fragments,
    scan_buckets,
    find_shared_fragments,
)
from quayside.llm.suffix_arrays import find_essential_repeats, find_maximal_repeats
from quayside.llm.whole_repeats import assemble_maximal_repeats
from quayside.llm.winnowing import Winnowing
from quayside.runtime import materialize, scratch

_SPANS_SCHEMA = "array<struct<start: int, stop: int>>"


def find_repeat_groups(
    docs: DataFrame, min_length: int = 200, bucket_size: int = 2048
) -> DataFrame:
    """Return all occurrences of maximal repeats: ``group_id``, ``length``, ``n_occurrences``, ``doc_id``, ``start``.

    Every repeated substring of ``min_length`` bytes belongs to the unique group that has the same occurrences and
    cannot be extended in either direction. Repeats that merely chain such groups, so that each of their windows also
    occurs outside the repeat, are excluded: near-duplicates produce quadratically many of them, whereas this output
    has at most one row per repeated byte. Offsets and lengths are in UTF-8 bytes. See :func:`remove_repeated_bytes`
    for edge cases and ``bucket_size``.
    """

    def find_occurrences(bucket: list[Fragment]) -> Iterator[tuple]:
        for index, repeat in enumerate(find_essential_repeats(bucket, min_length)):
            for fragment in repeat.suffixes[repeat.interval]:
                yield fragment, fragment.lead - repeat.reach, repeat.length, (
                    fragment.seed,
                    index,
                )

    with scratch(docs.sparkSession) as keep:
        fragments = _find_candidate_fragments(docs, min_length, bucket_size)
        partial_repeats = materialize(
            scan_buckets(
                fragments, find_occurrences, "piece struct<seed: long, number: int>"
            )
        )
        return keep(
            assemble_maximal_repeats(
                partial_repeats,
                select_keyed_texts(docs),
                first_step=max(min_length // 8, 1),
            )
        )


def find_repeated_spans(
    docs: DataFrame, min_length: int = 200, bucket_size: int = 2048
) -> DataFrame:
    """Return the ``TEXT_KEY`` and the merged, sorted ``spans`` of repeated bytes for each text that has repeats."""

    def find_covered_spans(bucket: list[Fragment]) -> Iterator[tuple]:
        """Return one span per fragment with repeats. They all contain its seed, so their union is contiguous."""
        extents: dict[Fragment, tuple[int, int]] = {}
        for repeat in find_maximal_repeats(bucket, min_length):
            for fragment in repeat.innermost:
                before, after = extents.get(fragment, (0, 0))
                extents[fragment] = max(before, repeat.reach), max(
                    after, repeat.length - repeat.reach
                )
        return (
            (fragment, fragment.lead - before, before + after)
            for fragment, (before, after) in extents.items()
        )

    with scratch(docs.sparkSession) as keep:
        spans = merge_spans(
            scan_buckets(
                _find_candidate_fragments(docs, min_length, bucket_size),
                find_covered_spans,
            ),
            TEXT_KEY,
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop")))
        return keep(spans.groupBy(*TEXT_KEY).agg(sorted_spans.alias("spans")))


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 200,
    bucket_size: int = 2048,
    carry: str | None = None,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs at another position, in the same or another text.

    For each row of ``docs``, returns ``doc_id``, ``n_bytes``, the removed ``spans``, the ``kept`` bytes, and ``text``,
    which is those bytes decoded without any partial characters at span boundaries. All occurrences are removed,
    including the first, and duplicate rows count as separate occurrences. Null texts are treated as empty, rows with a
    null id are left unchanged and match nothing, and texts are never truncated. Empty input returns an empty result.
    Other columns are ignored, except that the ``carry`` column is passed through as ``carried``. ``bucket_size`` only
    affects partitioning.
    """
    passthrough_cols = [F.col(carry).alias("carried")] if carry else []
    spans = never_broadcast(find_repeated_spans(docs, min_length, bucket_size))
    with_spans = select_keyed_texts(docs, *passthrough_cols).join(
        spans, TEXT_KEY, "left"
    )
    with_spans = with_spans.select(
        "doc_id",
        *["carried"] * len(passthrough_cols),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)).alias("spans"),
        F.col("text").cast("binary").alias("kept"),
    )
    return with_spans.mapInArrow(
        _remove_byte_spans, with_spans.withColumn("text", F.lit("")).schema
    )


def _find_candidate_fragments(
    docs: DataFrame, min_length: int, bucket_size: int
) -> Fragments:
    winnowing = Winnowing(
        raw_values, unit_bytes=1, window=min_length, seed=max(min_length * 2 // 5, 1)
    )
    return find_shared_fragments(
        select_keyed_texts(docs), winnowing, F.count("*") > 1, bucket_size
    )


def _remove_byte_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "kept"):
        kept_bytes, texts = [], []
        for data, spans in zip(batch["kept"].to_pylist(), batch["spans"].to_pylist()):
            starts, stops = [0, *(span["stop"] for span in spans)], [
                *(span["start"] for span in spans),
                len(data),
            ]
            segments = [data[start:stop] for start, stop in zip(starts, stops)]
            kept_bytes.append(b"".join(segments))
            texts.append(
                "".join(segment.decode(errors="ignore") for segment in segments)
            )
        deduplicated = batch.drop_columns("kept").append_column(
            "kept", pa.array(kept_bytes, pa.binary())
        )
        yield deduplicated.append_column("text", pa.array(texts, pa.string()))
