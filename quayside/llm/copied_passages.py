"""Seed-and-extend substring deduplication: find and remove passages that already occur in an earlier document.

Documents are joined on winnowed seeds of hashed words. Each seed match is extended left and right against the earliest
document, and matches that reach the length threshold are merged into maximal repeats.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import split_batches_by_size, word_hashes
from quayside.llm.corpus import TEXT_KEY, select_keyed_texts, merge_spans
from quayside.llm.fragments import (
    Fragment,
    common_prefix,
    scan_buckets,
    find_shared_fragments,
)
from quayside.llm.winnowing import Winnowing
from quayside.runtime import scratch

_WORD_BYTES = 8


def find_copied_passages(
    docs: DataFrame, min_words: int = 50, bucket_size: int = 2048
) -> DataFrame:
    """Find passages of at least ``min_words`` words that also occur in a document with a smaller id.

    In each result row, words ``[start, stop)`` of the text identified by ``TEXT_KEY`` match the words of ``source_id``
    starting at ``source_start``. Every duplicated window is covered by a passage whose source is the earliest document
    containing it. Passages from different sources may overlap. See :func:`remove_copied_passages` for edge cases.
    """
    winnowing = Winnowing(
        word_hashes, _WORD_BYTES, window=min_words, seed=max(min_words * 2 // 5, 1)
    )
    with scratch(docs.sparkSession) as keep:
        fragments = find_shared_fragments(
            select_keyed_texts(docs),
            winnowing,
            F.min("doc_id") < F.max("doc_id"),
            bucket_size,
        )
        matches = scan_buckets(
            fragments,
            partial(_extend_seed_matches, min_words=min_words),
            "source_id long, source_start int",
        )
        matches = matches.where("source_id < doc_id").withColumn(
            "diagonal", F.expr("source_start - start")
        )
        merged = merge_spans(matches, [*TEXT_KEY, "source_id", "diagonal"])
        return keep(
            merged.selectExpr(
                *TEXT_KEY,
                "start",
                "stop",
                "source_id",
                "start + diagonal AS source_start",
            )
        )


def remove_copied_passages(
    docs: DataFrame, min_words: int = 50, bucket_size: int = 2048
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that also occurs in a document with a smaller id.

    Return one row per input row, with ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the remaining words joined
    by single spaces). Words are split on ASCII whitespace and compared by 64-bit hash, without normalization.
    Duplicates within a document, or between rows with the same id, are kept. Null texts are treated as empty, rows with
    a null id keep all their words and match nothing, and texts are never truncated. Extra columns are ignored, and
    empty input produces an empty result. ``bucket_size`` only affects how the work is partitioned.
    """
    passages = find_copied_passages(docs, min_words, bucket_size).groupBy(*TEXT_KEY)
    spans = passages.agg(
        F.sort_array(F.collect_set(F.array("start", "stop"))).alias("spans")
    )
    texts_with_spans = select_keyed_texts(docs).join(spans, TEXT_KEY, "left")
    return texts_with_spans.mapInArrow(
        _remove_word_spans, "doc_id long, n_words long, n_removed long, text string"
    )


def _extend_seed_matches(bucket: list[Fragment], min_words: int) -> Iterator[tuple]:
    """Extend fragments that share a seed against the earliest one, avoiding an all-pairs comparison.

    Two later fragments can have a longer match only if both diverge from the earliest at the same position with the
    same word. Each such branch is processed the same way, against its own earliest fragment.
    """
    for fragment in bucket:
        if fragment.last_id > fragment.first_id:
            yield fragment, 0, len(
                fragment.content
            ) // _WORD_BYTES, fragment.first_id, fragment.first_start
    pending = [sorted(bucket, key=lambda f: (f.first_id, f.first_start, f.digest))]
    seen = set()
    while pending:
        source, *candidates = pending.pop()
        source_left, source_right = _split_at_seed(source)
        branches = defaultdict(list)
        for fragment in candidates:
            left, right = _split_at_seed(fragment)
            n_left = common_prefix(left, source_left) // _WORD_BYTES
            n_right = common_prefix(right, source_right) // _WORD_BYTES
            if n_left + n_right >= min_words:
                yield fragment, fragment.lead - n_left, n_left + n_right, source.first_id, source.first_start + source.lead - n_left
            for direction, side, n_matched in (
                ("left", left, n_left),
                ("right", right, n_right),
            ):
                if next_word := side[
                    n_matched * _WORD_BYTES : (n_matched + 1) * _WORD_BYTES
                ]:
                    branches[direction, n_matched, next_word].append(fragment)
        new_branches = {
            tuple(branch) for branch in branches.values() if len(branch) > 1
        } - seen
        seen |= new_branches
        pending += new_branches


def _split_at_seed(fragment: Fragment) -> tuple[bytes, bytes]:
    """Split a fragment at the start of its seed, returning the reversed prefix and the suffix."""
    seed_offset = fragment.lead * _WORD_BYTES
    return fragment.content[:seed_offset][::-1], fragment.content[seed_offset:]


def _remove_word_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        word_counts, removed_counts, texts = [], [], []
        for data, spans in zip(
            batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()
        ):
            words = data.split()
            remaining_words = []
            cursor = 0
            for start, stop in spans or ():
                remaining_words += words[cursor:start]
                cursor = max(cursor, stop)
            remaining_words += words[cursor:]
            word_counts.append(len(words))
            removed_counts.append(len(words) - len(remaining_words))
            texts.append(b" ".join(remaining_words))
        columns = [
            batch["doc_id"],
            pa.array(word_counts),
            pa.array(removed_counts),
            pa.array(texts, pa.binary()).view(pa.string()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "text"])
