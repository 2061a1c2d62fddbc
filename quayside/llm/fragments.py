"""Group the candidate duplicate fragments of a corpus into buckets of bounded size.

Every window of a text belongs to exactly one winnowed fragment, and identical windows belong to fragments with the same
seed. Duplicate detection therefore needs only the fragments with a shared seed, and can process each seed separately.
Fragments are deduplicated by hash and content is extracted only for the earliest occurrence, so each additional copy
stores just a few integers. Buckets with too many distinct fragments are split using longer seeds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import batched, chain, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.llm.batches import (
    iter_byte_slices,
    deduplicate_partition,
    split_batches_by_size,
)
from quayside.llm.corpus import (
    TEXT_KEY,
    broadcast_if_small,
    materialize_in_small_batches,
    never_broadcast,
)
from quayside.llm.winnowing import Anchors, Winnowing
from quayside.runtime import (
    materialize,
    scratch,
    shuffle_partition_count,
    repartition_if_small,
)

# Two 64-bit hashes identify a fragment.
_FRAGMENT_KEY = ["seed", "digest"]

# Windows per run in each pass that splits oversized buckets. Buckets still too large fall back to single windows.
_SPLIT_STRIDES = (12, 1)

_ROWS_PER_BATCH = 10_000


class Fragment(NamedTuple):
    """A distinct fragment, with the location of its first occurrence and the document id of its last."""

    seed: int
    digest: int
    lead: int
    content: bytes
    is_repeated: bool
    first_id: int
    first_start: int
    last_id: int


class Fragments(NamedTuple):
    """The ``distinct`` :class:`Fragment` rows, and the ``TEXT_KEY`` and ``start`` of all their ``occurrences``."""

    distinct: DataFrame
    occurrences: DataFrame

    def join(self, seeds_df: DataFrame, how: str) -> Fragments:
        return Fragments(*(df.join(seeds_df, "seed", how) for df in self))

    def union(self, other: Fragments) -> Fragments:
        return Fragments(*map(DataFrame.unionByName, self, other))


def find_shared_fragments(
    texts_df: DataFrame, winnowing: Winnowing, is_shared: Column, bucket_size: int
) -> Fragments:
    """Return the fragments whose seed satisfies ``is_shared``, an aggregate predicate over the seed's occurrences.

    Each seed in the result has at most ``bucket_size`` distinct fragments.
    """
    if bucket_size < 1:
        raise ValueError("bucket_size must be positive.")
    texts_df = texts_df.where("doc_id IS NOT NULL")
    with scratch(texts_df.sparkSession) as retain:
        anchors_df = materialize_in_small_batches(
            _compute_anchors(repartition_if_small(texts_df, "doc_id"), winnowing)
        )
        seeds_df = materialize(
            anchors_df.groupBy("seed")
            .agg(is_shared.alias("shared"))
            .where("shared")
            .select("seed")
        )
        shared_df = retain(
            anchors_df.join(never_broadcast(seeds_df), "seed", "left_semi")
        )
    sources_df = texts_df.join(
        never_broadcast(materialize(_find_earliest_extents(shared_df))), TEXT_KEY
    )
    distinct_df = materialize_in_small_batches(
        _extract_fragment_content(sources_df, winnowing)
    )
    fragments = Fragments(
        distinct_df, shared_df.select(*_FRAGMENT_KEY, *TEXT_KEY, "start")
    )

    within_limit = []
    for stride in _SPLIT_STRIDES:
        bucket_sizes_df = fragments.distinct.groupBy("seed").count()
        oversized_df = materialize(
            bucket_sizes_df.where(F.col("count") > bucket_size).select("seed")
        )
        if oversized_df.isEmpty():
            break
        oversized_df = broadcast_if_small(oversized_df)
        within_limit.append(fragments.join(oversized_df, "left_anti"))
        fragments = _split_fragments(
            fragments.join(oversized_df, "left_semi"),
            winnowing,
            min(stride, winnowing.window),
        )
    return reduce(Fragments.union, within_limit, fragments)


def scan_buckets(
    fragments: Fragments,
    scan_fn: Callable[[list[Fragment]], Iterable[tuple]],
    extra_ddl: str = "",
) -> DataFrame:
    """Apply ``scan_fn`` to each seed's distinct fragments, and map the spans it finds to every occurrence.

    ``scan_fn`` yields a fragment, an offset into it, a length, and values for any columns declared in ``extra_ddl``.
    The result contains ``TEXT_KEY``, the span's ``start`` and ``stop`` within the text, and those extra columns.
    """
    schema = StructType.fromDDL(
        f"seed long, digest long, offset int, length int{extra_ddl and ', '}{extra_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            map(Fragment, *map(_to_list, batch.columns)) for batch in batches
        )
        # Deduplicate: if Spark splits a heavily duplicated row across tasks, each task extracts the same fragments.
        buckets = (
            list(dict.fromkeys(bucket))
            for _, bucket in groupby(rows, attrgetter("seed"))
        )
        spans = chain.from_iterable(map(scan_fn, buckets))
        for chunk in batched(
            ((fragment.seed, fragment.digest, *span) for fragment, *span in spans),
            _ROWS_PER_BATCH,
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    distinct_df = fragments.distinct.select(*Fragment._fields)
    by_seed_df = distinct_df.repartition(
        shuffle_partition_count(distinct_df.sparkSession), "seed"
    ).sortWithinPartitions("seed")
    spans_df = materialize(by_seed_df.mapInArrow(scan_partition, schema))
    start = F.col("start") + F.col("offset")
    joined_df = fragments.occurrences.join(never_broadcast(spans_df), _FRAGMENT_KEY)
    return joined_df.select(
        *TEXT_KEY,
        start.alias("start"),
        (start + F.col("length")).alias("stop"),
        *schema.names[4:],
    )


def common_prefix(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix, in bytes."""
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (diff_bits.bit_length() + 7) // 8


def _compute_anchors(texts_df: DataFrame, winnowing: Winnowing) -> DataFrame:
    def winnow_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            row_indices, *anchor_columns = winnowing.anchors(batch["text"])
            key_columns = batch.select(TEXT_KEY).take(row_indices).columns
            yield pa.record_batch(
                [*key_columns, *anchor_columns], [*TEXT_KEY, *Anchors._fields[1:]]
            )

    return texts_df.mapInArrow(
        winnow_partition,
        "doc_id long, version int, seed long, digest long, start int, lead int, length int",
    )


def _find_earliest_extents(anchors_df: DataFrame) -> DataFrame:
    """For each text, collect the ``extents`` of the fragments that first occur in it."""
    distinct_df = anchors_df.groupBy(*_FRAGMENT_KEY, "lead", "length").agg(
        (F.count("*") > 1).alias("is_repeated"),
        F.min(F.struct("doc_id", "start", "version")).alias("first"),
        F.max("doc_id").alias("last_id"),
    )
    first_occurrence = F.col("first.doc_id").alias("first_id"), F.col(
        "first.start"
    ).alias("first_start")
    extents = F.collect_list(
        F.struct(*first_occurrence, *distinct_df.drop("first").columns)
    )
    return distinct_df.groupBy("first.doc_id", "first.version").agg(
        F.sort_array(extents).alias("extents")
    )


def _extract_fragment_content(texts_df: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Explode ``extents`` into one row per fragment, replacing ``length`` with the extracted ``content``."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(
            deduplicate_partition(batches, TEXT_KEY), "text"
        ):
            units = winnowing.split(batch["text"])
            extents = batch["extents"].flatten()
            text_offsets = np.repeat(
                units.offsets[:-1], batch["extents"].value_lengths().to_numpy()
            )
            for chunk_start in range(0, len(extents), _ROWS_PER_BATCH):
                chunk = pa.RecordBatch.from_struct_array(
                    extents.slice(chunk_start, _ROWS_PER_BATCH)
                )
                starts = (
                    text_offsets[chunk_start : chunk_start + len(chunk)]
                    + chunk["first_start"].to_numpy()
                )
                contents = iter_byte_slices(
                    units.values, starts, chunk["length"].to_numpy()
                )
                yield chunk.append_column(
                    "content", pa.array(map(bytes, contents), pa.binary())
                )

    schema = texts_df.select(F.inline("extents"), F.lit(b"").alias("content")).schema
    return texts_df.mapInArrow(extract_partition, schema).drop("length")


def _split_fragments(
    fragments: Fragments, winnowing: Winnowing, stride: int
) -> Fragments:
    """Split ``fragments`` into smaller ones with :func:`_split_into_runs`. Each inherits its parents' occurrences."""
    runs_df = materialize(_split_into_runs(fragments.distinct, winnowing, stride))
    distinct_df = runs_df.groupBy(*_FRAGMENT_KEY, "lead", "content").agg(
        ((F.count("*") > 1) | F.bool_or("is_repeated")).alias("is_repeated"),
        F.min(
            F.struct("first_id", F.expr("first_start + offset AS first_start"))
        ).alias("first"),
        F.max("last_id").alias("last_id"),
    )
    parents_df = fragments.occurrences.select(
        F.struct(*_FRAGMENT_KEY).alias("parent"), *TEXT_KEY, "start"
    )
    occurrences_df = parents_df.join(runs_df, "parent").selectExpr(
        *_FRAGMENT_KEY, *TEXT_KEY, "start + offset AS start"
    )
    return Fragments(
        materialize(distinct_df.select("*", "first.*").drop("first")),
        materialize(occurrences_df),
    )


def _split_into_runs(
    distinct_df: DataFrame, winnowing: Winnowing, stride: int
) -> DataFrame:
    """Split fragments into runs of up to ``stride`` windows, deriving each run's seed from its windows' overlap.

    Runs are aligned on the original seed. Identical windows contain it at the same offset, so they stay in one bucket.
    """
    unit_bytes = winnowing.unit_bytes
    window = winnowing.window
    lead = F.col("lead")
    last_lead = lead - ((F.length("content") / unit_bytes).cast("int") - window)
    run = F.col("run")
    max_lead = F.least(lead, run + stride - 1)
    min_lead = F.greatest(last_lead, run)

    def slice_units(start: Column, count: Column) -> Column:
        return F.substring("content", start * unit_bytes + 1, count * unit_bytes)

    runs_df = distinct_df.withColumn(
        "run",
        F.explode(F.sequence(last_lead - last_lead % stride, lead, F.lit(stride))),
    )
    return runs_df.select(
        F.struct(*_FRAGMENT_KEY).alias("parent"),
        (lead - max_lead).alias("offset"),
        F.xxhash64(
            "seed", run, slice_units(lead - run, F.lit(window - stride + 1))
        ).alias("seed"),
        max_lead.alias("lead"),
        slice_units(lead - max_lead, window + max_lead - min_lead).alias("content"),
        *("is_repeated", "first_id", "first_start", "last_id"),
    ).withColumn("digest", F.xxhash64("lead", "content"))


def _to_list(column: pa.Array) -> list:
    return column.to_numpy(zero_copy_only=False).tolist()
