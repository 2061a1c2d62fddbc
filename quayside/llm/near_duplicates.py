"""Near-duplicate document clustering using MinHash with LSH banding.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share an LSH bucket form a candidate group (``circle``), keyed by the bucket's smallest id
   (``leader``). Buckets with the same leader are merged, so a shingle set is shuffled once per group, not per band.
3. Groups are split into bounded-size blocks, with the leader replicated to each. Within a block, pairs that share a
   band are filtered by signature and verified on their full shingle sets. Each task emits only a spanning forest.
4. The large-star/small-star algorithm computes connected components from the edges.
5. A multi-block group may still have cross-block edges. Documents that cannot match anything are pruned, and those
   outside the group's largest component are compared with the rest, block by block. No candidate is ever dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.binding import without_codegen
from quayside.llm.batches import (
    RaggedArray,
    deduplicate_partition,
    matrix_to_ragged,
    raw_values,
    split_batches_by_size,
)
from quayside.llm.components import connected_components
from quayside.llm.corpus import (
    TEXT_KEY,
    broadcast_if_small,
    select_keyed_texts,
    materialize_in_small_batches,
)
from quayside.llm.minhash import MinHash, merge_labels
from quayside.runtime import materialize, scratch, repartition_if_small

# Fixed weight added to each document's shingle count, to bound the number of short documents per block.
_DOCUMENT_WEIGHT = 1000


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_weight: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that document. A text shorter
    than the shingle size counts as one shingle. Null and blank texts have no shingles and, like rows with a null id,
    match nothing and are kept. Rows with the same id belong to the same component. Other columns are ignored, empty
    input returns an empty result, and texts are never truncated. ``block_weight`` is the approximate number of
    shingles per block and only affects partitioning.
    """
    texts = repartition_if_small(select_keyed_texts(docs), "doc_id")
    with scratch(docs.sparkSession) as keep:
        sketches = materialize_in_small_batches(_compute_sketches(texts, minhash))
        by_digest = sketches.where("digest IS NOT NULL").groupBy("digest")
        first_doc = F.min(F.struct(*TEXT_KEY, "n_shingles", "buckets")).alias("first")
        representatives = materialize(
            by_digest.agg(first_doc).select("digest", "first.*")
        )

        members = _build_candidate_groups(representatives, block_weight)
        shingle_sets = materialize_in_small_batches(
            _build_shingle_sets(texts, members, minhash)
        )
        roots = connected_components(
            _find_duplicate_edges(_build_within_block_tiles(shingle_sets), minhash)
        )

        if not (multi_block_members := members.where("blocks > 1")).isEmpty():
            shingle_sets = shingle_sets.where("array_max(circles.blocks) > 1")
            cross_block_tiles = _build_cross_block_tiles(
                _prune_by_similarity_bound(multi_block_members, shingle_sets, minhash),
                roots,
                block_weight,
            ).join(shingle_sets, TEXT_KEY)
            roots = connected_components(
                roots.union(_find_duplicate_edges(cross_block_tiles, minhash))
            )

        digest_labels = _with_component_labels(representatives, roots).select(
            "digest", "label"
        )
        component_id = F.coalesce("label", "doc_id")
        is_kept = component_id.eqNullSafe(F.col("doc_id"))
        labeled = sketches.join(digest_labels, "digest", "left")
        return keep(
            labeled.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_kept.alias("kept"),
            )
        )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each text's shingle count, LSH buckets and shingle set digest (null if it has no id or no shingles)."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            shingle_sets = minhash.shingle_sets(batch["text"])
            digests = pa.array(
                [
                    xxhash.xxh3_128_digest(shingle_sets.row(i))
                    for i in range(len(batch))
                ],
                pa.binary(),
            )
            buckets = matrix_to_ragged(
                minhash.buckets(minhash.signatures(shingle_sets))
            ).to_lists()
            columns = [
                batch["doc_id"],
                batch["version"],
                shingle_sets.lengths(),
                digests,
                buckets,
            ]
            yield pa.record_batch(
                columns, [*TEXT_KEY, "n_shingles", "digest", "buckets"]
            )

    sketches = texts.mapInArrow(
        sketch_partition,
        "doc_id long, version int, n_shingles long, digest binary, buckets array<long>",
    )
    return sketches.withColumn(
        "digest", F.expr("if(doc_id IS NOT NULL AND n_shingles > 0, digest, NULL)")
    )


def _build_shingle_sets(
    texts: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute each member's ``signature`` and ``shingles``, attaching ``circles`` first to avoid joining large sets."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(
            deduplicate_partition(batches, TEXT_KEY), "text"
        ):
            shingle_sets = minhash.shingle_sets(batch["text"])
            signatures = matrix_to_ragged(minhash.signatures(shingle_sets)).to_binary()
            shingles = RaggedArray(
                shingle_sets.values.view(np.int64), shingle_sets.offsets
            ).to_lists()
            yield batch.drop_columns("text").append_column(
                "signature", signatures
            ).append_column("shingles", shingles)

    memberships = members.groupBy(*TEXT_KEY).agg(
        F.collect_list(F.struct("leader", "blocks")).alias("circles")
    )
    member_texts = texts.join(
        broadcast_if_small(materialize(memberships), entries=members), TEXT_KEY
    )
    new_columns = {
        "signature": F.lit(None).cast("binary"),
        "shingles": F.lit(None).cast("array<long>"),
    }
    return member_texts.mapInArrow(
        shingle_partition, member_texts.drop("text").withColumns(new_columns).schema
    )


def _build_candidate_groups(representatives: DataFrame, block_weight: int) -> DataFrame:
    """Return one row per ``leader`` and member, with the group's number of ``blocks`` and ``smallest`` set size."""
    doc_buckets = representatives.select(
        *TEXT_KEY, "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    shared_buckets = materialize(buckets.where("size > 1").drop("size"))
    members = materialize(
        doc_buckets.join(broadcast_if_small(shared_buckets), "bucket")
        .drop("bucket")
        .distinct()
    )
    n_blocks = _count_required_blocks(F.lit(True), block_weight).alias("blocks")
    group_sizes = materialize(
        members.groupBy("leader").agg(n_blocks, F.min("n_shingles").alias("smallest"))
    )
    return materialize(members.join(broadcast_if_small(group_sizes), "leader"))


def _count_required_blocks(condition: Column, block_weight: int) -> Column:
    weight = F.least(F.col("n_shingles") + _DOCUMENT_WEIGHT, F.lit(block_weight))
    return F.ceil(F.sum(F.when(condition, weight)) / block_weight)


def _build_within_block_tiles(shingle_sets: DataFrame) -> DataFrame:
    hashed_tile = F.array(F.pmod(F.xxhash64("leader", *TEXT_KEY), "blocks"))
    tiles = F.when(
        F.col("doc_id") == F.col("leader"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(hashed_tile)
    tile_columns = {
        "circle": F.col("leader"),
        "label": F.col("doc_id"),
        "block": F.lit(0),
        "tiles": tiles,
    }
    return shingle_sets.select("*", F.inline(without_codegen("circles"))).withColumns(
        tile_columns
    )


def _prune_by_similarity_bound(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep members whose upper bound on Jaccard similarity meets the threshold.

    The bound assumes that the group's smallest set contains every shingle the member shares with any other document.
    In linear time, this eliminates groups that only share boilerplate and drops heavily edited copies from groups of
    near-duplicates.
    """
    by_shingle = shingle_sets.select(
        *TEXT_KEY, F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    doc_frequencies = by_shingle.agg(
        F.count("*").alias("holders"), *(F.max(name).alias(name) for name in TEXT_KEY)
    )
    unique_counts = (
        doc_frequencies.where("holders = 1")
        .groupBy(*TEXT_KEY)
        .agg(F.count("*").alias("private"))
    )
    n_shared = F.col("n_shingles") - F.zeroifnull("private")
    min_union_size = F.zeroifnull("private") + F.greatest("smallest", n_shared)
    return members.join(unique_counts, TEXT_KEY, "left").where(
        100 * n_shared >= minhash.percent * min_union_size
    )


def _build_cross_block_tiles(
    members: DataFrame, roots: DataFrame, block_weight: int
) -> DataFrame:
    """Pair each block of documents outside a group's largest component with every block in the group.

    Groups with the same largest component are merged.
    """
    members = materialize(_with_component_labels(members, roots))
    component_sizes = members.groupBy("leader", "label").count().groupBy("leader")
    largest_components = component_sizes.agg(
        F.max_by("label", F.struct("count", "label")).alias("circle"),
        F.count("*").alias("parts"),
    )
    unresolved = members.join(
        broadcast_if_small(materialize(largest_components.where("parts > 1"))), "leader"
    )
    unresolved = materialize(
        unresolved.select(*TEXT_KEY, "n_shingles", "circle", "label").distinct()
    )

    is_outer = F.col("label") != F.col("circle")
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    block_counts = _count_required_blocks(
        is_outer, block_weight
    ), _count_required_blocks(~is_outer, block_weight)
    group_sizes = broadcast_if_small(
        materialize(
            unresolved.groupBy("circle")
            .agg(*block_counts)
            .toDF("circle", "outer", "inner")
        )
    )
    key_hash = F.xxhash64(*TEXT_KEY)
    block = F.when(is_outer, F.pmod(key_hash, n_outer)).otherwise(
        n_outer + F.pmod(key_hash, n_inner)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1
    )
    tiles = F.transform(
        paired_blocks,
        lambda other: F.greatest(block, other) * n_outer + F.least(block, other),
    )
    with_sizes = unresolved.join(group_sizes, "circle")
    return with_sizes.select(
        *TEXT_KEY, "circle", "label", block.alias("block"), tiles.alias("tiles")
    )


def _with_component_labels(docs: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = docs.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return with_roots.withColumn("label", F.coalesce("root", "doc_id")).drop("root")


def _find_duplicate_edges(tiled_docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return edges between the labels of near-duplicates, at most one per document and tile."""
    min_agreement = minhash.least_agreement()

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        shingles = tile["shingles"].combine_chunks()
        signatures = raw_values(
            tile["signature"].combine_chunks(), np.uint32
        ).values.reshape(len(tile), -1)
        shingle_sets = RaggedArray(
            shingles.values.to_numpy(), shingles.offsets.to_numpy().astype(np.int64)
        )
        merged = merge_labels(
            minhash,
            min_agreement,
            labels,
            tile["block"].to_numpy(),
            signatures,
            shingle_sets,
        )
        return pa.table(
            {"node": labels[merged != labels], "root": merged[merged != labels]}
        )

    exploded = tiled_docs.withColumn("tile", F.explode(without_codegen("tiles")))
    tile_rows = exploded.select(
        "circle", "tile", "label", "block", "signature", "shingles"
    )
    return tile_rows.groupBy("circle", "tile").applyInArrow(
        find_tile_edges, "node long, root long"
    )
