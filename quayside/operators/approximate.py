"""Approximate nearest neighbour search by inner product, for corpora too large for brute-force search.

The inverted file (IVF) index assigns each entry (a unit or zero vector) to the cell of its nearest k-means centroid.
A query is compared only with the entries in its nearest cells. The number of probes is calibrated at build time.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.matrices import from_matrix, to_matrix
from quayside.functions.ranking import HIT_SCHEMA, INNER_PRODUCT, VectorBlock, Ranking
from quayside.operators.neighbours import (
    MAX_BLOCK_ELEMENTS,
    TILES_PER_SLOT,
    merge_hits,
    nearest,
    table_shape,
)
from quayside.runtime import (
    materialize,
    scratch,
    create_local_dataframe,
    repartition_if_small,
    task_slots,
)
from quayside.sources.store import Commit, Store

# Centroids are broadcast, so reject an index whose centroids would exceed this many elements (512 MB).
MAX_CENTROID_ELEMENTS = 1 << 26

# Maximum number of indexed vector elements a task holds in memory while streaming queries: 128 MB of doubles.
ELEMENTS_PER_SHARD = 1 << 24

# The target recall relative to exact search, and the number of queries sampled to estimate it.
TARGET_RECALL = 0.96
RECALL_SAMPLE_SIZE = 1000


class IVFIndex:
    """A store-backed IVF index that assigns each of its ``entries`` (``id``, ``vector``) to one of its ``cells``."""

    def __init__(self, store: Store) -> None:
        self.store = store

    def build(
        self,
        entries_df: DataFrame,
        cells: int | None = None,
        sample_per_cell: int = 64,
        k: int = 3,
        **notes: Any,
    ) -> None:
        """Build the index, replacing any existing one. ``cells`` defaults to the square root of the entry count.

        Centroids are fitted on a hash sample of about ``sample_per_cell`` entries each, then every entry is assigned
        to a cell. The probe count that reaches ``TARGET_RECALL`` in a top-``k`` self-join is saved with the index.
        """
        spark = self.store.spark
        entries_df = materialize(entries_df)
        count, dimension = table_shape(entries_df)
        cells = max(cells or math.isqrt(count), 2)
        if cells * dimension > MAX_CENTROID_ELEMENTS:
            raise ValueError(
                f"{cells} centres of length {dimension} are too large to broadcast; ask for fewer cells."
            )
        sample_df = _hash_sample(entries_df, sample_per_cell * cells, count)
        centroids = _fit_centroids(sample_df, cells) if count else np.zeros((1, 1))
        centroids_bc = spark.sparkContext.broadcast(
            (np.arange(len(centroids)), centroids)
        )
        indexed_df = repartition_if_small(entries_df, "id").withColumn(
            "cell", F.get(_find_nearest_cells(centroids_bc, 1), 0)
        )
        rows = [
            {"cell": cell, "centre": centroid}
            for cell, centroid in enumerate(centroids)
        ]
        with self.store.commit(**notes) as commit:
            sizes_df = (
                commit.write("entries", indexed_df)
                .groupBy("cell")
                .agg(F.count("*").alias("size"))
            )
            commit.write(
                "cells",
                sizes_df.join(
                    create_local_dataframe(
                        spark, rows, "cell bigint, centre array<double>"
                    ),
                    "cell",
                ),
            )
            commit.notes.update(k=k, probes=_estimate_self_join_probes(commit, k))

    def search(
        self,
        queries_df: DataFrame,
        ranking: Ranking,
        probes: int | None = None,
        block_numbers: int = ELEMENTS_PER_SHARD,
    ) -> DataFrame:
        """Like :func:`~quayside.operators.neighbours.nearest`, but search only each query's nearest ``probes`` cells.

        ``probes`` defaults to the value saved with the index, and is re-estimated if there is none for this ``k``.
        Since queries may be further from the centroids than entries are, the default is at least twice the square root
        of the cell count; for out-of-distribution queries, calibrate with :meth:`probes_for_recall`. Every query gets
        ``k`` hits with exact scores, provided there are that many entries.
        """
        if ranking.metric != INNER_PRODUCT:
            raise ValueError("Approximate search ranks by inner product only.")
        commit = self.store.latest()
        cells = commit.read("cells").toArrow().sort_by("cell")
        if not len(cells):
            return nearest(queries_df, commit.read("entries"), ranking)
        centroids = to_matrix(cells["centre"])
        centroids_bc = self.store.spark.sparkContext.broadcast(
            (cells["cell"].to_numpy(), centroids)
        )
        if not probes:
            estimate = (
                commit.notes["probes"]
                if commit.has(k=ranking.k)
                else _estimate_self_join_probes(commit, ranking.k)
            )
            probes = max(estimate, math.ceil(2 * math.sqrt(len(cells))))
        probes = max(probes, ranking.depth)
        probes_df = materialize(
            repartition_if_small(queries_df, "id").withColumn(
                "cells", _find_nearest_cells(centroids_bc, probes)
            )
        )
        max_shard_rows = max(1, block_numbers // centroids.shape[1])
        return merge_hits(
            _search_shards(
                probes_df, commit.read("entries"), cells, ranking, max_shard_rows
            ),
            ranking,
        )

    def probes_for_recall(
        self,
        queries_df: DataFrame,
        ranking: Ranking,
        recall: float = TARGET_RECALL,
        sample_size: int = RECALL_SAMPLE_SIZE,
    ) -> int:
        """Estimate the probe count needed to reach ``recall``, using exact search on about ``sample_size`` queries."""
        indexed_df = self.store.read("entries")
        cells = self.store.read("cells")
        return _estimate_probes_for_recall(
            queries_df, indexed_df, cells, ranking, recall, sample_size
        )


def _search_shards(
    probes_df: DataFrame,
    indexed_df: DataFrame,
    cells: pa.Table,
    ranking: Ranking,
    max_shard_rows: int,
) -> DataFrame:
    """Return partial hits from the entries in each query's ``cells``.

    Entries are range-partitioned by cell into a few equal-sized shards (the ``shelf`` column), so a large cell spans
    several. A query is shuffled once per probed shard instead of once per cell. A tile pairs a shard with a block of
    its queries.
    """
    spark = probes_df.sparkSession
    cell_ids = cells["cell"].to_numpy()
    sizes = cells["size"].to_numpy()
    cell_ends = np.cumsum(sizes)
    num_entries = int(sizes.sum())
    num_queries = max(probes_df.count(), 1)
    # Square tiles minimize data replication.
    num_tiles = TILES_PER_SLOT * task_slots(spark)
    num_shards = max(
        1, min(num_tiles, math.isqrt(num_tiles * num_entries // num_queries))
    )
    shard_rows = min(max_shard_rows, math.ceil(num_entries / num_shards))
    shard_starts = np.arange(0, num_entries, shard_rows)
    bounds = np.column_stack(
        [shard_starts, np.minimum(shard_starts + shard_rows, num_entries) - 1]
    )
    ranges = F.from_json(
        F.lit(str(cell_ids[np.searchsorted(cell_ends, bounds, "right")].tolist())),
        "array<array<bigint>>",
    )
    num_query_blocks = max(
        math.ceil(num_tiles / len(shard_starts)), num_queries // (2 * max_shard_rows)
    )

    # Safe to broadcast: at three values per cell, this is smaller than the centroids.
    layout_df = F.broadcast(
        spark.createDataFrame(
            pa.table({"cell": cell_ids, "start": cell_ends - sizes, "size": sizes})
        )
    )
    entries_df = indexed_df.join(layout_df, "cell").selectExpr(
        f"(start + pmod(xxhash64(id), size)) div {shard_rows} AS shelf",
        f"explode(sequence(0L, {num_query_blocks - 1})) AS block",
        "false AS is_query",
        "id",
        "vector",
        "array(cell) AS cells",
    )
    queries_df = probes_df.select(
        "*", F.posexplode(ranges).alias("shelf", "ends")
    ).selectExpr(
        "shelf",
        f"pmod(xxhash64(id), {num_query_blocks}) AS block",
        "true AS is_query",
        "id",
        "vector",
        "filter(cells, cell -> cell >= ends[0] AND cell <= ends[1]) AS cells",
    )
    tile = F.expr(f"int(shelf * {num_query_blocks} + block) AS tile")
    union_df = entries_df.unionByName(queries_df.where("size(cells) > 0")).select(
        tile, "is_query", "id", "vector", "cells"
    )

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_blocks, shard = defaultdict(list), {}
        for batch in batches:
            for cell, block in _group_by_cell(
                batch.filter(pc.invert(batch["is_query"]))
            ):
                pending_blocks[cell].append(block)
            hits = []
            for cell, block in _group_by_cell(batch.filter(batch["is_query"])):
                if cell in pending_blocks:
                    shard[cell] = VectorBlock(
                        *map(np.concatenate, zip(*pending_blocks.pop(cell)))
                    )
                if cell in shard:
                    hits.append(ranking.search(block, shard[cell]))
            if hits:
                yield from ranking.best(pa.concat_tables(hits)).to_batches()

    # Give each tile its own partition, sorted so that entries precede queries.
    tiles_df = union_df.repartitionById(
        len(shard_starts) * num_query_blocks, "tile"
    ).sortWithinPartitions("is_query")
    return tiles_df.mapInArrow(search_tile, HIT_SCHEMA)


def _group_by_cell(batch: pa.RecordBatch) -> Iterator[tuple[int, VectorBlock]]:
    """Group rows by cell ID. A row is included in the group of every cell in its ``cells`` array."""
    block = VectorBlock.of(batch)
    row_indices = pc.list_parent_indices(batch["cells"]).to_numpy()
    cell_ids = batch["cells"].flatten().to_numpy()
    order = np.argsort(cell_ids, kind="stable")
    cells, starts = np.unique(cell_ids[order], return_index=True)
    return zip(
        cells.tolist(), map(block.take, np.split(row_indices[order], starts[1:]))
    )


def _estimate_self_join_probes(index: Commit, k: int) -> int:
    """Estimate the probe count for a self-join. Vectors are deduplicated, as duplicates share their nearest cell."""
    with scratch(index.spark, free_shuffles=False):
        first_entry_aggs = F.min("id").alias("id"), F.min_by("cell", "id").alias("cell")
        distinct_df = materialize(
            index.read("entries").groupBy("vector").agg(*first_entry_aggs)
        )
        queries_df = distinct_df.select("id", "vector")
        ranking = Ranking(k, exclude_self=True)
        return _estimate_probes_for_recall(
            queries_df,
            distinct_df,
            index.read("cells"),
            ranking,
            TARGET_RECALL,
            RECALL_SAMPLE_SIZE,
        )


def _estimate_probes_for_recall(
    queries_df: DataFrame,
    indexed_df: DataFrame,
    cells: DataFrame,
    ranking: Ranking,
    recall: float,
    sample_size: int,
) -> int:
    nonzero_df = queries_df.where(F.exists("vector", lambda element: element != 0))
    sample_df = materialize(_hash_sample(nonzero_df, sample_size, nonzero_df.count()))
    hits = nearest(sample_df, indexed_df, ranking).join(
        sample_df.withColumnRenamed("id", "query_id"), "query_id"
    )
    hits = hits.join(
        indexed_df.selectExpr("id AS entry_id", "cell"), "entry_id"
    ).toArrow()
    if not len(hits):
        return 1
    sorted_cells = cells.toArrow().sort_by("cell")
    centroids = to_matrix(sorted_cells["centre"])
    hit_cell_indices = np.searchsorted(sorted_cells["cell"], hits["cell"])
    similarities = (centroids @ vector for vector in to_matrix(hits["vector"]))
    cell_ranks = [
        np.sum(scores >= scores[i]) for scores, i in zip(similarities, hit_cell_indices)
    ]
    return int(np.quantile(cell_ranks, recall, method="higher"))


def _hash_sample(df: DataFrame, sample_size: int, num_rows: int) -> DataFrame:
    """Deterministically sample about ``sample_size`` of the ``num_rows`` rows by hashing ``id``."""
    return df.where(
        F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(max(num_rows, 1))) < sample_size
    )


def _fit_centroids(sample_df: DataFrame, cells: int) -> np.ndarray:
    """Fit L2-normalized k-means centroids.

    MLlib needs more distinct vectors than centroids. If there are too few, the vectors themselves are the centroids.
    """
    distinct_df = materialize(sample_df.groupBy("vector").agg(F.min("id").alias("id")))
    if distinct_df.count() > cells:
        train_df = distinct_df.repartition(
            max(2, cells // 32), "id"
        ).sortWithinPartitions("id")
        kmeans = KMeans(k=cells, initMode="random", maxIter=5, solver="block", seed=42)
        centroids = np.array(
            kmeans.fit(
                train_df.select(array_to_vector("vector").alias("features"))
            ).clusterCenters()
        )
    else:
        centroids = np.array(sorted(row.vector for row in distinct_df.collect()))
    # Round away floating-point differences caused by summation order, so reruns produce the same cells.
    return np.round(
        centroids / np.linalg.norm(centroids, axis=1, keepdims=True).clip(1e-12), 6
    )


def _find_nearest_cells(centroids_bc: Broadcast, count: int) -> Column:
    """Return the ``count`` nearest cells for each ``vector``, given broadcast cell IDs and their centroids."""

    @F.arrow_udf("array<bigint>")
    def find_nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cells, centroids = centroids_bc.value
        neg_centroids = -centroids.T
        k = min(count, len(cells))
        chunk_size = max(1, MAX_BLOCK_ELEMENTS // len(cells))
        for batch in batches:
            chunks = np.split(
                to_matrix(batch), range(chunk_size, len(batch), chunk_size)
            )
            yield from_matrix(
                np.vstack(
                    [
                        cells[np.argpartition(chunk @ neg_centroids, k - 1)[:, :k]]
                        for chunk in chunks
                    ]
                )
            )

    return find_nearest("vector")
