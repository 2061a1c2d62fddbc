"""Exact nearest-neighbour joins.

Queries and entries are tables with a unique ``id`` and a finite ``vector``, all of the same dimension. Exact search
must score every entry against every query, but the cross join is never materialized: tasks multiply bounded blocks of
vectors and emit only the top-k hits per query, which Spark then merges.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from quayside.functions.ranking import HIT_SCHEMA, VectorBlock, Ranking
from quayside.functions.vectors import cosine
from quayside.operators.joins import lookup_join
from quayside.runtime import (
    fits_broadcast,
    coalesce_by_size,
    materialize,
    shuffle_partition_count,
    repartition_if_small,
    task_slots,
)

# Maximum number of elements in a vector block, whether it is broadcast or one side of a tile: 32 MB of doubles.
MAX_BLOCK_ELEMENTS = 1 << 22

TILES_PER_SLOT = 4

# Number of broadcast entries searched at a time. Matches Spark's default Arrow batch size.
_SLICE_ROWS = 10_000

_TILE_KEY = ["tile_cell", "query_block", "entry_block"]


def vector_table(df: DataFrame, id_column: str, vector: Column | str) -> DataFrame:
    """Project ``df`` to the ``id`` and ``vector`` columns that the search functions expect."""
    return df.select(F.col(id_column).cast("bigint"), vector).toDF("id", "vector")


def table_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the vector dimension."""
    [(row_count, dimension)] = vectors.agg(
        F.count("*"), F.max(F.size("vector"))
    ).collect()
    return row_count, dimension or 1


def nearest(
    queries: DataFrame,
    entries: DataFrame,
    ranking: Ranking,
    max_block_elements: int = MAX_BLOCK_ELEMENTS,
) -> DataFrame:
    """Return each query's exact top-k entries as ``query_id``, ``hit_rank`` (1-based), ``entry_id`` and ``score``.

    If the queries fit in one block, they are broadcast and the entries are scanned in place. Otherwise both sides are
    split into blocks and shuffled into tiles. For a self-join, pass the same DataFrame twice to shuffle far less data.
    """
    query_count, dimension = table_shape(queries)
    max_block_rows = max(1, max_block_elements // dimension)
    if query_count <= max_block_rows:
        return merge_hits(_scan(queries, entries, ranking), ranking)
    # Use the largest blocks that memory allows, unless that would leave task slots idle.
    is_self_join = entries is queries
    entry_count = query_count if is_self_join else max(entries.count(), 1)
    target_tiles = TILES_PER_SLOT * task_slots(queries.sparkSession)
    block_rows = max(
        1, min(max_block_rows, math.isqrt(query_count * entry_count // target_tiles))
    )
    layout = {
        "cell": F.lit(0),
        "query_blocks": F.lit(math.ceil(query_count / block_rows)),
        "entry_blocks": F.lit(math.ceil(entry_count / block_rows)),
    }
    hits = search_tiles(
        queries.withColumns(layout), entries.withColumns(layout), ranking, is_self_join
    )
    return merge_hits(hits, ranking)


def search_tiles(
    queries: DataFrame, entries: DataFrame, ranking: Ranking, is_self_join: bool = False
) -> DataFrame:
    """Return partial hits within each query's ``cell``, split into ``query_blocks`` by ``entry_blocks`` tiles.

    Set ``is_self_join`` when both sides are the same table, split into the same two or more blocks. Each pair of blocks
    then shares a single tile, which is searched in both directions. A block is compared with itself in the tile that it
    shares with the next block.
    """

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        blocks = {
            side: F.expr(f"pmod(xxhash64(id), {side}_blocks) AS {side}_block"),
            other_side: F.expr(
                f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block"
            ),
        }
        cell = F.col("cell").alias("tile_cell")
        tiles = df.select(
            cell, blocks["query"], blocks["entry"], "id", "vector", "entry_blocks"
        )
        # Tiles are compute-bound, so set the partition count explicitly to stop AQE from coalescing them by size.
        num_partitions = shuffle_partition_count(df.sparkSession)
        if not is_self_join:
            return (
                tiles.drop("entry_blocks")
                .repartition(num_partitions, *_TILE_KEY)
                .groupBy(*_TILE_KEY)
            )
        pairs = tiles.where("query_block < entry_block").selectExpr(
            "tile_cell",
            "int(entry_block * (entry_block - 1) div 2 + query_block) AS pair",
            "id",
            "vector",
            f"{other_side}_block = ({side}_block + 1) % entry_blocks AS meets_itself",
        )
        return pairs.repartitionById(num_partitions, "pair").groupBy(
            "tile_cell", "pair"
        )

    def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        block_pairs = [(left, right)]
        if is_self_join:
            block_pairs += [
                (right, left),
                *(
                    (block, block)
                    for block in (left, right)
                    if _is_diagonal_tile(block)
                ),
            ]
        hits = [
            ranking.search(*map(VectorBlock.of, pair))
            for pair in block_pairs
            if all(block.num_rows for block in pair)
        ]
        return pa.concat_tables(hits) if hits else pa.table({})

    return (
        group_by_tile(queries, "query", "entry")
        .cogroup(group_by_tile(entries, "entry", "query"))
        .applyInArrow(search_tile, HIT_SCHEMA)
    )


def merge_hits(hits: DataFrame, ranking: Ranking) -> DataFrame:
    """Rank partial hits. The limit also applies on the map side, so a task shuffles at most ``k`` hits per query."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("cost", "entry_id")
    )
    return hits.select("query_id", rank.alias("hit_rank"), "entry_id", "score").where(
        F.col("hit_rank") <= ranking.k
    )


def attach_entries(hits: DataFrame, corpus: DataFrame, id_column: str) -> DataFrame:
    """Join the ``corpus`` columns to each hit. Deferring this join keeps large text columns out of the search."""
    keyed_hits = hits.withColumnRenamed("entry_id", id_column)
    if not fits_broadcast(corpus):
        keyed_hits = materialize(keyed_hits)
    joined = lookup_join(
        keyed_hits, corpus, [id_column], salt_by="query_id", how="inner"
    )
    return joined.select(
        *keyed_hits.columns, *[name for name in corpus.columns if name != id_column]
    )


def pair_cosine(pairs: DataFrame, vectors: DataFrame, other_id: str) -> DataFrame:
    """Compute the ``cosine`` similarity of each pair's ``vector`` and the vector of ``other_id``; null if not found."""
    other_vectors = vectors.select(
        F.col("id").alias(other_id), F.col("vector").alias("other_vector")
    )
    joined = lookup_join(pairs, other_vectors, [other_id], salt_by="id")
    return joined.select(
        "id", other_id, cosine("vector", "other_vector").alias("cosine")
    )


def _is_diagonal_tile(block: pa.Table) -> bool:
    return block.num_rows > 0 and block["meets_itself"][0].as_py()


def _scan(queries: DataFrame, entries: DataFrame, ranking: Ranking) -> DataFrame:
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(queries.toArrow())
    is_self_join = entries is queries

    def find_top_k(
        query_block: VectorBlock, batches: Iterable[pa.RecordBatch | pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        top_hits = []
        for batch in batches:
            top_hits = [
                ranking.best(
                    pa.concat_tables(
                        [*top_hits, ranking.search(query_block, VectorBlock.of(batch))]
                    )
                )
            ]
        for hits in top_hits:
            yield from hits.to_batches()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = broadcast_queries.value
        if is_self_join:
            # The broadcast also holds all entries, so a task uses its input as the queries and emits only their hits.
            slices = [
                table.slice(start, _SLICE_ROWS)
                for start in range(0, table.num_rows, _SLICE_ROWS)
            ]
            for batch in batches:
                yield from find_top_k(VectorBlock.of(batch), slices)
        elif table.num_rows:
            yield from find_top_k(VectorBlock.of(table), batches)

    # A task may emit hits for every query, however small its input, so coalesce small files to a block of floats each.
    return coalesce_by_size(
        repartition_if_small(entries, "id"), 4 * MAX_BLOCK_ELEMENTS
    ).mapInArrow(search_partition, HIT_SCHEMA)
