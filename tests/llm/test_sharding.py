import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from quayside.llm.sharding import hilbert_index, assign_hilbert_shards, write_shards
from tests.llm.support import sort_rows

SCHEMA = "doc_id long, source string, size long, shard string, row string, weight string, `a.b` string"


def table(spark, rows):
    return spark.createDataFrame(
        [(*row, "old", "r", "w", "x" * (10**6 if row[0] == 1 else 1)) for row in rows],
        SCHEMA,
    )


def make_skewed_rows():
    rng = random.Random(1)
    rows = [
        (doc_id, f"s{rng.randrange(9)}", rng.randrange(1000)) for doc_id in range(600)
    ]
    return (
        rows
        + [(doc_id, "hot", 7) for doc_id in range(600, 1000)]
        + [(None, None, None), rows[5], (1001, "", 0)]
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    cells_df = spark.createDataFrame(list(product(range(1 << bits), repeat=axes)))
    path = sorted(
        cells_df.select(
            hilbert_index([F.col(name) for name in cells_df.columns], bits), "*"
        ).collect()
    )
    assert [row[0] for row in path] == list(range(1 << bits * axes))
    assert all(
        sum(abs(a - b) for a, b in zip(cell[1:], next_cell[1:])) == 1
        for cell, next_cell in pairwise(path)
    )


def test_shards_are_balanced_and_in_hilbert_order_regardless_of_partitioning(
    spark, no_broadcasts
):
    input_df = table(spark, make_skewed_rows())
    sharded_df = assign_hilbert_shards(input_df, ["source", "size"], 24)
    assert sharded_df.columns == [
        "doc_id",
        "source",
        "size",
        "row",
        "weight",
        "a.b",
        "curve_index",
        "shard",
        "slot",
    ]
    result = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    counts = Counter(row.shard for row in result)
    assert sort_rows(row[:3] for row in result) == sort_rows(make_skewed_rows())
    assert [(row.shard, row.slot) for row in result] == [
        (shard, slot) for shard in range(24) for slot in range(counts[shard])
    ]
    assert max(counts.values()) - min(counts.values()) == 1
    assert all(
        row.curve_index <= next_row.curve_index for row, next_row in pairwise(result)
    )
    assert sort_rows(
        assign_hilbert_shards(input_df.repartition(5), ["source", "size"], 24).collect()
    ) == sort_rows(result)


def test_balances_shards_by_byte_size(spark):
    shard_sizes = defaultdict(int)
    for row in assign_hilbert_shards(
        table(spark, make_skewed_rows()), ["source", "size"], 8, law="bytes"
    ).collect():
        shard_sizes[row.shard] += row["size"] or 0
    assert len(shard_sizes) == 8 and all(
        abs(size - sum(shard_sizes.values()) / 8) < 1000
        for size in shard_sizes.values()
    )


def test_written_shards_support_data_skipping_on_either_dimension(spark, tmp_path):
    grid_df = spark.range(64 * 64).selectExpr(
        "id AS doc_id", "id % 64 AS x", "double(id div 64) AS y"
    )
    shard_stats = write_shards(
        assign_hilbert_shards(grid_df, ["x", "y"], 16),
        ["x", "y"],
        str(tmp_path / "shards"),
    ).collect()
    assert [row.n_rows for row in shard_stats] == [256] * 16
    assert [
        sum(row[axis].low <= 20 <= row[axis].high for row in shard_stats)
        for axis in "xy"
    ] == [4, 4]


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, None, None)]])
def test_fewer_rows_than_shards(spark, rows):
    result = assign_hilbert_shards(table(spark, rows), ["source", "size"], 24).collect()
    assert (
        sorted((row.doc_id, row.shard, row.slot) for row in result)
        == [(1, 0, 0), (2, 12, 0)][: len(rows)]
    )
