"""Tests for running aggregates and lookup joins on skewed data."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.functions.arrays import prefix_sums
from quayside.operators import ordering
from quayside.operators.joins import lookup_join
from quayside.runtime import session_settings
from tests.support import assert_same_rows, get_executed_plan

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def compute_largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_aggregates_match_window_functions(spark, by):
    rng = random.Random(1)
    sort_keys = [
        None,
        -(2**63),
        2**63 - 1,
        2**63 - 2,
        *rng.sample(range(-500, 500), 300),
        *rng.sample(range(2**60), 50),
    ]
    rows = [
        (rng.choice("aaab" + chr(99 + n % 20)), key, rng.choice([None, None, n]), n)
        for n, key in enumerate(sort_keys)
    ]
    df = spark.createDataFrame(rows, "group string, place bigint, value int, tag int")
    window = Window.partitionBy(*by).orderBy("place")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    columns = {
        "position": (ordering.rows_before(), F.row_number().over(window) - 1),
        "sum": (
            ordering.sum_before("value"),
            F.zeroifnull(F.sum("value").over(preceding_window)),
        ),
        "total": (
            ordering.group_total("value"),
            F.sum("value").over(Window.partitionBy(*by)),
        ),
        "latest": (
            ordering.last_non_null_before("value"),
            F.last("value", ignorenulls=True).over(preceding_window),
        ),
        "next": (ordering.next_value("tag"), F.lead("tag").over(window)),
    }
    result_df = ordering.with_running_aggregates(
        df, by=by, order="place", **{name: pair[0] for name, pair in columns.items()}
    )
    assert_same_rows(
        result_df, df.withColumns({name: pair[1] for name, pair in columns.items()})
    )


def test_range_slices_are_balanced_for_skewed_keys(spark):
    keys_df = spark.range(20_000).selectExpr(
        "if(id % 100 = 0, id * 1000000000, id) AS key"
    )
    sizes_df = (
        keys_df.transform(ordering.range_slices(keys_df, "key"))
        .groupBy("_slice")
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 3 * 20_000 / ordering.slice_count(
        spark
    )


def test_lookup_join_salts_hot_key_when_table_is_too_large_to_broadcast(
    spark, no_broadcasts
):
    df = spark.range(30_000).selectExpr(
        "id AS request", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, NO_COALESCE_CONF):
        joined_df = lookup_join(df, lookup_df, ["key"], salt_by="request")
        assert (
            compute_largest_partition_fraction(joined_df)
            < 0.25
            < compute_largest_partition_fraction(df.join(lookup_df, "key", "left"))
        )
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))


def test_long_ranges_are_exploded_in_blocks(spark):
    ranges_df = spark.createDataFrame(
        [(0, 0), (5, 3), (-2, 3), (1, 12)], "start bigint, stop bigint"
    )
    exploded_df = ordering.explode_range(
        ranges_df, F.col("start"), F.col("stop"), "number", block=5
    )
    assert sorted(exploded_df.collect()) == [
        (start, stop, n)
        for start, stop in [(-2, 3), (1, 12)]
        for n in range(start, stop)
    ]


def test_array_prefix_sums(spark):
    arrays_df = spark.createDataFrame(
        [(list(range(size)),) for size in range(35)], "numbers array<int>"
    )
    for numbers, sums in arrays_df.select(
        "numbers", prefix_sums(F.col("numbers"))
    ).collect():
        assert sums == [sum(numbers[: i + 1]) for i in range(len(numbers))]
