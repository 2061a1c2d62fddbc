"""Tests for stratified splits and fitted preprocessing statistics."""

from itertools import pairwise

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from quayside.operators import splits
from quayside.operators.features import (
    Preparation,
    category_table,
    fit_imputer,
    fit_preprocessor,
    one_hot,
)
from quayside.plans import features
from quayside.plans.passenger_table import read_passengers
from quayside.schema import FeatureSpec
from tests.support import assert_same_rows, read_rows, collect_rows


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ([549, 342], [110, 69]),
        ([1, 1], [1, 0]),
        ([1, 2], [0, 1]),
        ([15], [3]),
        ([7, 7, 7], [2, 2, 1]),
    ],
)
def test_holdout_quotas(spark, sizes, quotas):
    assert collect_holdout_quotas(spark, sizes) == dict(enumerate(quotas))


def collect_holdout_quotas(spark, sizes):
    return dict(
        splits.holdout_quotas(
            spark.createDataFrame(enumerate(sizes), "label int, size long"), 20
        ).collect()
    )


def test_stratified_folds_match_expected_assignments(spark):
    # The sorted labels are aaaabbb. Round-robin assignment to three folds gives quotas 2, 1, 1 for a and 1, 1, 1 for b.
    df = spark.createDataFrame(enumerate("babaaba"), "key int, label string")
    folds_df = splits.stratified_folds(df, "label", "key", 3)
    assert [row.fold for row in sorted(folds_df.collect())] == [0, 0, 1, 0, 1, 2, 2]


def test_split_meets_quotas_regardless_of_partitioning(spark, data_dir):
    rows = collect_rows(features.stratified_split(spark, data_dir))
    quotas = collect_holdout_quotas(
        spark, [sum(row["survived"] == y for row in rows) for y in (0, 1)]
    )
    assert all(row["class_quota"] == quotas[row["survived"]] for row in rows)
    assert {
        y: sum(row["survived"] == y and row["split"] == "test" for row in rows)
        for y in (0, 1)
    } == quotas
    repartitioned_df = (
        read_passengers(spark, data_dir)
        .repartition(7, "name")
        .select("passenger_id", "survived")
    )
    assert_same_rows(
        splits.stratified_split(repartitioned_df, "survived", "passenger_id"), rows
    )


def test_split_is_independent_of_key_order(spark, sample_dir):
    test_mask = [
        row.split == "test"
        for row in sorted(features.stratified_split(spark, sample_dir).collect())
    ]
    assert 0.45 < sum(test_mask[: len(test_mask) // 2]) / sum(test_mask) < 0.55


def test_preprocessor_produces_expected_statistics_and_vectors(spark):
    schema = "x double, blank double, kind string, n int"
    rows = [
        (1.0, None, "b", 2),
        (2.0, None, "a", 2),
        (3.0, None, "b", -1),
        (4.0, None, "a", -1),
        (float("nan"), None, "B", None),
    ]
    preprocessor = fit_preprocessor(
        spark.createDataFrame(rows, schema),
        FeatureSpec(("x", "blank"), ("kind",), ("n",)),
    )
    assert (preprocessor.fills, preprocessor.rows) == (
        {"x": 2.5, "blank": None, "kind": "a", "n": -1},
        5,
    )
    assert preprocessor.names == ["x", "kind=B", "kind=a", "kind=b", "n"]
    test_df = spark.createDataFrame(
        [(None, 1.0, None, None), (9.0, None, "unseen", 7)], schema
    )
    assert test_df.select(
        preprocessor.vector(), preprocessor.bin_number("x")
    ).collect() == [
        ([2.5, 0, 1, 0, -1], 2),
        ([9, 0, 0, 0, 7], 3),
    ]


def test_stratification_handles_high_cardinality_labels(spark):
    df = spark.range(25_000).selectExpr("id", "string(id % 5000) AS kind")
    test_df = splits.stratified_split(df, "kind", "id").where("split = 'test'")
    assert sorted(int(row.kind) for row in test_df.collect()) == list(range(5000))
    assert (
        splits.stratified_folds(df, "kind", "id")
        .select("kind", "fold")
        .distinct()
        .count()
        == 25_000
    )
    with pytest.raises(SparkRuntimeException, match="never be null"):
        splits.stratified_folds(
            df.withColumn("kind", F.nullif("kind", F.lit("7"))), "kind", "id"
        )


def test_preprocessing_handles_high_cardinality_categories(spark):
    df = spark.range(5001).selectExpr("id", "string(id % 5000) AS kind")
    spec = FeatureSpec(categorical=("kind",))
    assert fit_imputer(df, spec).fills == {"kind": "0"}
    assert len(fit_preprocessor(df, spec).names) == 5000
    test_df = spark.createDataFrame(
        [(1, "999"), (2, "unseen"), (3, None)], "id int, kind string"
    )
    encoded = sorted(
        one_hot(test_df, category_table(df, ["kind"]), "kind", "id").collect()
    )
    assert [row.kind_indicators for row in encoded] == [
        [0] * 4999 + [1],
        [0] * 5000,
        [0] * 5000,
    ]


def test_bin_count_is_configurable(spark):
    assert fit_preprocessor(spark.range(100), FeatureSpec(("id",), bins=4)).edges == {
        "id": [24, 49, 74]
    }


def test_saved_preprocessor_reproduces_feature_vectors(spark, odd_dir, store):
    matrix_df = features.build_feature_matrix(spark, odd_dir, store.path)
    vector = Preparation.from_dict(store.latest().notes).vector().alias("features")
    assert_same_rows(
        read_passengers(spark, odd_dir).select("passenger_id", "survived", vector),
        matrix_df,
    )


def test_approximate_medians(spark, data_dir):
    passengers = read_rows(data_dir, "passengers")
    rows = features.approx_median_fill_values(spark, data_dir).collect()
    assert [row.feature for row in rows] == ["age", "fare"]
    for feature, non_null_count, null_count, fill_value in rows:
        values = [row[feature] for row in passengers if row[feature] is not None]
        assert (non_null_count, null_count) == (
            len(values),
            len(passengers) - len(values),
        )
        assert sum(value < fill_value for value in values) <= 0.501 * non_null_count
        assert sum(value > fill_value for value in values) <= 0.501 * non_null_count


def make_rows_with_shuffled_keys(spark):
    """Build two classes of 5,000 rows. Each key appears twice per class, and key order is independent of ``id``."""
    return spark.range(10_000).selectExpr(
        "id", "id div 4 * 7919 % 2500 AS key", "id % 2 AS label"
    )


def compute_out_of_order_fraction(rows):
    return sum(current.id < previous.id for previous, current in pairwise(rows)) / len(
        rows
    )


def test_holdout_is_exact_without_full_sort_per_class(spark):
    split_df = splits.stratified_split(
        make_rows_with_shuffled_keys(spark).where("id >= 10"), "label", "key"
    )
    rows = split_df.withColumn("draw", F.xxhash64(F.lit(42), "key")).collect()
    sorted_by_hash = sorted(rows, key=lambda row: (row.label, row.draw, row.split))
    assert [row.split for row in sorted_by_hash] == (
        ["test"] * 999 + ["train"] * 3996
    ) * 2
    assert compute_out_of_order_fraction(rows) < 0.05


def test_folds_are_exact_without_full_sort_per_class(spark):
    rows = splits.stratified_folds(
        make_rows_with_shuffled_keys(spark).where("id >= 10"), "label", "key"
    ).collect()
    sorted_by_key = sorted(rows, key=lambda row: (row.label, row.key, row.fold))
    assert [row.fold for row in sorted_by_key] == [
        index // 999 for index in range(4995)
    ] * 2
    assert compute_out_of_order_fraction(rows) < 0.06
