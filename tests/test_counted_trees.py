"""Tests for random forests trained on binned class counts from large tables. All passenger data is synthetic."""

import json
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from quayside.models import training
from quayside.models.base import score
from quayside.models.counted_trees import BinnedForestModel, fit_binned_forest
from quayside.models.forest import RandomForestLearner
from quayside.models.mllib import MLlibLearner, MLlibModel
from quayside.models.registry import ModelRegistry
from quayside.operators.features import Preparation, fit_preprocessor
from quayside.plans import streams, survival
from quayside.plans.passenger_table import read_passengers
from quayside.plans.survival_model import FEATURES, SURVIVAL
from quayside.runtime import create_local_dataframe
from quayside.sources.tables import table_path
from tests.support import assert_same_rows, write_tables

PASSENGER_COUNT = 160_000
FOREST_PARAMS = {"trees": 200, "max_depth": 4, "min_split": 10}


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    """Write a large passenger table with survival rates of 6/7 for women and 1/7 for men."""
    data_dir = str(tmp_path_factory.mktemp("large"))
    spark.range(PASSENGER_COUNT).selectExpr(
        "id AS passenger_id",
        "int((id % 2 = 0) = (id % 7 > 0)) AS survived",
        "if(id % 2 = 0, 'female', 'male') AS sex",
        "int(id % 3 + 1) AS pclass",
        "double(id % 5) AS age",
        "int(id % 2) AS sibsp",
        "0 AS parch",
        "double(id % 4) AS fare",
        "'S' AS embarked",
    ).write.parquet(table_path(data_dir, "passengers"))
    return data_dir


@pytest.fixture
def no_fit_by_row(monkeypatch):
    monkeypatch.setattr(
        MLlibLearner,
        "_fit",
        lambda *_, **__: pytest.fail("Every tree visited every row."),
    )


def fit_forest_from_counts(
    spark, class_counts, num_trees=200, max_depth=3, min_child_rows=1
):
    """Fit a single-feature forest from the (negatives, positives) counts per feature value and return its trees."""
    rows = [
        {"_numbers": [value], "negatives": negatives, "positives": positives}
        for value, (negatives, positives) in enumerate(class_counts)
    ]
    cells_df = create_local_dataframe(
        spark, rows, "_numbers array<double>, negatives bigint, positives bigint"
    )
    return fit_binned_forest(
        cells_df, Preparation(FEATURES, {}), num_trees, max_depth, min_child_rows, 1
    ).trees.to_pylist()


def test_grid_search_uses_binned_forest_for_large_table(
    spark, large_dir, no_fit_by_row
):
    results_df = survival.grid_search_forest(
        spark, large_dir, grid={"trees": [30], "max_depth": [3], "min_split": [2]}
    )
    [result] = results_df.collect()
    assert result.n_samples == PASSENGER_COUNT and result.fold_scores == pytest.approx(
        [6 / 7] * 5, abs=1e-3
    )


def test_bootstrap_samples_rows_not_cells(spark):
    root_probabilities = [
        tree["probability"][0]
        for tree in fit_forest_from_counts(spark, [(3 * 10**9, 10**9)])
    ]
    assert np.mean(root_probabilities) == pytest.approx(0.25, abs=2e-6)
    assert np.std(root_probabilities) == pytest.approx(
        (0.25 * 0.75 / 4e9) ** 0.5, rel=0.15
    )


def test_splits_respect_max_depth_and_min_child_size(spark):
    class_counts = [(1000, 0)] * 50 + [(0, 1000)] * 25 + [(1000, 0)] * 25
    [deep_tree], [stump], [unsplit_tree] = (
        fit_forest_from_counts(spark, class_counts, 1),
        fit_forest_from_counts(spark, class_counts[:90], 1, 1),
        fit_forest_from_counts(spark, class_counts, 1, 3, 60_000),
    )
    assert [
        threshold
        for threshold, left in zip(deep_tree["threshold"], deep_tree["left"])
        if left
    ] == [49.5, 74.5]
    assert (stump["left"], unsplit_tree["left"]) == ([1, 0, 0], [0])


def test_binned_forest_matches_mllib_fallback_above_cell_limit(
    spark, large_dir, monkeypatch
):
    df = read_passengers(spark, large_dir).where("passenger_id < 8400")
    preprocessor = fit_preprocessor(df, FEATURES)
    monkeypatch.setattr("quayside.models.forest.MAX_UNCOUNTED_ROWS", 0)
    binned_model = RandomForestLearner().fit(df, SURVIVAL, preprocessor, FOREST_PARAMS)
    monkeypatch.setattr("quayside.models.forest.MAX_CELL_NUMBERS", 10)
    mllib_model = RandomForestLearner().fit(df, SURVIVAL, preprocessor, FOREST_PARAMS)
    assert (type(binned_model), type(mllib_model)) == (BinnedForestModel, MLlibModel)
    binned_scores, mllib_scores = (
        score(model, df).toArrow().sort_by("passenger_id")["probability"]
        for model in (binned_model, mllib_model)
    )
    assert np.abs(np.subtract(binned_scores, mllib_scores)).max() < 0.02


def test_binned_forest_is_deterministic_across_partitioning_and_reload(
    spark, large_dir, store, monkeypatch
):
    df = read_passengers(spark, large_dir)
    saved_model = training.train(
        df, SURVIVAL, RandomForestLearner(), FOREST_PARAMS, ModelRegistry(store)
    )
    monkeypatch.setattr("quayside.models.counted_trees.task_slots", lambda _: 3)
    refit_model = RandomForestLearner().fit(
        df.repartition(5, "age"), SURVIVAL, saved_model.preparation, FOREST_PARAMS
    )
    sample_df = df.where("passenger_id < 60")
    assert_same_rows(
        score(ModelRegistry(store).current().model, sample_df),
        score(refit_model, sample_df),
        tolerance=0,
    )


def test_forest_does_not_subsample_by_default(spark, large_dir):
    assert (
        RandomForestLearner()
        ._drawn(read_passengers(spark, large_dir), SURVIVAL, size=10**9)
        .count()
        == PASSENGER_COUNT
    )


def test_binned_forest_scores_streaming_requests(spark, large_dir, no_fit_by_row):
    body = {"Pclass": 1, "Age": None, "Parch": 0, "Embarked": "X"}
    bodies = [
        body | {"Sex": sex, "SibSp": i, "Fare": i}
        for i, sex in enumerate(["female", "male"])
    ]
    requests = [
        {
            "seq": seq,
            "sent_at": datetime(2025, 3, 1),
            "op": "predict",
            "body": json.dumps(bodies[seq]),
        }
        for seq in (0, 1, 0)
    ]
    scored_df = streams.stream_predict_requests(
        spark, write_tables(Path(large_dir), {"api_requests": requests})
    )
    assert [
        row.probability for row in scored_df.orderBy("seq").collect()
    ] == pytest.approx([6 / 7, 1 / 7], abs=0.05)


def test_binned_forest_scores_csv_uploads(spark, large_dir, no_fit_by_row):
    text = (
        "Pclass,Sex,Age,SibSp,Parch,Fare,Embarked\n1,female,,0,0,0,S\n3,male,70,1,0,1,X"
    )
    upload = {
        "file_id": 1,
        "kind": "upload",
        "uploaded_at": datetime(2025, 3, 1),
        "csv_text": text,
    }
    scored_df = survival.predict_csv_uploads(
        spark, write_tables(Path(large_dir), {"csv_files": [upload]})
    )
    assert [
        row.probability for row in scored_df.orderBy("record_no").collect()
    ] == pytest.approx([6 / 7, 1 / 7], abs=0.05)


def test_binned_forest_fits_full_training_split_and_scores_all_rows(
    spark, large_dir, store, no_fit_by_row
):
    scored_df = survival.train_random_forest(spark, large_dir, store.path)
    assert scored_df.where("predicted = int(sex = 'female')").count() == PASSENGER_COUNT
    assert (
        ModelRegistry(store.child("models")).current().model.preparation.rows
        == 0.8 * PASSENGER_COUNT
    )


def test_report_tunes_binned_forest_for_large_table(spark, large_dir, no_fit_by_row):
    forest_grid = {"trees": [30], "max_depth": [3], "min_split": [10]}
    report_df = survival.train_and_report(
        spark, large_dir, None, forest_grid, {"c": [1], "class_weight": ["none"]}
    )
    forest, logistic = report_df.orderBy("candidate").collect()
    assert (forest.n_samples, forest.is_best, forest.test_accuracy) == (
        PASSENGER_COUNT,
        True,
        logistic.test_accuracy,
    )
    assert forest.cv_score == pytest.approx(6 / 7, abs=0.01)
