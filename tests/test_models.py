"""Model tests covering holdout accuracy, optimality conditions and exact save/load round trips."""

import json
import shutil
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.sql import functions as F

from quayside.models import training
from quayside.models.base import score
from quayside.models.forest import RandomForestLearner
from quayside.models.logistic import Logistic
from quayside.models.mllib import MLlibLearner
from quayside.models.registry import NoModelError, ModelRegistry
from quayside.models.uploads import score_uploads
from quayside.operators.features import fit_preprocessor
from quayside.plans import (
    features,
    features_sql,
    manifests,
    passengers_sql,
    streams,
    survival,
    workflow,
)
from quayside.plans.passenger_table import (
    PREDICTION_FIELDS,
    read_csv_texts,
    read_passengers,
)
from quayside.plans.survival_model import (
    FEATURES,
    LOGISTIC_PARAMS,
    BASELINE_MODEL,
    SURVIVAL,
)
from quayside.runtime import materialize
from quayside.sources.store import Store
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)
from tests.test_manifests import read_scorable_uploads

SMALL_FOREST_PARAMS = {"trees": 60, "max_depth": 4, "min_split": 10}


def fit_featurizer(training_rows):
    """Fit on ``training_rows`` and return a function mapping rows to a design matrix with an intercept column."""
    observed = {
        name: [row[name] for row in training_rows if row[name] is not None]
        for name in FEATURES.columns
    }
    fill_values = {
        name: max(sorted(set(observed[name])), key=observed[name].count)
        for name in (*FEATURES.categorical, *FEATURES.discrete)
    }
    fill_values |= {name: np.median(observed[name]) for name in FEATURES.continuous}
    categories = [
        (name, value)
        for name in FEATURES.categorical
        for value in sorted(set(observed[name]))
    ]

    def encode_row(row):
        imputed = {
            name: fill if row[name] is None else row[name]
            for name, fill in fill_values.items()
        }
        one_hot = [imputed[name] == value for name, value in categories]
        return [
            1,
            *[imputed[name] for name in (*FEATURES.continuous, *FEATURES.discrete)],
            *one_hot,
        ]

    return lambda rows: np.array([encode_row(row) for row in rows], float)


def fit_logistic(rows, c=0.1, class_weight="none"):
    """Fit a reference logistic regression and return a function mapping rows to probabilities.

    Convergence is verified by asserting that the gradient is near zero.
    """
    featurize = fit_featurizer(rows)
    y = np.array([row["survived"] for row in rows])
    x = featurize(rows)
    weights = c * (
        len(y) / (2 * np.bincount(y)[y]) if class_weight == "balanced" else 1
    )
    penalty, theta = np.diag([0.0] + [1.0] * (x.shape[1] - 1)), np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ theta))
        gradient = x.T @ (weights * (p - y)) + penalty @ theta
        theta -= np.linalg.solve((x.T * weights * p * (1 - p)) @ x + penalty, gradient)
    assert np.abs(gradient).max() < 1e-6
    return lambda input_rows: (
        1 / (1 + np.exp(-featurize(input_rows) @ theta))
    ).tolist()


def compute_roc_auc(rows):
    positives, negatives = (
        np.array([row["probability"] for row in rows if row["survived"] == y])
        for y in (1, 0)
    )
    return np.mean(
        (positives[:, None] > negatives) + (positives[:, None] == negatives) / 2
    )


def assert_calibrated(predictions, passengers):
    """Assert that large (sex, class) groups score near their survival rate and identical features score the same."""
    predicted = defaultdict(list)
    actual = defaultdict(list)
    score_by_features = {}
    for row in predictions:
        predicted[row["sex"], row["pclass"]].append(row["probability"])
        assert 0 <= row["probability"] <= 1 and row["predicted"] == (
            row["probability"] > 0.5
        )
        if "age" in row:
            feature_values = tuple(row[name] for name in FEATURES.columns)
            assert (
                score_by_features.setdefault(feature_values, row["probability"])
                == row["probability"]
            )
    for row in passengers:
        actual[row["sex"], row["pclass"]].append(row["survived"])
    large_groups = [
        group
        for group in predicted
        if min(len(predicted[group]), len(actual[group])) >= 100
    ]
    assert large_groups and all(
        abs(fmean(predicted[group]) - fmean(actual[group])) < 0.06
        for group in large_groups
    )


def test_logistic_regression_converges_to_optimum(spark, data_dir, store):
    rows = read_rows(data_dir, "passengers")
    expected = [
        {
            "class_weight": class_weight,
            "passenger_id": row["passenger_id"],
            "probability": probability,
        }
        for class_weight in ("none", "balanced")
        for row, probability in zip(
            rows, fit_logistic(rows, class_weight=class_weight)(rows)
        )
    ]
    assert_same_rows(
        survival.train_logistic_regression(spark, data_dir, store.path), expected
    )
    assert store.read("coefficients").count() == 22


def test_logistic_regression_matches_mllib(spark, odd_dir):
    df = read_passengers(spark, odd_dir)
    preprocessor = fit_preprocessor(df, FEATURES)
    estimator = LogisticRegression(standardization=False, tol=1e-10, maxIter=500)
    mllib = MLlibLearner(
        "mllib", estimator, {"regParam": [1 / (0.1 * preprocessor.rows)]}
    )
    models = [
        learner.fit(df, SURVIVAL, preprocessor, learner.grid[0])
        for learner in (Logistic(c=[0.1]), mllib)
    ]
    assert_same_rows(
        *[model.with_probability(df, "p") for model in models], tolerance=1e-4
    )


def test_logistic_regression_handles_outliers_and_separable_classes(spark, odd_dir):
    overrides = {
        "survived": F.expr("int(sex = 'female')"),
        "fare": F.expr("if(passenger_id = 1, 1e12, fare)"),
    }
    df = read_passengers(spark, odd_dir).withColumns(overrides)
    model = Logistic().fit(
        df, SURVIVAL, fit_preprocessor(df, FEATURES), {"c": 1e4, "class_weight": "none"}
    )
    assert score(model, df).where("predicted != survived").isEmpty()


def test_logistic_grid_search(spark, data_dir):
    folds = {
        row["passenger_id"]: row["fold"]
        for row in run_sql(features_sql.FOLDS, data_dir)
    }
    rows = read_rows(data_dir, "passengers")

    def compute_fold_accuracy(fold, **params):
        holdout = [row for row in rows if folds[row["passenger_id"]] == fold]
        model = fit_logistic(
            [row for row in rows if folds[row["passenger_id"]] != fold], **params
        )
        return fmean(
            (p > 0.5) == row["survived"] for p, row in zip(model(holdout), holdout)
        )

    grid = [
        {"c": c, "class_weight": weighting}
        for c in (0.01, 0.1, 1.0, 10.0)
        for weighting in ("none", "balanced")
    ]
    scores = [
        fmean(compute_fold_accuracy(fold, **params) for fold in range(5))
        for params in grid
    ]
    best_index = scores.index(max(scores))
    expected = [
        {
            "combo_no": i,
            **params,
            "n_samples": len(rows),
            "cv_score": scores[i],
            "is_best": i == best_index,
        }
        for i, params in enumerate(grid)
    ]
    assert_same_rows(survival.grid_search_logistic(spark, data_dir), expected)


def test_retraining_after_changes(spark, data_dir):
    merged = run_sql(passengers_sql.MERGED_TABLE, data_dir)
    old_probs = fit_logistic(read_rows(data_dir, "passengers"))(merged)
    new_probs = fit_logistic(merged)(merged)
    expected = [
        {
            "passenger_id": row["passenger_id"],
            "changed": row["last_seq"] is not None,
            "old_probability": old_prob,
            "new_probability": new_prob,
        }
        for row, old_prob, new_prob in zip(merged, old_probs, new_probs)
    ]
    assert_same_rows(survival.retrain_after_changes(spark, data_dir), expected)


def test_forest_holdout_accuracy_and_auc(spark, sample_dir):
    rows = collect_rows(survival.train_random_forest(spark, sample_dir))
    holdout = [row for row in rows if row["split"] == "test"]
    assert (len(rows), len(holdout)) == (4000, 800)
    assert fmean(row["predicted"] == row["survived"] for row in holdout) >= 0.74
    assert compute_roc_auc(holdout) >= 0.8


def test_forest_is_deterministic_across_partitioning_and_reload(spark, odd_dir, store):
    df = read_passengers(spark, odd_dir)
    first_model = training.train(
        df,
        SURVIVAL,
        RandomForestLearner(),
        SMALL_FOREST_PARAMS,
        ModelRegistry(Store(spark)),
    )
    training.train(
        df.repartition(5, "name"),
        SURVIVAL,
        RandomForestLearner(),
        SMALL_FOREST_PARAMS,
        ModelRegistry(store),
    )
    assert_same_rows(
        score(ModelRegistry(store).current().model, df),
        score(first_model, df),
        tolerance=0,
    )


def test_scoring_by_cell_matches_scoring_by_row(spark, data_dir, store, monkeypatch):
    df = read_passengers(spark, data_dir)
    model = training.train(
        df, SURVIVAL, RandomForestLearner(), SMALL_FOREST_PARAMS, ModelRegistry(store)
    )
    row_scores = collect_rows(score(model, df))
    monkeypatch.setattr("quayside.models.mllib.DIRECT_SCORING_BYTES", 0)
    assert_same_rows(score(model, df), row_scores, tolerance=0)


@pytest.mark.parametrize(
    ("condition", "distinct_scores"), [("survived = 0", {0.0}), ("survived = 1", {1.0})]
)
def test_forest_handles_single_class(spark, odd_dir, store, condition, distinct_scores):
    df = read_passengers(spark, odd_dir)
    model = training.train(
        df.where(condition),
        SURVIVAL,
        RandomForestLearner(),
        SMALL_FOREST_PARAMS,
        ModelRegistry(store),
    )
    assert {row.probability for row in score(model, df).collect()} == distinct_scores


def test_forest_respects_min_split(spark, odd_dir, store):
    df = read_passengers(spark, odd_dir).where("passenger_id BETWEEN 1 AND 17")
    model = training.train(
        df, SURVIVAL, RandomForestLearner(), SMALL_FOREST_PARAMS, ModelRegistry(store)
    )
    assert model.preparation.rows == 9
    assert score(model, df).select("probability").distinct().count() == 1


def test_forest_grid_search(spark, sample_dir, store):
    rows = collect_rows(survival.grid_search_forest(spark, sample_dir, store.path))
    assert sorted((row["max_depth"], row["min_split"]) for row in rows) == [
        (5, 2),
        (5, 10),
        (10, 2),
        (10, 10),
    ]
    assert all(
        len(row["fold_scores"]) == 5
        and row["cv_score"] == fmean(row["fold_scores"]) >= 0.74
        for row in rows
    )
    best = min(
        rows, key=lambda row: (-row["cv_score"], row["max_depth"], row["min_split"])
    )
    assert [row for row in rows if row["is_best"]] == [best]
    assert (
        ModelRegistry(store.child("models")).current().model.preparation.rows
        == best["n_samples"]
        == 4000
    )


def test_grid_search_selects_shallowest_forest_on_tie(spark, odd_dir, store):
    df = read_passengers(spark, odd_dir).where("survived > 0")
    results_df = training.tune(
        df, SURVIVAL, RandomForestLearner([2], [None, 3], [4, 2]), ModelRegistry(store)
    )
    assert json.loads(results_df.where("is_best").first().params) == {
        "trees": 2,
        "max_depth": 3,
        "min_split": 2,
    }


def test_forest_trained_on_sample_scores_all_rows(spark, sample_dir, store):
    df = read_passengers(spark, sample_dir)
    learners = [
        RandomForestLearner(max_training_rows=max_rows) for max_rows in (1000, None)
    ]
    models = [
        training.train(df, SURVIVAL, learner, SMALL_FOREST_PARAMS, ModelRegistry(store))
        for learner in learners
    ]
    sampled_scores, full_scores = (
        collect_rows(score(model, df).orderBy("passenger_id")) for model in models
    )
    assert (
        sampled_scores != full_scores
        and len(sampled_scores) == 4000
        and compute_roc_auc(sampled_scores) >= 0.8
    )


def test_failed_retraining_preserves_current_model(spark, odd_dir, store, monkeypatch):
    survival.retrain_after_changes(spark, odd_dir, store.path)
    registry = ModelRegistry(store.child("models"))
    original_model = registry.current().model
    monkeypatch.setattr(survival, "apply_passenger_changes", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        survival.retrain_after_changes(spark, odd_dir, store.path)
    assert registry.current()[:2] == (1, original_model)
    status = survival.training_status(spark, odd_dir, store.path).first()
    assert (status.status, status.report_run, status.n_samples) == (
        "done",
        1,
        original_model.preparation.rows,
    )
    assert status.started_at <= status.finished_at and list(registry.report()) == [
        "report"
    ]


def test_load_insert_search_and_train_use_same_table(
    spark, sample_dir, tmp_path, store
):
    workflow.work_on_stored_table(spark, sample_dir, store.path)
    result_df = workflow.work_on_stored_table(spark, sample_dir, store.path)
    table, requests = collect_rows(
        manifests.load_passenger_table(spark, sample_dir)
    ), read_rows(sample_dir, "api_requests")
    batch_by_id = dict.fromkeys((row["passenger_id"] for row in table), 0)
    for batch_no, before_cutoff in ((1, True), (2, False)):
        batch = [
            row
            for row in requests
            if (row["sent_at"].timetuple()[:3] < (2025, 3, 16)) == before_cutoff
        ]
        created_sql = f"SELECT * EXCLUDE (seq, outcome) FROM ({passengers_sql.INSERT_OUTCOMES}) WHERE outcome = 'created'"
        inserted = run_sql(
            created_sql,
            write_tables(tmp_path, {"passengers": table, "api_requests": batch}),
        )
        table, batch_by_id = table + inserted, batch_by_id | {
            row["passenger_id"]: batch_no for row in inserted
        }
    probability_by_id = dict(zip(batch_by_id, fit_logistic(table)(table)))
    pages_sql = f"SELECT seq, total, pos, passenger_id, name FROM ({passengers_sql.SEARCH_PAGES})"
    expected = [
        row
        | {
            "batch_no": batch_by_id[key],
            "trained_on": len(table),
            "probability": probability_by_id[key],
        }
        for row in run_sql(
            pages_sql,
            write_tables(tmp_path, {"passengers": table, "api_requests": requests}),
        )
        for key in [row["passenger_id"]]
    ]
    assert_same_rows(result_df, expected)
    assert store.child("table").read("quarantine").count() > 0
    assert store.child("table").read("requests").where("reason IS NOT NULL").count() > 0


def test_param_grids_are_validated():
    assert len(RandomForestLearner().grid) == 27
    assert [
        params["trees"]
        for params in RandomForestLearner([30, 10, 30], [None], [2]).grid
    ] == [30, 10]
    assert len(RandomForestLearner(range(1, 16), [1, 2], [2, 3]).grid) == 60
    for invalid in [
        {"trees": range(1, 8)},
        {"trees": [0]},
        {"trees": []},
        {"min_split": [1]},
        {"max_depth": [2.5]},
    ]:
        with pytest.raises(ValueError):
            RandomForestLearner(**invalid)
    with pytest.raises(ValueError, match="max_depth"):
        RandomForestLearner(max_depth=[31])
    for invalid in [{"c": [0]}, {"class_weight": ["heavy"]}]:
        with pytest.raises(ValueError):
            Logistic(**invalid)


def test_training_report(spark, sample_dir, store):
    report = collect_rows(
        survival.train_and_report(spark, sample_dir, store.path).orderBy("candidate")
    )
    for row in report:
        tn, fp, fn, tp = (row[column] for column in ("tn", "fp", "fn", "tp"))
        assert (row["n_samples"], row["n_test"], tn + fp + fn + tp) == (4000, 800, 800)
        assert (row["test_accuracy"], row["f1"]) == (
            (tn + tp) / 800,
            2 * tp / (2 * tp + fp + fn),
        )
        assert (row["test_precision"], row["test_recall"]) == (
            tp / (tp + fp),
            tp / (tp + fn),
        )
        assert min(row["cv_score"], row["test_accuracy"]) >= 0.74 and row["auc"] >= 0.8
    assert [row["candidate"] for row in report] == ["forest", "logistic"]
    assert [row for row in report if row["is_best"]] == [
        max(report, key=lambda row: row["test_accuracy"])
    ]
    model_store = store.child("models")
    assert [
        model_store.read(name).count() for name in ("cv_results", "confusion", "roc")
    ] == [10, 8, 120]
    assert ModelRegistry(model_store).current().model.preparation.rows == 3200


def test_model_selection_accepts_any_mllib_classifier(spark, odd_dir, store):
    learners = [MLlibLearner("boosted", GBTClassifier(maxIter=2), {"maxDepth": [1, 2]})]
    df = read_passengers(spark, odd_dir)
    report = training.train_and_report(
        df, SURVIVAL, learners, ModelRegistry(store), select_by="cv_score"
    ).first()
    assert report.is_best and report.cv_score > 0.6
    assert score(ModelRegistry(store).current().model, df).count() == report.n_samples


def test_registry_falls_back_to_last_complete_run(spark, odd_dir, store):
    df = read_passengers(spark, odd_dir)
    registry = ModelRegistry(store)
    with pytest.raises(NoModelError, match="train one first"):
        registry.current()
    first_model = training.train(df, SURVIVAL, Logistic(), LOGISTIC_PARAMS, registry)
    with pytest.raises(ValueError, match="survived, age"):
        training.train(
            df.drop("survived", "age"), SURVIVAL, Logistic(), LOGISTIC_PARAMS, registry
        )
    training.train(
        df, SURVIVAL, Logistic(), {"c": 9, "class_weight": "balanced"}, registry
    )
    shutil.rmtree(store.latest().folder("report"))

    reopened_registry = ModelRegistry(Store(spark, store.path))
    assert reopened_registry.current()[:2] == (1, first_model)
    runs = sorted(reopened_registry.runs().collect())
    assert [(run.status, run.error) for run in runs] == [
        ("done", None),
        ("error", "ValueError: Missing columns: survived, age"),
        ("done", None),
    ]
    assert all(run.started_at <= run.finished_at for run in runs)


def test_uploads_and_streamed_requests_use_same_saved_forest(spark, sample_dir, store):
    passengers = read_rows(sample_dir, "passengers")
    uploads_df = survival.predict_csv_uploads(spark, sample_dir, store.path)
    assert_same_rows(
        uploads_df.drop("probability", "predicted"), read_scorable_uploads(sample_dir)
    )
    assert_calibrated(collect_rows(uploads_df), passengers)

    streamed_df = streams.stream_predict_requests(spark, sample_dir, store.path)
    current = ModelRegistry(store.child("models")).current()
    accepted_df = (
        features.coerce_predict_requests(spark, sample_dir)
        .where("accepted")
        .drop("accepted", "bad_fields")
    )
    assert current.run_id == 1
    assert_same_rows(streamed_df, score(current.model, accepted_df), tolerance=0)
    assert_calibrated(collect_rows(streamed_df), passengers)


def test_scored_uploads_preserve_all_columns(spark, store):
    header = "Note,Pclass,Sex,Age,SibSp,Parch,Fare,Embarked,Note,Empty,predicted,input_predicted"
    accepted_csv = f'{header}\n"é ""x""",1,other,NA,0,0,9.5,,second,,yes,no\n1,x\n1,2,3,4,5,6,7,8,9,0,1,2,3'
    uploads_df = spark.createDataFrame(
        [(1, accepted_csv), (2, "Pclass,Age,SibSp,Parch,Embarked\n1,2,0,0,S")],
        "file_id bigint, csv_text string",
    )
    commit = score_uploads(uploads_df, PREDICTION_FIELDS, BASELINE_MODEL, store)
    [record] = [json.loads(row.value) for row in commit.read("records").collect()]
    assert record.pop("probability") == commit.read("predictions").first().probability
    features = {
        "Pclass": 1,
        "Sex": "other",
        "Age": None,
        "SibSp": 0,
        "Parch": 0,
        "Fare": 9.5,
        "Embarked": None,
    }
    assert (record.pop("input_predicted"), record.pop("input_input_predicted")) == (
        "yes",
        "no",
    )
    assert (
        record
        == {
            "file_id": 1,
            "record_no": 1,
            "predicted": 1,
            "Note": 'é "x"',
            "Empty": None,
        }
        | features
    )
    assert commit.read("refused_files").collect() == [(2, "Sex, Fare")]
    assert sorted(commit.read("quarantine").collect()) == [
        (1, 2, "Pclass: not_number"),
        (1, 3, "malformed"),
        (2, 1, "missing_columns"),
    ]


def test_uploaded_records_are_materialized_once_and_written_as_complete_json(
    spark, store, monkeypatch
):
    """Uses synthetic uploads."""
    materialized = []
    monkeypatch.setattr(
        "quayside.models.uploads.materialize",
        lambda df: materialized.append(df) or materialize(df),
    )
    header = "Pclass,Sex,Age,SibSp,Parch,Fare,Embarked"
    line = f"1,🍵{{,,0,0,{'9' * 400},}}"
    files = [(1, f"{header}\n{line}"), (2, f'{header},,{{}}\n{line},"\\\n}}",')]
    uploads_df = spark.createDataFrame(files, "file_id bigint, csv_text string")
    records_df = score_uploads(
        uploads_df, PREDICTION_FIELDS, BASELINE_MODEL, store
    ).read("records")
    common_fields = (
        '"record_no":1,"predicted":1,"probability":1.0,'
        '"Pclass":1,"Sex":"🍵{","Age":null,"SibSp":0,"Parch":0,"Fare":"Infinity","Embarked":"}"'
    )
    assert sorted(row.value for row in records_df.collect()) == [
        '{"file_id":1,' + common_fields + "}",
        '{"file_id":2,' + common_fields + r',"":"\\\n}","{}":null}',
    ]
    assert len(materialized) == 1


def test_edge_case_uploads_are_scored_or_quarantined(spark, odd_dir, store):
    commit = score_uploads(
        read_csv_texts(spark, odd_dir, "upload"),
        PREDICTION_FIELDS,
        BASELINE_MODEL,
        store,
    )
    assert_same_rows(
        commit.read("predictions").drop("probability", "predicted"),
        read_scorable_uploads(odd_dir),
    )


def test_load_train_predict_resumes_after_interruption(
    spark, sample_dir, store, monkeypatch
):
    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(survival, "score_uploads", raise_interrupt)
        survival.load_train_predict(spark, sample_dir, store.path)
    predictions = collect_rows(
        survival.load_train_predict(spark, sample_dir, store.path)
    )
    loaded_rows = collect_rows(store.child("table").read("rows"))
    assert [
        store.child(stage).attempts() for stage in ("table", "models", "scores")
    ] == [[1], [1], [1]]
    assert {row["trained_on"] for row in predictions} == {len(loaded_rows)}
    assert len(predictions) == len(read_scorable_uploads(sample_dir))
    assert_calibrated(predictions, loaded_rows)


def test_changed_input_invalidates_cached_stages(spark, odd_dir, tmp_path, store):
    files = read_rows(odd_dir, "csv_files")
    for inputs in (files[::2], files):
        predictions_df = survival.load_train_predict(
            spark, write_tables(tmp_path, {"csv_files": inputs}), store.path
        )
        assert predictions_df.count() == len(read_scorable_uploads(tmp_path))
    assert [
        store.child(stage).attempts() for stage in ("table", "models", "scores")
    ] == [[2, 1]] * 3
