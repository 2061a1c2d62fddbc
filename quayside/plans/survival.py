"""Jobs that train, tune and apply survival models. Runs are saved in the ``models`` subdirectory of ``out_dir``.

If ``table_dir`` is set, a job reads the passenger table written there by another job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.models import training
from quayside.models.base import Model, score
from quayside.models.forest import RandomForestLearner
from quayside.models.logistic import Logistic
from quayside.models.registry import ModelRegistry
from quayside.models.uploads import score_uploads
from quayside.operators.features import fit_preprocessor
from quayside.operators.loading import load_csv
from quayside.operators.splits import DEFAULT_FOLDS, stratified_split
from quayside.plans.passenger_table import (
    KEY,
    PASSENGERS,
    PREDICTION_FIELDS,
    read_csv_texts,
    read_passengers,
)
from quayside.plans.passengers import apply_passenger_changes
from quayside.plans.survival_model import (
    FEATURES,
    FOREST_PARAMS,
    LOGISTIC_PARAMS,
    BASELINE_MODEL,
    SURVIVAL,
    has_both_classes,
    load_or_train_forest,
)
from quayside.runtime import (
    run_concurrently,
    materialize,
    create_local_dataframe,
    repartition_if_small,
)
from quayside.sources.store import Store
from quayside.sources.tables import table_fingerprint

# Candidate values for each hyperparameter. Omitted hyperparameters use the learner's defaults.
Grid = Mapping[str, Sequence]

REPORT_FOREST_GRID = {"trees": [100], "max_depth": [5, 10], "min_split": [10]}
SEARCH_FOREST_GRID = {"trees": [100], "max_depth": [5, 10], "min_split": [2, 10]}
COEFFICIENT_SCHEMA = "class_weight string, feature string, coefficient double"


def train_and_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forest_grid: Grid | None = REPORT_FOREST_GRID,
    logistic_grid: Grid | None = None,
    select_by: str = "test_accuracy",
    table_dir: str | None = None,
) -> DataFrame:
    """Tune a random forest and a logistic model, compare them on a holdout set, and save the best with its report.

    If ``forest_grid`` is None, search all 27 default combinations instead of the faster two-combination grid.
    """
    learners = [
        RandomForestLearner(**(forest_grid or {})),
        Logistic(**(logistic_grid or {})),
    ]
    passengers = read_passengers(spark, data_dir, table_dir)
    return training.train_and_report(
        passengers, SURVIVAL, learners, _registry(spark, out_dir), select_by
    )


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Fit a random forest on the training set, save it, and score both the training and holdout sets."""
    passengers = read_passengers(spark, data_dir, table_dir).select(*SURVIVAL.columns)
    split_df = materialize(stratified_split(passengers, SURVIVAL.label, KEY))
    model = training.train(
        split_df.where("split = 'train'"),
        SURVIVAL,
        RandomForestLearner(),
        FOREST_PARAMS,
        _registry(spark, out_dir),
    )
    return score(model, repartition_if_small(split_df, KEY)).select(
        KEY, SURVIVAL.label, "split", "probability", "predicted"
    )


def train_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    c: float = 0.1,
    table_dir: str | None = None,
) -> DataFrame:
    """Fit logistic regression with and without balanced class weights, save the coefficients, and score all rows."""
    passengers = read_passengers(spark, data_dir, table_dir)
    if not has_both_classes(passengers):
        return create_local_dataframe(
            spark, [], f"class_weight string, {KEY} bigint, probability double"
        )
    learner = Logistic(c=[c])
    fitted_models = learner.fit_each(
        passengers, SURVIVAL, fit_preprocessor(passengers, FEATURES), learner.grid
    )
    models_by_weight = {
        params["class_weight"]: model
        for params, model in zip(learner.grid, fitted_models)
    }
    coefficient_rows = [
        {"class_weight": class_weight, "feature": feature, "coefficient": value}
        for class_weight, model in models_by_weight.items()
        for feature, value in {
            "(intercept)": model.intercept,
            **model.coefficients,
        }.items()
    ]
    with Store(spark, out_dir).commit(
        **fitted_models[0].preparation.to_dict()
    ) as commit:
        commit.write(
            "coefficients",
            create_local_dataframe(spark, coefficient_rows, COEFFICIENT_SCHEMA),
        )
    for class_weight, model in models_by_weight.items():
        passengers = model.with_probability(passengers, class_weight)
    scores = passengers.unpivot(
        KEY, list(models_by_weight), "class_weight", "probability"
    )
    return scores.select("class_weight", KEY, "probability")


def grid_search_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: Grid | None = SEARCH_FOREST_GRID,
    table_dir: str | None = None,
) -> DataFrame:
    """Grid-search forest hyperparameters by five-fold cross-validated accuracy, then refit and save the best model."""
    learner = RandomForestLearner(**(grid or {}))
    results = training.tune(
        read_passengers(spark, data_dir, table_dir),
        SURVIVAL,
        learner,
        _registry(spark, out_dir),
    )
    parsed = results.withColumn(
        "params", F.from_json("params", "trees int, max_depth int, min_split int")
    )
    return parsed.select("params.*", "n_samples", "fold_scores", "cv_score", "is_best")


def grid_search_logistic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: Grid | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Cross-validate logistic regression's regularization and class weights, then refit and save the best model."""
    passengers = read_passengers(spark, data_dir, table_dir)
    if has_both_classes(passengers, at_least=DEFAULT_FOLDS):
        results = training.tune(
            passengers, SURVIVAL, Logistic(**(grid or {})), _registry(spark, out_dir)
        )
    else:
        results = create_local_dataframe(spark, [], training.CV_SCHEMA)
    parsed = results.withColumn(
        "params", F.from_json("params", "c double, class_weight string")
    )
    return parsed.select("combo_no", "params.*", "n_samples", "cv_score", "is_best")


def score_with_given_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: Model = BASELINE_MODEL,
    table_dir: str | None = None,
) -> DataFrame:
    """Score the whole table with a pretrained model and store the result, keeping every column."""
    scored = score(model, read_passengers(spark, data_dir, table_dir))
    return Store(spark, out_dir).replace(scored=scored).read("scored")


def predict_csv_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Score the records of uploaded CSV files with the saved model, training one first if none exists.

    If ``folder`` is set, score its CSV files instead of the uploads in the ``csv_files`` table.
    """
    store = Store(spark, out_dir)
    model = load_or_train_forest(
        read_passengers(spark, data_dir), store.child("models")
    )
    uploads = folder or read_csv_texts(spark, data_dir, "upload")
    return score_uploads(uploads, PREDICTION_FIELDS, model, store.child("scores")).read(
        "predictions"
    )


def load_train_predict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load raw manifests into a validated table, train a random forest and score the uploads.

    Each stage commits its own output with a fingerprint of the input. Rerunning with the same ``out_dir`` resumes after
    the last stage completed for the same input, or starts from scratch if the input has changed.
    """
    store = Store(spark, out_dir)
    lineage = {"made_from": table_fingerprint(spark, data_dir, "csv_files")}
    table_store = store.child("table")
    score_store = store.child("scores")
    manifests, uploads = (
        read_csv_texts(spark, data_dir, kind) for kind in ("manifest", "upload")
    )
    load_commit = table_store.made_with(**lineage) or load_csv(
        manifests, PASSENGERS, table_store, **lineage
    )
    model = load_or_train_forest(
        load_commit.read("rows"), store.child("models"), **lineage
    )
    score_commit = score_store.made_with(**lineage) or score_uploads(
        uploads, PREDICTION_FIELDS, model, score_store, **lineage
    )
    predictions = score_commit.read("predictions").withColumn(
        "trained_on", F.lit(model.preparation.rows).cast("bigint")
    )
    return predictions.select(
        "file_id",
        "record_no",
        "sex",
        "pclass",
        "trained_on",
        "probability",
        "predicted",
    )


def retrain_after_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the change log, retrain the logistic model on the result, and return each passenger's old and new score.

    The old model is only used for comparison and is never saved, so a failed run leaves the active model unchanged.
    """
    store = Store(spark, out_dir)
    passengers = read_passengers(spark, data_dir)

    def fit_old_model() -> Model | None:
        if not has_both_classes(passengers):
            return None
        return Logistic().fit(
            passengers,
            SURVIVAL,
            fit_preprocessor(passengers, FEATURES),
            LOGISTIC_PARAMS,
        )

    apply_changes = partial(
        apply_passenger_changes, spark, data_dir, store.child("table").path
    )
    old_model, updated_df = run_concurrently(spark, [fit_old_model, apply_changes])
    if old_model is None or not has_both_classes(updated_df):
        return create_local_dataframe(
            spark,
            [],
            f"{KEY} bigint, changed boolean, old_probability double, new_probability double",
        )
    new_model = training.train(
        updated_df,
        SURVIVAL,
        Logistic(),
        LOGISTIC_PARAMS,
        ModelRegistry(store.child("models")),
    )
    scored = new_model.with_probability(
        old_model.with_probability(updated_df, "old_probability"), "new_probability"
    )
    return scored.select(
        KEY,
        F.isnotnull("last_seq").alias("changed"),
        "old_probability",
        "new_probability",
    )


def training_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the status of the latest training run in ``out_dir``, with the report for the active model."""
    return _registry(spark, out_dir).status()


def _registry(spark: SparkSession, out_dir: str | None) -> ModelRegistry:
    return ModelRegistry(Store(spark, out_dir).child("models"))
