"""Jobs that evaluate holdout scores for each training run and candidate model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import evaluation
from quayside.operators.splits import DEFAULT_FOLDS
from quayside.sources.tables import read_table

MODEL_KEY = ["run_id", "candidate"]
TARGET_PCTS = (0, 1, 5, 10, 25, 50, 100)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, with the count and proportion of cases in each cell."""
    return evaluation.confusion_matrix(_read_cases(spark, data_dir), MODEL_KEY)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, precision, recall and F1."""
    return evaluation.classification_metrics(
        _read_cases(spark, data_dir), MODEL_KEY
    ).drop(*evaluation.CONFUSION_CELLS)


def operating_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's false and true positive rates at its decision threshold."""
    return evaluation.operating_point(_read_cases(spark, data_dir), MODEL_KEY)


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most accurate model in each run."""
    accuracies = classification_metrics(spark, data_dir).select(
        *MODEL_KEY, "accuracy", "cases"
    )
    return evaluation.best_candidate(accuracies, ["run_id"], "candidate")


def select_by_cv_score(
    spark: SparkSession, data_dir: str, folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Select each run's best model by cross-validation score only, so its holdout accuracy is an unbiased estimate."""
    cases = evaluation.filter_valid_cases(
        read_table(spark, data_dir, "cv_cases")
    ).distinct()
    scores = evaluation.cv_scores(cases, [*MODEL_KEY, "combo_no"], folds)
    best_models = evaluation.best_setting(scores, ["run_id"], "candidate", "combo_no")
    metrics = classification_metrics(spark, data_dir)
    holdout_metrics = metrics.selectExpr(
        *MODEL_KEY, "cases AS test_cases", "accuracy AS test_accuracy"
    )
    return best_models.join(holdout_metrics, MODEL_KEY, "left").fillna(
        {"test_cases": 0}
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each model's ROC curve."""
    return evaluation.roc_auc(_read_cases(spark, data_dir), MODEL_KEY)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the area under each model's ROC curve to within 0.01, without sorting the scores."""
    return evaluation.approx_roc_auc(_read_cases(spark, data_dir), MODEL_KEY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, dropping redundant points."""
    return _build_roc_curves(spark, data_dir).select(
        *MODEL_KEY, "point_no", "threshold", "fpr", "tpr"
    )


def thin_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each ROC curve to evenly spaced points for plotting in reports."""
    return evaluation.downsample_curve(_build_roc_curves(spark, data_dir)).select(
        *MODEL_KEY, "slot", "point_no", "fpr", "tpr"
    )


def nearest_roc_point(
    spark: SparkSession, data_dir: str, target_pcts: Sequence[int] = TARGET_PCTS
) -> DataFrame:
    """Find the point on each downsampled ROC curve closest to each target false positive rate."""
    return evaluation.nearest_curve_points(
        evaluation.downsample_curve(_build_roc_curves(spark, data_dir)),
        MODEL_KEY,
        target_pcts,
    )


def _read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_cases(
        read_table(spark, data_dir, "scored_cases")
    ).distinct()


def _build_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(_read_cases(spark, data_dir), MODEL_KEY)
