"""Training runs: a single fit, a cross-validated grid search, and the full comparison of candidate models."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.models.base import Learner, Model, Params
from quayside.models.registry import ModelRegistry
from quayside.operators import evaluation
from quayside.operators.constraints import require_columns
from quayside.operators.features import fit_fold_preprocessors, fit_preprocessor
from quayside.operators.splits import DEFAULT_FOLDS, stratified_folds, stratified_split
from quayside.runtime import (
    run_concurrently,
    materialize,
    create_local_dataframe,
    repartition_if_small,
)
from quayside.schema import Task

CV_SCHEMA = (
    "candidate string, combo_no int, params string, n_samples bigint, fold_scores array<double>, cv_score double, "
    "is_best boolean"
)
REPORT_SCHEMA = (
    "candidate string, n_samples bigint, n_test bigint, best_params string, cv_score double, tn bigint, fp bigint, "
    "fn bigint, tp bigint, test_accuracy double, test_precision double, test_recall double, f1 double, auc double, "
    "is_best boolean"
)


@dataclass(frozen=True)
class GridSearchResult:
    """A learner's cross-validation ``results``, the ``best`` result, and the ``model`` refitted with its parameters."""

    results: list[dict]
    best: dict
    model: Model


def grid_search(
    rows: DataFrame,
    task: Task,
    learners: Sequence[Learner],
    num_folds: int = DEFAULT_FOLDS,
) -> list[GridSearchResult]:
    """Select each learner's best parameters by mean accuracy over stratified folds, then refit on all rows.

    Ties are broken by the learner's ``tie_key``. Preprocessing is fitted per fold to prevent data leakage.
    """
    folds_df = materialize(
        stratified_folds(
            require_columns(rows, task.columns), task.label, task.key, num_folds
        )
    )
    fold_preprocessors, full_preprocessor = fit_fold_preprocessors(
        folds_df, task.features, num_folds
    )
    if full_preprocessor.rows < num_folds:
        raise ValueError(
            f"{full_preprocessor.rows} rows are too few for {num_folds} folds."
        )

    def search(learner: Learner) -> GridSearchResult:
        fold_scores = learner.cross_validate(folds_df, task, fold_preprocessors)
        mean_scores = [fmean(scores) for scores in fold_scores]
        best = min(
            range(len(mean_scores)),
            key=lambda i: (-mean_scores[i], learner.tie_key(learner.grid[i])),
        )
        results = [
            {
                "candidate": learner.name,
                "combo_no": i,
                "params": json.dumps(params),
                "n_samples": full_preprocessor.rows,
                "fold_scores": fold_scores[i],
                "cv_score": mean_scores[i],
                "is_best": i == best,
            }
            for i, params in enumerate(learner.grid)
        ]
        return GridSearchResult(
            results,
            results[best],
            learner.fit(folds_df, task, full_preprocessor, learner.grid[best]),
        )

    return run_concurrently(
        rows.sparkSession, [partial(search, learner) for learner in learners]
    )


def train(
    rows: DataFrame,
    task: Task,
    learner: Learner,
    params: Params,
    registry: ModelRegistry,
    **notes: Any,
) -> Model:
    """Fit a model with ``params`` on all ``rows`` and save it as the active model, with ``notes`` as metadata."""
    with registry.run(**notes) as run:
        rows = require_columns(rows, task.columns)
        model = learner.fit(rows, task, fit_preprocessor(rows, task.features), params)
        registry.save_model(run, model)
        report = {
            "candidate": learner.name,
            "n_samples": model.preparation.rows,
            "best_params": json.dumps(params),
        }
        run.write(
            "report",
            create_local_dataframe(
                run.spark, [report | {"is_best": True}], REPORT_SCHEMA
            ),
        )
    return model


def tune(
    rows: DataFrame, task: Task, learner: Learner, registry: ModelRegistry
) -> DataFrame:
    """Run a grid search on all ``rows``, save the refitted best model, and return the cross-validation results."""
    with registry.run() as run:
        (search,) = grid_search(rows, task, [learner])
        registry.save_model(run, search.model)
        run.write_all(
            cv_results=create_local_dataframe(run.spark, search.results, CV_SCHEMA),
            report=create_local_dataframe(
                run.spark,
                [search.best | {"best_params": search.best["params"]}],
                REPORT_SCHEMA,
            ),
        )
    return run.read("cv_results")


def train_and_report(
    rows: DataFrame,
    task: Task,
    learners: Sequence[Learner],
    registry: ModelRegistry,
    select_by: str = "test_accuracy",
) -> DataFrame:
    """Tune every learner on 80% of ``rows``, evaluate it on the rest, save the best model, and return the ``report``.

    Also writes the ``cv_results``, ``confusion`` and ``roc`` tables. Ties go to the earlier learner. Selecting by
    holdout accuracy biases the best model's score slightly upward; ``select_by="cv_score"`` keeps the holdout set out
    of model selection.
    """
    with registry.run() as run:
        split_df = materialize(
            stratified_split(require_columns(rows, task.columns), task.label, task.key)
        )
        searches = grid_search(split_df.where("split = 'train'"), task, learners)
        scored_df = materialize(
            _score_holdout(
                repartition_if_small(split_df.where("split = 'test'"), task.key),
                task,
                searches,
            )
        )
        group_by = ["candidate"]
        metrics, auc_scores, *_ = run_concurrently(
            run.spark,
            [
                lambda: {
                    row.candidate: row
                    for row in evaluation.classification_metrics(
                        scored_df, group_by
                    ).collect()
                },
                lambda: {
                    row.candidate: row.auc
                    for row in evaluation.roc_auc(scored_df, group_by).collect()
                },
                lambda: run.write(
                    "roc",
                    evaluation.downsample_curve(
                        evaluation.roc_curve(scored_df, group_by)
                    ),
                ),
                lambda: run.write(
                    "confusion", evaluation.confusion_matrix(scored_df, group_by)
                ),
            ],
        )
        report = [
            _build_report_row(
                search, metrics[learner.name].asDict(), auc_scores[learner.name]
            )
            for learner, search in zip(learners, searches)
        ]
        best = max(range(len(report)), key=lambda i: report[i][select_by])
        report[best]["is_best"] = True
        registry.save_model(run, searches[best].model)
        run.write_all(
            cv_results=create_local_dataframe(
                run.spark,
                [row for search in searches for row in search.results],
                CV_SCHEMA,
            ),
            report=create_local_dataframe(run.spark, report, REPORT_SCHEMA),
        )
    return run.read("report")


def _score_holdout(
    holdout_df: DataFrame, task: Task, searches: Sequence[GridSearchResult]
) -> DataFrame:
    def score_candidate(search: GridSearchResult) -> DataFrame:
        scored_df = search.model.with_probability(
            holdout_df, "probability"
        ).withColumnRenamed(task.label, "actual")
        return scored_df.select(
            F.lit(search.best["candidate"]).alias("candidate"), "actual", "probability"
        )

    return reduce(DataFrame.unionByName, map(score_candidate, searches))


def _build_report_row(
    search: GridSearchResult, metrics: dict, auc: float | None
) -> dict:
    return metrics | {
        "n_samples": search.best["n_samples"] + metrics["cases"],
        "n_test": metrics["cases"],
        "best_params": search.best["params"],
        "cv_score": search.best["cv_score"],
        "test_accuracy": metrics["accuracy"],
        "test_precision": metrics["class1_precision"],
        "test_recall": metrics["class1_recall"],
        "auc": auc,
        "is_best": False,
    }
