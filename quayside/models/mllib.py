"""Adapts any MLlib probabilistic classifier to the learner interface."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from pkgutil import resolve_name
from typing import Any, ClassVar

from pyspark.ml.classification import (
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.models.base import Params, expand_grid
from quayside.operators.evaluation import predicted_class
from quayside.operators.features import Preparation
from quayside.operators.joins import lookup_join
from quayside.runtime import (
    cached,
    run_concurrently,
    estimated_bytes,
    materialize,
    task_slots,
)
from quayside.schema import Task
from quayside.sources.store import Commit

# Below this size, scoring every row is faster than deduplicating the feature vectors first.
DIRECT_SCORING_BYTES = 1 << 19

# Declaring two classes saves MLlib a scan, and keeps both probabilities when the training rows have one class only.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class MLlibModel:
    """A weighted-average ensemble of MLlib classifiers. If ``binned``, they take continuous features as bin indices."""

    kind: ClassVar[str] = "mllib"
    preparation: Preparation
    classifiers: list[ProbabilisticClassificationModel]
    weights: list[int]
    binned: bool

    def with_probability(self, df: DataFrame, name: str) -> DataFrame:
        if self.binned:
            return apply_by_cell(df, self.preparation, self.apply, name)
        return self.apply(
            df.withColumn("_numbers", self.preparation.vector()), name
        ).drop("_numbers")

    def apply(self, features_df: DataFrame, name: str) -> DataFrame:
        """Score the preprocessed features in ``_numbers`` and add the probability as column ``name``."""
        scored_df = features_df.withColumns(
            {"_features": array_to_vector("_numbers"), name: F.lit(0.0)}
        )
        for classifier, weight in zip(self.classifiers, self.weights):
            vote = weight * F.get(vector_to_array("_probabilities"), 1)
            scored_df = (
                classifier.transform(scored_df)
                .withColumn(name, F.col(name) + vote)
                .drop("_probabilities")
            )
        return scored_df.withColumn(name, F.col(name) / sum(self.weights)).drop(
            "_features"
        )

    def save(self, run: Commit) -> dict[str, Any]:
        save_jobs = [
            partial(model.save, _classifier_path(run, i))
            for i, model in enumerate(self.classifiers)
        ]
        run_concurrently(run.spark, save_jobs)
        model_cls = type(self.classifiers[0])
        return {
            "class": f"{model_cls.__module__}:{model_cls.__name__}",
            "weights": self.weights,
            "binned": self.binned,
        }

    @classmethod
    def load(
        cls, run: Commit, preprocessor: Preparation, metadata: dict[str, Any]
    ) -> MLlibModel:
        load = resolve_name(metadata["class"]).load
        load_jobs = [
            partial(load, _classifier_path(run, i))
            for i in range(len(metadata["weights"]))
        ]
        return cls(
            preprocessor,
            run_concurrently(run.spark, load_jobs),
            metadata["weights"],
            metadata["binned"],
        )


class MLlibLearner:
    """A ``pyspark.ml`` classifier with a hyperparameter grid keyed by the estimator's parameter names.

    Training data larger than ``max_training_rows`` is uniformly downsampled to about that size by hashing the key.
    """

    binned = False

    def __init__(
        self,
        name: str,
        estimator: ProbabilisticClassifier,
        param_grid: Mapping[str, Sequence[Any]],
        max_training_rows: int | None = None,
    ) -> None:
        self.name = name
        self.estimator = estimator
        self.grid = expand_grid(param_grid)
        self.max_training_rows = max_training_rows

    def tie_key(self, params: Params) -> tuple:
        return ()

    def fit(
        self, df: DataFrame, task: Task, preprocessor: Preparation, params: Params
    ) -> MLlibModel:
        with cached(
            self._arranged(df.select(*task.columns), task, preprocessor.rows)
        ) as train_df:
            return self._fit(
                self._examples(train_df, task, preprocessor),
                preprocessor,
                params,
                alone=True,
            )

    def cross_validate(
        self, df: DataFrame, task: Task, preprocessors: Sequence[Preparation]
    ) -> list[list[float]]:
        """Return the accuracy per parameter combination and fold. All fits share one cached, repartitioned dataset."""

        def evaluate_fold(params: Params, fold: int) -> float:
            preprocessor = preprocessors[fold]
            is_held_out = F.col("fold") == fold
            model = self._fit(
                self._examples(train_df.where(~is_held_out), task, preprocessor),
                preprocessor,
                params,
            )
            held_out = df.where(is_held_out).groupBy(
                preprocessor.vector(self.binned).alias("_numbers"), task.label
            )
            num_correct = F.sum(
                F.when(
                    predicted_class() == F.col(task.label), F.col("count")
                ).otherwise(0)
            )
            [(accuracy,)] = (
                model.apply(held_out.count(), "probability")
                .agg(num_correct / F.sum("count"))
                .collect()
            )
            return accuracy

        num_rows = max(preprocessor.rows for preprocessor in preprocessors)
        folds = range(len(preprocessors))
        with cached(
            self._arranged(df.select(*task.columns, "fold"), task, num_rows)
        ) as train_df:
            trials = [
                partial(evaluate_fold, params, fold)
                for params in self.grid
                for fold in folds
            ]
            return [
                list(scores)
                for scores in batched(
                    run_concurrently(df.sparkSession, trials), len(folds)
                )
            ]

    def members(
        self, params: Params, preprocessor: Preparation, alone: bool
    ) -> list[tuple[Params, int]]:
        """Return the estimator parameters and weight of each ensemble member for one parameter combination.

        ``alone`` indicates that no other fit is running concurrently on the cluster.
        """
        return [(params, 1)]

    def _arranged(self, df: DataFrame, task: Task, num_rows: int) -> DataFrame:
        """Sample, repartition and sort by key. MLlib's sampling depends on the layout, so this makes fits reproducible.

        Every partition sends statistics for every part of a model, so the partition count grows sublinearly.
        """
        num_partitions = max(2, math.isqrt(self._wanted(num_rows) // 4000))
        return (
            self._drawn(df, task, num_rows)
            .repartition(num_partitions, task.key)
            .sortWithinPartitions(task.key)
        )

    def _wanted(self, size: int) -> int:
        return min(size, self.max_training_rows or size)

    def _drawn(self, df: DataFrame, task: Task, size: int) -> DataFrame:
        return df.where(
            F.pmod(F.xxhash64(task.key), F.lit(max(size, 1))) < self._wanted(size)
        )

    def _examples(
        self, df: DataFrame, task: Task, preprocessor: Preparation
    ) -> DataFrame:
        features = array_to_vector(preprocessor.vector(self.binned)).alias("_features")
        return df.select(
            features, F.col(task.label).alias("label", metadata=_BINARY_LABEL_METADATA)
        )

    def _fit(
        self,
        train_df: DataFrame,
        preprocessor: Preparation,
        params: Params,
        alone: bool = False,
    ) -> MLlibModel:
        def fit_member(overrides: Params) -> ProbabilisticClassificationModel:
            values = overrides | {
                "featuresCol": "_features",
                "labelCol": "label",
                "probabilityCol": "_probabilities",
            }
            model = self.estimator.fit(
                train_df,
                {self.estimator.getParam(name): values[name] for name in values},
            )
            return model.setRawPredictionCol("").setPredictionCol("")

        members = self.members(params, preprocessor, alone)
        models = run_concurrently(
            train_df.sparkSession,
            [partial(fit_member, overrides) for overrides, _ in members],
        )
        return MLlibModel(
            preprocessor, models, [weight for _, weight in members], self.binned
        )


def apply_by_cell(
    df: DataFrame,
    preprocessor: Preparation,
    score_fn: Callable[[DataFrame, str], DataFrame],
    name: str,
) -> DataFrame:
    """Score ``df`` on binned features.

    Binned vectors have bounded cardinality, so a large table is scored once per distinct vector (cell) and joined back.
    """
    features_df = df.withColumn("_numbers", preprocessor.vector(binned=True))
    if df.isStreaming or estimated_bytes(df) < DIRECT_SCORING_BYTES:
        return score_fn(features_df, name).drop("_numbers")
    distinct_df = (
        features_df.select("_numbers")
        .distinct()
        .repartition(task_slots(df.sparkSession), "_numbers")
    )
    scores_df = materialize(score_fn(distinct_df, name))
    return lookup_join(
        features_df, scores_df, ["_numbers"], salt_by=F.to_json(F.struct(*df.columns))
    ).drop("_numbers")


def _classifier_path(run: Commit, index: int) -> str:
    return run.folder(f"model/classifier-{index}")
