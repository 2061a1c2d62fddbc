"""Random forests, trained on rows with MLlib or, for large tables, on per-cell class counts."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from functools import partial
from itertools import batched

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.models.base import Model, Params
from quayside.models.counted_trees import (
    BinnedForestModel,
    count_labels_by_cell,
    fit_binned_forest,
)
from quayside.models.mllib import MLlibLearner
from quayside.operators.evaluation import predicted_class
from quayside.operators.features import Preparation
from quayside.runtime import run_concurrently, materialize, scratch
from quayside.schema import Task

# MLlib's maximum tree depth, used when the depth is unlimited.
MAX_DEPTH = 30

# MLlib leaves the cluster idle between tree levels. Training a single forest as concurrent subforests keeps it busy.
NUM_SUBFORESTS = 4

# MLlib scans every row once per tree and level. Above this row count, rows are pre-aggregated by cell.
MAX_UNCOUNTED_ROWS = 100_000

# Maximum number of feature values in one task's cell table (64 MB of doubles). Larger inputs fall back to MLlib.
MAX_CELL_NUMBERS = 1 << 23


class SubforestModel(RandomForestClassificationModel):
    """An MLlib forest model that avoids an expensive side effect of the Python wrapper.

    Listing a model's parameters evaluates every attribute that is not a plain property. In PySpark 4.1 that includes
    ``trees``, and wrapping each tree takes longer than training it.
    """

    @property
    def trees(self) -> list:
        return super().trees

    @classmethod
    def load(cls, path: str) -> SubforestModel:
        return cls(RandomForestClassificationModel.read()._jread.load(path))


class _SubforestClassifier(RandomForestClassifier):
    def _create_model(self, java_model: object) -> SubforestModel:
        return SubforestModel(java_model)


class RandomForestLearner(MLlibLearner):
    """A random forest learner that fits each tree on a bootstrap sample of the training rows.

    ``max_depth`` can be at most 30, MLlib's limit; None also means 30. ``min_split`` is the minimum number of rows
    needed to split a node. MLlib constrains the children rather than the parent, so each child needs half that many.

    Training uses every row unless ``max_training_rows`` requests a uniform sample of roughly that size. Validation and
    scoring always use every row. Large tables use :mod:`~quayside.models.counted_trees`, which follows MLlib's rules.
    """

    binned = True

    def __init__(
        self,
        trees: Sequence[int] = (100, 200, 300),
        max_depth: Sequence[int | None] = (None, 5, 10),
        min_split: Sequence[int] = (2, 5, 10),
        seed: int = 42,
        max_training_rows: int | None = None,
    ) -> None:
        _check_range("trees", trees, 1)
        _check_range(
            "max_depth",
            [depth for depth in max_depth if depth is not None],
            1,
            MAX_DEPTH,
        )
        _check_range("min_split", min_split, 2)
        estimator = _SubforestClassifier(
            featureSubsetStrategy="sqrt", cacheNodeIds=True, checkpointInterval=15
        )
        param_grid = {"trees": trees, "max_depth": max_depth, "min_split": min_split}
        super().__init__("forest", estimator, param_grid, max_training_rows)
        self.seed = seed

    def tie_key(self, params: Params) -> tuple:
        return params["max_depth"] or math.inf, params["min_split"], params["trees"]

    def fit(
        self, df: DataFrame, task: Task, preprocessor: Preparation, params: Params
    ) -> Model:
        with scratch(df.sparkSession, free_shuffles=False):
            cells_df = self._cells(df, task, preprocessor)
            if cells_df is None:
                return super().fit(df, task, preprocessor, params)
            return self._grow(cells_df, preprocessor, params)

    def cross_validate(
        self, df: DataFrame, task: Task, preprocessors: Sequence[Preparation]
    ) -> list[list[float]]:
        """Aggregate class counts once per fold and reuse them to train and evaluate every grid entry."""

        def aggregate_train_cells(fold: int) -> DataFrame | None:
            return self._cells(
                df.where(F.col("fold") != fold), task, preprocessors[fold]
            )

        def aggregate_validation_cells(fold: int) -> DataFrame:
            return materialize(
                count_labels_by_cell(
                    df.where(F.col("fold") == fold), task.label, preprocessors[fold]
                )
            )

        def evaluate_fold(params: Params, fold: int) -> float:
            scored_df = self._grow(train_dfs[fold], preprocessors[fold], params).apply(
                validation_dfs[fold], "probability"
            )
            num_correct = F.sum(
                F.when(predicted_class() == 1, F.col("positives")).otherwise(
                    F.col("negatives")
                )
            )
            [(accuracy,)] = scored_df.agg(
                num_correct / (F.sum("positives") + F.sum("negatives"))
            ).collect()
            return accuracy

        spark = df.sparkSession
        folds = range(len(preprocessors))
        with scratch(spark, free_shuffles=False):
            train_dfs = run_concurrently(
                spark, [partial(aggregate_train_cells, fold) for fold in folds]
            )
            if any(cells_df is None for cells_df in train_dfs):
                return super().cross_validate(df, task, preprocessors)
            validation_dfs = run_concurrently(
                spark, [partial(aggregate_validation_cells, fold) for fold in folds]
            )
            trials = [
                partial(evaluate_fold, params, fold)
                for params in self.grid
                for fold in folds
            ]
            return [
                list(scores)
                for scores in batched(run_concurrently(spark, trials), len(folds))
            ]

    def members(
        self, params: Params, preprocessor: Preparation, is_single_fit: bool
    ) -> list[tuple[Params, int]]:
        max_depth, min_child_rows = _get_tree_limits(params, preprocessor)
        tree_params = {
            "maxDepth": max_depth,
            "minInstancesPerNode": min_child_rows,
            "maxBins": preprocessor.spec.bins,
        }
        rng = random.Random(self.seed)
        num_subforests = min(NUM_SUBFORESTS, params["trees"]) if is_single_fit else 1
        subforest_sizes = [
            (params["trees"] + i) // num_subforests for i in range(num_subforests)
        ]
        return [
            (tree_params | {"numTrees": size, "seed": rng.getrandbits(31)}, size)
            for size in subforest_sizes
        ]

    def _cells(
        self, df: DataFrame, task: Task, preprocessor: Preparation
    ) -> DataFrame | None:
        """Return per-cell class counts for the training data, or None if there are too few rows or too many cells."""
        if self._wanted(preprocessor.rows) <= MAX_UNCOUNTED_ROWS:
            return None
        cells_df = materialize(
            count_labels_by_cell(
                self._drawn(df, task, preprocessor.rows), task.label, preprocessor
            )
        )
        return (
            cells_df
            if cells_df.count() * len(preprocessor.names) <= MAX_CELL_NUMBERS
            else None
        )

    def _grow(
        self, cells_df: DataFrame, preprocessor: Preparation, params: Params
    ) -> BinnedForestModel:
        seed = random.Random(self.seed).getrandbits(31)
        return fit_binned_forest(
            cells_df,
            preprocessor,
            params["trees"],
            *_get_tree_limits(params, preprocessor),
            seed,
        )


def _get_tree_limits(params: Params, preprocessor: Preparation) -> tuple[int, int]:
    """Return the maximum tree depth and the minimum number of rows per child node."""
    max_depth = (
        0
        if preprocessor.rows < params["min_split"]
        else params["max_depth"] or MAX_DEPTH
    )
    return max_depth, math.ceil(params["min_split"] / 2)


def _check_range(
    name: str, values: Sequence[int], min_value: int, max_value: float = math.inf
) -> None:
    if not all(
        isinstance(value, int) and min_value <= value <= max_value for value in values
    ):
        raise ValueError(
            f"{name} takes whole numbers from {min_value} to {max_value}, not {list(values)}."
        )
