"""Common classifier interfaces and helpers for parameter grids and scoring."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from typing import Any, ClassVar, Protocol

from pyspark.sql import DataFrame

from quayside.operators.constraints import require_columns
from quayside.operators.evaluation import predicted_class
from quayside.operators.features import Preparation
from quayside.schema import Task
from quayside.sources.store import Commit

MAX_COMBINATIONS = 60

Params = dict[str, Any]


class Model(Protocol):
    """A fitted classifier and the preprocessor it was trained with."""

    kind: ClassVar[str]
    preparation: Preparation

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return ``df`` with the probability of class 1 in ``output_col``."""

    def save(self, run: Commit) -> dict[str, Any]:
        """Write any large artifacts to the run directory and return the remaining state as JSON-serializable values."""


class Learner(Protocol):
    """A model type and the hyperparameter grid to search."""

    name: str
    grid: list[Params]

    def tie_key(self, params: Params) -> tuple:
        """Return the tie-breaker for equal scores. The smallest key is preferred, then the earliest grid entry."""

    def fit(
        self, df: DataFrame, task: Task, preprocessor: Preparation, params: Params
    ) -> Model:
        """Fit a model with the given hyperparameters on all rows of ``df``."""

    def cross_validate(
        self, df: DataFrame, task: Task, preprocessors: Sequence[Preparation]
    ) -> list[list[float]]:
        """Return each grid entry's accuracy per ``fold``, with the preprocessor and model fitted on the other folds."""


def expand_grid(param_grid: Mapping[str, Sequence[Any]]) -> list[Params]:
    """Return all distinct combinations of the parameter values, preserving input order."""
    distinct_values = [list(dict.fromkeys(values)) for values in param_grid.values()]
    num_combinations = math.prod(map(len, distinct_values))
    if not 1 <= num_combinations <= MAX_COMBINATIONS:
        raise ValueError(
            f"A grid must have 1 to {MAX_COMBINATIONS} combinations, not {num_combinations}."
        )
    return [
        dict(zip(param_grid, combination))
        for combination in itertools.product(*distinct_values)
    ]


def score(model: Model, df: DataFrame) -> DataFrame:
    """Add the ``probability`` of class 1 and the ``predicted`` class, preserving all columns of ``df``."""
    require_columns(df, model.preparation.spec.columns)
    return model.with_probability(df, "probability").withColumn(
        "predicted", predicted_class()
    )
