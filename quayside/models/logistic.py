"""L2-regularized logistic regression that fits all hyperparameter combinations and folds together.

MLlib fits one model at a time and scans the data dozens of times for each. With few features, Newton's method needs
about seven passes, and all models in a grid search can share each pass: tasks accumulate each model's gradient and
Hessian per partition, and Spark aggregates the partial sums.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.models.base import Params, expand_grid
from quayside.operators.features import Preparation
from quayside.runtime import cached, repartition_if_small
from quayside.schema import Task
from quayside.sources.store import Commit

CLASS_WEIGHTS = ("none", "balanced")
MAX_ITERATIONS = 100

# A fit has converged when the next step would reduce the objective by less than this fraction.
TOLERANCE = 1e-14

# Rows processed at a time, sized so that the working arrays for the whole grid fit in the CPU cache.
_BLOCK_ROWS = 2000


@dataclass(frozen=True)
class LogisticModel:
    """A fitted intercept and coefficients keyed by feature name. Scoring uses a native column expression."""

    kind: ClassVar[str] = "logistic"
    preparation: Preparation
    intercept: float
    coefficients: dict[str, float]

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        terms = zip(self.preparation.numbers(), self.preparation.names)
        z = sum(
            (column * self.coefficients[feature] for column, feature in terms),
            F.lit(self.intercept),
        )
        return df.withColumn(output_col, 1 / (1 + F.exp(-z)))

    def save(self, run: Commit) -> dict[str, Any]:
        return {"intercept": self.intercept, "coefficients": self.coefficients}

    @classmethod
    def load(
        cls, run: Commit, preprocessor: Preparation, metadata: dict[str, Any]
    ) -> LogisticModel:
        return cls(preprocessor, **metadata)


class Logistic:
    """Minimizes half the squared L2 norm of the coefficients plus ``c`` times the weighted logistic loss.

    The intercept is not regularized. The class weight ``balanced`` gives both classes the same total weight.
    """

    name = "logistic"

    def __init__(
        self,
        c: Sequence[float] = (0.01, 0.1, 1.0, 10.0),
        class_weight: Sequence[str] = CLASS_WEIGHTS,
    ) -> None:
        if not all(0 < value < np.inf for value in c) or not set(class_weight) <= set(
            CLASS_WEIGHTS
        ):
            raise ValueError(
                f"c must be positive and class_weight one of {CLASS_WEIGHTS}."
            )
        self.grid = expand_grid(
            {"c": [float(value) for value in c], "class_weight": class_weight}
        )

    def tie_key(self, params: Params) -> tuple:
        return ()

    def fit(
        self, df: DataFrame, task: Task, preprocessor: Preparation, params: Params
    ) -> LogisticModel:
        return self.fit_each(df, task, preprocessor, [params])[0]

    def fit_each(
        self, df: DataFrame, task: Task, preprocessor: Preparation, grid: list[Params]
    ) -> list[LogisticModel]:
        """Fit one model per parameter combination on all of ``df``, sharing each pass over the data."""
        states = _fit(df.withColumn("fold", F.lit(-1)), task, [preprocessor], grid)
        return [
            LogisticModel(
                preprocessor,
                float(state.theta[0]),
                dict(zip(preprocessor.names, state.theta[1:].tolist())),
            )
            for (state,) in states
        ]

    def cross_validate(
        self, df: DataFrame, task: Task, preprocessors: Sequence[Preparation]
    ) -> list[list[float]]:
        return [
            [state.accuracy for state in fold_states]
            for fold_states in _fit(df, task, preprocessors, self.grid)
        ]


@dataclass
class _FitState:
    """Optimizer state for one model, trained on all rows outside ``fold``. ``theta[0]`` is the intercept."""

    fold: int
    columns: tuple[str, ...]
    class_costs: np.ndarray
    theta: np.ndarray
    step: np.ndarray | float = 0.0
    objective: float = np.inf
    accuracy: float = np.nan
    converged: bool = False

    def advance(self, stats: np.ndarray) -> None:
        """Take a Newton step from the aggregated statistics, or backtrack by half if the objective increased."""
        size = len(self.theta)
        (num_held_out, num_correct, loss), gradient, hessian = np.split(
            stats, [3, 3 + size]
        )
        penalized = np.arange(size) > 0
        objective = loss + self.theta[1:] @ self.theta[1:] / 2
        if objective > self.objective * (1 + 1e-9):
            self.step /= 2
            self.theta = self.theta + self.step
            return
        gradient = gradient + penalized * self.theta
        self.step = np.linalg.solve(
            hessian.reshape(size, size) + np.diag(penalized), gradient
        )
        self.objective, self.accuracy = objective, float(
            num_correct / max(num_held_out, 1)
        )
        self.converged = gradient @ self.step <= TOLERANCE * objective
        self.theta = self.theta - self.step


def _fit(
    df: DataFrame, task: Task, preprocessors: Sequence[Preparation], grid: list[Params]
) -> list[list[_FitState]]:
    """Return the converged fit states, indexed by parameter combination and then by held-out fold."""
    # Folds share most preprocessing expressions, so deduplicate them to compute and cache each only once.
    fold_exprs = [
        [(str(expr), expr) for expr in preprocessor.numbers()]
        for preprocessor in preprocessors
    ]
    distinct_exprs = {
        key: expr.cast("double") for exprs in fold_exprs for key, expr in exprs
    }
    aliases = {key: f"x{i}" for i, key in enumerate(distinct_exprs)}
    features_df = repartition_if_small(df, task.key).select(
        "fold", task.label, *distinct_exprs.values()
    )
    design_df = features_df.toDF("fold", "label", *aliases.values())
    with cached(design_df):
        counts = design_df.groupBy("fold", "label").count().collect()

        def init_state(params: Params, fold: int) -> _FitState:
            class_counts = np.array(
                [
                    sum(n for f, y, n in counts if f != fold and y == label)
                    for label in (0, 1)
                ]
            )
            if not class_counts.all():
                raise ValueError(
                    "Logistic regression needs training rows of both classes."
                )
            weights = (
                class_counts.sum() / (2 * class_counts)
                if params["class_weight"] == "balanced"
                else np.ones(2)
            )
            columns = tuple(aliases[key] for key, _ in fold_exprs[fold])
            return _FitState(
                fold, columns, params["c"] * weights, np.zeros(len(columns) + 1)
            )

        states = [
            [init_state(params, fold) for fold in range(len(preprocessors))]
            for params in grid
        ]
        for _ in range(MAX_ITERATIONS):
            unconverged = [
                state
                for fold_states in states
                for state in fold_states
                if not state.converged
            ]
            if not unconverged:
                return states
            for state, stats in zip(
                unconverged, _aggregate_fit_statistics(design_df, unconverged)
            ):
                state.advance(stats)
    raise ArithmeticError(
        f"Logistic regression did not converge in {MAX_ITERATIONS} steps."
    )


def _aggregate_fit_statistics(
    design_df: DataFrame, states: list[_FitState]
) -> list[np.ndarray]:
    """Aggregate the statistics for every model in a single pass over the design matrix."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.zeros(end_offsets[-1])
        buffer_views = np.split(buffer, end_offsets[:-1])
        for batch in batches:
            columns = {name: batch[name].to_numpy() for name in batch.schema.names}
            for start in range(0, len(batch), _BLOCK_ROWS):
                block = {
                    name: values[start : start + _BLOCK_ROWS]
                    for name, values in columns.items()
                }
                for indices in indices_by_fold.values():
                    for i, stats in zip(
                        indices,
                        _compute_fold_statistics([states[i] for i in indices], block),
                    ):
                        buffer_views[i] += stats
        yield pa.record_batch({"place": np.arange(len(buffer)), "amount": buffer})

    indices_by_fold = defaultdict(list)
    for i, state in enumerate(states):
        indices_by_fold[state.fold].append(i)
    end_offsets = np.cumsum(
        [3 + len(state.theta) * (1 + len(state.theta)) for state in states]
    )
    partial_sums_df = design_df.mapInArrow(
        aggregate_partition, "place bigint, amount double"
    )
    totals_df = partial_sums_df.groupBy("place").agg(F.sum("amount").alias("amount"))
    return np.split(
        totals_df.toArrow().sort_by("place")["amount"].to_numpy(), end_offsets[:-1]
    )


def _compute_fold_statistics(
    states: list[_FitState], block: dict[str, np.ndarray]
) -> np.ndarray:
    """Compute a block's held-out count, held-out correct count, loss, gradient and Hessian for each model of a fold."""
    label = block["label"]
    is_held_out = block["fold"] == states[0].fold
    x = np.array([np.ones(len(label)), *[block[name] for name in states[0].columns]])
    thetas = np.array([state.theta for state in states])
    num_correct = (
        (thetas @ x.compress(is_held_out, axis=1) > 0) == label[is_held_out]
    ).sum(axis=1)
    # Negate the class 1 rows so that each margin is the log odds of the incorrect class.
    label = label[~is_held_out]
    x = x.compress(~is_held_out, axis=1) * (1.0 - 2 * label)
    margins = thetas @ x
    costs = np.array([state.class_costs for state in states]).take(label, axis=1)
    losses = np.maximum(margins, 0) + np.log1p(np.exp(-np.abs(margins)))
    error_probs = np.exp(margins - losses)
    margin_gradients = costs * error_probs
    hessians = [
        ((x * curvature) @ x.T).ravel()
        for curvature in margin_gradients * (1 - error_probs)
    ]
    scalar_stats = (
        np.full(len(states), is_held_out.sum()),
        num_correct,
        (costs * losses).sum(axis=1),
    )
    return np.column_stack([*scalar_stats, margin_gradients @ x.T, hessians])
