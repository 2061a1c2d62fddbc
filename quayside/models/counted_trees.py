"""Train random forests on per-cell class counts, where a cell is a group of rows with identical binned features.

Rows in a cell are indistinguishable to a tree. MLlib's bootstrap samples each row Poisson(1) times, which is equivalent
to Poisson(n) samples for a cell of n rows. Spark therefore scans the rows once to aggregate counts, then distributes
the trees across tasks, where training cost depends only on the number of cells. No rows are discarded. MLlib's instance
weights are not a substitute, because its bootstrap includes or excludes a weighted example as a whole.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.matrices import to_matrix
from quayside.models.mllib import apply_by_cell
from quayside.operators.features import Preparation
from quayside.runtime import task_slots
from quayside.sources.store import Commit

# Each array has one element per node. ``left`` is the left child's index (0 for a leaf); the right child is left + 1.
TREE_SCHEMA = "tree int, feature array<int>, threshold array<double>, left array<int>, probability array<double>"


@dataclass(frozen=True)
class BinnedForestModel:
    """A forest that averages the predictions of ``trees`` (``TREE_SCHEMA``). Continuous features are bin indices."""

    kind: ClassVar[str] = "counted_trees"
    preparation: Preparation
    trees: pa.Table

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        return apply_by_cell(df, self.preparation, self.apply, output_col)

    def apply(self, features_df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability predicted from each row's preprocessed features in ``_numbers``."""
        tree_columns = self.trees.select(
            ["feature", "threshold", "left", "probability"]
        ).columns
        trees = [
            [nodes.values.to_numpy() for nodes in tree] for tree in zip(*tree_columns)
        ]

        @F.arrow_udf("double")
        def predict_probability(features: pa.Array) -> pa.Array:
            feature_matrix = to_matrix(features)
            return pa.array(
                sum(
                    probs[_find_leaf_indices(feature_matrix, *splits)]
                    for *splits, probs in trees
                )
                / len(trees)
            )

        return features_df.withColumn(output_col, predict_probability("_numbers"))

    def save(self, run: Commit) -> dict[str, Any]:
        run.spark.createDataFrame(self.trees, TREE_SCHEMA).write.parquet(
            run.folder("model/trees")
        )
        return {}

    @classmethod
    def load(
        cls, run: Commit, preprocessor: Preparation, metadata: dict[str, Any]
    ) -> BinnedForestModel:
        trees_df = run.spark.read.schema(TREE_SCHEMA).parquet(run.folder("model/trees"))
        return cls(preprocessor, trees_df.toArrow().sort_by("tree"))


def count_labels_by_cell(
    df: DataFrame, label_col: str, preprocessor: Preparation
) -> DataFrame:
    """Return each cell's binned features (``_numbers``) and its counts of ``negatives`` and ``positives``."""
    is_valid_label = F.col(label_col).isin(0, 1)
    is_positive = F.when(is_valid_label, F.col(label_col) == 1).otherwise(
        F.raise_error(f"'{label_col}' must be 0 or 1.")
    )
    features = {
        f"x{i}": feature for i, feature in enumerate(preprocessor.numbers(binned=True))
    }
    grouped_by_cell = df.groupBy(
        *(feature.alias(name) for name, feature in features.items())
    )
    counts_df = grouped_by_cell.agg(
        F.count_if(~is_positive).alias("negatives"),
        F.count_if(is_positive).alias("positives"),
    )
    return counts_df.select(
        F.array(*features).cast("array<double>").alias("_numbers"),
        "negatives",
        "positives",
    )


def fit_binned_forest(
    cells_df: DataFrame,
    preprocessor: Preparation,
    num_trees: int,
    max_depth: int,
    min_child_rows: int,
    seed: int,
) -> BinnedForestModel:
    """Fit a forest on per-cell class counts. Each tree depends on the seed and its ID, not on the partitioning."""
    num_tasks = min(num_trees, task_slots(cells_df.sparkSession))
    num_bins = preprocessor.spec.bins

    def fit_trees(cells: pa.Table) -> pa.Table:
        feature_matrix = to_matrix(cells["_numbers"])
        order = np.lexsort(feature_matrix.T)
        class_counts = np.column_stack(
            [cells[name].to_numpy()[order] for name in ("negatives", "positives")]
        )
        thresholds = np.array(
            [
                _compute_bin_thresholds(
                    values[order], class_counts.sum(axis=1), num_bins
                )
                for values in feature_matrix.T
            ]
        )
        bin_indices = np.column_stack(
            [
                np.searchsorted(edges, values[order])
                for edges, values in zip(thresholds, feature_matrix.T)
            ]
        )
        bin_indices = bin_indices.astype(np.min_scalar_type(num_bins))
        fitted_trees = []
        for tree_id in range(cells["task"][0].as_py(), num_trees, num_tasks):
            nodes = _fit_tree(
                bin_indices,
                thresholds,
                class_counts,
                max_depth,
                min_child_rows,
                np.random.default_rng([seed, tree_id]),
            )
            fitted_trees.append({"tree": np.int32(tree_id)} | nodes)
        return pa.Table.from_pylist(fitted_trees)

    replicated_df = cells_df.withColumn(
        "task", F.expr(f"explode(sequence(0, {num_tasks - 1}))")
    ).repartitionById(num_tasks, "task")
    return BinnedForestModel(
        preprocessor,
        replicated_df.groupBy("task")
        .applyInArrow(fit_trees, TREE_SCHEMA)
        .toArrow()
        .sort_by("tree"),
    )


def _compute_bin_thresholds(
    values: np.ndarray, weights: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return split thresholds between distinct values, padded with infinity to length ``num_bins``.

    If there are more distinct values than bins, the thresholds are placed at weighted quantiles.
    """
    distinct, inverse_indices = np.unique(values, return_inverse=True)
    thresholds = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) > num_bins:
        cumulative_weights = np.cumsum(np.bincount(inverse_indices, weights))
        quantile_indices = np.searchsorted(
            cumulative_weights,
            cumulative_weights[-1] * np.arange(1, num_bins) / num_bins,
        )
        thresholds = thresholds[
            np.unique(quantile_indices.clip(max=len(thresholds) - 1))
        ]
    return np.pad(thresholds, (0, num_bins - len(thresholds)), constant_values=np.inf)


def _fit_tree(
    bin_indices: np.ndarray,
    bin_thresholds: np.ndarray,
    class_counts: np.ndarray,
    max_depth: int,
    min_child_rows: int,
    rng: np.random.Generator,
) -> dict[str, np.ndarray]:
    """Fit one tree as MLlib does: Gini splits over sqrt(num_features) features, pruning same-class sibling leaves."""
    (num_features, num_bins), bootstrap_counts = bin_thresholds.shape, rng.poisson(
        class_counts
    )
    cell_ids, labels = np.nonzero(bootstrap_counts)
    # Each sampled (cell, class) pair is one weighted example. Its key is 2 * (node index within the level) + class.
    row_offsets, keys, weights = (
        cell_ids * num_features,
        labels,
        bootstrap_counts[cell_ids, labels].astype(np.float64),
    )
    class_totals = bootstrap_counts.sum(axis=0)[:, None]
    num_nodes = 0
    levels = []
    while (width := class_totals.shape[1]) and len(levels) < max_depth:
        candidate_features = rng.random((width, num_features)).argsort(axis=1)[
            :, : math.ceil(math.sqrt(num_features))
        ]
        hist_offsets = keys * num_bins
        hist_indices = (
            hist_offsets + bin_indices.take(row_offsets + feature.repeat(2).take(keys))
            for feature in candidate_features.T
        )
        histograms = np.array(
            [
                np.bincount(indices, weights, width * 2 * num_bins)
                for indices in hist_indices
            ]
        )
        left_counts = (
            histograms.reshape(-1, width, 2, num_bins).swapaxes(0, 2).cumsum(axis=3)
        )
        right_counts = left_counts[..., -1:] - left_counts
        gains = _compute_gini_gains(left_counts, right_counts, min_child_rows).reshape(
            width, -1
        )
        best_candidate, best_bin = np.divmod(gains.argmax(axis=1), num_bins)
        feature, is_split = candidate_features[
            np.arange(width), best_candidate
        ], gains.any(axis=1)
        num_nodes = num_nodes + width
        child_offsets = 2 * (np.cumsum(is_split) - 1)
        levels.append(
            (
                feature,
                bin_thresholds[feature, best_bin],
                np.where(is_split, num_nodes + child_offsets, 0),
                *class_totals,
            )
        )
        class_totals = np.dstack(
            [
                side[:, is_split, best_candidate[is_split], best_bin[is_split]]
                for side in (left_counts, right_counts)
            ]
        ).reshape(2, -1)
        if not is_split.all():
            is_active = is_split.repeat(2).take(keys)
            row_offsets, keys, weights = (
                row_offsets[is_active],
                keys[is_active],
                weights[is_active],
            )
        child_keys = 2 * (
            child_offsets[:, None, None]
            + (np.arange(num_bins) > best_bin[:, None, None])
        ) + [[0], [1]]
        keys = child_keys.take(
            keys * num_bins
            + bin_indices.take(row_offsets + feature.repeat(2).take(keys))
        )
    levels.append((*np.zeros((3, width), np.int64), *class_totals))
    feature, threshold, left, negatives, positives = map(np.concatenate, zip(*levels))
    for _ in levels:
        internal_nodes = np.flatnonzero(left)
        leaf_class = np.where(left == 0, positives > negatives, np.nan)
        left[
            internal_nodes[
                leaf_class[left[internal_nodes]] == leaf_class[left[internal_nodes] + 1]
            ]
        ] = 0
    return {
        "feature": feature.astype(np.int32),
        "threshold": threshold,
        "left": left.astype(np.int32),
        "probability": positives / np.maximum(negatives + positives, 1),
    }


def _compute_gini_gains(
    left: np.ndarray, right: np.ndarray, min_child_rows: int
) -> np.ndarray:
    """Return the Gini gain from child class counts, up to a per-node factor, or 0 if either child is too small."""
    child_sizes = left.sum(axis=0), right.sum(axis=0)
    gains = (left[1] * right[0] - left[0] * right[1]) ** 2 / np.maximum(
        child_sizes[0] * child_sizes[1], 1
    )
    return np.where(np.minimum(*child_sizes) >= min_child_rows, gains, 0)


def _find_leaf_indices(
    feature_matrix: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    left: np.ndarray,
) -> np.ndarray:
    nodes = np.zeros(len(feature_matrix), np.int64)
    active_rows = np.arange(len(feature_matrix))
    while len(active_rows := active_rows[left[nodes[active_rows]] > 0]):
        current = nodes[active_rows]
        nodes[active_rows] = left[current] + (
            feature_matrix[active_rows, feature[current]] > threshold[current]
        )
    return nodes
