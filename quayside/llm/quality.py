"""A quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing training to a fixed-size linear
system. Each partition computes partial sums of the normal equations, so all labeled rows are used without collecting
them to the driver. Isotonic regression then calibrates ridge scores into probabilities. It is fitted on leave-one-out
scores, which have a closed form for ridge regression, so no holdout set is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import (
    lists_to_matrix,
    matrix_to_ragged,
    split_batches_by_size,
)
from quayside.llm.corpus import materialize_in_small_batches, select_texts
from quayside.llm.text_statistics import STATISTIC_NAMES, compute_statistics
from quayside.runtime import materialize, scratch, repartition_if_small

# Round ridge scores to this many decimal places to bound the size of the calibration table.
_CALIBRATION_DECIMALS = 3

# Floor on the standard deviation, so that standardization does not amplify near-constant statistics.
_MIN_STDDEV = 0.02

_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """Random cosine features whose inner products approximate a Gaussian kernel, followed by a bias term."""

    frequencies: np.ndarray
    phases: np.ndarray

    def blocks(self, statistics: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and feature matrix for each block of rows."""
        matrix = lists_to_matrix(statistics, len(self.frequencies))
        for start in range(0, len(matrix), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            cosines = np.cos(matrix[rows] @ self.frequencies + self.phases) * np.sqrt(
                2 / len(self.phases)
            )
            yield rows, np.column_stack((cosines, np.ones(len(cosines))))


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a calibration curve mapping ascending ridge scores (``knots``) to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str = "statistics") -> Column:
        """Return the probability of label 1, given a column produced by :func:`compute_text_statistics`."""

        @F.arrow_udf("double")
        def predict_probability(column: pa.Array) -> pa.Array:
            ridge_scores = np.zeros(len(column))
            for rows, features in self.features.blocks(column):
                ridge_scores[rows] = features @ self.weights
            return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))

        return predict_probability(statistics)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and a ``statistics`` array computed over its full text."""

    def compute_partition_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            statistics = matrix_to_ragged(compute_statistics(batch["text"])).to_lists()
            yield pa.record_batch(
                [batch["doc_id"], statistics], ["doc_id", "statistics"]
            )

    return repartition_if_small(select_texts(docs), "doc_id").mapInArrow(
        compute_partition_statistics, "doc_id long, statistics array<float>"
    )


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality``) and return ``score`` and ``predicted`` for each row of ``docs``.

    Scores depend only on the text, which is never truncated, so identical texts get the same score. Null texts are
    treated as empty, and rows with a null id are scored but excluded from training. Labels other than 0 and 1 are
    ignored, and multiple labels for one id are averaged. With a single class, every score equals that class; with no
    labels, every score is 0.5. Other columns are ignored, and empty input returns an empty result.
    """
    statistics = materialize_in_small_batches(compute_text_statistics(docs))
    quality = F.col("quality").cast("double")
    valid_labels = (
        labels.where(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(quality).alias("label"))
    )
    scored = statistics.select(
        "doc_id",
        fit_quality_model(statistics.join(valid_labels, "doc_id"))
        .score()
        .alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_quality_model(
    examples: DataFrame,
    n_features: int = 256,
    bandwidth: float = 1.5,
    penalty: float = 0.1,
    seed: int = 1,
) -> QualityModel:
    """Fit a model on the ``statistics`` and ``label`` columns, using all rows of ``examples``.

    The kernel operates on standardized statistics, and its width is ``bandwidth`` times their typical norm.
    """
    with scratch(examples.sparkSession):
        examples = materialize(examples.select("statistics", "label"))
        features = _sample_fourier_features(examples, n_features, bandwidth, seed)
        gram, moments = _compute_normal_equations(examples, features)
        inverse = invert_positive_definite(gram + penalty * np.eye(len(gram)))
        weights = inverse @ moments
        scores, labels, counts = _compute_leave_one_out_scores(
            examples, features, inverse, weights
        )
    calibration = (
        fit_isotonic_regression(scores, labels, counts)
        if len(scores)
        else (np.zeros(1), np.full(1, 0.5))
    )
    return QualityModel(features, weights, *calibration)


def fit_isotonic_regression(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ascending ``scores`` and return each pool's mean score and mean label."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack((scores * weights, labels * weights, weights)):
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, label_sums, weight_sums = np.transpose(pools)
    return score_sums / weight_sums, np.clip(label_sums / weight_sums, 0, 1)


def invert_positive_definite(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix by Gauss-Jordan elimination. No pivoting is needed.

    Avoids ``numpy.linalg.inv``, whose multithreaded factorization can deadlock in a process that has forked, as
    happens when starting Spark.
    """
    augmented = np.hstack((matrix, np.eye(len(matrix))))
    for i in range(len(matrix)):
        pivot_row = augmented[i] / augmented[i, i]
        augmented -= np.outer(augmented[:, i], pivot_row)
        augmented[i] = pivot_row
    return augmented[:, len(matrix) :]


def _sample_fourier_features(
    examples: DataFrame, n_features: int, bandwidth: float, seed: int
) -> FourierFeatures:
    """Sample Fourier features with standardization built in. The kernel is shift-invariant, so centering is skipped."""
    stddev_exprs = [
        F.zeroifnull(F.stddev_pop(F.col("statistics")[i]))
        for i in range(len(STATISTIC_NAMES))
    ]
    stddevs = np.maximum(np.round(examples.agg(*stddev_exprs).first(), 6), _MIN_STDDEV)
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(size=(len(STATISTIC_NAMES), n_features)) / (
        stddevs[:, None] * bandwidth * np.sqrt(len(STATISTIC_NAMES))
    )
    return FourierFeatures(frequencies, rng.uniform(0, 2 * np.pi, n_features))


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute partial sums per partition and aggregate them by equation, collecting only the totals to the driver."""
    size = len(features.phases) + 1
    schema = "equation long, sums array<double>"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + 1))
        for batch in batches:
            for rows, block in features.blocks(batch["statistics"]):
                sums += block.T @ np.column_stack(
                    (block, batch["label"].to_numpy()[rows])
                )
        if sums.any():
            yield pa.record_batch(
                {"equation": np.arange(size), "sums": matrix_to_ragged(sums).to_lists()}
            )

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        total = lists_to_matrix(partials["sums"].combine_chunks(), size + 1).sum(axis=0)
        return pa.table({"equation": partials["equation"][:1], "sums": [total]})

    totals = (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("equation")
        .applyInArrow(merge_partial_sums, schema)
    )
    system = np.zeros((size, size + 1))
    for equation, sums in totals.collect():
        system[equation] = sums
    return system[:, :-1], system[:, -1]


def _compute_leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the distinct rounded leave-one-out scores, with the mean label and example count for each."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in features.blocks(batch["statistics"]):
                labels = batch["label"].to_numpy()[rows]
                leverage = ((block @ inverse) * block).sum(axis=1)
                scores = np.clip(
                    (block @ weights - leverage * labels) / (1 - leverage), -1, 2
                )
                yield pa.record_batch(
                    {"score": scores.round(_CALIBRATION_DECIMALS), "label": labels}
                )

    scored = examples.mapInArrow(score_partition, "score double, label double")
    return (
        np.array(
            sorted(scored.groupBy("score").agg(F.avg("label"), F.count("*")).collect())
        )
        .reshape(-1, 3)
        .T
    )
