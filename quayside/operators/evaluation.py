"""DataFrame-based evaluation of binary classifiers, for any number of models at once.

Every operator takes cases with the columns ``actual`` (0 or 1) and ``probability``, and the grouping columns ``by``
that identify each model. Pass the cases through :func:`filter_valid_cases` first if labels or scores may be missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.arrays import collect_list_ordered
from quayside.functions.numbers import ceil_divide
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import (
    Slices,
    group_total,
    next_value,
    range_slices,
    rows_before,
    sum_before,
    with_running_aggregates,
)
from quayside.runtime import materialize

DECISION_THRESHOLD = 0.5
MAX_CURVE_POINTS = 60

# Binning on the logit scale keeps resolution high near 0 and 1, where confident models put most of their scores.
BINS_PER_LOGIT = 512

# The cells of a confusion matrix as (actual, predicted).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def filter_valid_cases(cases: DataFrame) -> DataFrame:
    """Keep the cases that have a binary label and a score that is neither null nor NaN."""
    return cases.where(
        "actual IN (0, 1) AND probability IS NOT NULL AND NOT isnan(probability)"
    )


def predicted_class(probability: str = "probability") -> Column:
    """Return the more probable class. A probability of exactly 0.5 predicts 0."""
    return (F.col(probability) > DECISION_THRESHOLD).cast("int")


def confusion_counts(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn``, ``tp`` and total ``cases`` per model."""
    cells = [
        F.expr(f"count_if(actual = {a} AND predicted = {p}) AS {cell}")
        for cell, (a, p) in CONFUSION_CELLS.items()
    ]
    return (
        cases.withColumn("predicted", predicted_class())
        .groupBy(*by)
        .agg(*cells, F.count("*").alias("cases"))
    )


def confusion_matrix(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return four rows per model, including empty cells, with each cell's ``cases`` and ``share`` of the total."""
    counts = confusion_counts(cases, by).withColumnRenamed("cases", "total")
    cells = counts.unpivot([*by, "total"], list(CONFUSION_CELLS), "cell", "cases")
    return cells.select(*by, "cell", "cases", F.expr("cases / total AS share"))


def classification_metrics(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion counts, accuracy, and class 1 precision, recall and F1. A zero denominator gives 0."""
    return confusion_counts(cases, by).selectExpr(
        "*",
        "zeroifnull(try_divide(tp + tn, cases)) AS accuracy",
        "zeroifnull(try_divide(tp, tp + fp)) AS class1_precision",
        "zeroifnull(try_divide(tp, tp + fn)) AS class1_recall",
        "zeroifnull(try_divide(2 * tp, 2 * tp + fp + fn)) AS f1",
    )


def operating_point(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the false and true positive rates at the decision threshold; null where the class has no cases."""
    counts = confusion_counts(cases, by).selectExpr(
        "*", "tn + fp AS negatives", "fn + tp AS positives"
    )
    rates = [
        F.try_divide("fp", "negatives").alias("fpr"),
        F.try_divide("tp", "positives").alias("tpr"),
    ]
    return counts.select(*by, "negatives", "positives", *rates)


def best_candidate(
    results: DataFrame, by: Sequence[str], candidate: str, metric: str = "accuracy"
) -> DataFrame:
    """Return the row with the highest ``metric`` per group, breaking ties by the lowest ``candidate``."""
    row = F.struct(*[name for name in results.columns if name not in by])
    best = results.groupBy(*by).agg(
        F.min_by(row, F.struct(-F.col(metric), candidate)).alias("best"),
        F.count("*").cast("int").alias("candidates_compared"),
    )
    return best.select(*by, "best.*", "candidates_compared")


def cv_scores(cases: DataFrame, by: Sequence[str], num_folds: int) -> DataFrame:
    """Compute ``cv_score``, each model's unweighted mean accuracy across folds. Models missing a fold are excluded."""
    fold_metrics = classification_metrics(
        cases.where(F.col("fold").between(0, num_folds - 1)), [*by, "fold"]
    )
    per_model = fold_metrics.groupBy(*by).agg(
        collect_list_ordered(F.col("accuracy"), "fold").alias("accuracies")
    )
    mean = F.aggregate("accuracies", F.lit(0.0), lambda acc, x: acc + x) / num_folds
    return per_model.where(F.size("accuracies") == num_folds).select(
        *by, mean.alias("cv_score")
    )


def best_setting(
    scores: DataFrame, by: Sequence[str], candidate: str, setting: str
) -> DataFrame:
    """Return the candidate and setting with the highest ``cv_score`` per group.

    Scores are compared to nine decimal places. Ties are broken by the lowest ``candidate``, then ``setting``.
    """
    sort_key = F.struct(-F.round("cv_score", 9), candidate, setting, "cv_score")
    best = scores.groupBy(*by).agg(
        F.min(sort_key).alias("best"),
        F.count_distinct(candidate).cast("int").alias("compared"),
    )
    best_columns = [
        F.col("best")[name].alias(name) for name in (candidate, setting, "cv_score")
    ]
    return best.select(
        *by, *best_columns, F.col("compared").alias("candidates_compared")
    )


def roc_auc(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact area under the ROC curve, counting ties as 0.5; null if a class is absent.

    Concordant pairs are counted directly within each score slice. Pairs across slices are derived from slice totals.
    """
    score_counts = materialize(_class_counts(cases, [*by, "probability"]))
    score_window = Window.partitionBy(*by, "_slice").orderBy(F.desc("probability"))
    slice_totals = (
        score_counts.transform(_score_slices(score_counts))
        .withColumn(
            "won", F.col("neg") * (F.sum("pos").over(score_window) - F.col("pos") / 2)
        )
        .groupBy(*by, "_slice")
        .agg(
            F.sum("neg").alias("neg"),
            F.sum("pos").alias("pos"),
            F.sum("won").alias("won"),
        )
    )
    return _auc_from_slices(slice_totals, by)


def approx_roc_auc(
    cases: DataFrame, by: Sequence[str], max_error: float = 0.009
) -> DataFrame:
    """Approximate the area under the ROC curve to within ``max_error``, using a score histogram instead of a sort.

    Only pairs within a bin that holds different scores are uncertain, so the histogram also gives an error bound.
    Models whose bound exceeds ``max_error`` fall back to the exact computation.
    """
    logit = "ln(greatest(probability, 1e-12)) - ln(greatest(1 - probability, 1e-12))"
    binned = cases.withColumn(
        "_slice",
        F.expr(f"floor(-{BINS_PER_LOGIT} * least(greatest({logit}, -28), 28))"),
    )
    bins = _class_counts(
        binned, [*by, "_slice"], F.expr("min(probability) < max(probability) AS mixed")
    )
    bins = bins.withColumn("won", F.expr("neg * (pos / 2)"))
    estimates = materialize(
        _auc_from_slices(bins, by, F.expr("sum(if(mixed, won, 0)) AS doubt"))
    )

    within_tolerance = F.col("doubt") <= F.col("negatives") * max_error * F.col(
        "positives"
    )
    accepted = estimates.where(within_tolerance).drop("doubt")
    needs_exact = estimates.where(~within_tolerance)
    if needs_exact.isEmpty():
        return accepted
    if by:
        cases = lookup_join(
            cases,
            needs_exact.select(*by),
            by,
            salt_by=F.struct(*cases.columns),
            how="left_semi",
        )
    return accepted.unionByName(roc_auc(cases, by))


def roc_curve(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ROC curve of each model that has both classes, from the origin (``point_no`` 0) to (1, 1).

    An intermediate threshold is dropped if the next one adds the same class counts. Besides the rates, each point has
    its ``fp`` and ``tp`` counts, and the curve's ``negatives``, ``positives`` and number of ``points``.
    """
    score_counts = materialize(_class_counts(cases, [*by, "probability"]))
    ordering = {
        "by": by,
        "order": -F.col("probability"),
        "slices": _score_slices(score_counts),
    }
    score_counts = with_running_aggregates(
        score_counts,
        **ordering,
        neg_before=sum_before("neg"),
        pos_before=sum_before("pos"),
        negatives=group_total("neg"),
        positives=group_total("pos"),
        next_step=next_value(F.struct("neg", "pos")),
    )
    thresholds = score_counts.where("negatives > 0 AND positives > 0").where(
        "neg_before + pos_before = 0 OR next_step IS DISTINCT FROM struct(neg, pos)"
    )
    thresholds = materialize(thresholds.drop("next_step"))
    numbered = with_running_aggregates(
        thresholds, **ordering, earlier=rows_before(), corners=group_total(F.lit(1))
    )
    point = "(earlier + 1 AS point_no, probability AS threshold, neg_before + neg AS fp, pos_before + pos AS tp)"
    origin = "(0L AS point_no, double(NULL) AS threshold, 0L AS fp, 0L AS tp)"
    points = F.expr(
        f"inline(if(earlier = 0, array({origin}, {point}), array({point})))"
    )
    curve = numbered.select(
        *by, points, "negatives", "positives", F.expr("corners + 1 AS points")
    )
    return curve.selectExpr("*", "fp / negatives AS fpr", "tp / positives AS tpr")


def downsample_curve(curve: DataFrame, max_points: int = MAX_CURVE_POINTS) -> DataFrame:
    """Downsample each :func:`roc_curve` to at most ``max_points`` evenly spaced points, indexed by ``slot``.

    Both endpoints are always included.
    """
    if max_points < 2:
        raise ValueError("A curve needs at least its two ends.")
    with_intervals = curve.selectExpr(
        "*", "points - 1 AS _steps", f"least(points, {max_points}) - 1 AS _gaps"
    )
    # Compute the only slot each point could map to, so that downsampling is a filter rather than a join.
    with_slots = with_intervals.withColumn(
        "slot", ceil_divide(F.expr("point_no * _gaps"), F.col("_steps")).cast("int")
    )
    return with_slots.where("slot * _steps div _gaps = point_no").drop(
        "_steps", "_gaps"
    )


def nearest_curve_points(
    curve: DataFrame, by: Sequence[str], target_pcts: Sequence[int]
) -> DataFrame:
    """Find each curve's closest point to each target false positive rate (in percent), preferring the first on ties."""
    with_targets = curve.withColumn(
        "target_pct", F.explode(F.lit(list(target_pcts)).cast("array<int>"))
    )
    # Scale both rates by 100 * negatives to compare them as integers, so ties are exact.
    nearest = F.expr(
        "min_by(struct(point_no, fpr, tpr), struct(abs(100 * fp - target_pct * negatives), point_no))"
    )
    return (
        with_targets.groupBy(*by, "target_pct")
        .agg(nearest.alias("point"))
        .select(*by, "target_pct", "point.*")
    )


def _score_slices(cases: DataFrame) -> Slices:
    return range_slices(cases, -F.col("probability"))


def _class_counts(
    cases: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    counts = [
        F.expr("count_if(actual = 0) AS neg"),
        F.expr("count_if(actual = 1) AS pos"),
    ]
    return cases.groupBy(*keys).agg(*counts, *extra_aggs)


def _auc_from_slices(
    slice_totals: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the AUC from each slice's class counts and concordant pairs (``won``), in descending score order."""
    positives_above = F.sum("pos").over(
        Window.partitionBy(*by).orderBy("_slice")
    ) - F.col("pos")
    auc = F.expr(
        "try_divide(sum(double(neg) * pos_above + won), double(sum(neg)) * sum(pos)) AS auc"
    )
    totals = [F.sum("neg").alias("negatives"), F.sum("pos").alias("positives")]
    return (
        slice_totals.withColumn("pos_above", positives_above)
        .groupBy(*by)
        .agg(*totals, auc, *extra_aggs)
    )
