"""Test metrics against known results for a 179-case holdout set, and check the error bound of approximate ROC AUC."""

import pytest

from quayside.operators import evaluation
from quayside.plans import evaluation_sql
from quayside.plans.evaluation import approx_roc_auc
from tests.support import assert_same_rows, run_sql

SCHEMA = "actual int, probability double"

# Negative/positive counts for each distinct score in the holdout set, in descending score order.
SCORE_GROUPS = """
0/1 0/13 1/0 0/10 1/0 0/2 1/0 0/2 0/1 1/0 0/6 1/0 0/2 1/0 0/3 4/0 0/4 3/0 0/1 2/0
0/2 4/0 0/2 2/0 0/6 6/0 0/1 1/0 2/0 0/1 4/0 0/2 5/0 0/1 1/0 1/1 15/0 1/0 1/0 2/0
0/1 4/0 0/1 2/0 0/1 1/0 7/0 12/0 2/0 9/0 0/3 4/0 0/1 1/0 1/0 2/0 1/0 0/1 3/0 1/0
"""


def test_threshold_metrics(spark):
    cases_df = spark.createDataFrame(
        [(0, 0.5)] * 98 + [(0, 0.9)] * 12 + [(1, 0.1)] * 25 + [(1, 0.51)] * 44, SCHEMA
    )
    metrics = evaluation.classification_metrics(cases_df, []).first()
    assert metrics == (98, 12, 25, 44, 179, 142 / 179, 44 / 56, 44 / 69, 0.704)
    assert evaluation.operating_point(cases_df, []).first() == (
        110,
        69,
        12 / 110,
        44 / 69,
    )


def test_model_selection_breaks_ties_by_candidate_order(spark):
    rows = [
        (1, 2, 0, 0.8),
        (1, 1, 1, 0.8),
        (1, 0, 0, 0.7),
        (2, 1, 0, 0.5 + 1e-12),
        (2, 0, 3, 0.5),
    ]
    scores_df = spark.createDataFrame(
        rows, "run int, candidate int, setting int, cv_score double"
    )
    best_df = evaluation.best_candidate(scores_df, ["run"], "candidate", "cv_score")
    assert sorted(best_df.collect()) == [(*rows[1], 3), (*rows[3], 2)]
    best_rounded_df = evaluation.best_setting(
        scores_df, ["run"], "candidate", "setting"
    )
    assert sorted(best_rounded_df.collect()) == [(*rows[1], 3), (*rows[4], 2)]


def test_roc_curve_and_auc(spark):
    groups = [map(int, group.split("/")) for group in SCORE_GROUPS.split()]
    rows = [
        (label, 1 - rank / 100)
        for rank, group in enumerate(groups)
        for label, count in enumerate(group)
        for _ in range(count)
    ]
    cases_df = spark.createDataFrame(rows, SCHEMA)
    assert evaluation.roc_auc(cases_df, []).first().auc == pytest.approx(
        0.8399868247694335, abs=1e-12
    )
    curve_df = evaluation.roc_curve(cases_df, [])
    assert curve_df.count() == evaluation.downsample_curve(curve_df).count() == 59
    assert sorted(
        row.point_no for row in evaluation.downsample_curve(curve_df, 4).collect()
    ) == [0, 19, 38, 58]


def test_approx_auc_is_within_error_bound(spark, data_dir):
    assert_same_rows(
        approx_roc_auc(spark, data_dir),
        run_sql(evaluation_sql.ROC_AUC, data_dir),
        tolerance=0.01,
    )


def test_approx_auc_is_exact_for_scores_too_close_to_bin(spark):
    cases_df = spark.range(100).selectExpr(
        "int(id >= 50) AS actual", "0.3 + id * 1e-12 AS probability"
    )
    assert evaluation.approx_roc_auc(cases_df, []).collect() == [(50, 50, 1.0)]
