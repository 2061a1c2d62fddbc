"""DuckDB reference queries for the jobs in :mod:`quayside.plans.evaluation`."""

from quayside.plans.common_sql import known

_CASES_CTE = f"""
cases AS (
    SELECT DISTINCT *, (probability > 0.5)::INT AS predicted FROM scored_cases
    WHERE actual IN (0, 1) AND {known("probability")} IS NOT NULL
),
counts AS (
    SELECT run_id, candidate, count(*) AS cases,
           count(*) FILTER (actual = 0) AS negatives, count(*) FILTER (actual = 1) AS positives,
           count(*) FILTER (actual = 0 AND predicted = 0) AS tn, count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
           count(*) FILTER (actual = 1 AND predicted = 0) AS fn, count(*) FILTER (actual = 1 AND predicted = 1) AS tp
    FROM cases GROUP BY ALL
)"""

_CURVES_CTE = f"""{_CASES_CTE},
steps AS (
    SELECT run_id, candidate, probability, count(*) FILTER (actual = 0) AS neg, count(*) FILTER (actual = 1) AS pos
    FROM cases GROUP BY ALL
),
corners AS (
    SELECT run_id, candidate, probability, sum(neg) OVER w AS fp, sum(pos) OVER w AS tp FROM steps
    WINDOW w AS (PARTITION BY run_id, candidate ORDER BY probability DESC)
    QUALIFY row_number() OVER w = 1 OR lead([neg, pos]) OVER w IS DISTINCT FROM [neg, pos]
),
points AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, candidate ORDER BY probability DESC) AS point_no FROM corners
    UNION ALL SELECT run_id, candidate, NULL, 0, 0, 0 FROM counts
),
curves AS (
    SELECT run_id, candidate, point_no, probability AS threshold, points.fp, negatives,
           points.fp / negatives AS fpr, points.tp / positives AS tpr
    FROM points JOIN counts USING (run_id, candidate) WHERE negatives > 0 AND positives > 0
),
slots AS (
    SELECT run_id, candidate, slot::INT AS slot, slot * (n - 1) // (least(n, 60) - 1) AS point_no
    FROM (SELECT run_id, candidate, count(*) AS n FROM curves GROUP BY ALL), unnest(range(least(n, 60))) AS _(slot)
),
thinned AS (SELECT * FROM slots JOIN curves USING (run_id, candidate, point_no))"""

CONFUSION_MATRIX = f"""
WITH {_CASES_CTE}
SELECT run_id, candidate, unnest(['tn', 'fp', 'fn', 'tp']) AS cell, unnest([tn, fp, fn, tp]) AS cases,
       unnest([tn, fp, fn, tp]) / counts.cases AS share
FROM counts"""

CLASSIFICATION_METRICS = f"""
WITH {_CASES_CTE}
SELECT run_id, candidate, cases, (tp + tn) / cases AS accuracy, if(tp = 0, 0, tp / (tp + fp)) AS class1_precision,
       if(tp = 0, 0, tp / (tp + fn)) AS class1_recall, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM counts"""

OPERATING_POINT = f"""
WITH {_CASES_CTE}
SELECT run_id, candidate, negatives, positives, fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr
FROM counts"""

BEST_CANDIDATE = f"""
WITH {_CASES_CTE}
SELECT run_id, candidate, (tp + tn) / cases AS accuracy, cases,
       (count(*) OVER (PARTITION BY run_id))::INT AS candidates_compared
FROM counts QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY accuracy DESC, candidate) = 1"""

ROC_AUC = f"""
WITH {_CASES_CTE},
pairs AS (
    SELECT run_id, candidate,
           avg((p.probability > n.probability)::INT + (p.probability = n.probability)::INT / 2) AS auc
    FROM cases p JOIN cases n USING (run_id, candidate) WHERE p.actual = 1 AND n.actual = 0 GROUP BY ALL
)
SELECT run_id, candidate, negatives, positives, auc FROM counts LEFT JOIN pairs USING (run_id, candidate)"""

ROC_CURVE = f"WITH {_CURVES_CTE} SELECT run_id, candidate, point_no, threshold, fpr, tpr FROM curves"

DOWNSAMPLED_ROC_CURVE = f"WITH {_CURVES_CTE} SELECT run_id, candidate, slot, point_no, fpr, tpr FROM thinned"

NEAREST_ROC_POINTS = f"""
WITH {_CURVES_CTE}
SELECT run_id, candidate, target_pct, point_no, fpr, tpr
FROM thinned, unnest([0, 1, 5, 10, 25, 50, 100]) AS _(target_pct)
QUALIFY row_number() OVER (
    PARTITION BY run_id, candidate, target_pct ORDER BY abs(100 * fp - target_pct * negatives), point_no) = 1"""

CV_WINNERS = f"""
WITH {_CASES_CTE},
folds AS (
    SELECT run_id, candidate, combo_no, fold, avg((actual = (probability > 0.5)::INT)::INT) AS accuracy
    FROM (SELECT DISTINCT * FROM cv_cases)
    WHERE actual IN (0, 1) AND {known("probability")} IS NOT NULL AND fold BETWEEN 0 AND 4 GROUP BY ALL
),
scores AS (
    SELECT run_id, candidate, combo_no, avg(accuracy) AS cv_score FROM folds
    GROUP BY run_id, candidate, combo_no HAVING count(*) = 5
)
SELECT scores.*, (count(DISTINCT candidate) OVER (PARTITION BY run_id))::INT AS candidates_compared,
       coalesce(cases, 0) AS test_cases, (tp + tn) / cases AS test_accuracy
FROM scores LEFT JOIN counts USING (run_id, candidate)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(cv_score, 9) DESC, candidate, combo_no) = 1"""
