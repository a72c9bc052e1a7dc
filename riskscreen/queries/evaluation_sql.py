"""DuckDB reference SQL for the model evaluation queries."""

from riskscreen.queries.preparation_sql import PREPARED_FEATURES
from riskscreen.queries.scoring_sql import (
    FOREST_IN_STAGE,
    FOREST_SCORES,
    PRODUCTION_VERSION,
)
from riskscreen.queries.training_sql import CLASSIFICATION_METRICS

# isfinite is needed because Parquet statistics exclude NaN, which can make DuckDB skip the range predicates.
CASES = """(
SELECT DISTINCT *, CASE greatest(p0, p1, p2) WHEN p0 THEN 0 WHEN p1 THEN 1 ELSE 2 END AS predicted
FROM eval_scores
WHERE clase IN (0, 1, 2) AND p0 BETWEEN 0 AND 1 AND p1 BETWEEN 0 AND 1 AND p2 BETWEEN 0 AND 1
    AND isfinite(p0 + p1 + p2))"""

CONFUSION_MATRIX = f"""
WITH cells AS (
    SELECT *, unnest([0, 1, 2]) AS predicted FROM (SELECT DISTINCT run_id, unnest([0, 1, 2]) AS clase FROM {CASES})
)
SELECT run_id, clase, predicted, count(case_id) AS n,
    n / nullif(sum(n) OVER (PARTITION BY run_id, clase), 0) AS class_share
FROM cells LEFT JOIN {CASES} USING (run_id, clase, predicted) GROUP BY run_id, clase, predicted"""

PRECISION_RECALL = f"""
SELECT run_id, k AS clase, support, n_predicted, n_correct, n_correct / nullif(n_predicted, 0) AS "precision",
    n_correct / nullif(support, 0) AS recall, 2 * n_correct / nullif(support + n_predicted, 0) AS f1
FROM (
    SELECT run_id, k, count(*) FILTER (clase = k) AS support, count(*) FILTER (predicted = k) AS n_predicted,
        count(*) FILTER (clase = k AND predicted = k) AS n_correct
    FROM (SELECT *, unnest([0, 1, 2]) AS k FROM {CASES}) GROUP BY run_id, k)"""

AUC_PER_CLASS = f"""
WITH ranked AS (
    SELECT run_id, k, clase = k AS positive,
        rank() OVER (PARTITION BY run_id, k ORDER BY score)
            + (count(*) OVER (PARTITION BY run_id, k, score) - 1) / 2 AS midrank
    FROM (SELECT *, unnest([0, 1, 2]) AS k, unnest([p0, p1, p2]) AS score FROM {CASES})
)
SELECT run_id, k AS clase, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
    (sum(midrank) FILTER (positive) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY run_id, k"""

RUN_METRICS = f"""
SELECT run_id, n, round_even(COLUMNS(* EXCLUDE (run_id, n)) * 1e4, 0) / 1e4 FROM (
    SELECT run_id, sum(support)::BIGINT AS n, sum(n_correct) / n AS accuracy, avg(f1) AS f1_macro,
        sum(f1 * support) / n AS f1_weighted, CASE WHEN count(auc) = 3 THEN avg(auc) END AS auc_roc_macro,
        {", ".join(f"max(f1) FILTER (clase = {k}) AS f1_clase{k}" for k in range(3))}
    FROM ({PRECISION_RECALL}) JOIN ({AUC_PER_CLASS}) USING (run_id, clase) GROUP BY run_id)"""

METRICS_BY_ZONE = f"""
SELECT z.*, recall_clase2, whole.f1_macro AS f1_macro_run
FROM ({CLASSIFICATION_METRICS.format(groups="run_id, zona", cases=CASES)}) AS z
JOIN ({CLASSIFICATION_METRICS.format(groups="run_id", cases=CASES)}) AS whole ON whole.run_id = z.run_id
JOIN (
    SELECT run_id, zona, avg((predicted = 2)::INTEGER) FILTER (clase = 2) AS recall_clase2
    FROM {CASES} GROUP BY run_id, zona
) AS r ON r.run_id = z.run_id AND r.zona IS NOT DISTINCT FROM z.zona"""

THRESHOLD_SWEEP = f"""
SELECT run_id, threshold_pct,
    count(*) FILTER (p2 >= threshold_pct / 100 AND clase = 2) AS tp,
    count(*) FILTER (p2 >= threshold_pct / 100 AND clase <> 2) AS fp,
    count(*) FILTER (p2 < threshold_pct / 100 AND clase = 2) AS fn,
    count(*) FILTER (p2 < threshold_pct / 100 AND clase <> 2) AS tn,
    tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
    tp / nullif(tp + fp, 0) AS "precision"
FROM (SELECT *, unnest(range(5, 100, 5))::INTEGER AS threshold_pct FROM {CASES})
GROUP BY run_id, threshold_pct"""

PAIRED_COMPARISON = f"""
WITH answers AS (SELECT *, predicted = clase AS correct FROM {CASES})
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_common,
    count(*) FILTER (a.predicted = b.predicted) AS n_agree,
    count(*) FILTER (a.correct AND b.correct) AS both_right,
    count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
    count(*) FILTER (NOT a.correct AND b.correct) AS only_b_right,
    count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong
FROM answers AS a JOIN answers AS b ON a.case_id = b.case_id AND a.run_id < b.run_id GROUP BY 1, 2"""

PREDICTED_FEATURES = (
    f"({FOREST_SCORES.format(rows=PREPARED_FEATURES, version=PRODUCTION_VERSION)})"
)

REVALIDATION = f"""
SELECT *, f1_macro < f1_recorded - 0.05 AS degraded FROM (
    SELECT *, coalesce({FOREST_IN_STAGE.format(column="f1", stage="Production")}, 0) AS f1_recorded
    FROM ({CLASSIFICATION_METRICS.format(groups="survey_year", cases=PREDICTED_FEATURES)}))"""
