"""DuckDB reference queries for the ``evaluation`` plans."""

from oddsmith.census import CATEGORICAL_COLUMNS
from oddsmith.plans.shared_sql import (
    CONFUSION_METRICS,
    HAS_VALID_PREDICTION,
    HAS_VALID_SCORE,
    unpivot_levels_sql,
)


def _rank_sum_auc_sql(source: str, group_by: str, score_col: str) -> str:
    """Build a query for ROC AUC per group using the rank-sum formula (Mann and Whitney, 1947)."""
    return f"""
    SELECT {group_by}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
           (sum(mid_rank * label) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY {score_col})
                    + (count(*) OVER (PARTITION BY {group_by}, {score_col}) - 1) / 2 AS mid_rank FROM {source})
    GROUP BY {group_by}"""


RUN_METRICS = f"""
SELECT run_name, count(*) - count(*) FILTER ({HAS_VALID_PREDICTION}) AS skipped,
       count(*) FILTER ({HAS_VALID_PREDICTION} AND label = 1) AS positives,
       count(*) FILTER ({HAS_VALID_PREDICTION} AND label = 0) AS negatives, {CONFUSION_METRICS}
FROM score_log GROUP BY run_name"""

CORRECT_BY_CLASS = f"SELECT run_name, positives, negatives, tp, tn FROM ({RUN_METRICS})"

MISCLASSIFIED_ROWS = f"""
SELECT score_id, run_name, ['false_positive', 'false_negative'][label + 1] AS error_kind,
       count(*) AS copies, record_id, age, occupation, employer_id
FROM score_log LEFT JOIN census_records USING (record_id)
WHERE {HAS_VALID_PREDICTION} AND label != prediction GROUP BY ALL"""

ROC_AUCS = f"""
SELECT run_name, coalesce(by_score.positives, 0) AS positives,
       coalesce(by_score.negatives, 0) AS negatives,
       by_score.auc AS auc_score, by_vote.auc AS auc_prediction
FROM (SELECT DISTINCT run_name FROM score_log)
LEFT JOIN ({_rank_sum_auc_sql(f"score_log WHERE {HAS_VALID_SCORE}", "run_name", "score")}) AS by_score
    USING (run_name)
LEFT JOIN ({_rank_sum_auc_sql(f"score_log WHERE {HAS_VALID_PREDICTION}", "run_name", "prediction")}) AS by_vote
    USING (run_name)"""

_THRESHOLDS = f"""(
    SELECT DISTINCT run_name, score AS threshold,
           (sum(label) OVER falling)::BIGINT AS tp, (sum(1 - label) OVER falling)::BIGINT AS fp,
           (sum(label) OVER run)::BIGINT AS positives,
           (sum(1 - label) OVER run)::BIGINT AS negatives
    FROM score_log WHERE {HAS_VALID_SCORE}
    WINDOW run AS (PARTITION BY run_name), falling AS (run ORDER BY score DESC))"""

ROC_CURVES = f"""
SELECT run_name, threshold, tp, fp, tp / nullif(positives, 0) AS recall,
       fp / nullif(negatives, 0) AS false_positive_rate, tp / (tp + fp) AS precision
FROM {_THRESHOLDS}"""

BEST_THRESHOLDS = f"""
SELECT run_name, threshold, tp, positives - tp AS fn, fp, negatives - fp AS tn,
       (tp / positives + tn / negatives) / 2 AS balanced_accuracy
FROM {_THRESHOLDS} WHERE positives > 0 AND negatives > 0
QUALIFY row_number() OVER (
    PARTITION BY run_name ORDER BY tp * negatives - fp * positives DESC, threshold DESC) = 1"""

CALIBRATION_BINS = f"""
SELECT run_name, least(floor(10 * score), 9)::INT AS band, count(*) AS examples,
       sum(label)::BIGINT AS positives, avg(score) AS mean_score, avg(label) AS positive_rate
FROM score_log WHERE {HAS_VALID_SCORE} AND score BETWEEN 0 AND 1 GROUP BY run_name, band"""

_SCORES_WITH_RECORDS = "score_log JOIN census_records USING (record_id)"

LEVEL_METRICS = f"""
SELECT run_name, col_name, level, {CONFUSION_METRICS}
FROM {unpivot_levels_sql(_SCORES_WITH_RECORDS, CATEGORICAL_COLUMNS)}
WHERE {HAS_VALID_PREDICTION} GROUP BY run_name, col_name, level"""

EMPLOYER_AUCS = _rank_sum_auc_sql(
    f"{_SCORES_WITH_RECORDS} WHERE {HAS_VALID_SCORE} AND employer_id IS NOT NULL",
    "run_name, employer_id",
    "score",
)

RUN_AGREEMENT = f"""
WITH latest AS (
    SELECT *, prediction = label AS hit FROM score_log WHERE {HAS_VALID_PREDICTION}
    QUALIFY row_number() OVER (
        PARTITION BY run_name, record_id ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT a.run_name AS run_a, b.run_name AS run_b, count(*) AS shared,
       count(*) FILTER (a.hit AND b.hit) AS both_right,
       count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
       count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right,
       count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
       count(*) FILTER (a.prediction != b.prediction) AS disagreements
FROM latest a JOIN latest b USING (record_id) WHERE a.run_name < b.run_name GROUP BY ALL"""

CODER_PRECISION = """
SELECT coder, count(*) FILTER (predicted IS NOT NULL AND actual IS NOT NULL) AS checked,
       count(*) - checked AS skipped, count(*) FILTER (predicted = actual) AS correct,
       correct / nullif(checked, 0) AS precision
FROM coding_checks GROUP BY coder"""

CLASS_METRICS = """
WITH checked AS (SELECT * FROM coding_checks WHERE predicted IS NOT NULL AND actual IS NOT NULL),
classes AS (
    SELECT coder, actual AS class_name FROM checked UNION SELECT coder, predicted FROM checked),
mistakes AS (
    SELECT coder, actual AS class_name, predicted AS mistaken_for
    FROM checked WHERE predicted != actual GROUP BY coder, actual, predicted
    QUALIFY row_number() OVER (PARTITION BY coder, actual ORDER BY count(*) DESC, predicted) = 1)
SELECT coder, class_name, count(*) FILTER (actual = class_name) AS actual_rows,
       count(*) FILTER (predicted = class_name) AS predicted_rows,
       count(*) FILTER (actual = class_name AND predicted = class_name) AS correct,
       correct / nullif(actual_rows, 0) AS recall, correct / nullif(predicted_rows, 0) AS precision,
       mistaken_for
FROM classes JOIN checked USING (coder) LEFT JOIN mistakes USING (coder, class_name)
GROUP BY coder, class_name, mistaken_for"""
