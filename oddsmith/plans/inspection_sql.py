"""DuckDB reference queries for the ``inspection`` plans."""

from oddsmith.plans.shared_sql import (
    IS_COMPLETE,
    CONFUSION_METRICS,
    LABEL,
    DISTINCT_SUBMISSIONS,
    log_loss_sql,
    saved_layouts_sql,
    score_sql,
    slot_stats_sql,
)

_RECORDS = f"SELECT record_id AS id, {LABEL} AS label, * FROM census_records"
_TEST_RECORDS = f"{_RECORDS} WHERE {IS_COMPLETE} AND subset = 'test'"

SAVED_MODEL_METRICS = f"""
WITH {score_sql(_TEST_RECORDS, only_newest=False)}
SELECT model_id, count(*) FILTER (status != 'scored') AS skipped, {CONFUSION_METRICS},
       avg({log_loss_sql("margin")}) AS log_loss
FROM models LEFT JOIN scores USING (model_id) GROUP BY model_id"""

RANKED_WEIGHTS = f"""
WITH {saved_layouts_sql(only_newest=False)}
SELECT model_id, feature_idx, feature, weight,
       row_number() OVER (PARTITION BY model_id ORDER BY weight DESC, feature_idx) AS weight_rank
FROM slots JOIN weights USING (model_id, feature_idx)"""

RANKED_EFFECTS = f"""
WITH {score_sql(_RECORDS)}, {slot_stats_sql("SELECT id, label FROM scores WHERE status = 'scored'")}
SELECT *, row_number() OVER (ORDER BY effect DESC, feature_idx) AS effect_rank
FROM (SELECT feature_idx, feature, weight, coalesce(deviation, 0) AS deviation,
             weight * coalesce(deviation, 0) AS effect
      FROM figures JOIN weights USING (feature_idx) WHERE weight != 0)"""

TOP_REASONS = f"""
WITH {score_sql(f"SELECT submission_id AS id, * FROM {DISTINCT_SUBMISSIONS}")}
SELECT id AS submission_id,
       (row_number() OVER (PARTITION BY id ORDER BY abs(contribution) DESC, feature_idx))::INT
           AS reason_rank,
       feature_idx, feature, feature_value, contribution
FROM contributions JOIN scores USING (id)
WHERE status = 'scored' AND contribution != 0 QUALIFY reason_rank <= 3"""

ABLATED_ATTRIBUTES = f"""
WITH {score_sql(_TEST_RECORDS)},
remaining AS (
    SELECT id, col_name, sum(contribution) AS rest FROM contributions, attributes
    WHERE place NOT IN (a, b) GROUP BY id, col_name),
silenced AS (
    SELECT *, intercept + coalesce(rest, 0) AS new_margin
    FROM (SELECT * FROM scores, attributes WHERE status = 'scored')
    LEFT JOIN remaining USING (id, col_name))
SELECT col_name, count(id) AS records,
       count(*) FILTER ((1 / (1 + exp(-new_margin)) > threshold)::INT != prediction) AS flipped,
       avg({log_loss_sql("new_margin")}) AS log_loss, avg({log_loss_sql("margin")}) AS full_log_loss
FROM attributes LEFT JOIN silenced USING (col_name) GROUP BY col_name"""
