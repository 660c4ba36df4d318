"""DuckDB SQL for the expected output of each streaming job once all input is processed."""

from oddsmith.census import CATEGORICAL_COLUMNS
from oddsmith.plans.loading_sql import TYPED_ROWS
from oddsmith.plans.shared_sql import (
    CONFUSION_METRICS,
    HAS_VALID_PREDICTION,
    LABEL,
    DISTINCT_SUBMISSIONS,
    score_sql,
    unpivot_levels_sql,
)

TYPED_TRAIN_ROWS = (
    f"SELECT * EXCLUDE (subset) FROM ({TYPED_ROWS}) WHERE subset = 'train'"
)

SUBMISSION_PREDICTIONS = f"""
WITH {score_sql(f"SELECT submission_id AS id, * FROM {DISTINCT_SUBMISSIONS}")}
SELECT submission_id, form_id, status, probability, prediction FROM scores"""

SUBMITTED_LEVELS = f"""
SELECT col_name, level, row_number() OVER (PARTITION BY col_name ORDER BY level) - 1 AS level_idx,
       count(*) AS submissions, count(*) FILTER ({LABEL} = 1) AS positives,
       count(*) FILTER ({LABEL} = 0) AS negatives, min(received_at) AS first_received_at
FROM {unpivot_levels_sql(DISTINCT_SUBMISSIONS, CATEGORICAL_COLUMNS)} GROUP BY col_name, level"""

DAILY_METRICS = f"""
SELECT run_name, make_timestamp(epoch_us(scored_at))::DATE AS scored_on, {CONFUSION_METRICS}
FROM score_log WHERE {HAS_VALID_PREDICTION} GROUP BY run_name, scored_on"""
