"""DuckDB reference queries for the ``serving`` jobs."""

from oddsmith.census import CATEGORICAL_COLUMNS
from oddsmith.plans.loading_sql import TYPED_ROWS
from oddsmith.plans.shared_sql import (
    LABEL,
    NOT_BLANK,
    DISTINCT_SUBMISSIONS,
    score_sql,
    unpivot_levels_sql,
)

RECORD_PREDICTIONS = f"""
WITH {score_sql("SELECT record_id AS id, * FROM census_records")}
SELECT record_id, {LABEL} AS label, status, probability, prediction FROM scores"""

LINE_PREDICTIONS = f"""
WITH {score_sql(f"SELECT line_id AS id, * FROM ({TYPED_ROWS}) WHERE subset = 'test'")}
SELECT line_id, coalesce(status, 'invalid_line') AS status, probability, prediction
FROM test_lines LEFT JOIN scores USING (line_id) WHERE {NOT_BLANK}"""

_LATEST_SUBMISSIONS = """
    SELECT submission_id AS id, * FROM intake_records WHERE form_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY form_id ORDER BY submitted_at DESC NULLS LAST, submission_id DESC) = 1"""
LATEST_SCORES = f"""
WITH {score_sql(_LATEST_SUBMISSIONS)}
SELECT form_id, submission_id, submitted_at, status, probability, prediction FROM scores"""

UNSEEN_LEVELS = f"""
SELECT model_id, col_name, level, count(*) AS submissions, min(received_at) AS first_received_at
FROM (SELECT * FROM {unpivot_levels_sql(DISTINCT_SUBMISSIONS, CATEGORICAL_COLUMNS)}, saved_models)
ANTI JOIN saved_levels USING (model_id, col_name, level)
GROUP BY model_id, col_name, level"""
