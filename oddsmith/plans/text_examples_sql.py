"""DuckDB reference queries for the ``text_examples`` jobs."""

from oddsmith.plans.shared_sql import ENCODED_LINES, SPARSE_VECTOR_COLUMNS

PREPARED_EXAMPLES = f"""
WITH {ENCODED_LINES},
labelled AS (
    SELECT subset, row_id, subset || row_id AS id,
           (dense_rank() OVER (ORDER BY field) = 2)::INT AS label
    FROM valid WHERE place = field_count - 1)
SELECT subset, row_id, label, {SPARSE_VECTOR_COLUMNS}
FROM labelled LEFT JOIN entries USING (id) GROUP BY subset, row_id, label"""

ACTIVE_FEATURES = f"""
WITH {ENCODED_LINES}
SELECT row_id, feature_idx, feature, feature_value
FROM entries JOIN valid ON id = subset || row_id WHERE subset = 'test' AND place = 0"""
