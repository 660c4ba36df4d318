"""DuckDB reference queries for the ``loading`` plans."""

from oddsmith import census
from oddsmith.plans.shared_sql import (
    ALL_LINES,
    NOT_BLANK,
    PARSED_LINES,
    typed_columns_sql,
)

STACKED_LINES = f"SELECT * FROM {ALL_LINES}"

NON_BLANK_LINES = f"SELECT * FROM {ALL_LINES} WHERE {NOT_BLANK}"

LINES_WITHOUT_TERMINATOR = rf"""
SELECT subset, line_id, regexp_replace(line, '\.$', '') AS line FROM ({NON_BLANK_LINES})"""

NUMBERED_FIELDS = f"""
WITH {PARSED_LINES}
SELECT line_id, place::INT AS field_idx, field FROM pieces WHERE subset = 'test'"""

NUMBERED_LINES = f"""
SELECT subset, line_id, row_number() OVER (PARTITION BY subset ORDER BY line_id) - 1 AS row_id, line
FROM ({NON_BLANK_LINES})"""

TYPED_ROWS = f"""
WITH {PARSED_LINES}
SELECT subset, line_id, {typed_columns_sql([*census.ATTRIBUTES, (census.TARGET_COLUMN, False)])}
FROM valid GROUP BY subset, line_id"""

CONTINUOUS_FIELDS = (
    f"SELECT subset, line_id, {', '.join(census.NUMERIC_COLUMNS)} FROM ({TYPED_ROWS})"
)

INVALID_LINES = f"WITH {PARSED_LINES} SELECT * FROM invalid"
