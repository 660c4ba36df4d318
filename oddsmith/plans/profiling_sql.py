"""DuckDB reference queries for the ``profiling`` plans."""

from oddsmith.census import (
    ATTRIBUTE_NAMES,
    CATEGORICAL_COLUMNS,
    GROUP_COLUMNS,
    NUMERIC_COLUMNS,
    TARGET_COLUMN,
)
from oddsmith.plans.shared_sql import LABEL, POSITIVE_INCOME_LEVEL, unpivot_levels_sql

CATEGORY_LEVELS = f"""
SELECT col_name, level, row_number() OVER (PARTITION BY col_name ORDER BY level) - 1 AS level_idx
FROM {unpivot_levels_sql("census_records", [*CATEGORICAL_COLUMNS, TARGET_COLUMN, *GROUP_COLUMNS])}
GROUP BY col_name, level"""

LEVEL_COVERAGE = f"""
SELECT col_name, level,
       count(*) FILTER (subset = 'train') AS train_rows,
       count(*) FILTER (subset = 'test') AS test_rows,
       CASE WHEN count(DISTINCT subset) = 2 THEN 'both' ELSE min(subset) || '_only' END AS coverage,
       level = min(level) OVER (PARTITION BY col_name) AS is_baseline
FROM {unpivot_levels_sql("census_records", [*CATEGORICAL_COLUMNS, *GROUP_COLUMNS])}
WHERE subset IN ('train', 'test') GROUP BY col_name, level"""

BLOCK_WIDTHS = f"""
WITH sizes AS (
    SELECT col_name, count(DISTINCT level) AS levels
    FROM {unpivot_levels_sql("census_records", [*CATEGORICAL_COLUMNS, *GROUP_COLUMNS])} GROUP BY col_name),
widths AS (
    SELECT col_name, place, coalesce(levels - 1, (col_name IN {NUMERIC_COLUMNS})::INT) AS width
    FROM unnest({[*ATTRIBUTE_NAMES, *GROUP_COLUMNS]}) WITH ORDINALITY AS named(col_name, place)
    LEFT JOIN sizes USING (col_name)),
blocks AS (
    SELECT col_name AS col_a, NULL AS col_b, width, place AS a, 0 AS b FROM widths
    UNION ALL
    SELECT x.col_name, y.col_name, x.width * y.width, x.place, y.place
    FROM widths x JOIN widths y ON x.place < y.place)
SELECT (row_number() OVER (ORDER BY b, a) - 1)::INT AS block_idx, col_a, col_b, width,
       (sum(width) OVER (ORDER BY b, a) - width)::BIGINT AS first_slot
FROM blocks"""

LABELLED_RECORDS = f"""
SELECT record_id, subset, income,
       CASE WHEN income = {POSITIVE_INCOME_LEVEL} THEN 1 WHEN income IS NOT NULL THEN 0 END AS label
FROM census_records"""

CLASS_COUNTS = f"""
SELECT subset, class AS label, count(*) FILTER (label = class) AS records,
       records / count(*) AS share,
       ['minority', 'equal', 'majority'][sign(2 * records - count(*)) + 2] AS class_role
FROM ({LABELLED_RECORDS}), (VALUES (0), (1)) AS classes(class)
WHERE income IS NOT NULL GROUP BY subset, class"""

LEVEL_LOG_ODDS = f"""
SELECT *, log_odds - first_value(log_odds) OVER (PARTITION BY col_name ORDER BY level) AS weight
FROM (SELECT col_name, level, count(*) AS records, sum({LABEL})::BIGINT AS positives,
             ln(nullif(positives, 0) / nullif(records - positives, 0)) AS log_odds
      FROM {unpivot_levels_sql("census_records", CATEGORICAL_COLUMNS)}
      WHERE subset = 'train' AND income IS NOT NULL GROUP BY col_name, level)"""
