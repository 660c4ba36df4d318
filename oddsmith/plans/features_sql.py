"""DuckDB reference queries for the ``features`` plans."""

from oddsmith.census import ATTRIBUTE_NAMES, NUMERIC_COLUMNS
from oddsmith.plans.shared_sql import (
    CENSUS_LAYOUT,
    IS_COMPLETE,
    HAS_NUMBERS,
    LABEL,
    POSITIVE_INCOME_LEVEL,
    SPARSE_VECTOR_COLUMNS,
    encode_sql,
    slot_stats_sql,
)

_ENCODED_RECORDS = f"""{CENSUS_LAYOUT},
{encode_sql(f"SELECT record_id AS id, * FROM census_records WHERE {HAS_NUMBERS}")},
widths AS (
    SELECT col_name, count(slot) AS width
    FROM attributes LEFT JOIN plain USING (col_name) GROUP BY col_name)"""

FEATURE_CATALOG = f"WITH {CENSUS_LAYOUT} SELECT feature_idx, feature FROM slots"

DUMMY_CODES = f"""
WITH {_ENCODED_RECORDS}
SELECT id AS record_id, col_name, width AS block_width, slot, amount AS feature_value
FROM active JOIN widths USING (col_name)"""

SELECTED_CROSSES = f"""
WITH {_ENCODED_RECORDS},
pairs AS (
    SELECT id, col_a, col_b, x.width AS width_a, y.width AS width_b
    FROM people, widths x, widths y,
         (VALUES ('education', 'occupation'), ('age', 'workclass'), ('fnlwgt', 'capital_gain'))
         AS chosen(col_a, col_b)
    WHERE x.col_name = col_a AND y.col_name = col_b)
SELECT pairs.id AS record_id, col_a || '___' || col_b AS pair, width_a * width_b AS block_width,
       x.slot * width_b + y.slot AS slot, coalesce(x.amount * y.amount, 0) AS feature_value
FROM pairs LEFT JOIN active x ON x.id = pairs.id AND x.col_name = col_a
           LEFT JOIN active y ON y.id = pairs.id AND y.col_name = col_b"""

CROSSED_VECTORS = f"""
WITH {_ENCODED_RECORDS}
SELECT record_id, {SPARSE_VECTOR_COLUMNS} FROM people LEFT JOIN entries USING (id) GROUP BY record_id"""

_FACTORS = ", ".join(
    (
        f"{name}::DOUBLE AS {name}"
        if name in NUMERIC_COLUMNS
        else f"(coalesce({name}, '?') > min(coalesce({name}, '?')) OVER ())::DOUBLE AS {name}"
    )
    for name in ATTRIBUTE_NAMES
)
_PRODUCTS = ", ".join(
    f"{a} * {b} AS {a}___{b}"
    for idx, b in enumerate(ATTRIBUTE_NAMES)
    for a in ATTRIBUTE_NAMES[:idx]
)
SCALAR_CROSSES = f"""
SELECT record_id, {_PRODUCTS} FROM (SELECT record_id, {_FACTORS} FROM census_records)"""

EMPLOYER_OCCUPATION_SLOTS = """
WITH ranked AS (
    SELECT record_id,
           dense_rank() OVER (ORDER BY coalesce(employer_id::VARCHAR, '?')) - 1 AS employer,
           dense_rank() OVER (ORDER BY coalesce(occupation, '?')) - 1 AS job
    FROM census_records)
SELECT record_id, nullif(employer, 0) - 1 AS employer_slot, nullif(job, 0) - 1 AS occupation_slot,
       employer_slot * max(job) OVER () + occupation_slot AS cross_slot,
       max(employer) OVER () * max(job) OVER () AS cross_width
FROM ranked"""

DENSE_EXAMPLES = f"""
WITH {_ENCODED_RECORDS}
SELECT record_id, subset, row_number() OVER (PARTITION BY subset ORDER BY record_id) - 1 AS row_id,
       (income IS NOT DISTINCT FROM {POSITIVE_INCOME_LEVEL})::INT AS label, features
FROM (SELECT record_id, subset, income, list(coalesce(amount, 0) ORDER BY place, slot) AS features
      FROM (SELECT * FROM people, plain) LEFT JOIN active USING (id, place, slot)
      WHERE income IS NOT NULL GROUP BY record_id, subset, income)"""

FEATURE_STATISTICS = f"""
WITH {_ENCODED_RECORDS},
{slot_stats_sql(f"SELECT id, {LABEL} AS label FROM people WHERE {IS_COMPLETE} AND subset = 'train'")}
SELECT * FROM figures"""

_SCALED_COLUMNS = ", ".join(
    f"""(SELECT CASE WHEN count(DISTINCT {name}) > 1 THEN 1 / stddev_samp({name}) ELSE 0 END
         FROM train) * ({name} - (SELECT coalesce(avg({name}), 0) FROM train)) AS {name}"""
    for name in NUMERIC_COLUMNS
)
SCALED_NUMBERS = f"""
WITH train AS (SELECT * FROM census_records WHERE subset = 'train')
SELECT record_id, subset, {_SCALED_COLUMNS} FROM census_records"""

SCALED_VECTORS = """
WITH elements AS (
    SELECT vec_id, feature_idx, CASE WHEN isfinite(raw) THEN raw::DOUBLE END AS element
    FROM (SELECT vec_id, unnest(range(len(embedding)))::INT AS feature_idx,
                 unnest(embedding) AS raw FROM embeddings)),
figures AS (
    SELECT feature_idx, avg(element) AS mean,
           CASE WHEN count(DISTINCT element) > 1 THEN 1 / stddev_samp(element) ELSE 0 END AS factor
    FROM elements GROUP BY feature_idx)
SELECT vec_id, feature_idx, (element - mean) * factor AS scaled
FROM elements JOIN figures USING (feature_idx)"""
