"""Building blocks for the DuckDB SQL that restates the jobs, so that tests can compare the two.

The SQL is written for plainness: it unpivots, self-joins and ranks where the jobs calculate.
"""

from __future__ import annotations

from collections.abc import Sequence

from oddsmith import census

NOT_BLANK = r"regexp_matches(line, '[^\x00-\x20]')"
HAS_NUMBERS = " AND ".join(f"{name} IS NOT NULL" for name in census.NUMERIC_COLUMNS)
IS_COMPLETE = f"{HAS_NUMBERS} AND income IS NOT NULL"
LABEL = f"(income = '{census.HIGH_INCOME}')::INT"
POSITIVE_INCOME_LEVEL = """(
    SELECT DISTINCT income FROM census_records WHERE income IS NOT NULL
    ORDER BY income LIMIT 1 OFFSET 1)"""
DISTINCT_SUBMISSIONS = "(SELECT DISTINCT * FROM intake_records)"
HAS_VALID_PREDICTION = "label IN (0, 1) AND prediction IN (0, 1)"
HAS_VALID_SCORE = "isfinite(score) AND label IN (0, 1)"

CONFUSION_METRICS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    tp / nullif(tp + fn, 0) AS recall,
    (tp + tn) / nullif(tp + fn + fp + tn, 0) AS accuracy,
    tp / nullif(tp + fp, 0) AS precision"""


def trim_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def log_loss_sql(margin: str) -> str:
    against = f"(1 - 2 * label) * {margin}"
    return f"CASE WHEN {against} > 40 THEN {against} ELSE ln(1 + exp({against})) END"


def unpivot_levels_sql(rows: str, columns: Sequence[str]) -> str:
    """The rows, once for each column, with its ``col_name`` and ``level``."""
    each = (
        f"SELECT *, '{name}' AS col_name, coalesce({name}::VARCHAR, '?') AS level FROM {rows}"
        for name in columns
    )
    return "(" + "\n    UNION ALL ".join(each) + ")"


ALL_LINES = """(
    SELECT 'train' AS subset, * FROM train_lines UNION ALL SELECT 'test', * FROM test_lines)"""

# From the line tables: `fields`, the `pieces` of all lines, `invalid` lines and `valid` pieces.
PARSED_LINES = rf"""
fields AS (
    SELECT row_number() OVER (ORDER BY line_no) - 1 AS place,
           {trim_sql("split_part(line, ':', 1)")} AS col_name,
           starts_with({trim_sql("split_part(line, ':', 2)")}, 'continuous') AS continuous
    FROM descriptor_lines WHERE {NOT_BLANK}),
pieces AS (
    SELECT subset, line_id, len(parts)::INT AS field_count, unnest(range(len(parts))) AS place,
           {trim_sql("unnest(parts)")} AS field
    FROM (SELECT *, string_split(regexp_replace(line, '\.$', ''), ',') AS parts
          FROM {ALL_LINES} WHERE {NOT_BLANK})),
invalid AS (
    SELECT DISTINCT subset, line_id, 'field_count' AS reason, field_count,
           NULL::VARCHAR AS bad_column, NULL::VARCHAR AS bad_value
    FROM pieces WHERE field_count != (SELECT count(*) FROM fields)
    UNION ALL
    SELECT subset, line_id, 'bad_number', field_count, min_by(col_name, place), min_by(field, place)
    FROM pieces JOIN fields USING (place)
    WHERE field_count = (SELECT count(*) FROM fields) AND continuous AND NOT coalesce(
        regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(field AS DOUBLE)), FALSE)
    GROUP BY subset, line_id, field_count),
valid AS (
    SELECT *, dense_rank() OVER (PARTITION BY subset ORDER BY line_id) - 1 AS row_id
    FROM pieces JOIN fields USING (place) ANTI JOIN invalid USING (subset, line_id))"""

_CENSUS_ATTRIBUTES = "attributes(place, col_name, continuous) AS (VALUES {})".format(
    ", ".join(
        f"({at}, '{name}', {role})" for at, (name, role) in enumerate(census.ATTRIBUTES)
    )
)

# From `attributes`, `models` and their `levels`: the `plain` slots, and all `slots` in order.
_SLOTS = """
plain AS (
    SELECT model_id, place, col_name, NULL AS level, 0 AS slot, col_name AS feature
    FROM models, attributes WHERE continuous
    UNION ALL
    SELECT model_id, place, col_name, level, row_number() OVER sorted - 2 AS slot,
           col_name || '--' || first_value(level) OVER sorted || ':' || level
    FROM levels JOIN attributes USING (col_name) WHERE NOT continuous
    WINDOW sorted AS (PARTITION BY model_id, col_name ORDER BY level) QUALIFY slot >= 0),
slots AS (
    SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY b, a, slot_a, slot_b) - 1
              AS feature_idx
    FROM (SELECT model_id, place AS a, slot AS slot_a, -1 AS b, 0 AS slot_b, feature FROM plain
          UNION ALL
          SELECT model_id, x.place, x.slot, y.place, y.slot, x.feature || '___' || y.feature
          FROM plain x JOIN plain y USING (model_id) JOIN models USING (model_id)
          WHERE crossed AND x.place < y.place))"""

# From the `cells` of some rows: their `active` plain slots, and all their non-zero `entries`.
_ENTRIES = """
active AS (
    SELECT model_id, id, place, plain.col_name, slot, amount
    FROM cells JOIN plain
      ON cells.col_name = plain.col_name AND cells.level IS NOT DISTINCT FROM plain.level
    WHERE amount != 0),
entries AS (
    SELECT * FROM (
        SELECT model_id, id, place AS a, slot AS slot_a, -1 AS b, 0 AS slot_b,
               amount AS feature_value FROM active
        UNION ALL
        SELECT model_id, id, x.place, x.slot, y.place, y.slot, x.amount * y.amount
        FROM active x JOIN active y USING (model_id, id) WHERE x.place < y.place)
    JOIN slots USING (model_id, a, slot_a, b, slot_b) WHERE feature_value != 0)"""

_ONE_CROSSED_MODEL = "models AS (SELECT 0 AS model_id, TRUE AS crossed)"

CENSUS_LAYOUT = f"""{_CENSUS_ATTRIBUTES}, {_ONE_CROSSED_MODEL},
levels AS (
    SELECT DISTINCT 0 AS model_id, col_name, level
    FROM {unpivot_levels_sql("census_records", census.CATEGORICAL_COLUMNS)}), {_SLOTS}"""

ENCODED_LINES = f"""{PARSED_LINES}, {_ONE_CROSSED_MODEL},
attributes AS (SELECT * FROM fields WHERE place < (SELECT max(place) FROM fields)),
levels AS (SELECT DISTINCT 0 AS model_id, col_name, field AS level FROM valid), {_SLOTS},
cells AS (
    SELECT subset || row_id AS id, col_name, CASE WHEN NOT continuous THEN field END AS level,
           CASE WHEN continuous THEN try_cast(field AS DOUBLE) ELSE 1 END AS amount
    FROM valid), {_ENTRIES}"""

SPARSE_VECTOR_COLUMNS = """
    (SELECT count(*) FROM slots) AS width,
    coalesce(list(feature_idx ORDER BY feature_idx) FILTER (feature_value != 0), [])
        AS feature_idxs,
    coalesce(list(feature_value ORDER BY feature_idx) FILTER (feature_value != 0), [])
        AS feature_values"""


def saved_layouts_sql(only_newest: bool) -> str:
    """The layouts of the saved models, and the ``weights`` of all their slots."""
    which = "ORDER BY model_id DESC LIMIT 1" if only_newest else ""
    return f"""{_CENSUS_ATTRIBUTES},
models AS (SELECT * FROM saved_models {which}),
levels AS (SELECT DISTINCT * FROM saved_levels SEMI JOIN models USING (model_id)), {_SLOTS},
weights AS (
    SELECT DISTINCT model_id, feature_idx, coalesce(weight, 0) AS weight
    FROM slots LEFT JOIN saved_weights USING (model_id, feature_idx))"""


def encode_sql(people: str) -> str:
    """After a layout: the ``entries`` of a query for ``id`` and the census attributes."""
    cells = "\n    UNION ALL ".join(
        f"SELECT id, '{name}' AS col_name, "
        + (
            f"NULL AS level, {name}::DOUBLE"
            if continuous
            else f"coalesce({name}, '?') AS level, 1"
        )
        + " AS amount FROM people"
        for name, continuous in census.ATTRIBUTES
    )
    return f"people AS ({people}), cells AS ({cells}), {_ENTRIES}"


def score_sql(people: str, only_newest: bool = True) -> str:
    """The ``contributions`` to, and the ``scores`` of, some people by the saved models."""
    return f"""{saved_layouts_sql(only_newest)}, {encode_sql(people)},
contributions AS (
    SELECT *, weight * feature_value AS contribution
    FROM entries JOIN weights USING (model_id, feature_idx)),
sums AS (SELECT model_id, id, sum(contribution) AS total FROM contributions GROUP BY ALL),
known AS (
    SELECT model_id, id, count(*) AS known_levels
    FROM cells JOIN levels USING (col_name, level) GROUP BY ALL),
scores AS (
    SELECT *,
           CASE WHEN NOT ({HAS_NUMBERS}) THEN 'missing_number'
                WHEN known_levels = {len(census.CATEGORICAL_COLUMNS)} THEN 'scored'
                ELSE 'unseen_level' END AS status,
           CASE WHEN status = 'scored' THEN intercept + coalesce(total, 0) END AS margin,
           1 / (1 + exp(-margin)) AS probability,
           (probability > threshold)::INT AS prediction
    FROM (SELECT * FROM people, models)
    LEFT JOIN sums USING (model_id, id) LEFT JOIN known USING (model_id, id))"""


def slot_stats_sql(rows: str) -> str:
    """After ``entries``: the ``figures`` of each slot over the ids in a query, zeros included."""
    return f"""
taken AS (SELECT *, count(*) OVER () AS n FROM ({rows})),
centred AS (
    SELECT *, sum(feature_value) OVER (PARTITION BY feature_idx) / n AS centre
    FROM entries JOIN taken USING (id)),
figures AS (
    SELECT feature_idx, slots.feature, count(id) AS nonzero_rows,
           count(*) FILTER (label = 1) AS nonzero_positives,
           coalesce(max(centre), (SELECT max(0) FROM taken)) AS mean,
           CASE WHEN count(id) < max(n) OR min(feature_value) < max(feature_value)
                THEN sqrt((sum((feature_value - centre) ** 2)
                           + (max(n) - count(id)) * max(centre) ** 2) / (max(n) - 1))
                ELSE (SELECT max(0) FROM taken) END AS deviation
    FROM slots LEFT JOIN centred USING (feature_idx) GROUP BY feature_idx, slots.feature)"""


def typed_columns_sql(fields: Sequence[tuple[str, bool]]) -> str:
    """Aggregates that turn a line's ``valid`` pieces into one column for each field."""
    return ", ".join(
        f"(max(field) FILTER (col_name = '{name}'))::{'DOUBLE' if number else 'VARCHAR'} AS {name}"
        for name, number in fields
    )
