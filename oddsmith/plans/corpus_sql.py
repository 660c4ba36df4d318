"""Equivalent DuckDB SQL for the jobs in ``corpus``."""

WORD_COUNTS = r"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]')) AS word FROM documents)
WHERE word != '' GROUP BY word"""
