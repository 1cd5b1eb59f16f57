"""Reference SQL (DuckDB dialect) for the word jobs of :mod:`sensorflow.plans.text`."""

# Tokens: one trailing CR removed, split on U+0020 only, empty tokens dropped.
TOKENS_CTE = r"""
WITH l AS (
  SELECT path, line_no,
         list_filter(string_split(regexp_replace(line, '\r$', ''), ' '), lambda x: length(x) > 0) AS w
  FROM text_lines
), tokens AS (
  SELECT path, line_no, CAST(generate_subscripts(w, 1) AS INTEGER) AS pos, unnest(w) AS word FROM l
)
"""

WORD_TOKENS_SQL = TOKENS_CTE + "SELECT path, line_no, pos, word FROM tokens"

WORD_COUNT_SQL = TOKENS_CTE + "SELECT word, count(*) AS count FROM tokens GROUP BY word"

RUNNING_WORD_COUNT_SQL = TOKENS_CTE + """
SELECT path, line_no, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY path, line_no, pos) AS running_count
FROM tokens
"""

TOP_WORDS_SQL = TOKENS_CTE + """
, c AS (SELECT word, count(*) AS count FROM tokens GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 20
"""

FREQUENT_WORDS_SQL = TOKENS_CTE + """
, c AS (SELECT word, count(*) AS count FROM tokens GROUP BY word)
SELECT word, count AS count_estimate FROM c WHERE count >= 0.001 * (SELECT count(*) FROM tokens)
"""
