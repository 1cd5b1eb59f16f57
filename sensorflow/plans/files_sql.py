"""Reference SQL (DuckDB dialect) for the reading-file jobs of :mod:`sensorflow.plans.files`."""

# Valid distinct file lines: one trailing CR and a leading BOM removed, epoch-second timestamps.
FILE_LINES_CTE = r"""
WITH d AS (SELECT DISTINCT path, line_no, line FROM sensor_files),
c AS (
  SELECT path, line_no, regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS line FROM d
), f AS (
  SELECT *, string_split(line, ',') AS p FROM c
), t AS (
  SELECT *, trim(p[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f1,
            trim(p[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f2,
            trim(p[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f3
  FROM f
), lines AS (
  SELECT path, line_no, line, f1 AS id, CAST(f2 AS BIGINT) AS timestamp, CAST(f2 AS BIGINT) * 1000 AS ts_ms,
         CAST(f3 AS DOUBLE) AS temperature
  FROM t
  WHERE coalesce(len(p) >= 3 AND length(f1) > 0
           AND regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL
           AND regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(TRY_CAST(f3 AS DOUBLE)), false)
)
"""

FILE_READINGS_SQL = FILE_LINES_CTE + """
SELECT path, line_no, id, ts_ms, temperature FROM lines
"""

FILTER_ID_PREFIX_SQL = FILE_LINES_CTE + """
SELECT path, line_no, id, ts_ms, temperature FROM lines WHERE starts_with(id, 'sensor_1')
"""

RUNNING_MIN_BY_SQL = FILE_LINES_CTE + """
, m AS (
  SELECT *, min(temperature) OVER (PARTITION BY id ORDER BY path, line_no, line ROWS UNBOUNDED PRECEDING) AS mt,
         row_number() OVER (PARTITION BY id ORDER BY path, line_no, line) AS n
  FROM lines)
SELECT a.path, a.line_no, a.id,
       (SELECT b.timestamp FROM m b WHERE b.id = a.id AND b.n <= a.n AND b.temperature = a.mt
        ORDER BY b.n LIMIT 1) AS min_timestamp,
       a.mt AS min_temperature
FROM m a
"""

RUNNING_REDUCE_SQL = FILE_LINES_CTE + """
SELECT path, line_no, id,
       timestamp + CASE WHEN row_number() OVER o > 1 THEN 1 ELSE 0 END AS timestamp,
       min(temperature) OVER (o ROWS UNBOUNDED PRECEDING) AS temperature
FROM lines WINDOW o AS (PARTITION BY id ORDER BY path, line_no, line)
"""

READING_TRANSFORM_SQL = FILE_LINES_CTE + """
SELECT path, line_no, id, temperature, CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END AS tag FROM lines
"""

_LAST = """
, last AS (
  SELECT id, temperature FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY path DESC, line_no DESC, line DESC) AS rn
    FROM lines) WHERE rn = 1)
"""

SQL_UPSERT_SQL = FILE_LINES_CTE + _LAST + """
SELECT coalesce(l.id, s.id) AS id, CASE WHEN l.id IS NOT NULL THEN l.temperature ELSE s.temperature END AS temperature
FROM sensor_store s FULL OUTER JOIN last l ON s.id = l.id
"""

STORE_UPSERT_CHANGES_SQL = FILE_LINES_CTE + _LAST + """
SELECT l.id, s.temperature AS old_temperature, l.temperature AS new_temperature,
       CASE WHEN s.id IS NULL THEN 'insert' WHEN s.temperature = l.temperature THEN 'unchanged'
            ELSE 'update' END AS action
FROM last l LEFT JOIN sensor_store s ON s.id = l.id
"""

SEARCH_DOCUMENT_KEYS_SQL = FILE_LINES_CTE + """
SELECT path, line_no, arg_max(id, line) AS id, CAST(arg_max(timestamp, line) AS VARCHAR) AS ts
FROM lines GROUP BY path, line_no
"""

SEARCH_DOCUMENTS_SQL = FILE_LINES_CTE + """
SELECT path, line_no, arg_max(id, line) AS id, CAST(arg_max(timestamp, line) AS VARCHAR) AS ts,
       CAST(arg_max(temperature, line) AS VARCHAR) AS temp
FROM lines GROUP BY path, line_no
"""

# All stored lines, copies included, numbered in one order as if they stood in one file.
LARGE_FILE_SQL = FILE_LINES_CTE + """
, every AS (SELECT row_number() OVER (ORDER BY path, line_no, line) AS file_line, path, line_no,
                   regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '') AS line FROM sensor_files)
SELECT file_line, id, timestamp, temperature
FROM every JOIN (SELECT DISTINCT path, line_no, line, id, timestamp, temperature FROM lines) USING (path, line_no, line)
"""
