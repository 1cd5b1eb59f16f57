"""Reference SQL (DuckDB dialect) for the socket-line jobs of :mod:`sensorflow.plans.socket`."""

# Valid tick lines: KEY-millis, nothing trimmed.
TICKS_CTE = r"""
WITH s AS (SELECT seq, arrival_ts, line, string_split(line, '-') AS p FROM socket_lines WHERE feed = 'ticks'),
ticks AS (
  SELECT seq, arrival_ts, p[1] AS key, CAST(p[2] AS BIGINT) AS ts_ms, epoch_us(arrival_ts) AS arrival_us
  FROM s
  WHERE coalesce(len(p) >= 2 AND length(p[1]) > 0 AND regexp_full_match(p[2], '[+-]?[0-9]+')
                 AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL, false)
)
"""

# Valid letter lines: LETTER_millis, the key before the first underscore.
LETTERS_CTE = r"""
WITH s AS (SELECT seq, arrival_ts, line, strpos(line, '_') AS u FROM socket_lines WHERE feed = 'letters'),
letters AS (
  SELECT seq, arrival_ts, substr(line, 1, u - 1) AS key, CAST(substr(line, u + 1) AS BIGINT) AS ts_ms
  FROM s
  WHERE u > 1 AND regexp_full_match(substr(line, u + 1), '[+-]?[0-9]+')
        AND TRY_CAST(substr(line, u + 1) AS BIGINT) IS NOT NULL
)
"""

# Valid probe lines: exactly three trimmed underscore fields.
PROBES_CTE = r"""
WITH s AS (SELECT seq, arrival_ts, string_split(line, '_') AS p FROM socket_lines WHERE feed = 'probes'),
t AS (
  SELECT seq, arrival_ts, p,
         trim(p[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f1,
         trim(p[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f2,
         trim(p[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f3
  FROM s),
probes AS (
  SELECT seq, arrival_ts, f1 AS id, CAST(f2 AS BIGINT) AS ts_ms, CAST(f3 AS DOUBLE) AS temperature FROM t
  WHERE coalesce(len(p) = 3 AND length(f1) > 0 AND regexp_full_match(f2, '[+-]?[0-9]+')
                 AND TRY_CAST(f2 AS BIGINT) IS NOT NULL
                 AND regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(f3 AS DOUBLE)), false)
)
"""

_PERIODIC = """
, per_tick AS (SELECT arrival_us // 5000000 AS tick, max(ts_ms) AS m FROM ticks GROUP BY 1)
, marks AS (SELECT tick, max(m) OVER (ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000 AS wm
            FROM per_tick)
, periodic AS (SELECT t.*, k.wm AS watermark_ms FROM ticks t JOIN marks k ON t.arrival_us // 5000000 = k.tick)
"""

PARSE_KEY_TIMESTAMP_SQL = TICKS_CTE + "SELECT seq, arrival_ts, key, ts_ms FROM ticks"

PARSE_UNDERSCORE_READINGS_SQL = PROBES_CTE + "SELECT seq, arrival_ts, id, ts_ms, temperature FROM probes"

WATERMARK_PERIODIC_SQL = TICKS_CTE + _PERIODIC + """
SELECT seq, key, ts_ms, watermark_ms, coalesce(ts_ms <= watermark_ms, false) AS late FROM periodic
"""


def _prior_policy(cte: str, source: str, value: str) -> str:
    return cte + f"""
, w AS (SELECT *, max({value}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms
        FROM {source})
SELECT seq, key, ts_ms, watermark_ms, coalesce(ts_ms <= watermark_ms, false) AS late FROM w
"""


WATERMARK_BOUNDED_SQL = _prior_policy(TICKS_CTE, "ticks", "ts_ms - 5000000")
WATERMARK_ASCENDING_SQL = _prior_policy(TICKS_CTE, "ticks", "ts_ms - 1")
WATERMARK_PUNCTUATED_SQL = _prior_policy(TICKS_CTE, "ticks", "CASE WHEN key = 'A' THEN ts_ms - 1000 END")
WATERMARK_SOURCE_ASSIGNED_SQL = _prior_policy(LETTERS_CTE, "letters", "ts_ms - 1000")

LATE_DATA_DROP_SQL = TICKS_CTE + _PERIODIC + """
SELECT seq, key, ts_ms, ts_ms - (ts_ms % 5000) AS window_start, watermark_ms
FROM periodic WHERE watermark_ms >= ts_ms - (ts_ms % 5000) + 4999
"""

LATE_ROWS_BY_POLICY_SQL = TICKS_CTE + _PERIODIC + """
, all_marks AS (
  SELECT ts_ms, ts_ms - (ts_ms % 5000) AS ws,
         watermark_ms AS periodic,
         max(ts_ms) OVER o - 5000000 AS bounded,
         max(ts_ms) OVER o - 1 AS ascending,
         max(CASE WHEN key = 'A' THEN ts_ms - 1000 END) OVER o AS punctuated
  FROM periodic WINDOW o AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
, u AS (
  SELECT 'periodic' AS policy, ts_ms, ws, periodic AS wm FROM all_marks
  UNION ALL SELECT 'bounded', ts_ms, ws, bounded FROM all_marks
  UNION ALL SELECT 'ascending', ts_ms, ws, ascending FROM all_marks
  UNION ALL SELECT 'punctuated', ts_ms, ws, punctuated FROM all_marks)
SELECT policy, count(*) AS lines,
       CAST(sum(CASE WHEN ts_ms <= wm THEN 1 ELSE 0 END) AS BIGINT) AS late_lines,
       CAST(sum(CASE WHEN wm >= ws + 4999 THEN 1 ELSE 0 END) AS BIGINT) AS dropped_lines
FROM u GROUP BY policy
"""

LETTER_WINDOW_COUNT_SQL = LETTERS_CTE + """
, w AS (SELECT *, max(ts_ms - 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
        FROM letters)
SELECT key, ts_ms - (ts_ms % 5000) AS window_start, ts_ms - (ts_ms % 5000) + 5000 AS window_end, count(*) AS events
FROM w WHERE NOT coalesce(wm >= ts_ms - (ts_ms % 5000) + 4999, false)
GROUP BY 1, 2, 3
"""

WATERMARK_WINDOW_SUM_SQL = TICKS_CTE + _PERIODIC + """
SELECT key, ts_ms - (ts_ms % 5000) AS window_start, ts_ms - (ts_ms % 5000) + 5000 AS window_end,
       CAST(sum(ts_ms) AS BIGINT) AS ts_sum, count(*) AS rows
FROM periodic WHERE NOT coalesce(watermark_ms >= ts_ms - (ts_ms % 5000) + 4999, false)
GROUP BY 1, 2, 3
"""

SESSION_WINDOW_SQL = PROBES_CTE + """
, g AS (SELECT *, lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, seq) AS prev FROM probes)
, sessions AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 500 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sess FROM g)
SELECT id, min(ts_ms) AS session_start, max(ts_ms) + 500 AS session_end, count(*) AS readings,
       min(ts_ms) + count(*) - 1 AS ts_value, sum(temperature) AS temperature_sum
FROM sessions GROUP BY id, sess
"""


def _event_windows(size: int, slide: int) -> str:
    return PROBES_CTE + f"""
, w AS (SELECT id, ts_ms, temperature,
               unnest(range((CAST(floor((ts_ms - {size}) / {slide}) AS BIGINT) + 1) * {slide},
                            ts_ms - (ts_ms % {slide}) + 1, {slide})) AS window_start
        FROM probes)
SELECT id, window_start, window_start + {size} AS window_end, count(*) AS readings,
       min(ts_ms) + count(*) - 1 AS ts_value, sum(temperature) AS temperature_sum
FROM w GROUP BY id, window_start
"""


WINDOW_EVENT_TUMBLING_REDUCE_SQL = _event_windows(2000, 2000)
WINDOW_EVENT_SLIDING_REDUCE_SQL = _event_windows(5000, 2000)

# One batch for each hour of arrival. The markers' highest time, less a second, closes windows; a line is
# dropped if its window was closed two batches before.
MARKER_WINDOW_SUM_SQL = TICKS_CTE + """
, hours AS (SELECT hour, row_number() OVER (ORDER BY hour) AS n
            FROM (SELECT DISTINCT date_trunc('hour', arrival_ts) AS hour FROM socket_lines WHERE feed = 'ticks'))
, numbered AS (SELECT n, key, ts_ms, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start
               FROM ticks JOIN hours ON hour = date_trunc('hour', arrival_ts) WHERE ts_ms <= 253402300799999)
, marks AS (SELECT n, greatest(0, coalesce(max(max(ts_ms) FILTER (key = 'A')) OVER (ORDER BY n) - 1000, 0)) AS w
            FROM (SELECT hours.n, key, ts_ms FROM hours LEFT JOIN numbered USING (n)) GROUP BY n)
SELECT key, window_start, window_start + 5000 AS window_end, CAST(sum(ts_ms) AS BIGINT) AS ts_sum, count(*) AS lines
FROM numbered LEFT JOIN marks ON marks.n = numbered.n - 2
WHERE window_start + 5000 > coalesce(w, 0) AND window_start + 5000 <= (SELECT max(w) FROM marks)
GROUP BY key, window_start
"""
