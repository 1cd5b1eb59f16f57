"""Reference SQL (DuckDB dialect) for the topic jobs, used by the tests as an independent check.

Each constant computes the same rows as the job of the same name in
:mod:`sensorflow.plans.feed`, over views named after the stored tables.
"""

from sensorflow.plans.files_sql import FILE_LINES_CTE

# Valid readings of the topic: trimmed comma fields, integer timestamp, finite decimal temperature.
FEED_PARSED_CTE = r"""
WITH f AS (
  SELECT kafka_partition, kafka_offset, arrival_ts, msg_key, value,
         string_split(value, ',') AS p
  FROM sensor_feed
), t AS (
  SELECT *, trim(p[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f1,
            trim(p[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f2,
            trim(p[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f3
  FROM f
), parsed AS (
  SELECT *,
         coalesce(len(p) >= 3 AND length(f1) > 0
           AND regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL
           AND regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(TRY_CAST(f3 AS DOUBLE)), false) AS valid
  FROM t
), readings AS (
  SELECT kafka_partition, kafka_offset, arrival_ts, msg_key, f1 AS id,
         CAST(f2 AS BIGINT) AS ts_ms, CAST(f3 AS DOUBLE) AS temperature,
         epoch_us(arrival_ts) AS arrival_us
  FROM parsed WHERE valid
)
"""

KEYED_SUM_SQL = FEED_PARSED_CTE + """
SELECT id, sum(temperature) AS temperature_sum, count(*) AS readings
FROM readings GROUP BY id
"""

LATEST_READING_STATE_SQL = FEED_PARSED_CTE + """
SELECT id, ts_ms, temperature, arrival_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY id
            ORDER BY arrival_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
  FROM readings) WHERE rn = 1
"""

PARSE_READINGS_SQL = FEED_PARSED_CTE + """
SELECT kafka_partition, kafka_offset, valid,
       CASE WHEN valid THEN f1 END AS id,
       CASE WHEN valid THEN CAST(f2 AS BIGINT) END AS ts_ms,
       CASE WHEN valid THEN CAST(f3 AS DOUBLE) END AS temperature
FROM parsed
"""

PARSE_KEY_VALUE_SQL = FEED_PARSED_CTE + r"""
SELECT kafka_partition, kafka_offset, f1 AS key, CAST(f2 AS DOUBLE) AS number
FROM parsed
WHERE len(p) >= 2 AND length(f1) > 0
  AND regexp_full_match(f2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(f2 AS DOUBLE))
"""

QUARANTINE_INVALID_MESSAGES_SQL = FEED_PARSED_CTE + """
SELECT kafka_partition, kafka_offset, arrival_ts, msg_key, value FROM parsed WHERE NOT valid
"""

DEDUP_REDELIVERED_READINGS_SQL = FEED_PARSED_CTE + """
SELECT id, ts_ms, temperature, kafka_partition, kafka_offset, arrival_ts, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY id, ts_ms, temperature
                               ORDER BY arrival_ts, kafka_partition, kafka_offset) AS rn,
            count(*) OVER (PARTITION BY id, ts_ms, temperature) AS copies
  FROM readings) WHERE rn = 1
"""

PRODUCER_QUALITY_BY_KEY_SQL = FEED_PARSED_CTE + """
SELECT msg_key, count(*) AS messages, sum(CAST(valid AS BIGINT)) AS valid_messages,
       count(*) - sum(CAST(valid AS BIGINT)) AS invalid_messages,
       count(*) - count(DISTINCT value) AS repeated_messages,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM parsed GROUP BY msg_key
"""

SENSOR_DAILY_SUMMARY_SQL = FEED_PARSED_CTE + """
SELECT id, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS day,
       count(*) AS readings, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM readings GROUP BY 1, 2
"""

ROUTE_BY_THRESHOLD_SQL = FEED_PARSED_CTE + """
SELECT kafka_partition, kafka_offset, id, ts_ms, temperature,
       CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END AS tag
FROM readings
"""

INGEST_READINGS_SQL = FEED_PARSED_CTE + """
SELECT kafka_partition, kafka_offset, arrival_ts, id, ts_ms, make_timestamp(ts_ms * 1000) AS event_time,
       temperature
FROM readings
"""

WINDOW_SLIDING_MIN_SQL = FEED_PARSED_CTE + """
, w AS (
  SELECT id, temperature, unnest(range(
           (CAST(floor((arrival_us - 5000000) / 3000000) AS BIGINT) + 1) * 3000000,
           arrival_us - (arrival_us % 3000000) + 1, 3000000)) AS s
  FROM readings)
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end,
       min(temperature) AS min_temperature
FROM w GROUP BY id, s
"""

PROCESSING_TIME_WINDOW_SQL = FEED_PARSED_CTE + """
, w AS (SELECT *, arrival_us - (arrival_us % 5000000) AS s FROM readings)
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end,
       min(temperature) AS min_temperature,
       arg_max(ts_ms, (arrival_us, kafka_partition, kafka_offset)) AS last_timestamp
FROM w GROUP BY id, s
"""

# Windows of 5 s that begin every 5 s, and those that begin every 3 s.
LIVE_WINDOWS_SQL = f"""
SELECT *, 5 AS every_seconds FROM ({PROCESSING_TIME_WINDOW_SQL})
UNION ALL BY NAME
SELECT *, 3 AS every_seconds FROM ({WINDOW_SLIDING_MIN_SQL})
"""

_NUMBERED = """
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_ts, kafka_partition, kafka_offset) AS n
  FROM readings)
"""

COUNT_WINDOW_TUMBLING_MIN_SQL = FEED_PARSED_CTE + _NUMBERED + """
SELECT id, (n - 1) // 5 + 1 AS group_no, min(temperature) AS min_temperature
FROM numbered GROUP BY 1, 2 HAVING count(*) = 5
"""

COUNT_WINDOW_SLIDING_SUM_SQL = FEED_PARSED_CTE + _NUMBERED + """
SELECT id, reading_no, temperature_sum, readings FROM (
  SELECT id, n AS reading_no,
         sum(temperature) OVER (PARTITION BY id ORDER BY n ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS temperature_sum,
         count(*) OVER (PARTITION BY id ORDER BY n ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS readings
  FROM numbered) WHERE reading_no % 2 = 0
"""

_EVENT_ORDERED = """
, ev AS (
  SELECT *, lag(temperature) OVER o AS prev_t, lag(ts_ms) OVER o AS prev_ts, lead(ts_ms) OVER o AS next_ts,
         max(ts_ms) OVER () AS horizon
  FROM readings
  WINDOW o AS (PARTITION BY id ORDER BY ts_ms, arrival_ts, kafka_partition, kafka_offset))
"""

FEED_SESSIONS_SQL = FEED_PARSED_CTE + _EVENT_ORDERED + """
, s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts_ms - prev_ts > 120000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY id ORDER BY ts_ms, arrival_ts, kafka_partition, kafka_offset
                  ROWS UNBOUNDED PRECEDING) AS sess
  FROM ev)
SELECT id, min(ts_ms) AS session_start, max(ts_ms) + 120000 AS session_end, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM s GROUP BY id, sess
"""

RISING_ALERT_SQL = FEED_PARSED_CTE + _EVENT_ORDERED + """
, falls AS (
  SELECT *, min(CASE WHEN temperature < prev_t THEN ts_ms END)
            OVER (PARTITION BY id ORDER BY ts_ms, arrival_ts, kafka_partition, kafka_offset
                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_fall
  FROM ev)
SELECT DISTINCT id, ts_ms + 120000 AS alert_ms, CAST(120000 AS BIGINT) AS interval_ms
FROM falls
WHERE temperature > prev_t AND (next_fall IS NULL OR next_fall > ts_ms + 120000)
  AND ts_ms + 120000 < horizon
"""

SILENCE_ALERT_SQL = FEED_PARSED_CTE + _EVENT_ORDERED + """
, lim AS (SELECT *, least(coalesce(next_ts, horizon), horizon) AS upto FROM ev)
SELECT id, ts_ms + k * 120000 AS alert_ms, ts_ms AS last_ts_ms, temperature AS last_temperature
FROM (SELECT *, unnest(range(1, CAST(floor((upto - ts_ms - 1) / 120000) AS BIGINT) + 1)) AS k
      FROM lim WHERE upto - ts_ms - 1 >= 120000)
"""

SILENCE_ALERT_ONCE_SQL = FEED_PARSED_CTE + _EVENT_ORDERED + """
SELECT id, ts_ms + 120000 AS alert_ms, ts_ms AS last_ts_ms, temperature AS last_temperature
FROM ev WHERE ts_ms + 120000 < least(coalesce(next_ts, horizon), horizon)
"""

SENSOR_SILENCE_GAPS_SQL = FEED_PARSED_CTE + """
, d AS (SELECT DISTINCT id, ts_ms FROM readings)
, g AS (SELECT id, ts_ms, lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms) AS nxt FROM d)
SELECT id, ts_ms AS gap_start_ms, nxt AS gap_end_ms, nxt - ts_ms AS gap_ms FROM g WHERE nxt - ts_ms > 120000
"""

ALERT_COUNTS_DAILY_SQL = FEED_PARSED_CTE + _EVENT_ORDERED + """
, falls AS (
  SELECT *, min(CASE WHEN temperature < prev_t THEN ts_ms END)
            OVER (PARTITION BY id ORDER BY ts_ms, arrival_ts, kafka_partition, kafka_offset
                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_fall
  FROM ev)
, rising AS (
  SELECT DISTINCT id, ts_ms + 120000 AS alert_ms FROM falls
  WHERE temperature > prev_t AND (next_fall IS NULL OR next_fall > ts_ms + 120000) AND ts_ms + 120000 < horizon)
, lim AS (SELECT *, least(coalesce(next_ts, horizon), horizon) AS upto FROM ev)
, silent AS (
  SELECT id, ts_ms + k * 120000 AS alert_ms
  FROM (SELECT *, unnest(range(1, CAST(floor((upto - ts_ms - 1) / 120000) AS BIGINT) + 1)) AS k
        FROM lim WHERE upto - ts_ms - 1 >= 120000))
, both_kinds AS (
  SELECT id, alert_ms, 1 AS r, 0 AS s FROM rising UNION ALL SELECT id, alert_ms, 0, 1 FROM silent)
SELECT id, DATE '1970-01-01' + CAST(floor(alert_ms / 86400000) AS INTEGER) AS day,
       CAST(sum(r) AS BIGINT) AS rising_alerts, CAST(sum(s) AS BIGINT) AS silence_alerts
FROM both_kinds GROUP BY 1, 2
"""

FEED_SLIDING_HOURLY_AVG_SQL = FEED_PARSED_CTE + """
, w AS (
  SELECT id, temperature, unnest(range(
           (CAST(floor((ts_ms - 3600000) / 900000) AS BIGINT) + 1) * 900000,
           ts_ms - (ts_ms % 900000) + 1, 900000)) AS s
  FROM readings)
SELECT id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 3600000) * 1000) AS window_end,
       count(*) AS readings, avg(temperature) AS avg_temperature
FROM w GROUP BY id, s
"""

HOURLY_AVERAGES_PUBLISHED_SQL = FEED_PARSED_CTE + """
, h AS (
  SELECT id, temperature, ts_ms - (ts_ms % 3600000) AS hour_start,
         arrival_us < (ts_ms - (ts_ms % 3600000) + 4200000) * 1000 AS early
  FROM readings)
SELECT id, hour_start, count(*) FILTER (early) AS published_readings, avg(temperature) FILTER (early) AS published_avg,
       count(*) AS readings, avg(temperature) AS avg_temperature
FROM h GROUP BY id, hour_start
"""

# A live stream that gets each hour of arrivals as one batch: a batch is filtered by the watermark of two batches before.
MINUTE_STATS_BY_HOUR_SQL = FEED_PARSED_CTE + """
, r AS (SELECT id, ts_ms, temperature, arrival_us // 3600000000 AS hour, ts_ms - (ts_ms % 60000) AS s FROM readings)
, b AS (SELECT DISTINCT epoch_us(arrival_ts) // 3600000000 AS hour FROM sensor_feed)
, m AS (SELECT hour, max(ts_ms) AS highest FROM r GROUP BY hour)
, w AS (SELECT hour, greatest(0, coalesce(max(highest) OVER (ORDER BY hour), 0) - 600000) AS mark FROM b LEFT JOIN m USING (hour))
, late AS (SELECT hour, coalesce(lag(mark, 2) OVER (ORDER BY hour), 0) AS mark FROM w)
SELECT id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 60000) * 1000) AS window_end,
       count(*) AS readings, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature
FROM r JOIN late USING (hour)
WHERE s + 60000 > late.mark AND s + 60000 <= (SELECT max(mark) FROM w)
GROUP BY id, s
"""

_PRIOR = """
, pr AS (
  SELECT *, max(ts_ms) OVER (ORDER BY arrival_ts, kafka_partition, kafka_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM readings)
"""

FEED_MINUTE_STATS_SQL = FEED_PARSED_CTE + _PRIOR + """
, kept AS (
  SELECT *, ts_ms - (ts_ms % 60000) AS s FROM pr
  WHERE NOT coalesce(prior_max - 600000 >= ts_ms - (ts_ms % 60000) + 59999, false))
SELECT id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 60000) * 1000) AS window_end,
       count(*) AS readings, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature
FROM kept GROUP BY id, s
"""

LATE_DATA_COST_BY_DELAY_SQL = FEED_PARSED_CTE + _PRIOR + """
, d AS (SELECT unnest([1000, 60000, 3600000]) AS delay_ms)
SELECT CAST(delay_ms AS BIGINT) AS delay_ms, count(*) AS readings,
       sum(CASE WHEN prior_max - delay_ms >= ts_ms THEN 1 ELSE 0 END) AS late_readings,
       sum(CASE WHEN prior_max - delay_ms >= ts_ms - (ts_ms % 60000) + 59999 THEN 1 ELSE 0 END) AS dropped_readings
FROM pr, d GROUP BY delay_ms
"""

READING_ANOMALY_BASELINE_SQL = FEED_PARSED_CTE + """
, day0 AS (SELECT CAST(epoch_ms(DATE '2026-03-02') AS BIGINT) AS s)
, normal AS (
  SELECT id, avg(temperature) AS mu, stddev_pop(temperature) AS sd
  FROM readings, day0 WHERE ts_ms >= s AND ts_ms < s + 86400000
  GROUP BY id HAVING count(*) >= 30 AND stddev_pop(temperature) > 0)
SELECT kafka_partition, kafka_offset, r.id, ts_ms, temperature, (temperature - mu) / sd AS z
FROM readings r JOIN normal n ON r.id = n.id, day0
WHERE ts_ms >= s + 86400000 AND abs((temperature - mu) / sd) > 4
"""

_RANGES = """
, ranges AS (
  SELECT kafka_partition, min(kafka_offset) AS earliest_offset, max(kafka_offset) + 1 AS end_offset
  FROM sensor_feed GROUP BY 1)
, latest AS (
  SELECT group_id, kafka_partition, committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, kafka_partition
                                 ORDER BY commit_ts DESC, committed_offset DESC) AS rn
    FROM consumer_offsets) WHERE rn = 1)
"""

CONSUMER_LAG_BY_PARTITION_SQL = "WITH dummy AS (SELECT 1)" + _RANGES + """
SELECT g.group_id, r.kafka_partition, earliest_offset, end_offset, l.committed_offset,
       CASE WHEN l.committed_offset BETWEEN earliest_offset AND end_offset
            THEN end_offset - l.committed_offset END AS lag
FROM (SELECT DISTINCT group_id FROM consumer_offsets) g CROSS JOIN ranges r
LEFT JOIN latest l ON l.group_id = g.group_id AND l.kafka_partition = r.kafka_partition
"""

KAFKA_SOURCE_RESUME_SQL = "WITH dummy AS (SELECT 1)" + _RANGES + """
, start AS (
  SELECT r.kafka_partition,
         CASE WHEN l.committed_offset BETWEEN earliest_offset AND end_offset
              THEN l.committed_offset ELSE end_offset END AS start_offset
  FROM ranges r LEFT JOIN latest l ON l.kafka_partition = r.kafka_partition AND l.group_id = 'alert-svc')
SELECT f.kafka_partition, f.kafka_offset, f.value
FROM sensor_feed f JOIN start s ON f.kafka_partition = s.kafka_partition
WHERE f.kafka_offset >= s.start_offset
"""

FEED_UPSERT_STORE_SQL = FEED_PARSED_CTE + """
, last AS (
  SELECT id, temperature FROM (
    SELECT *, row_number() OVER (PARTITION BY id
              ORDER BY arrival_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
    FROM readings) WHERE rn = 1)
SELECT coalesce(l.id, s.id) AS id, CASE WHEN l.id IS NOT NULL THEN l.temperature ELSE s.temperature END AS temperature
FROM sensor_store s FULL OUTER JOIN last l ON s.id = l.id
"""

STORED_TOPIC_SQL = """
SELECT kafka_partition, kafka_offset, arrival_ts, msg_key, value FROM sensor_feed
"""

# DuckDB renders doubles as the shortest round-trip decimal, like the jobs,
# except that it switches to scientific notation below 1e-4 in magnitude.
HASH_CONTENTS_SQL = FEED_PARSED_CTE + """
SELECT id AS field, CAST(temperature AS VARCHAR) AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY id
            ORDER BY arrival_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
  FROM readings) WHERE rn = 1
"""

REFORMAT_READINGS_SQL = FEED_PARSED_CTE + """
SELECT kafka_partition, kafka_offset,
       'SensorReading(' || id || ',' || CAST(ts_ms AS VARCHAR) || ',' || CAST(temperature AS VARCHAR) || ')' AS payload
FROM readings
"""

LATE_READINGS_BY_SENSOR_SQL = FEED_PARSED_CTE + _PRIOR + """
, d AS (SELECT unnest([1000, 60000, 3600000]) AS delay_ms)
SELECT id, CAST(delay_ms AS BIGINT) AS delay_ms, count(*) AS readings,
       sum(CASE WHEN prior_max - delay_ms >= ts_ms THEN 1 ELSE 0 END) AS late_readings,
       sum(CASE WHEN prior_max - delay_ms >= ts_ms - (ts_ms % 60000) + 59999 THEN 1 ELSE 0 END) AS dropped_readings
FROM pr, d GROUP BY id, delay_ms
"""

# By the clock, that is arrival time, until ten minutes after the last message of any kind.
DEAD_TOPIC_ALERT_SQL = FEED_PARSED_CTE + """
, last AS (SELECT id, arrival_us, arg_max(ts_ms, (kafka_partition, kafka_offset)) AS ts_ms,
                  arg_max(temperature, (kafka_partition, kafka_offset)) AS temperature
           FROM readings GROUP BY id, arrival_us)
, ends AS (SELECT max(epoch_us(arrival_ts)) + 600000000 AS horizon FROM sensor_feed)
, lim AS (SELECT last.*, least(coalesce(lead(arrival_us) OVER (PARTITION BY id ORDER BY arrival_us), horizon + 1), horizon + 1) AS upto
          FROM last, ends)
SELECT id, make_timestamp(arrival_us + k * 120000000) AS alert_ts, make_timestamp(arrival_us) AS last_arrival,
       ts_ms AS last_ts_ms, temperature AS last_temperature
FROM (SELECT *, unnest(range(1, (upto - arrival_us - 1) // 120000000 + 1)) AS k FROM lim)
"""

STORE_HISTORY_SQL = FEED_PARSED_CTE + """
, changes AS (
  SELECT id, arg_max(temperature, (kafka_partition, kafka_offset)) AS temperature, arrival_us FROM readings GROUP BY id, arrival_us
  UNION ALL SELECT id, temperature, NULL FROM sensor_store
), seen AS (
  SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY arrival_us NULLS FIRST) AS before FROM changes
), versions AS (
  SELECT * FROM seen WHERE arrival_us IS NULL OR before IS NULL OR before <> temperature
)
SELECT id, temperature, make_timestamp(arrival_us) AS valid_from,
       make_timestamp(lead(arrival_us) OVER (PARTITION BY id ORDER BY arrival_us NULLS FIRST)) AS valid_to
FROM versions
"""

GAP_BACKFILL_SQL = FEED_PARSED_CTE + "," + FILE_LINES_CTE.replace("WITH", "", 1).replace(" f AS", " ff AS").replace("FROM f\n", "FROM ff\n").replace(
    " t AS", " ft AS").replace("FROM t\n", "FROM ft\n") + """
, heard AS (SELECT DISTINCT id, ts_ms, temperature FROM readings)
, times AS (SELECT DISTINCT id, ts_ms FROM heard)
, filed AS (SELECT DISTINCT id, ts_ms, temperature FROM lines)
, near AS (
  SELECT filed.*, b.ts_ms AS before FROM filed ASOF LEFT JOIN times b ON filed.id = b.id AND filed.ts_ms >= b.ts_ms
), beside AS (
  SELECT near.*, a.ts_ms AS after FROM near ASOF LEFT JOIN times a ON near.id = a.id AND near.ts_ms <= a.ts_ms
)
SELECT id, ts_ms, temperature, 'feed' AS source FROM heard
UNION ALL
SELECT id, ts_ms, temperature, 'file' FROM beside
WHERE before IS DISTINCT FROM ts_ms AND (before IS NULL OR after IS NULL OR after - before > 120000)
"""
