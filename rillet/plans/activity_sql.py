"""DuckDB statements that state the activity results directly, over views named like the tables.

They use one ordered window over the whole table, which is fine for checking
small inputs on one machine and is exactly what the Spark jobs avoid.
"""

# Valid log records: split at commas after dropping trailing ones, strict time text, UTC.
VALID_LOG_RECORDS_SQL = r"""
WITH split AS (
  SELECT seq, arrival, string_split(regexp_replace(value, ',+$', ''), ',') AS fs FROM log_lines
), typed AS (
  SELECT seq, arrival, fs[1] AS name, fs[2] AS time,
         try_strptime(fs[2], '%Y-%m-%d %H:%M:%S') AS event_time
  FROM split
  WHERE len(fs) >= 2 AND regexp_full_match(fs[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), recs AS (
  SELECT seq, arrival, name, time, epoch_ms(event_time) AS ts FROM typed WHERE event_time IS NOT NULL
)
"""

# Record-window pairs with the largest earlier event time and the outcome.
AUDIT_CTE_SQL = VALID_LOG_RECORDS_SQL + r""", m AS (
  SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM recs
), pairs AS (
  SELECT m.*, (ts // 3000 - k) * 3000 AS ws FROM m, (VALUES (0), (1)) AS t(k)
), audit AS (
  SELECT seq, name, time, ts, ws, ws + 5000 AS we,
         CASE WHEN mb IS NULL OR mb < ws + 5000 + 30000 THEN 'on_time'
              WHEN mb < ws + 5000 + 35000 THEN 'late' ELSE 'dropped' END AS outcome
  FROM pairs WHERE ts < ws + 5000
)
"""

LATE_RECORD_AUDIT_SQL = AUDIT_CTE_SQL + r"""
SELECT seq, name, ts, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end, outcome
FROM audit
"""

SLIDING_ACTIVITY_SQL = AUDIT_CTE_SQL + r"""
SELECT name, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       name || chr(9) || '[' || strftime(make_timestamp(ws * 1000), '%Y-%m-%d %H:%M:%S') || ','
            || strftime(make_timestamp(we * 1000), '%Y-%m-%d %H:%M:%S') || ')' AS label,
       count(*) AS n, list(time ORDER BY seq) AS times
FROM audit WHERE outcome <> 'dropped'
GROUP BY name, ws, we
"""

SLIDING_ACTIVITY_COUNTS_SQL = AUDIT_CTE_SQL + r"""
SELECT name, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end, count(*) AS n
FROM audit WHERE outcome <> 'dropped'
GROUP BY name, ws, we
"""

SLIDING_WINDOW_ASSIGN_SQL = VALID_LOG_RECORDS_SQL + r"""
SELECT seq, name, ts, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end
FROM (SELECT recs.*, (ts // 3000 - k) * 3000 AS ws FROM recs, (VALUES (0), (1)) AS t(k))
WHERE ts < ws + 5000
"""

ACTIVITY_PER_MINUTE_SQL = VALID_LOG_RECORDS_SQL + r"""
SELECT name, make_timestamp((ts // 60000) * 60000 * 1000) AS window_start,
       make_timestamp((ts // 60000 + 1) * 60000 * 1000) AS window_end, count(*) AS n
FROM recs GROUP BY name, ts // 60000
"""

DROPPED_LOG_RECORDS_SQL = AUDIT_CTE_SQL + r"""
SELECT r.seq, r.name, r.time, r.ts, r.arrival
FROM recs r
JOIN (SELECT seq FROM audit GROUP BY seq HAVING bool_and(outcome = 'dropped')) d USING (seq)
"""

LATE_RATE_BY_NAME_HOUR_SQL = AUDIT_CTE_SQL + r"""
SELECT name, date_trunc('hour', make_timestamp(ws * 1000)) AS hour,
       count(*) FILTER (WHERE outcome = 'on_time') AS on_time,
       count(*) FILTER (WHERE outcome = 'late') AS late,
       count(*) FILTER (WHERE outcome = 'dropped') AS dropped,
       count(*) FILTER (WHERE outcome = 'dropped') / count(*) AS dropped_share
FROM audit GROUP BY 1, 2
"""

_RESULT_CTE = AUDIT_CTE_SQL + r""", result AS (
  SELECT name, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
         name || chr(9) || '[' || strftime(make_timestamp(ws * 1000), '%Y-%m-%d %H:%M:%S') || ','
              || strftime(make_timestamp(we * 1000), '%Y-%m-%d %H:%M:%S') || ')' AS label,
         count(*) AS n, list(time ORDER BY seq) AS times
  FROM audit WHERE outcome <> 'dropped' GROUP BY name, ws, we
)
"""

RENDER_ACTIVITY_LINES_SQL = _RESULT_CTE + r"""
SELECT name, window_start, '(' || label || ',' || n || ',List(' || array_to_string(times, ', ') || '))' AS line
FROM result
"""

BUSIEST_WINDOWS_TOPK_SQL = _RESULT_CTE + r"""
SELECT name, rank, window_start, window_end, n FROM (
  SELECT name, window_start, window_end, n,
         CAST(row_number() OVER (PARTITION BY name ORDER BY n DESC, window_start) AS INTEGER) AS rank
  FROM result)
WHERE rank <= 3
"""

BACKFILL_SLIDING_ACTIVITY_SQL = _RESULT_CTE + r"""
SELECT * FROM result
WHERE window_start >= TIMESTAMP '2026-02-03 00:00:00' AND window_start < TIMESTAMP '2026-02-04 00:00:00'
"""
