"""DuckDB statements for the interval join results."""

from rillet.plans.ingest_sql import VALID_FEEDS_CTE

_PAIRS = f"""WITH {VALID_FEEDS_CTE},
l AS (SELECT * FROM valid_feeds WHERE side = 'left'),
r AS (SELECT * FROM valid_feeds WHERE side = 'right'),
pairs AS (
  SELECT l.seq AS left_seq, r.seq AS right_seq, l.key, l.ts AS left_ts, r.ts AS right_ts, r.ts - l.ts AS gap_ms
  FROM l JOIN r ON l.key = r.key AND r.ts BETWEEN l.ts - 2000 AND l.ts + 3000
),
maxes AS (
  SELECT *,
    max(CASE WHEN side = 'left' THEN ts END) OVER w AS ml,
    max(CASE WHEN side = 'right' THEN ts END) OVER w AS mr
  FROM valid_feeds WINDOW w AS (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
judged AS (SELECT *, ml IS NOT NULL AND mr IS NOT NULL AND ts < least(ml, mr) - 60001 AS dropped FROM maxes)
"""

INTERVAL_PAIRS_SQL = _PAIRS + "SELECT * FROM pairs"
INTERVAL_UNMATCHED_LEFT_SQL = _PAIRS + "SELECT seq, key, ts FROM l WHERE seq NOT IN (SELECT left_seq FROM pairs)"
INTERVAL_MATCH_RATE_BY_KEY_SQL = _PAIRS + """
SELECT key, left_records, matched, coalesce(n, 0) AS pairs, matched / left_records AS match_rate
FROM (SELECT key, count(*) AS left_records, count(*) FILTER (WHERE seq IN (SELECT left_seq FROM pairs)) AS matched
      FROM l GROUP BY key)
LEFT JOIN (SELECT key, count(*) AS n FROM pairs GROUP BY key) USING (key)"""
INTERVAL_MATCH_SQL = _PAIRS + """
SELECT a.seq AS left_seq, b.seq AS right_seq,
       'LEFT:(' || a.key || ',' || a.ts || ') => RIGHT:(' || b.key || ',' || b.ts || ')' AS value
FROM judged a JOIN judged b ON a.side = 'left' AND b.side = 'right' AND a.key = b.key
  AND b.ts BETWEEN a.ts - 2000 AND a.ts + 3000
WHERE NOT a.dropped AND NOT b.dropped"""
UNANSWERED_EVENTS_SQL = _PAIRS + """
SELECT a.seq, a.key, a.ts FROM judged a
WHERE a.side = 'left' AND NOT a.dropped
  AND a.ts + 3000 < (SELECT min(m) - 60001 FROM (SELECT max(ts) AS m FROM valid_feeds GROUP BY side) HAVING count(*) = 2)
  AND NOT EXISTS (SELECT 1 FROM judged b WHERE b.side = 'right' AND NOT b.dropped AND b.key = a.key
                  AND b.ts BETWEEN a.ts - 2000 AND a.ts + 3000)"""
FEED_LATE_COUNTS_SQL = _PAIRS + """
SELECT side, hour, rows, coalesce(valid, 0) AS valid, coalesce(dropped, 0) AS dropped FROM (
  SELECT side, date_trunc('hour', arrival) AS hour, count(*) AS rows FROM (
    SELECT 'left' AS side, arrival FROM feed_left UNION ALL SELECT 'right', arrival FROM feed_right) GROUP BY 1, 2)
LEFT JOIN (SELECT side, date_trunc('hour', arrival) AS hour, count(*) AS valid,
                  count(*) FILTER (WHERE dropped) AS dropped FROM judged GROUP BY 1, 2) USING (side, hour)"""
