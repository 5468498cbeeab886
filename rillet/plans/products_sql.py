"""DuckDB statements for the product dimension and enrichment results."""

from rillet.plans.ingest_sql import VALID_FILE_LINES_CTE, VALID_ORDERS_CTE, VALID_UPDATES_CTE

_DIMS = f"""WITH {VALID_ORDERS_CTE}, {VALID_UPDATES_CTE}, {VALID_FILE_LINES_CTE},
file_dim AS (SELECT pid, arg_max(pname, line_no) AS pname, max(line_no) AS line_no FROM valid_file_lines GROUP BY pid),
stream_dim AS (SELECT pid, arg_max(pname, seq) AS pname, max(seq) AS seq FROM valid_updates GROUP BY pid),
changing AS (
  SELECT o.seq, o.arrival, o.pid, coalesce(u.pname, 'N/A') AS pname, o.ts
  FROM valid_orders o ASOF LEFT JOIN valid_updates u ON o.pid = u.pid AND o.seq > u.seq
),
by_file AS (
  SELECT o.seq, o.arrival, o.pid, coalesce(d.pname, 'N/A') AS pname, o.ts FROM valid_orders o LEFT JOIN file_dim d USING (pid)
)
"""

LOAD_PRODUCT_FILE_SQL = _DIMS + "SELECT pid, pname, line_no FROM file_dim"
CURRENT_PRODUCTS_SQL = _DIMS + "SELECT pid, pname, seq FROM stream_dim"
PRODUCTS_AS_OF_SQL = _DIMS + """
SELECT pid, arg_max(pname, seq) AS pname, max(seq) AS seq FROM valid_updates
WHERE arrival < TIMESTAMPTZ '2026-02-03 12:00:00+00' GROUP BY pid"""
PRODUCT_HISTORY_SQL = _DIMS + """
SELECT pid, lag(pname) OVER w AS previous, pname, seq, lead(seq) OVER w AS next_seq
FROM valid_updates WINDOW w AS (PARTITION BY pid ORDER BY seq)"""
CONNECT_ORDER_PRODUCT_SQL = _DIMS + """
SELECT 'order' AS kind, seq, pid, NULL::VARCHAR AS pname, ts FROM valid_orders
UNION ALL SELECT 'product', seq, pid, pname, NULL::BIGINT FROM valid_updates"""
ENRICH_CHANGING_SQL = _DIMS + "SELECT seq, pid, pname, ts FROM changing"
ENRICH_FILE_SQL = _DIMS + "SELECT seq, pid, pname, ts FROM by_file"
LOOKUP_INNER_SQL = "SELECT p.pid, p.payload, d.pname FROM probe_rows p JOIN dim_product d USING (pid)"
PRODUCT_UPDATE_STATS_SQL = _DIMS + """
SELECT pid, count(*) AS updates, count(DISTINCT pname) AS distinct_names, min(seq) AS first_seq,
       max(seq) AS last_seq, arg_max(pname, seq) AS last_pname
FROM valid_updates GROUP BY pid"""
DIMENSION_RECONCILE_SQL = _DIMS + """
SELECT coalesce(f.pid, s.pid) AS pid, f.pname AS file_pname, s.pname AS stream_pname,
       CASE WHEN s.pid IS NULL THEN 'file_only' WHEN f.pid IS NULL THEN 'stream_only' ELSE 'different' END AS status
FROM file_dim f FULL OUTER JOIN stream_dim s ON f.pid = s.pid
WHERE f.pid IS NULL OR s.pid IS NULL OR f.pname IS DISTINCT FROM s.pname"""
LOOKUP_MISS_RATE_BY_HOUR_SQL = _DIMS + """
SELECT date_trunc('hour', c.arrival) AS hour, count(*) AS orders,
       count(*) FILTER (WHERE f.pname = 'N/A') AS file_misses,
       count(*) FILTER (WHERE c.pname = 'N/A') AS stream_misses,
       count(*) FILTER (WHERE f.pname = 'N/A') / count(*) AS file_miss_rate,
       count(*) FILTER (WHERE c.pname = 'N/A') / count(*) AS stream_miss_rate
FROM changing c JOIN by_file f USING (seq) GROUP BY 1"""
ENRICHMENT_DISAGREEMENT_SQL = _DIMS + """
SELECT c.seq, c.pid, c.pname AS stream_pname, f.pname AS file_pname
FROM changing c JOIN by_file f USING (seq) WHERE c.pname <> f.pname"""
ORDER_VOLUME_BY_PRODUCT_WINDOW_SQL = _DIMS + """
SELECT time_bucket(INTERVAL 5 MINUTE, arrival) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, arrival) + INTERVAL 5 MINUTE AS window_end, pid, pname, count(*) AS orders
FROM changing GROUP BY 1, 2, 3, 4"""
TOP_PRODUCTS_PER_HOUR_SQL = _DIMS + """
SELECT hour, rank, pid, pname, orders FROM (
  SELECT hour, pid, pname, orders, row_number() OVER (PARTITION BY hour ORDER BY orders DESC, pid) AS rank
  FROM (SELECT date_trunc('hour', arrival) AS hour, pid, pname, count(*) AS orders FROM by_file GROUP BY 1, 2, 3)
) WHERE rank <= 5"""
