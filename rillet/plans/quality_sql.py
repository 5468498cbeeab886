"""DuckDB statements for the quality reports."""

from rillet.plans.activity_sql import VALID_LOG_RECORDS_SQL
from rillet.plans.ingest_sql import VALID_FEEDS_CTE, VALID_ORDERS_CTE
from rillet.plans.visits_sql import DECODED_CTE

DEDUPE_LOG_LINES_SQL = "SELECT DISTINCT seq, arrival, value FROM log_lines"

# Log names, feed keys and visit users that differ only by case or surrounding spaces.
KEY_VARIANT_REPORT_SQL = VALID_LOG_RECORDS_SQL + f""", {VALID_FEEDS_CTE}, {DECODED_CTE},
keyed AS (
  SELECT 'log_lines' AS source, name AS key FROM recs
  UNION ALL SELECT 'feed_' || side, key FROM valid_feeds
  UNION ALL SELECT 'visit_topic', "user" FROM decoded
),
per_variant AS (
  SELECT source, lower(trim(key, ' ')) AS normal_key, key AS variant, count(*) AS rows FROM keyed GROUP BY 1, 2, 3
)
SELECT source, normal_key, variant, rows, count(*) OVER (PARTITION BY source, normal_key) AS variants
FROM per_variant QUALIFY count(*) OVER (PARTITION BY source, normal_key) > 1
"""

# The ten heaviest keys of each keyed source, ties by key text, with their share of valid rows.
KEY_SKEW_REPORT_SQL = VALID_LOG_RECORDS_SQL + f""", {VALID_FEEDS_CTE}, {DECODED_CTE},
{VALID_ORDERS_CTE},
keyed AS (
  SELECT 'log_lines' AS source, name AS key FROM recs
  UNION ALL SELECT 'order_lines', CAST(pid AS VARCHAR) FROM valid_orders
  UNION ALL SELECT 'feed_' || side, key FROM valid_feeds
  UNION ALL SELECT 'probe_rows', CAST(pid AS VARCHAR) FROM probe_rows
  UNION ALL SELECT 'visit_topic', "user" FROM decoded
),
counts AS (SELECT source, key, count(*) AS rows FROM keyed GROUP BY 1, 2)
SELECT source, rank, key, rows, share FROM (
  SELECT source, key, rows, rows / sum(rows) OVER (PARTITION BY source) AS share,
         CAST(row_number() OVER (PARTITION BY source ORDER BY rows DESC, key) AS INTEGER) AS rank
  FROM counts)
WHERE rank <= 10
"""
