"""DuckDB statements for the typed tables, over views named like the raw tables."""

# An integer field: optional sign and ASCII digits, within range.
_INT = "regexp_full_match({f}, '[+-]?[0-9]+')"


def _split(table: str, cols: str) -> str:
    return f"SELECT {cols}, string_split(regexp_replace(value, ',+$', ''), ',') AS fs FROM {table}"


VALID_ORDERS_CTE = f"""
valid_orders AS (
  SELECT seq, arrival, pid, ts FROM (
    SELECT seq, arrival,
           CASE WHEN {_INT.format(f='fs[1]')} THEN TRY_CAST(fs[1] AS INTEGER) END AS pid,
           CASE WHEN {_INT.format(f='fs[2]')} THEN TRY_CAST(fs[2] AS BIGINT) END AS ts
    FROM ({_split('order_lines', 'seq, arrival')}) WHERE len(fs) >= 2
  ) WHERE pid IS NOT NULL AND ts IS NOT NULL
)"""

VALID_UPDATES_CTE = f"""
valid_updates AS (
  SELECT seq, arrival, pid, pname FROM (
    SELECT seq, arrival,
           CASE WHEN {_INT.format(f='fs[1]')} THEN TRY_CAST(fs[1] AS INTEGER) END AS pid, fs[2] AS pname
    FROM ({_split('product_lines', 'seq, arrival')}) WHERE len(fs) >= 2
  ) WHERE pid IS NOT NULL
)"""

VALID_FILE_LINES_CTE = f"""
valid_file_lines AS (
  SELECT line_no, pid, pname FROM (
    SELECT line_no,
           CASE WHEN {_INT.format(f='fs[1]')} THEN TRY_CAST(fs[1] AS INTEGER) END AS pid, fs[2] AS pname
    FROM ({_split('product_file', 'line_no')}) WHERE len(fs) >= 2
  ) WHERE pid IS NOT NULL
)"""


def _feed(table: str, side: str) -> str:
    return f"""
    SELECT '{side}' AS side, seq, arrival, fs[1] AS key,
           CASE WHEN {_INT.format(f='fs[2]')} THEN TRY_CAST(fs[2] AS BIGINT) END AS ts
    FROM ({_split(table, 'seq, arrival')}) WHERE len(fs) >= 2"""


VALID_FEEDS_CTE = f"""
valid_feeds AS (
  SELECT * FROM ({_feed('feed_left', 'left')} UNION ALL {_feed('feed_right', 'right')}) WHERE ts IS NOT NULL
)"""

PARSE_ORDER_LINES_SQL = f"WITH {VALID_ORDERS_CTE} SELECT seq, pid, ts FROM valid_orders"
PARSE_PRODUCT_LINES_SQL = f"WITH {VALID_UPDATES_CTE} SELECT seq, pid, pname FROM valid_updates"
PARSE_FEED_LINES_SQL = f"WITH {VALID_FEEDS_CTE} SELECT side, seq, key, ts FROM valid_feeds"
