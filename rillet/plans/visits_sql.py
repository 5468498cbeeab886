"""DuckDB statements for decoded visits over the visit_topic view."""

_FIELD = '("(?:[^"]|"")*"|[^,"]*)'
_RECORD = f"^{_FIELD},{_FIELD}$"


def _unquote(raw: str) -> str:
    return f"""CASE WHEN starts_with({raw}, '"') THEN replace({raw}[2:-2], '""', '"') ELSE {raw} END"""


DECODED_CTE = f"""
texts AS (SELECT partition, "offset", decode(value) AS txt, "timestamp" AS ts FROM visit_topic WHERE value IS NOT NULL),
decoded AS (
  SELECT partition, "offset", {_unquote(f"regexp_extract(txt, '{_RECORD}', 1)")} AS "user",
         {_unquote(f"regexp_extract(txt, '{_RECORD}', 2)")} AS url, ts
  FROM texts WHERE regexp_matches(txt, '{_RECORD}')
)"""

DECODE_VISIT_RECORDS_SQL = f'WITH {DECODED_CTE} SELECT partition, "offset", "user", url, ts FROM decoded'
DECODE_TOPIC_LINES_SQL = 'SELECT partition, "offset", decode(value) AS line FROM visit_topic'
VISITS_PER_USER_MINUTE_SQL = f"""WITH {DECODED_CTE}
SELECT "user", time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS visits, count(DISTINCT url) AS distinct_urls
FROM decoded GROUP BY 1, 2, 3"""
TOP_URLS_PER_DAY_SQL = f"""WITH {DECODED_CTE}
SELECT day, rank, url, visits FROM (
  SELECT day, url, visits, row_number() OVER (PARTITION BY day ORDER BY visits DESC, url) AS rank FROM (
    SELECT CAST(ts AS DATE) AS day, url, count(*) AS visits FROM decoded GROUP BY 1, 2))
WHERE rank <= 10"""


def _csv_quote(field: str) -> str:
    return (
        "CASE WHEN regexp_matches(" + field + ", '[,\"\\r\\n]') THEN '\"' || replace(" + field
        + ", '\"', '\"\"') || '\"' ELSE " + field + " END"
    )


_SUFFIXED = "(\"user\" || '_2')"

CLICK_ETL_SQL = f"""WITH {DECODED_CTE}
SELECT partition, "offset", "user" || '_2' AS "user", url,
       {_csv_quote(_SUFFIXED)} || ',' || {_csv_quote('url')} AS value
FROM decoded"""

VIEW_QUERY_SQL = f"""WITH {DECODED_CTE}
SELECT "user", count(*) AS visits, count(DISTINCT url) AS distinct_urls, min(ts) AS first_visit, max(ts) AS last_visit
FROM decoded GROUP BY "user" """

VISIT_PAGE_FLOWS_SQL = f"""WITH {DECODED_CTE},
steps AS (
  SELECT "user", url, ts, lag(url) OVER w AS from_url, lag(ts) OVER w AS before
  FROM decoded WINDOW w AS (PARTITION BY "user" ORDER BY ts, partition, "offset")
)
SELECT from_url, url AS to_url, count(*) AS moves, count(DISTINCT "user") AS users
FROM steps WHERE from_url <> url AND ts - before <= INTERVAL 30 MINUTE GROUP BY ALL"""
