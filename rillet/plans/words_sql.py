"""DuckDB statements for tokens and word counts over the text_lines view."""

_SPACE = """
space_tokens AS (
  SELECT seq, arrival, generate_subscripts(toks, 1) - 1 AS pos, unnest(toks) AS token FROM (
    SELECT seq, arrival, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                              ELSE string_split(rtrim(value, ' '), ' ') END AS toks FROM text_lines))"""
_WORDS = """
word_tokens AS (
  SELECT seq, arrival, generate_subscripts(toks, 1) - 1 AS pos, unnest(toks) AS token FROM (
    SELECT seq, arrival, regexp_extract_all(lower(value), '[A-Za-z0-9_]+') AS toks FROM text_lines))"""

TOKENS_SPACE_SQL = f"WITH {_SPACE} SELECT seq, pos::INTEGER AS pos, token FROM space_tokens"
TOKENS_WORDS_SQL = f"WITH {_WORDS} SELECT seq, pos::INTEGER AS pos, token FROM word_tokens"
WORD_TOTALS_SPACE_SQL = f"WITH {_SPACE} SELECT token AS word, count(*) AS n FROM space_tokens GROUP BY 1"
WORD_TOTALS_WORDS_SQL = f"WITH {_WORDS} SELECT token AS word, count(*) AS n FROM word_tokens GROUP BY 1"


def _windowed(cte: str, name: str) -> str:
    return f"""WITH {cte}
SELECT time_bucket(INTERVAL 5 SECOND, arrival) AS window_start,
       time_bucket(INTERVAL 5 SECOND, arrival) + INTERVAL 5 SECOND AS window_end, token AS word, count(*) AS n
FROM {name} GROUP BY 1, 2, 3"""


WORDCOUNT_SPACE_SQL = _windowed(_SPACE, "space_tokens")
WORDCOUNT_WORDS_SQL = _windowed(_WORDS, "word_tokens")
TOP_WORDS_PER_HOUR_SQL = f"""WITH {_WORDS}
SELECT hour, rank, word, n FROM (
  SELECT hour, word, n, row_number() OVER (PARTITION BY hour ORDER BY n DESC, word) AS rank FROM (
    SELECT date_trunc('hour', arrival) AS hour, token AS word, count(*) AS n FROM word_tokens GROUP BY 1, 2))
WHERE rank <= 10"""
