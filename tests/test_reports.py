"""Quality reports and estimates: laws and error bounds against direct computations."""

from __future__ import annotations

import collections
import math

import duckdb
import pandas as pd
import pytest

from rillet.plans import activity, ingest, quality, visits, words
from rillet.plans.ingest import log_records
from tests.compare import duck
from tests.conftest import data_dir

TABLE_SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_rejected_rows_complete_the_valid_rows(spark, tables):
    root = str(data_dir() / tables)
    report = quality.malformed_line_report(spark, root).groupBy("source").count().collect()
    rejected = {r["source"]: r["count"] for r in report}
    con = duck(data_dir() / tables)
    valid = {
        "log_lines": ingest.typed_log_lines(spark, root).count(),
        "order_lines": ingest.typed_order_lines(spark, root).count(),
        "product_lines": ingest.typed_product_lines(spark, root).count(),
        "visit_topic": visits.decode_visit_records(spark, root).count(),
    }
    for source, n_valid in valid.items():
        where = " WHERE value IS NOT NULL" if source == "visit_topic" else ""
        total = con.execute(f"SELECT count(*) FROM {source}{where}").fetchone()[0]
        assert rejected.get(source, 0) == total - n_valid


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_key_skew_report_matches_counts(spark, tables):
    root = str(data_dir() / tables)
    got = quality.key_skew_report(spark, root).toPandas()
    logs = ingest.typed_log_lines(spark, root).toPandas()
    counts = collections.Counter(logs["name"])
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    mine = got[got.source == "log_lines"].sort_values("rank")
    assert list(mine["key"]) == [k for k, _ in ranked]
    assert list(mine["rows"]) == [n for _, n in ranked]
    assert math.isclose(mine["share"].iloc[0], ranked[0][1] / len(logs))
    assert set(got["source"]) == {"log_lines", "order_lines", "feed_left", "feed_right", "probe_rows", "visit_topic"}


def _word_counts(spark, root):
    toks = words.tokens_words(spark, root).toPandas()
    return collections.Counter(toks["token"]), len(toks)


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_approx_top_words_error_bounds(spark, tables):
    root = str(data_dir() / tables)
    counts, total = _word_counts(spark, root)
    got = {r["word"]: r["n_est"] for r in words.approx_top_words(spark, root).collect()}
    assert len(got) <= 200
    for w, c in counts.items():
        if c >= total / 1000:
            assert w in got
        if c < total / 2000:
            assert w not in got
    for w, n in got.items():
        assert abs(n - counts[w]) <= total / 10000


def _exact_distinct_per_hour(tokens: pd.DataFrame, col: str, hour_col: str):
    return tokens.groupby(hour_col)[col].nunique()


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_distinct_estimates_within_five_percent(spark, tables):
    root = data_dir() / tables
    con = duck(root)
    con.execute("SET TimeZone = 'UTC'")
    est = {r["hour"]: r["distinct_est"] for r in words.approx_distinct_words_per_hour(spark, str(root)).collect()}
    exact = dict(con.execute(
        "SELECT date_trunc('hour', arrival)::TIMESTAMP, count(DISTINCT t) FROM "
        "(SELECT arrival, unnest(regexp_extract_all(lower(value), '[A-Za-z0-9_]+')) AS t FROM text_lines) GROUP BY 1"
    ).fetchall())
    assert set(est) == set(exact)
    for h, n in exact.items():
        assert abs(est[h] - n) <= 0.05 * n
    users = {r["hour"]: (r["visits"], r["users_est"]) for r in visits.approx_distinct_users_per_hour(spark, str(root)).collect()}
    decoded = visits.decode_visit_records(spark, str(root)).toPandas()
    decoded["hour"] = decoded["ts"].dt.floor("h")
    for h, g in decoded.groupby("hour"):
        visits_n, users_est = users[h.to_pydatetime()]
        assert visits_n == len(g)
        assert abs(users_est - g["user"].nunique()) <= 0.05 * g["user"].nunique()


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_delay_quantiles_rank_error(spark, tables):
    root = str(data_dir() / tables)
    recs = log_records(spark, root).valid_with("arrival").toPandas()
    epoch = pd.Timestamp("1970-01-01")
    recs["delay"] = (recs["arrival"] - epoch) // pd.Timedelta(milliseconds=1) - recs["ts"]
    recs["hour"] = recs["arrival"].dt.floor("h")
    got = activity.event_delay_quantiles(spark, root).toPandas()
    for _, row in got.iterrows():
        d = sorted(recs.loc[recs["hour"] == row["hour"], "delay"])
        n = len(d)
        assert row["n"] == n and row["max_delay"] == d[-1]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(1 for x in d if x < row[col])
            hi = sum(1 for x in d if x <= row[col])
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_busiest_windows_follow_activity(spark):
    root = str(data_dir() / "sf0.01")
    act = activity.sliding_activity(spark, root).toPandas()
    got = activity.busiest_windows_topk(spark, root).toPandas()
    for name, g in act.groupby("name"):
        want = g.sort_values(["n", "window_start"], ascending=[False, True]).head(3)
        mine = got[got["name"] == name].sort_values("rank")
        assert list(mine["window_start"]) == list(want["window_start"])
        assert list(mine["n"]) == list(want["n"])


def test_backfill_equals_the_full_job_in_range(spark):
    root = str(data_dir() / "sf0.01")
    full = activity.sliding_activity(spark, root)
    part = activity.backfill_sliding_activity(spark, root)
    lo, hi = activity.BACKFILL_FROM, activity.BACKFILL_TO
    in_range = full.where(f"window_start >= '{lo}' AND window_start < '{hi}'")
    assert part.count() == in_range.count() > 0
    assert part.exceptAll(in_range).count() == 0


def test_dedupe_keeps_one_row_per_seq(spark):
    root = str(data_dir() / "odd")
    got = quality.dedupe_log_lines(spark, root)
    con = duckdb.connect()
    n = con.execute(f"SELECT count(DISTINCT seq) FROM '{root}/log_lines.parquet'").fetchone()[0]
    assert got.count() == n == got.select("seq").distinct().count()


def test_gap_profile_matches_pairs(spark):
    from rillet.plans import feeds

    root = str(data_dir() / "sf0.01")
    pairs = feeds.interval_pairs(spark, root).toPandas()
    got = feeds.interval_gap_profile(spark, root).toPandas().set_index("key")
    for key, g in pairs.groupby("key"):
        row = got.loc[key]
        gaps = sorted(g["gap_ms"])
        assert row["pairs"] == len(gaps) and row["min_gap"] == gaps[0] and row["max_gap"] == gaps[-1]
        assert math.isclose(row["mean_gap"], sum(gaps) / len(gaps))
        assert row["p50_gap"] in gaps
