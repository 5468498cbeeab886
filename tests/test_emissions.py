"""Emissions of the sliding-window job against a record-by-record simulation of its rules."""

from __future__ import annotations

import heapq

from rillet.plans import activity as A
from rillet.plans.ingest import log_records, parse_log_lines
from tests.conftest import data_dir
from tests.helpers import lines, log_line

SIZE, SLIDE, DISORDER, LATENESS = 5000, 3000, 30000, 5000


def simulate(records):
    """records: (seq, name, ts, time) rows; copies share seq.  Returns {(name, start): [(n, times), ...]}."""
    records = sorted(records, key=lambda r: r[0])
    max_before, best, last_seq, prev_best = {}, None, None, None
    for seq, _, ts, _ in records:
        if seq != last_seq:
            prev_best, last_seq = best, seq
        max_before[seq] = prev_best
        best = ts if best is None else max(best, ts)
    state, heap, out, seen = {}, [], {}, None
    for seq, name, ts, time in records:
        m = max_before[seq]
        start = ts // SLIDE * SLIDE
        for s in (start - SLIDE, start):
            end = s + SIZE
            if not (s <= ts < end) or (m is not None and m >= end + DISORDER + LATENESS):
                continue
            key = (name, s)
            st = state.setdefault(key, {"recs": [], "fired": False})
            st["recs"].append(time)
            if st["fired"]:
                out.setdefault(key, []).append((len(st["recs"]), list(st["recs"])))
            elif len(st["recs"]) == 1:
                heapq.heappush(heap, (end, key))
        seen = ts if seen is None else max(seen, ts)
        while heap and heap[0][0] + DISORDER <= seen:
            _, key = heapq.heappop(heap)
            st = state[key]
            st["fired"] = True
            out.setdefault(key, []).append((len(st["recs"]), list(st["recs"])))
    for key, st in state.items():
        if not st["fired"]:
            out.setdefault(key, []).append((len(st["recs"]), list(st["recs"])))
    return out


def _spark_emissions(recs):
    res = A.emissions(A.audit(recs))
    got = {}
    for r in res.collect():
        got.setdefault((r["name"], r["window_start"]), []).append((r["emission"], r["n"], list(r["times"])))
    return {k: [(n, t) for _, n, t in sorted(v)] for k, v in got.items()}


def _keyed(sim):
    import datetime as dt

    def ts(ms):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)

    return {(name, ts(s)): v for (name, s), v in sim.items()}


def test_emissions_on_late_walk_through(spark):
    # seq 5 and 7 are late; seq 7 is dropped from one window; seq 8 is a copy of seq 7.
    walk = [(1, "a", 1), (2, "a", 4), (3, "b", 2), (4, "a", 36), (5, "a", 2), (6, "a", 41), (7, "a", 3), (7, "a", 3)]
    recs = parse_log_lines(lines(spark, [(s, s, log_line(n, t)) for s, n, t in walk])).valid
    rows = [(r["seq"], r["name"], r["ts"], r["time"]) for r in recs.collect()]
    assert _spark_emissions(recs) == _keyed(simulate(rows))


def test_emissions_on_stored_logs(spark):
    revisions = 0
    for tables in ("sf0.01", "odd"):
        parsed = log_records(spark, str(data_dir() / tables))
        recs = parsed.valid
        rows = [(r["seq"], r["name"], r["ts"], r["time"]) for r in recs.collect()]
        got = _spark_emissions(recs)
        want = _keyed(simulate(rows))
        assert got == want
        revisions += sum(len(v) for v in got.values()) - len(got)
    assert revisions > 0


def test_a_record_of_another_age_adds_no_work(spark):
    # Thousands of years apart: a grid over the whole time range would hold billions of window ends.
    far = [(1, 1, log_line("a", 1)), (2, 2, "b,9000-12-31 23:59:59"), (3, 3, "c,1000-01-02 00:00:00"), (4, 4, log_line("a", 2))]
    recs = parse_log_lines(lines(spark, far)).valid
    rows = [(r["seq"], r["name"], r["ts"], r["time"]) for r in recs.collect()]
    assert A.limits(recs).count() <= 4 * len(rows)
    assert {name for name, _ in _spark_emissions(recs)} == {name for name, _ in simulate(rows)} == {"a", "b"}
