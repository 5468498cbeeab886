"""Silences and sessions against a plain walk over each key's events."""

from __future__ import annotations

from collections import defaultdict

from rillet.plans import pauses
from rillet.plans.ingest import log_records, visit_records
from rillet.session import prepare
from tests.conftest import data_dir


def test_silent_names(spark):
    root = str(data_dir() / "sf0.001")
    prepare(spark)
    times = defaultdict(set)
    for r in log_records(spark, root).valid.select("name", "event_time").collect():
        times[r["name"]].add(r["event_time"])
    latest = max(map(max, times.values()))
    want = set()
    for name, seen in times.items():
        seen = sorted(seen)
        for a, b in zip(seen, [*seen[1:], None]):
            seconds = int(((b or latest) - a).total_seconds())
            if seconds > 3600:
                want.add((name, a, b, seconds))
    assert {tuple(r) for r in pauses.silent_names(spark, root).collect()} == want


def test_visit_sessions(spark):
    root = str(data_dir() / "sf0.001")
    prepare(spark)
    users = defaultdict(list)
    for r in visit_records(spark, root).valid.select("user", "ts", "partition", "offset", "url").collect():
        users[r["user"]].append(tuple(r)[1:])
    want = set()
    for user, visits in users.items():
        groups = []
        for v in sorted(visits):
            if not groups or (v[0] - groups[-1][-1][0]).total_seconds() > 1800:
                groups.append([])
            groups[-1].append(v)
        want |= {(user, g[0][0], g[-1][0], len(g), len({v[3] for v in g}), g[0][3], g[-1][3]) for g in groups}
    assert {tuple(r) for r in pauses.visit_sessions(spark, root).collect()} == want
