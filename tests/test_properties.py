"""Laws that hold for any input: window membership and row counts of the lookups."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rillet.plans import activity as A
from rillet.plans import products as P
from rillet.plans.ingest import parse_log_lines, parse_order_lines, parse_product_lines
from tests.helpers import lines, log_line

FAST = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(seconds=st.lists(st.integers(-10, 200), min_size=1, max_size=30))
def test_record_is_in_one_or_two_windows(spark, seconds):
    recs = parse_log_lines(lines(spark, [(i, i, log_line("n", s)) for i, s in enumerate(seconds)])).valid
    per_record = {r["seq"]: r["count"] for r in A.assign_windows(recs).groupBy("seq").count().collect()}
    for i, s in enumerate(seconds):
        assert per_record[i] == (2 if (s * 1000) % 3000 < 2000 else 1)


@FAST
@given(
    events=st.lists(
        st.tuples(st.booleans(), st.integers(1, 4), st.sampled_from(["a", "", "b c", "x,y"])), min_size=1, max_size=30
    ),
    buckets=st.integers(1, 6),
)
def test_lookups_keep_one_row_per_order(spark, events, buckets):
    order_rows, update_rows = [], []
    for seq, (is_order, pid, name) in enumerate(events):
        (order_rows if is_order else update_rows).append((seq, seq, f"{pid},{seq}" if is_order else f"{pid},{name}"))
    orders = parse_order_lines(lines(spark, order_rows)).valid
    updates = parse_product_lines(lines(spark, update_rows)).valid
    changing = P.enrich_changing(orders, updates, buckets=buckets)
    assert changing.count() == len(order_rows)
    dim = P.latest_by_key(updates).select("pid", "pname")
    assert P.enrich_with(orders, dim).count() == len(order_rows)
    # Every order gets the name of its product's latest earlier valid update.
    want, latest = {}, {}
    for seq, (is_order, pid, name) in enumerate(events):
        if is_order:
            want[seq] = latest.get(pid, "N/A")
        elif _name(f"{pid},{name}") is not None:
            latest[pid] = _name(f"{pid},{name}")
    got = {r["seq"]: r["pname"] for r in changing.select("seq", "pname").collect()}
    assert got == want


def _name(value: str):
    fields = value.split(",")
    while len(fields) > 1 and fields[-1] == "":
        fields.pop()
    return fields[1] if len(fields) >= 2 else None
